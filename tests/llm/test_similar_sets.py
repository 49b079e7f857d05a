import random

import numpy as np

from eventlake.llm.components import stored
from eventlake.llm.similar_sets import _describe, _elements, first_links, merge_labels, near_duplicates, signatures, sketch


def brute_force(rows):
    """Component of every row by comparing all pairs."""
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_components_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    rows, common = [], rng.choices(vocabulary, k=40)
    for size in (3, 4, 5, 6, 7, 8, 9, 12, 20, 60, 200):
        for _ in range(3):
            text = rng.choices(vocabulary, k=size)
            for _ in range(rng.randint(1, 9)):  # chains of ever more distant copies
                rows.append(" ".join(text if rng.random() < 0.7 else common + text))
                text = list(text)
                for _ in range(rng.randint(0, 1 + size // 25)):
                    text[rng.randrange(len(text))] = rng.choice(vocabulary)
                if rng.random() < 0.4:
                    text = text[1:] or text
    rows += [None, "", " \n ", "a b", "A B", "a b c", "a a a a a a a a a", "a a a a a", "a a a a a a b"] + rows[:5]
    rng.shuffle(rows)
    rows = list(enumerate(rows, 10))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == brute_force(rows)


def test_an_empty_table_gives_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_copies_linked_early_stay_out_of_the_join(spark):
    rng = random.Random(11)
    rows = []
    for number in range(30):
        text = [f"{number}-{rng.randrange(10_000)}" for _ in range(120)]
        rows += [(10 * number + copy, " ".join([*text, *(["more"] * copy)])) for copy in range(4)]
    docs = spark.createDataFrame(rows, "id long, text string")
    described = docs.mapInArrow(_describe, "id long, n long, key long, probes array<long>")
    sets = described.join(docs, "id").select("key", "n", "text")
    sets = sets.mapInArrow(_elements, "key long, n long, elements array<long>, sketch array<long>, least array<long>").localCheckpoint()
    apart = sets.selectExpr("key AS node", "key AS component")
    assert signatures(sets, apart).count() > 0
    joined = merge_labels(stored(apart, "labels"), first_links(sets))
    assert joined.select("component").distinct().count() == 30
    assert signatures(sets, joined).count() == 0


def test_a_sketch_never_rules_out_similar_sets():
    rng = np.random.default_rng(3)
    for size in (3, 50, 400, 5000):
        a = rng.integers(0, 2**63, size, dtype=np.uint64)
        b = np.concatenate([a[size // 8 :], rng.integers(0, 2**63, size // 9, dtype=np.uint64)])
        bits = sum(int(x).bit_count() for x in (sketch(a) ^ sketch(b)).view(np.uint64))
        assert bits <= size // 8 + size // 9
