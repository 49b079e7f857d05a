import random
from collections import Counter

from eventlake.llm.repeated_passages import remove_repeated


def brute_force(texts):
    words = [(t or "").encode().split() for t in texts]
    count = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    for w in words:
        gone = {j for i in range(len(w) - 34) if count[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        yield len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()


def test_removes_what_a_comparison_of_all_windows_removes(spark):
    rng = random.Random(8)
    vocabulary = [f"wörd{i}" for i in range(500)]
    passages = [rng.choices(vocabulary, k=k) for k in (34, 35, 36, 53, 80, 200)]
    texts = [None, "", " \n", "a", "the " * 40, "the " * 35, "x y " * 60, "x y " * 20, "\x1c odd\x85white " + " ".join(passages[1])]
    for _ in range(120):
        parts = [rng.choices(vocabulary, k=rng.randint(0, 50)) for _ in range(3)]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            start = rng.randint(0, max(0, len(p) - 36))
            parts.insert(rng.randint(0, 3), p[start : start + rng.randint(30, 200)])
        texts.append(rng.choice([" ", "\n", " \t"]).join(w for p in parts for w in p))
    texts += [texts[20], texts[20], texts[21]]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(20, texts[20], "x")]
    got = remove_repeated(spark.createDataFrame(rows, "doc_id long, text string, key string")).collect()
    expected = zip((r[0] for r in rows), brute_force([r[1] for r in rows]))
    assert sorted(tuple(r) for r in got) == sorted((i, *x) for i, x in expected)


def test_removes_what_repeats_within_a_single_text_only(spark):
    rng = random.Random(3)
    periods = [[f"p{size}w{i}" for i in range(size)] for size in (1, 2, 7, 27, 28, 29, 40)]
    texts = [" ".join((words * 200)[: rng.randint(90, 200)]) for words in periods]
    texts += [" ".join(f"once{i}" for i in range(100)), " ".join(["twice"] * 36), " ".join(["short"] * 35)]
    got = remove_repeated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in got) == [(i, *x) for i, x in enumerate(brute_force(texts))]
    assert all(r.n_removed > 0 for r in got if r.doc_id < 7)


def test_an_empty_table_gives_no_rows(spark):
    assert remove_repeated(spark.createDataFrame([], "doc_id long, text string")).collect() == []
