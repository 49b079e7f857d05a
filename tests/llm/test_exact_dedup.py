import hashlib
import random
import re

from eventlake.llm.exact_dedup import DigestIndex, deduplicate


def brute_force(rows):
    """Every row's digest, the document that stays for it and the number of equal texts."""
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    for plain, members in groups.items():
        keep = min(members)[1]
        yield from ((i, hashlib.sha256(plain.encode()).digest(), keep, len(members), i == keep) for _, i in members)


def decided(spark, rows, index):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, digest string, keep_id string")
    return sorted((r.doc_id, bytes(r.digest), r.keep_id, r.group_size, r.kept) for r in deduplicate(docs, index).collect())


def test_decisions_match_a_comparison_of_all_texts(spark, scratch):
    rng = random.Random(4)
    texts = ["a b", "ab", "a\tb ", " a b", "A b", "é é", "éé", "é é", None, "", " \n", "long " * 200_000, "long" * 200_000]
    texts += ["".join(rng.choices("xy \n", k=rng.randint(1, 6))) for _ in range(150)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert decided(spark, rows, DigestIndex(spark, f"{scratch}/index")) == sorted(brute_force(rows))


def test_a_later_batch_keeps_only_new_texts(spark, scratch):
    index = DigestIndex(spark, f"{scratch}/index")
    decided(spark, [(1, "old text"), (2, "other")], index)
    later = {i: (keep, kept) for i, _, keep, _, kept in decided(spark, [(7, "oldtext"), (8, "new")], index)}
    assert later == {7: (1, False), 8: (8, True)}
    assert decided(spark, [], index) == []
