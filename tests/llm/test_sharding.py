"""Shards stay balanced in every dimension, numbered without gaps, and keep equal texts together."""

from zlib import crc32

import pytest

from eventlake.llm.sharding import assign_shards, document_shards

DOCUMENTS = "doc_id long, text string, size long, shard int, item string"


def _check(documents, found, shards, together=True):
    texts = {}
    for doc_id, text in documents:
        texts.setdefault(doc_id, []).append(text)
    assert sorted((r.doc_id is None, r.doc_id, r.size, r.text_crc32) for r in found) == sorted(
        (d is None, d, len((t or "").encode()) + 8, crc32((t or "").encode())) for d, t in documents
    )
    by_shard, places = {}, {}
    for r in found:
        by_shard.setdefault(r.shard, []).append(r)
        places.setdefault(r.text_crc32, set()).add(r.shard)
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in by_shard.values())
    assert set(by_shard) <= set(range(shards))
    if together:
        assert all(len(where) == 1 for where in places.values())
    return [sum(r.size for r in by_shard.get(n, [])) for n in range(shards)]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_whole_tables_are_balanced_and_no_group_is_split(spark, data_dir, folder):
    documents = [tuple(r) for r in spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").select("doc_id", "text").collect()]
    sizes = _check(documents, document_shards(spark, f"{data_dir}/{folder}").collect(), 24)
    assert max(sizes) - min(sizes) <= max(0.02 * sum(sizes) / 24, max(len((t or "").encode()) for _, t in documents))


def test_a_text_held_by_a_third_of_all_rows_is_the_only_one_split(spark):
    documents = [(n, f"text number {n} " * 5) for n in range(2000)] + [(n, "the same text everywhere " * 4) for n in range(2000, 3000)]
    found = assign_shards(spark.createDataFrame([(*d, 1, 1, "x") for d in documents], DOCUMENTS), shards=8, bundles_per_shard=32).collect()
    sizes = _check(documents, found, 8, together=False)
    assert max(sizes) < 1.02 * min(sizes)
    groups = {}
    for r in found:
        groups.setdefault(r.text_crc32, set()).add(r.shard)
    assert sorted(map(len, groups.values()))[-2] == 1 and max(map(len, groups.values())) == 8


def test_odd_rows(spark):
    documents = [(None, None), (1, ""), (1, ""), (2, None), (2, "a"), (None, "a"), (3, "word " * 200_000)]
    _check(documents, assign_shards(spark.createDataFrame([(*d, 1, 1, "x") for d in documents], DOCUMENTS), shards=4).collect(), 4)
    assert assign_shards(spark.createDataFrame([], DOCUMENTS), shards=4).isEmpty()
