"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch of documents is reduced to one
row per digest, anti-joined with the index by sort-merge and appended, so a corpus can grow
batch by batch without reading earlier texts again.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.session import fresh_dir
from eventlake.sources.tables import read_table

BLANKS = r"[\x20\x09-\x0D]+"


def text_digest(text) -> F.Column:
    """SHA-256 of a text without its ASCII white space; NULL counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, ""), 256))


class DigestIndex:
    """Digests of all texts accepted so far, stored at ``path``.

    Columns: ``digest``, ``keep_id`` (the document that brought the text in) and ``batch``.
    Opening a path that already holds an index continues it; ``buckets`` must then be the same.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint", buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.name = f"digest_index_{hashlib.md5(path.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id {id_type}, batch STRING) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def append_new(self, groups: DataFrame, batch: str) -> None:
        """Add the rows of ``groups`` (digest, keep_id) whose digest the index lacks."""
        new = groups.join(self.rows().select("digest").hint("merge"), "digest", "left_anti")
        (
            new.select("digest", "keep_id", F.lit(batch).alias("batch"))
            .repartition(self.buckets, "digest")
            .sortWithinPartitions("digest")
            .write.insertInto(self.name)
        )
        self.spark.catalog.refreshTable(self.name)


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide for every row of ``docs`` whether its text is new, and add the new ones to ``index``.

    Of equal texts the one with the most code points stays, then the smallest id (NULL last), then
    one of the repeated rows; a text that an earlier batch brought in keeps that batch's document.
    Returns id, ``digest``, ``keep_id``, ``group_size`` (equal texts in this batch) and ``kept``.
    NULL texts count as empty. Other columns are ignored.
    """
    spark, batch = docs.sparkSession, uuid.uuid4().hex
    prints_at, groups_at = fresh_dir(spark, "digests"), fresh_dir(spark, "digest-groups")
    docs.select(
        F.col(id_col).alias("id"),
        text_digest(F.col(text_col)).alias("digest"),
        F.coalesce(F.length(text_col), F.lit(0)).alias("n_points"),
        F.monotonically_increasing_id().alias("row"),
    ).write.parquet(prints_at)
    prints = spark.read.parquet(prints_at)
    rank = F.struct(-F.col("n_points"), F.col("id").isNull(), F.col("id").alias("id"), F.col("row").alias("row"))
    groups = prints.groupBy("digest").agg(F.min(rank).alias("best"), F.count("*").alias("group_size"))
    index.append_new(groups.select("digest", F.col("best.id").alias("keep_id")), batch)
    # written, so that the join below reads both sides through a plain shuffle that can be split
    groups.join(index.rows().hint("merge"), "digest").select(
        "digest", "keep_id", "group_size", F.when(F.col("batch") == batch, F.col("best.row")).alias("kept_row")
    ).write.parquet(groups_at)
    return prints.join(spark.read.parquet(groups_at), "digest").select(
        F.col("id").alias(id_col),
        "digest",
        "keep_id",
        "group_size",
        F.coalesce(F.col("row") == F.col("kept_row"), F.lit(False)).alias("kept"),
    )


def keep_distinct(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``deduplicate`` keeps, with all their columns.

    Rows are found again by id and digest; only ids that occur repeatedly with the same text need
    a second look, to leave one row of each.
    """
    decided = deduplicate(docs, index, id_col, text_col)
    kept = decided.filter("kept").select(F.col(id_col).alias("_kept_id"), F.col("digest").alias("_kept_digest"))
    marked = docs.withColumn("_digest", text_digest(F.col(text_col)))
    same = (F.col("_digest") == F.col("_kept_digest")) & F.col(id_col).eqNullSafe(F.col("_kept_id"))
    found = marked.join(kept, same).drop("_kept_id", "_kept_digest")
    repeated = (
        decided.groupBy(F.col(id_col).alias("_rep_id"), F.col("digest").alias("_rep_digest"))
        .count().filter("count > 1").drop("count")
    )
    again = (F.col("_digest") == F.col("_rep_digest")) & F.col(id_col).eqNullSafe(F.col("_rep_id"))
    once = found.join(repeated, again, "left_anti")
    return once.unionByName(found.join(repeated, again, "left_semi").dropDuplicates([id_col, "_digest"])).drop("_digest")


def duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the document that stays for its text, the group's size and digest."""
    index = DigestIndex(spark, fresh_dir(spark, "digest-index"))
    return deduplicate(read_table(spark, source_dir, "documents"), index).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
