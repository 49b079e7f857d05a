"""Shards of a corpus that are balanced in bytes, tokens and rows at once.

Equal texts form a group and stay together. Vector bin packing places each group in the shard where the dot
product of its demand with the shard's residual capacity is highest. Small groups are packed in a fixed number of
bundles, so the packing sees a bounded number of items. Only a group that no shard can hold is split, into as many
parts as there are shards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.session import fresh_dir
from eventlake.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
DEMANDS = ["size", "tokens", "rows"]


def pack(demand: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item, given its demand in every dimension (items x dimensions).

    Items are placed from the largest to the smallest; ties go to the lower shard.
    """
    total = np.maximum(demand.sum(axis=0), 1)
    need = demand / total * shards
    residual = np.ones((shards, demand.shape[1]))
    placed = np.zeros(len(demand), dtype=np.int64)
    for item in np.lexsort((np.arange(len(demand)), -need.max(axis=1))):
        placed[item] = np.argmax(residual @ need[item])
        residual[placed[item]] -= need[item]
    return placed


def assign_shards(docs: DataFrame, shards: int = 24, bundles_per_shard: int = 256, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every row of ``docs`` in a shard and number the rows of each shard from 0.

    Returns id, ``size`` (UTF-8 bytes plus 8 for the id), ``tokens``, ``text_crc32``, ``shard`` and
    ``slot``. NULL texts have no bytes and count as empty ones. Rows with equal id and text get neighbouring slots.
    Only sums reach the driver, of at most ten times ``shards * bundles_per_shard`` cells: a bundle or group is
    numbered in cells of about a bundle's share, so that no task has to order a large group.
    """
    spark, count = docs.sparkSession, shards * bundles_per_shard
    text = F.coalesce(F.col(text_col), F.lit(""))
    measured_at, bundled_at = fresh_dir(spark, "measured"), fresh_dir(spark, "bundled")
    docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("tokens"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
    ).write.parquet(measured_at)
    measured = spark.read.parquet(measured_at)
    total = measured.agg(F.sum("size"), F.sum("tokens"), F.count("*")).first()
    share = [max((x or 0) / count, 1) for x in total]
    # a group above a bundle's share in any dimension is packed alone; fewer than 3 * count groups can be
    weight = F.greatest(F.sum("size") / share[0], F.sum("tokens") / share[1], F.count("*") / share[2])
    large = (
        measured.groupBy("text_key").agg(weight.alias("weight"))
        .filter("weight > 1")
        .select("text_key", F.when(F.col("weight") > bundles_per_shard, shards).otherwise(1).alias("parts"), F.ceil("weight").alias("cells"))
    )
    alone = F.col("parts").isNotNull()
    part = F.pmod(F.xxhash64("id", F.lit(1)), "parts")
    bundle = F.pmod(F.xxhash64("text_key"), F.lit(count))
    measured.join(F.broadcast(large), "text_key", "left").select(
        "id", "size", "tokens", "text_crc32",
        F.when(alone, F.concat_ws("/", "text_key", part)).otherwise(bundle.cast("string")).alias("item"),
        F.when(alone, F.pmod(F.xxhash64("id", F.lit(2)), "cells")).otherwise(0).alias("cell"),
    ).write.parquet(bundled_at)
    bundled = spark.read.parquet(bundled_at)
    cells = bundled.groupBy("item", "cell").agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
    sums = cells.toPandas().sort_values(["item", "cell"])
    items = sums.groupby("item", sort=True)[DEMANDS].sum()
    sums["shard"] = sums["item"].map(dict(zip(items.index, pack(items.to_numpy(dtype=float).reshape(-1, 3), shards))))
    sums["first_slot"] = sums.groupby("shard")["rows"].cumsum() - sums["rows"]
    rows = [(item, int(cell), int(shard), int(first)) for item, cell, shard, first in sums[["item", "cell", "shard", "first_slot"]].itertuples(index=False)]
    places = spark.createDataFrame(rows, "item string, cell long, shard int, first_slot long")
    order = Window.partitionBy("item", "cell").orderBy("id", "text_crc32")
    return (
        bundled.withColumn("nth", F.row_number().over(order) - 1)
        .join(F.broadcast(places), ["item", "cell"])
        .select(F.col("id").alias(id_col), "size", "tokens", "text_crc32", "shard", (F.col("first_slot") + F.col("nth")).alias("slot"))
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal size."""
    return assign_shards(read_table(spark, source_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "tokens"
    )
