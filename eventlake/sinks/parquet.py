"""Parquet writers.

* :func:`write_parquet` writes one dataset with a save mode (``error``, ``overwrite``,
  ``append`` or ``ignore``); an unpartitioned overwrite replaces the whole dataset.
* :func:`write_partitioned` adds Hive-style ``key=value`` directories, nested in list order.
  Integral keys are zero-padded text first, and rows are rebalanced on the keys so each
  directory gets few, evenly sized files (AQE splits a hot directory over several tasks).
* :func:`write_sharded` writes one dataset per key combination under ``<root>/<name>``,
  named by :func:`~eventlake.functions.keys.shard_name`. Rows are shuffled once, so that those of
  a dataset and day lie together, and laid down in a folder for each dataset, from which that dataset is
  written. However many datasets there are, each row is read once more only. The save mode applies per shard:
  shards absent from the input are untouched, and the shared root itself is never overwritten.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.keys import pad_partition_keys, shard_name
from eventlake.session import passing_dir

SAVE_MODES = ("error", "overwrite", "append", "ignore")
SHARD_COLUMN = "shard"


def write_parquet(df: DataFrame, path: str, mode: str = "error") -> str:
    """Write ``df`` as one Parquet dataset at ``path``; returns the path."""
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; use one of {SAVE_MODES}")
    df.write.mode(mode).parquet(path)
    return path


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: list[str],
    mode: str = "error",
    dynamic_overwrite: bool = False,
    together: bool = False,
) -> str:
    """Write ``df`` partitioned by ``partition_by``; returns the path.

    With ``dynamic_overwrite`` an overwrite replaces only the partitions present in ``df``. ``together`` says that
    ``df`` comes from :func:`clustered` on these columns, so that it isn't shuffled again.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; use one of {SAVE_MODES}")
    padded = pad_partition_keys(df, partition_by)
    if not together:
        padded = padded.hint("rebalance", *partition_by)
    writer = padded.write.mode(mode).partitionBy(*partition_by)
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return path


@contextmanager
def clustered(df: DataFrame, keys: list[str]) -> Iterator[DataFrame]:
    """``df`` shuffled once so that rows with equal ``keys`` lie together, cached while the block runs.

    For jobs that write many datasets from one input: a filter on the first keys skips cached batches
    by their value ranges, and a lost block is computed again from the input.
    """
    together = df.hint("rebalance", *keys).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield together
    finally:
        together.unpersist()


@contextmanager
def separated(df: DataFrame, by: str, keys: list[str]) -> Iterator[DataFrame]:
    """``df`` laid down while the block runs, in a folder for each value of the text column ``by`` (not NULL or empty).

    For jobs that write a dataset for each of many values: one that asks for a value reads its rows alone, so that the
    work doesn't grow with the number of datasets. Rows with equal ``keys`` lie together within a value.
    """
    spark = df.sparkSession
    with passing_dir(spark, "separated") as folder:
        df.hint("rebalance", by, *keys).write.partitionBy(by).parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder).select(df.columns)


def write_sharded(
    df: DataFrame,
    root: str,
    shard_by: list[str],
    partition_by: list[str],
    mode: str = "overwrite",
    parallel_writes: int = 8,
    dynamic_overwrite: bool = False,
) -> dict[str, int]:
    """Write one dataset per combination of ``shard_by`` values, partitioned if ``partition_by`` names columns.

    With ``dynamic_overwrite`` an overwrite replaces only the partitions present in ``df``. Returns
    ``{shard name: rows}``.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; use one of {SAVE_MODES}")
    helper = f"__{SHARD_COLUMN}"
    named = pad_partition_keys(df, partition_by).withColumn(helper, shard_name(*shard_by))
    with separated(named, helper, partition_by) as together:
        sizes = {r[helper]: r["count"] for r in together.groupBy(helper).count().toLocalIterator()}

        def publish(name: str) -> None:
            writer = together.where(F.col(helper) == name).drop(helper).write.mode(mode).partitionBy(*partition_by)
            if dynamic_overwrite:
                writer = writer.option("partitionOverwriteMode", "dynamic")
            writer.parquet(f"{root.rstrip('/')}/{name}")

        with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
            list(pool.map(publish, sorted(sizes)))
    return sizes
