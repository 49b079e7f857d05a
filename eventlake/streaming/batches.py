"""Taking in a landing folder in batches, each file once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from eventlake.sources.landing import batch_limit
from eventlake.sources.tables import LANDING_SCHEMA

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
#: Partitions of the state that Spark keeps for a stream of small batches.
STATE_PARTITIONS = 4


def landing_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landing lines as a stream, one landing file consumed once, oldest first."""
    return (
        spark.readStream.schema(LANDING_SCHEMA)
        .options(**batch_limit(files_per_batch))
        .option("maxFileAge", "36500d")  # restored files keep their old modification time
        .parquet(landing_dir)
    )


@contextmanager
def grouped_listing(spark: SparkSession) -> Iterator[None]:
    """Within the block, each task looks up many of a batch's files.

    By default Spark looks up every file in a task of its own, up to 10,000, which takes longer than reading small files.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, 4 * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


@contextmanager
def compact_state(spark: SparkSession) -> Iterator[None]:
    """Streams started and ended within the block keep their state in few partitions.

    Every batch loads and saves each partition of the state, even an empty one. With Spark's usual 200 that takes far
    longer than the work on a small batch. A stream that already has a checkpoint keeps the number it began with.
    """
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, STATE_PARTITIONS)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def consume(stream: DataFrame, checkpoint: str, fold: Callable[[DataFrame, int], None]) -> None:
    """Take everything that has landed so far, calling ``fold(batch, batch_id)`` per micro-batch."""
    writer = stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    with grouped_listing(stream.sparkSession):
        query = writer.start()
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_batches(
    spark: SparkSession,
    landing_dir: str,
    checkpoint: str,
    fold: Callable[[DataFrame, int], None],
    files_per_batch: int | None = None,
) -> None:
    """Consume everything landed so far as landing lines."""
    consume(landing_stream(spark, landing_dir, files_per_batch), checkpoint, fold)
