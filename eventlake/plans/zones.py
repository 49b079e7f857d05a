"""The lake's zones: landing lines to the raw zone, the raw zone to the trusted zone.

* Raw zone: the latest version of every event, Parquet partitioned by ``year/month/day`` text
  cut from the event's timestamp. Rejected lines go to a quarantine folder beside it.
* Trusted zone: the raw zone after a uniqueness gate on ``event_id``, one dataset per kind
  (``<root>/<shard>``), each partitioned by ``year/month/day``.

Jobs write under ``lake_root``; when it is not given they take a fresh folder under the
session's shared checkpoint folder. Everything returned is read back from disk.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.quality import check_unique
from eventlake.plans.landing import keep_latest_version, parsed_once, valid_lines
from eventlake.session import fresh_dir
from eventlake.sinks.parquet import SAVE_MODES, clustered, write_partitioned, write_sharded
from eventlake.sources.tables import landing_lines
from eventlake.sources.zones import EVENT_COLUMNS, EVENT_SCHEMA, ZONE_PARTITIONS, dataset_names, read_zone

SHARD_KEYS = ["domain", "event_type"]


@dataclass(frozen=True)
class Lake:
    """Folder layout of one lake."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw/events"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine/events"

    @property
    def trusted(self) -> str:
        return f"{self.root}/trusted"

    @classmethod
    def at(cls, spark: SparkSession, lake_root: str | None) -> "Lake":
        return cls((lake_root or fresh_dir(spark, "lake")).rstrip("/"))


# -- raw zone --------------------------------------------------------------------------------


def ingest(lines: DataFrame, lake: Lake) -> None:
    """Quarantine rejects, then overwrite the raw zone with the latest version of every event.

    The landing lines are scanned and parsed once for both writes.
    """
    with parsed_once(lines) as (valid, rejected):
        rejected.write.mode("overwrite").parquet(lake.quarantine)
        raw = keep_latest_version(valid).select(*EVENT_COLUMNS)
        write_partitioned(raw, lake.raw, ZONE_PARTITIONS, mode="overwrite")


def raw_zone_ingest(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Land the landing lines in the raw zone and return the zone as read back."""
    lake = Lake.at(spark, lake_root)
    ingest(landing_lines(spark, source_dir), lake)
    return read_zone(spark, lake.raw)


def partition_inventory(raw: DataFrame) -> DataFrame:
    return raw.groupBy(*ZONE_PARTITIONS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*SHARD_KEYS)).alias("kinds"),
    )


def raw_partition_inventory(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """The raw zone's year/month/day partitions with their rows and kinds, read from disk."""
    return partition_inventory(raw_zone_ingest(spark, source_dir, lake_root))


# -- trusted zone ----------------------------------------------------------------------------


def publish(raw: DataFrame, lake: Lake, mode: str = "overwrite") -> dict[str, int]:
    """Gate on unique event_id, then write one dataset per kind. Nothing is written on failure."""
    check_unique(raw, ["event_id"])
    return write_sharded(raw, lake.trusted, SHARD_KEYS, ZONE_PARTITIONS, mode=mode)


def read_trusted(spark: SparkSession, lake: Lake, shards: list[str] | None = None) -> DataFrame:
    """The trusted datasets of ``shards``, or all of them, as one DataFrame with a ``shard`` column."""
    names = dataset_names(spark, lake.trusted) if shards is None else sorted(shards)
    parts = [read_zone(spark, f"{lake.trusted}/{name}").withColumn("shard", F.lit(name)) for name in names]
    if not parts:
        return spark.createDataFrame([], EVENT_SCHEMA).withColumn("shard", F.lit(None).cast("string"))
    return reduce(DataFrame.unionByName, parts)


def trusted_columns(trusted: DataFrame) -> DataFrame:
    """The trusted zone's rows, place first."""
    return trusted.select("shard", *ZONE_PARTITIONS, *[c for c in EVENT_COLUMNS if c not in ZONE_PARTITIONS])


def trusted_zone_publish(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Publish the raw zone as one date-partitioned dataset per kind; returns what was published."""
    lake = Lake.at(spark, lake_root)
    ingest(landing_lines(spark, source_dir), lake)
    shards = publish(read_zone(spark, lake.raw), lake)
    return trusted_columns(read_trusted(spark, lake, list(shards)))


def lake_end_to_end(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Landing to raw to trusted in one job; trusted rows per shard and day, read from disk."""
    published = trusted_zone_publish(spark, source_dir, lake_root)
    return published.groupBy("shard", *ZONE_PARTITIONS).agg(F.count(F.lit(1)).alias("rows"))


def zone_diff(raw: DataFrame, trusted: DataFrame) -> DataFrame:
    """Rows of one zone missing from the other, as multisets with NULLs equal."""
    a = raw.select(*EVENT_COLUMNS)
    b = trusted.select(*EVENT_COLUMNS)
    return (
        a.exceptAll(b).select(F.lit("raw_only").alias("side"), "event_id", "line")
        .unionByName(b.exceptAll(a).select(F.lit("trusted_only").alias("side"), "event_id", "line"))
    )


def trusted_accuracy_diff(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Check the trusted zone against the raw zone row for row; a correct publish gives no rows."""
    lake = Lake.at(spark, lake_root)
    trusted = trusted_zone_publish(spark, source_dir, lake.root)
    return zone_diff(read_zone(spark, lake.raw), trusted)


# -- save modes ------------------------------------------------------------------------------


def save_mode_outcomes(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """What each save mode does when the raw zone is written twice to the same place."""
    lake = Lake.at(spark, lake_root)
    latest = keep_latest_version(valid_lines(landing_lines(spark, source_dir))).select(*EVENT_COLUMNS)
    outcomes = []
    with clustered(latest, ZONE_PARTITIONS) as raw:
        for mode in SAVE_MODES:
            target = f"{lake.root}/save-modes/{mode}"
            write_partitioned(raw, target, ZONE_PARTITIONS, mode="error", together=True)
            try:
                write_partitioned(raw, target, ZONE_PARTITIONS, mode=mode, together=True)
                failed = False
            except Exception as err:  # the 'error' mode refuses an existing path
                if "already exists" not in str(err).lower() and "PATH_ALREADY_EXISTS" not in str(err):
                    raise
                failed = True
            outcomes.append((mode, failed, read_zone(spark, target).count()))
    return spark.createDataFrame(outcomes, "mode string, second_failed boolean, rows_after bigint")


def ingest_landing_files(
    spark: SparkSession, landing_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Land the JSON Lines files under ``landing_dir`` in the raw zone; returns it read back."""
    from eventlake.sources.landing import read_landing_files

    lake = Lake.at(spark, lake_root)
    ingest(read_landing_files(spark, landing_dir, root=landing_dir), lake)
    return read_zone(spark, lake.raw)
