"""Ingesting quarantined lines again once producers have corrected them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.dedup import arg_max
from eventlake.plans.incremental import merge_events
from eventlake.plans.landing import keep_latest_version, parsed_once
from eventlake.plans.zones import Lake, ingest
from eventlake.session import materialize
from eventlake.sources.tables import landing_lines, read_table
from eventlake.sources.zones import EVENT_COLUMNS, read_zone

REJECTS = "file_name string, line_no int, reason string, line string"
PLACE = ["file_name", "line_no"]


def read_quarantine(spark: SparkSession, lake: Lake) -> DataFrame:
    """All quarantined lines, whichever batch rejected them."""
    return spark.read.schema(REJECTS).option("recursiveFileLookup", True).parquet(lake.quarantine)


def repaired(rejects: DataFrame, repairs: DataFrame) -> DataFrame:
    """Quarantined lines as landing lines, each with the text that was sent last for its place in the file.

    Of texts sent at the same time the greater counts. Repairs of lines that aren't in quarantine are ignored.
    """
    last = arg_max([F.coalesce("sent_at", F.lit("0001-01-01").cast("timestamp_ntz")), F.col("line")], {"sent_at": F.col("sent_at"), "line": F.col("line")})
    texts = repairs.groupBy(*PLACE).agg(last.alias("repair"))
    line = F.when(F.col("repair").isNotNull(), F.col("repair.line")).otherwise(F.col("line"))
    return rejects.select(*PLACE, "line").distinct().join(texts, PLACE, "left").select(*PLACE, F.col("repair.sent_at").alias("landed_at"), line.alias("line"))


def reprocess_quarantine(spark: SparkSession, lake: Lake, repairs: DataFrame) -> None:
    """Merge quarantined lines that are valid by now into the raw zone; the others stay in quarantine.

    The quarantine is written last, so a job that stopped before can be repeated, and a repeated one changes
    nothing.
    """
    with parsed_once(materialize(repaired(read_quarantine(spark, lake), repairs))) as (valid, rejected):
        merge_events(spark, lake.raw, keep_latest_version(valid))
        rejected.write.mode("overwrite").parquet(lake.quarantine)


def quarantine_reprocess(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Build the raw zone, then ingest its quarantine again with the producers' repairs.

    Returns the raw zone; ``from_repair`` marks events whose line never landed as it stands.
    """
    lake = Lake.at(spark, lake_root)
    lines, repairs = landing_lines(spark, source_dir), read_table(spark, source_dir, "landing_repairs")
    ingest(lines, lake)
    reprocess_quarantine(spark, lake, repairs)
    texts = repairs.select("line").distinct()
    landed = lines.select("line").join(texts, "line", "left_semi").distinct()  # the few repairs go to the lines
    new = texts.join(landed, "line", "left_anti").withColumn("from_repair", F.lit(True))
    return read_zone(spark, lake.raw).join(new, "line", "left").select(*EVENT_COLUMNS, F.coalesce("from_repair", F.lit(False)).alias("from_repair"))
