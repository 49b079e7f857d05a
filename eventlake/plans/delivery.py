"""How events and files are delivered: delays, late partitions, redeliveries, manifests.

``landed_at`` of an event is the earliest load time of its kept line, wherever that line
landed (a re-sent file or a retried load can carry it again later).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions.time import seconds_between
from eventlake.operators.dedup import arg_max
from eventlake.plans.landing import latest_events, source_events, valid_lines, with_event_time
from eventlake.sources.tables import landing_lines, read_table

KIND = ["domain", "event_type"]


def landing_delays(events: DataFrame) -> DataFrame:
    timed = with_event_time(events).where(F.col("event_time").isNotNull())
    return timed.select(*KIND, seconds_between(F.col("event_time"), F.col("landed_at")).alias("delay_s"))


def nearest_rank_percentiles(values: DataFrame, keys: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles: the smallest value with at least p% of values <= it.

    Values are first counted per distinct value (a map-side combined aggregate), so the
    window that accumulates counts runs over distinct values per group, not over rows.
    """
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(*keys)
    cumulative = counts.withColumns({"_cum": F.sum("_n").over(w), "_total": F.sum("_n").over(total)})
    aggs = []
    for name, p in percents.items():
        # rank = ceil(p * total / 100), in integer arithmetic
        rank = F.floor((F.col("_total") * p + 99) / 100)
        aggs.append(F.min(F.when(F.col("_cum") >= rank, F.col(value))).alias(name))
    return cumulative.groupBy(*keys).agg(
        F.first("_total").alias("events"), *aggs, F.max(value).alias(f"max_{value}")
    )


def delay_by_kind(events: DataFrame) -> DataFrame:
    stats = nearest_rank_percentiles(landing_delays(events), KIND, "delay_s", {"p50_s": 50, "p95_s": 95})
    return stats.select(*KIND, "events", F.col("p50_s").cast("bigint"), F.col("p95_s").cast("bigint"),
                        F.col("max_delay_s").cast("bigint").alias("max_s"))


def landing_delay_by_kind(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 95th percentile (nearest rank) and maximum landing delay per kind, in seconds."""
    return delay_by_kind(source_events(spark, source_dir))


def late_touches(events: DataFrame) -> DataFrame:
    day_text = F.concat_ws("-", "year", "month", "day")
    dated = events.where(day_text.rlike(r"^\d{4}-\d{2}-\d{2}$")).withColumn(
        "d", day_text.try_cast("date")
    ).where(F.col("d").isNotNull())
    late_from = F.date_add(F.col("d"), 2).cast("timestamp_ntz")
    return dated.groupBy(F.col("d").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("landed_at") >= late_from).alias("late_rows"),
        F.max("landed_at").alias("last_landed_at"),
    )


def late_partition_touches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw partition day: events, those landing two or more days late, and the last landing."""
    return late_touches(source_events(spark, source_dir))


def per_event_versions(valid: DataFrame) -> DataFrame:
    """One row per event_id over valid lines: counts of lines and versions, kept and first line."""
    per_text = valid.groupBy("event_id", "timestamp", "line", *KIND).agg(
        F.count(F.lit(1)).alias("lines"), F.min(F.struct("landed_at", "file_name", "line_no")).alias("seen")
    )
    per_time = per_text.groupBy("event_id", "timestamp").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("texts"),
        F.max(F.struct("line", *KIND)).alias("top"),
        F.min(F.struct("seen", "line")).alias("first"),
    )
    kept = arg_max(
        [F.col("timestamp").isNotNull(), F.col("timestamp")], {name: F.col(f"top.{name}") for name in ("line", *KIND)}
    )
    return per_time.groupBy("event_id").agg(
        F.sum("lines").alias("lines"),
        F.sum("texts").alias("texts"),
        F.count(F.lit(1)).alias("times"),
        kept.alias("kept"),
        F.min("first").alias("first"),
    )


def redeliveries(lines: DataFrame) -> DataFrame:
    per_event = per_event_versions(valid_lines(lines))
    return per_event.groupBy(
        F.col("kept.domain").alias("domain"), F.col("kept.event_type").alias("event_type")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("lines") > 1).alias("redelivered"),
        F.sum(F.col("lines") - F.col("texts")).alias("exact_copies"),
        F.count_if(F.col("times") >= 2).alias("versions_changed"),
        F.count_if(F.col("kept.line") != F.col("first.line")).alias("kept_not_first"),
    )


def redelivery_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per kind: events, how many were redelivered, exact copies, changed versions, late winners."""
    return redeliveries(landing_lines(spark, source_dir))


def survivor_audit(lines: DataFrame) -> DataFrame:
    distinct_texts = valid_lines(lines).select("event_id", "timestamp", "line").distinct()
    per_time = distinct_texts.groupBy("event_id", "timestamp").agg(
        F.count(F.lit(1)).alias("texts"), F.max("line").alias("top_line")
    )
    per_event = per_time.groupBy("event_id").agg(
        F.sum("texts").alias("candidates"),
        arg_max(
            [F.col("timestamp").isNotNull(), F.col("timestamp")],
            {"line": F.col("top_line"), "texts": F.col("texts"), "timed": F.col("timestamp").isNotNull()},
        ).alias("kept"),
    )
    reason = (
        F.when(~F.col("kept.timed"), "all_null_time")
        .when(F.col("kept.texts") > 1, "tie_on_time")
        .otherwise("later_time")
    )
    return per_event.where(F.col("candidates") >= 2).select(
        "event_id", F.col("candidates").cast("bigint"), F.col("kept.line").alias("kept_line"), reason.alias("reason")
    )


def dedup_survivor_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each event with competing versions: how many, which line was kept and why."""
    return survivor_audit(landing_lines(spark, source_dir))


def manifest_reconcile(files: DataFrame, lines: DataFrame) -> DataFrame:
    announced = files.distinct().groupBy("file_name").agg(F.max("declared_lines").alias("declared_lines"))
    loaded = lines.select("file_name", "line_no").distinct().groupBy("file_name").agg(
        F.count(F.lit(1)).alias("loaded_lines")
    )
    both = announced.withColumn("_announced", F.lit(True)).join(loaded, "file_name", "full")
    loaded_lines = F.coalesce(F.col("loaded_lines"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("_announced").isNull(), "not_announced")
        .when(loaded_lines == 0, "not_loaded")
        .when(loaded_lines < F.col("declared_lines"), "partial")
        .when(loaded_lines > F.col("declared_lines"), "extra_lines")
        .otherwise("complete")
    )
    return both.select("file_name", "declared_lines", loaded_lines.alias("loaded_lines"), status.alias("status"))


def landing_manifest_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Announced files against loaded ones: lost, unannounced, partly loaded and complete files."""
    return manifest_reconcile(read_table(spark, source_dir, "landing_files"), landing_lines(spark, source_dir))


def resent_files(files: DataFrame) -> DataFrame:
    distinct = files.distinct()
    groups = distinct.groupBy("content_md5").agg(
        F.array_sort(F.collect_set("file_name")).alias("files"),
        F.min(F.struct("announced_at", "file_name")).getField("file_name").alias("first_file"),
    )
    return groups.where(F.size("files") >= 2).select(
        "content_md5", "files", "first_file", (F.size("files") - 1).cast("bigint").alias("copies")
    )


def resent_file_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files sent again under another name, found by identical content checksum."""
    return resent_files(read_table(spark, source_dir, "landing_files"))


__all__ = [
    "dedup_survivor_audit",
    "landing_delay_by_kind",
    "landing_manifest_reconcile",
    "late_partition_touches",
    "latest_events",
    "redelivery_profile",
    "resent_file_detection",
]
