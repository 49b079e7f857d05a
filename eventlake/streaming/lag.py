"""How long after an event's first version its winning version landed, measured from the stream.

Each batch leaves one small state per event it saw: when the event first landed, its best version and when that one
first landed. States of one event merge in any order, so the result does not depend on how files
were batched, and a repeated batch only writes its own states again. Lags are computed from the merged states, because a
newer version changes an event's lag and possibly its kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.time import seconds_between
from eventlake.plans.delivery import KIND, nearest_rank_percentiles
from eventlake.plans.landing import valid_lines
from eventlake.plans.zones import Lake
from eventlake.sources.zones import read_if_present
from eventlake.streaming.batches import run_batches

STATE = (
    "event_id string, first_landed timestamp_ntz, timestamp string, line string, "
    "won_landed timestamp_ntz, domain string, event_type string"
)


def merged_states(states: DataFrame) -> DataFrame:
    """One state per event: earliest landing, greatest version, and the earliest landing of that version."""
    # equal lines have equal other fields, so grouping by the line alone would do; the rest is carried along
    versions = states.groupBy("event_id", "timestamp", "line", *KIND).agg(
        F.min("first_landed").alias("first_landed"), F.min("won_landed").alias("won_landed")
    )
    best = F.max(F.struct(F.col("timestamp").isNotNull().alias("timed"), "timestamp", "line", "won_landed", *KIND)).alias("best")
    per_event = versions.groupBy("event_id").agg(F.min("first_landed").alias("first_landed"), best)
    return per_event.select(
        "event_id", "first_landed", "best.timestamp", "best.line", "best.won_landed", "best.domain", "best.event_type"
    )


def seen_states(lines: DataFrame) -> DataFrame:
    """The states of the events in a batch of landing lines."""
    landed = F.col("landed_at")
    return merged_states(
        valid_lines(lines).select("event_id", landed.alias("first_landed"), "timestamp", "line", landed.alias("won_landed"), *KIND)
    )


def version_lags(states: DataFrame) -> DataFrame:
    """Per kind: events, those whose first version was overtaken, and the percentiles of their lags in seconds."""
    events = merged_states(states).select(*KIND, F.col("won_landed") > F.col("first_landed"), seconds_between(F.col("first_landed"), F.col("won_landed")))
    events = events.toDF(*KIND, "late", "lag_s")
    counts = events.groupBy(*KIND).agg(F.count(F.lit(1)).alias("events"), F.count_if("late").alias("overtaken"))
    lags = nearest_rank_percentiles(events.where("late"), KIND, "lag_s", {"p50_s": 50, "p95_s": 95}).drop("events")
    same_kind = F.col("c.domain").eqNullSafe(F.col("l.domain")) & F.col("c.event_type").eqNullSafe(F.col("l.event_type"))
    return counts.alias("c").join(lags.alias("l"), same_kind, "left").select(
        "c.domain", "c.event_type", "events", "overtaken", "p50_s", "p95_s", F.col("max_lag_s").alias("max_s")
    )


def stream_version_lag(spark: SparkSession, landing_dir: str, lake_root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Take in every landing file once and report the lags of all events seen so far."""
    lake = Lake.at(spark, lake_root)
    path = f"{lake.root}/derived/version_states"

    def fold(batch: DataFrame, batch_id: int) -> None:
        seen_states(batch).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    run_batches(spark, landing_dir, f"{lake.root}/_checkpoints/version_lag", fold, files_per_batch)
    states = read_if_present(spark, path, STATE)
    return version_lags(spark.createDataFrame([], STATE) if states is None else states)
