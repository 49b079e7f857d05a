"""Bounded-error estimates for dashboards: one pass, fixed memory per group.

Distinct accounts use HyperLogLog++ (``approx_count_distinct``), delay quantiles the
Greenwald-Khanna sketch behind ``percentile_approx``; both merge map-side, so a group holding
a third of all rows costs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.plans.accounts import successful_logins
from eventlake.plans.delivery import landing_delays
from eventlake.plans.landing import source_events

KIND = ["domain", "event_type"]


def daily_active_estimate(events: DataFrame, relative_error: float = 0.01) -> DataFrame:
    return successful_logins(events).groupBy(F.to_date(F.col("event_time")).alias("day")).agg(
        F.approx_count_distinct("data_id", rsd=relative_error).cast("double").alias("active_accounts_est"),
        F.count(F.lit(1)).alias("logins"),
    )


def approx_daily_active_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct accounts with a successful login per day, estimated within about 1%."""
    return daily_active_estimate(source_events(spark, source_dir))


def delay_quantile_estimate(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    delays = landing_delays(events)
    return delays.groupBy(*KIND).agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("delay_s", [0.5, 0.95], accuracy).alias("q"),
        F.max("delay_s").alias("max_s"),
    ).select(
        *KIND,
        "events",
        F.col("q")[0].cast("bigint").alias("p50_s_est"),
        F.col("q")[1].cast("bigint").alias("p95_s_est"),
        F.col("max_s").cast("bigint").alias("max_s"),
    )


def approx_landing_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 95th-percentile landing delay per kind with a rank error below 0.01%."""
    return delay_quantile_estimate(source_events(spark, source_dir))


def heavy_entities(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Entities carrying at least ``min_share`` of their kind's events.

    Counts per entity are exact partial aggregates merged map-side, so no sketch error is
    added; the share threshold then keeps only the heavy hitters.
    """
    rows = events.where(F.col("data_id").isNotNull())
    per_entity = rows.groupBy(*KIND, "data_id").agg(F.count(F.lit(1)).alias("n"))
    per_kind = rows.groupBy(*KIND).agg(F.count(F.lit(1)).alias("kind_rows")).select(
        F.col("domain").alias("_d"), F.col("event_type").alias("_t"), "kind_rows"
    )
    # NULL domain or event_type is a kind of its own, so the join is NULL-safe
    joined = per_entity.join(
        per_kind, F.col("domain").eqNullSafe(F.col("_d")) & F.col("event_type").eqNullSafe(F.col("_t"))
    )
    heavy = joined.where(F.col("n") >= F.col("kind_rows") * F.lit(min_share))
    return heavy.select(
        *KIND,
        "data_id",
        F.col("n").cast("double").alias("events_est"),
        (F.col("n") / F.col("kind_rows")).alias("share_est"),
    )


def approx_heavy_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entities behind at least 1% of a kind's events, with their counts and shares."""
    return heavy_entities(source_events(spark, source_dir))
