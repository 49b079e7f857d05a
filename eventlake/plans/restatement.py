"""How figures reported early differ from what the feed says today.

Late and corrected events change the past. A version of an event is the latest one known from the moment it
landed until a greater version lands. With that span on every version, any earlier state of the feed
can be read from one pass: a report made at some moment counts the versions whose span holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.plans.commerce import successful_payments
from eventlake.plans.landing import valid_lines
from eventlake.sources.tables import landing_lines

FIRST_REPORT_DAYS = 2  # the first report on a day is made at midnight so many days after the day begins


def version_spans(valid: DataFrame) -> DataFrame:
    """One row per version (distinct line) of each event, with the span in which it was the latest known.

    ``known_from`` is when it first landed (NULL: at an unknown time, so only today's state knows it) and
    ``overtaken_at`` when the first greater version landed. ``latest`` marks the version that stands today.
    A version that landed after a greater one has an empty span.
    """
    versions = valid.groupBy("event_id", "timestamp", "line", "domain", "event_type", "data_id").agg(F.min("landed_at").alias("known_from"))
    order = Window.partitionBy("event_id").orderBy(F.col("timestamp").desc_nulls_last(), F.col("line").desc())
    greater = order.rowsBetween(Window.unboundedPreceding, -1)
    return versions.withColumns({"overtaken_at": F.min("known_from").over(greater), "latest": F.row_number().over(order) == 1})


def restated_revenue(lines: DataFrame) -> DataFrame:
    """Revenue and payments per day and currency in the day's first report and today.

    A pair that only one of the two reports has counts 0 in the other.
    """
    payments = successful_payments(version_spans(valid_lines(lines)))
    report = F.date_add("day", FIRST_REPORT_DAYS).cast("timestamp_ntz")
    first = (F.col("known_from") < report) & (F.col("overtaken_at").isNull() | (F.col("overtaken_at") >= report))
    figures = {}
    for name, counted in (("first", F.coalesce(first, F.lit(False))), ("final", F.col("latest"))):
        figures[f"{name}_revenue"] = F.sum(F.when(counted, F.col("amount")).otherwise(0.0))
        figures[f"{name}_payments"] = F.count_if(counted)
    totals = payments.groupBy("day", "currency").agg(*(value.alias(name) for name, value in figures.items()))
    return totals.where("first_payments + final_payments > 0")


def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day's revenue in its first report, two days after the day began, and in today's."""
    return restated_revenue(landing_lines(spark, source_dir))
