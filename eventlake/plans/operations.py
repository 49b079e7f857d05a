"""Catalog stock and support tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.json import json_integer, json_string
from eventlake.functions.time import minutes_between
from eventlake.operators.dedup import arg_max
from eventlake.plans.landing import events_of, source_events



def latest_stock(events: DataFrame) -> DataFrame:
    levels = events_of(events, "catalog", "stock-level").where(
        F.col("data_id").isNotNull() & F.col("event_time").isNotNull()
    )
    keyed = levels.select(
        F.col("data_id").alias("sku"),
        json_string(F.col("doc"), "$.data.warehouse").alias("warehouse"),
        F.col("event_time"), "line", "event_id",
        json_integer(F.col("doc"), "$.data.qty").alias("qty"),
    )
    # newest reading per product and warehouse, ties to the greater line; aggregated map-side
    pick = arg_max([F.col("event_time"), F.col("line")], {"qty": F.col("qty"), "as_of": F.col("event_time"), "event_id": F.col("event_id")})
    latest = keyed.groupBy("sku", "warehouse").agg(pick.alias("p"))
    return latest.select("sku", "warehouse", "p.qty", "p.as_of", "p.event_id")


def stock_level_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most recent stock level per product and warehouse (warehouse as sent)."""
    return latest_stock(source_events(spark, source_dir))


def resolution_times(events: DataFrame) -> DataFrame:
    tickets = events_of(events, "support").where(F.col("data_id").isNotNull() & F.col("event_time").isNotNull())
    opened = F.col("event_type") == "ticket-opened"
    closed = F.col("event_type") == "ticket-closed"
    last_close = arg_max(
        [closed, F.col("event_time"), F.col("line")], {"reported": json_integer(F.col("doc"), "$.data.minutes_open")}
    )
    per_ticket = tickets.groupBy(F.col("data_id").alias("ticket_id")).agg(
        F.min(F.when(opened, F.col("event_time"))).alias("opened_at"),
        F.max(F.when(closed, F.col("event_time"))).alias("closed_at"),
        F.count_if(opened).alias("openings"),
        F.count_if(closed).alias("closings"),
        last_close.alias("c"),
    )
    done = per_ticket.where((F.col("openings") > 0) & (F.col("closings") > 0))
    minutes = minutes_between(F.col("opened_at"), F.col("closed_at"))
    reported = F.col("c.reported")
    return done.select(
        "ticket_id",
        "opened_at",
        "closed_at",
        minutes.alias("minutes"),
        reported.alias("reported_minutes"),
        F.coalesce(reported.isNotNull() & (reported != minutes), F.lit(False)).alias("disagree"),
    )


def ticket_resolution_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes from a ticket's first opening to its last closing, against the reported value."""
    return resolution_times(source_events(spark, source_dir))
