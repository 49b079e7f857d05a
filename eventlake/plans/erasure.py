"""Erasing everything that names certain accounts from the lake.

Rewriting a partition replaces its files, so no erased line stays in them. What the job stages on the way holds
only the rows that remain, or ids, never a line to erase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.json import json_integer
from eventlake.plans.incremental import clear_partitions, partitions_of, stored_partitions
from eventlake.plans.landing import with_payload
from eventlake.plans.republish import carry_changes, stored_trusted
from eventlake.plans.zones import Lake, ingest, publish, read_trusted, trusted_columns
from eventlake.session import materialize
from eventlake.sinks.parquet import write_partitioned
from eventlake.sources.tables import landing_lines, read_table
from eventlake.sources.zones import EVENT_SCHEMA, ZONE_PARTITIONS, read_if_present, read_zone


def events_naming(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """``event_id`` and partition of the events that name one of ``accounts`` (account_id).

    An account event names its own entity, whatever the case of its domain and blanks around it; any event
    names the account in its payload.
    """
    own = F.when(F.lower(F.trim("domain")) == "account", F.col("data_id"))
    named = F.explode(F.array(own, json_integer(F.col("doc"), "$.data.account_id")))
    return with_payload(events).select("event_id", *ZONE_PARTITIONS, named.alias("account_id")).join(accounts, "account_id", "left_semi").drop("account_id")


def erase_accounts(spark: SparkSession, lake: Lake, accounts: DataFrame) -> None:
    """Remove every event that names one of ``accounts`` from the raw and the trusted zone.

    Both zones are searched, so the job can be repeated after a stop between them.
    """
    raw = read_if_present(spark, lake.raw, EVENT_SCHEMA)
    if raw is None:
        return
    found = materialize(events_naming(raw, accounts))
    published = materialize(events_naming(stored_trusted(spark, lake), accounts).select("event_id"))
    partitions = sorted(stored_partitions(found), key=str)
    if partitions:
        remaining = materialize(partitions_of(raw, partitions).join(found, "event_id", "left_anti"))
        write_partitioned(remaining, lake.raw, ZONE_PARTITIONS, mode="overwrite", dynamic_overwrite=True)
        filled = stored_partitions(remaining)
        clear_partitions(spark, lake.raw, [p for p in partitions if p not in filled])
    carry_changes(spark, lake, found.select("event_id").unionByName(published).distinct())


def account_erasure(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Build both zones, then erase all events of closed accounts; returns the trusted zone."""
    lake = Lake.at(spark, lake_root)
    ingest(landing_lines(spark, source_dir), lake)
    publish(read_zone(spark, lake.raw), lake)
    closed = read_table(spark, source_dir, "account_state").where("status = 'CLOSED'").select("account_id").distinct()
    erase_accounts(spark, lake, closed)
    return trusted_columns(read_trusted(spark, lake))
