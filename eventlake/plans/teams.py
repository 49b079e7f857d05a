"""One plain dataset per owner team, with the latest events of all its kinds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.keys import shard_name_text
from eventlake.operators.slicing import split_by_key
from eventlake.plans.landing import source_events
from eventlake.plans.zones import SHARD_KEYS, Lake
from eventlake.sinks.parquet import clustered, write_parquet
from eventlake.sources.tables import read_table

COLUMNS = ["owner_team", "event_id", "timestamp", *SHARD_KEYS, "data_id", "line"]


def events_per_team(events: DataFrame, kinds: DataFrame) -> DataFrame:
    """Each event once for every team that owns its kind, or with a NULL ``owner_team`` if none does."""
    owners = kinds.select("owner_team", *SHARD_KEYS).distinct()
    return events.join(owners, SHARD_KEYS, "left").select(*COLUMNS)


def write_team_datasets(events: DataFrame, root: str) -> list[str]:
    """Write the events of each ``owner_team`` to a dataset of its own below ``root``; returns their paths.

    Folder names are encoded, so teams that differ in a symbol or in case only stay apart. Events lie together by team
    and day, so that a team with most of the events is written by many tasks.
    """
    dated = events.withColumn("_day", F.substring("timestamp", 1, 10))
    with clustered(dated, ["owner_team", "_day"]) as together:
        return [
            write_parquet(part.drop("_day"), f"{root}/{shard_name_text(values['owner_team'])}", "overwrite")
            for part, values in split_by_key(together, ["owner_team"])
        ]


def owner_team_datasets(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Hand every owner team its dataset; returns all of them as read back."""
    owned = events_per_team(source_events(spark, source_dir), read_table(spark, source_dir, "event_kinds"))
    paths = write_team_datasets(owned, f"{Lake.at(spark, lake_root).root}/teams")
    return reduce(DataFrame.unionByName, [spark.read.schema(owned.schema).parquet(path) for path in paths], spark.createDataFrame([], owned.schema))
