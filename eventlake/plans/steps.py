"""User-defined jobs: SQL over the latest events, and step recipes over landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators.recipe import table_recipe
from eventlake.operators.sql import sql_step as run_sql
from eventlake.plans.landing import source_events, valid_lines
from eventlake.sources.tables import landing_lines

# a user query over the latest events: kind profile with entities and time range
KIND_PROFILE_SQL = """
SELECT domain, event_type,
       count(*) AS events,
       count(DISTINCT data_id) AS entities,
       min(timestamp) AS first_timestamp,
       max(timestamp) AS last_timestamp
FROM events
WHERE event_type IS NOT NULL
GROUP BY domain, event_type
"""

# the ingest job written as a recipe: keep the latest version, gate on uniqueness, add parts
INGEST_RECIPE = [
    {"family": "cleansing", "step": "latest_per_key",
     "args": {"keys": ["event_id"], "order_by": "timestamp", "tie_breakers": ["line"]}},
    {"family": "quality", "step": "check_unique", "args": {"keys": ["event_id"]}},
    {"family": "transformation", "step": "date_parts", "args": {"column": "timestamp"}},
    {"family": "transformation", "step": "sql",
     "args": {"query": "SELECT event_id, timestamp, domain, event_type, data_id, line, year, month, day FROM tmp"}},
]


def sql_step(spark: SparkSession, source_dir: str, query: str = KIND_PROFILE_SQL) -> DataFrame:
    """Run user SQL over the latest events, exposed as the view ``events``."""
    return run_sql(source_events(spark, source_dir), query, view_name="events")


def step_recipe(spark: SparkSession, source_dir: str, steps: list | None = None) -> DataFrame:
    """Apply a step recipe (by default the ingest job's steps) to the valid landing lines."""
    return table_recipe(valid_lines(landing_lines(spark, source_dir)), steps or INGEST_RECIPE)
