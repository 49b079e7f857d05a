"""Queries written in SQL through the SQL step, one per query shape users write.

Each runs over the latest events (view ``events``, with ``event_time`` and ``landed_at``), the
account snapshot (view ``accounts``) and the kind registry (view ``kinds``). They exercise Spark
SQL's own operators: projections and filters, equi, semi/anti and range joins, aggregates,
grouping sets, window functions, top-k, set operations, scalar, nested and time-window
functions; Catalyst plans them like any DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators.sql import sql_step
from eventlake.plans.landing import source_events, with_event_time
from eventlake.sources.tables import read_table

# events of shop and billing outside the order flow, with the layout of their timestamp text
TIMESTAMP_LAYOUTS_SQL = """
SELECT event_id, domain, event_type,
       CASE WHEN `timestamp` IS NULL THEN 'missing'
            WHEN `timestamp` LIKE '____-__-__T__:__:__' THEN 'iso'
            WHEN `timestamp` LIKE '____-__-__ __:__:__' THEN 'space'
            WHEN `timestamp` LIKE '____-__-__' THEN 'date_only'
            ELSE 'other' END AS timestamp_layout,
       data_id IS NULL AS without_entity
FROM events
WHERE domain IN ('shop', 'billing') AND event_type NOT LIKE 'order-%'
"""

# snapshot accounts with their account-domain activity (left equi join)
ACCOUNT_ACTIVITY_SQL = """
SELECT a.account_id, a.plan, a.country,
       coalesce(sum(e.events), 0) AS events,
       coalesce(max(e.kinds), 0) AS kinds
FROM accounts a
LEFT JOIN (SELECT data_id, count(*) AS events, count(DISTINCT event_type) AS kinds
           FROM events WHERE domain = 'account' GROUP BY data_id) e ON e.data_id = a.account_id
GROUP BY a.account_id, a.plan, a.country
"""

# accounts with account events but never a login (EXISTS / NOT EXISTS)
ACCOUNTS_WITHOUT_LOGIN_SQL = """
WITH seen AS (SELECT data_id, bool_or(event_type <=> 'login') AS logged_in
              FROM events WHERE domain = 'account' GROUP BY data_id)
SELECT a.account_id, a.status
FROM accounts a
WHERE EXISTS (SELECT 1 FROM seen s WHERE s.data_id = a.account_id)
  AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.logged_in AND s.data_id = a.account_id)
"""

# account events within an hour of the snapshot's last change (equi and range condition)
EVENTS_NEAR_SNAPSHOT_SQL = """
SELECT a.account_id, e.event_id, e.event_type, e.event_time, a.updated_at
FROM accounts a
JOIN events e
  ON e.domain = 'account' AND e.data_id = a.account_id
 AND e.event_time BETWEEN a.updated_at - INTERVAL 1 HOUR AND a.updated_at + INTERVAL 1 HOUR
"""

# per kind: events, entities, time range; only kinds with more than ten events
KIND_PROFILE_SQL = """
SELECT domain, event_type,
       count(*) AS events,
       count(DISTINCT data_id) AS entities,
       min(event_time) AS first_event,
       max(event_time) AS last_event,
       sum(CASE WHEN data_id IS NULL THEN 1 ELSE 0 END) AS without_entity
FROM events
GROUP BY domain, event_type
HAVING count(*) > 10
"""

# events by domain and month with every subtotal (cube)
DOMAIN_MONTH_CUBE_SQL = """
SELECT grouping_id(domain, month) AS grouping_level, domain, month, count(*) AS events
FROM (SELECT domain, concat(year, '-', month) AS month FROM events)
GROUP BY CUBE (domain, month)
"""

# daily counts per kind with the previous day's count, a 7-day moving sum and the day's rank
DAILY_KIND_TRENDS_SQL = """
SELECT domain, event_type, day, events,
       lag(events) OVER (PARTITION BY domain, event_type ORDER BY day) AS previous_events,
       sum(events) OVER (PARTITION BY domain, event_type ORDER BY day
                         ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS events_7d,
       rank() OVER (PARTITION BY day ORDER BY events DESC) AS rank_in_day
FROM (SELECT domain, event_type, CAST(event_time AS DATE) AS day, count(*) AS events
      FROM events WHERE event_time IS NOT NULL AND domain IS NOT NULL AND event_type IS NOT NULL
      GROUP BY domain, event_type, CAST(event_time AS DATE))
"""

# the 20 busiest kind-days
BUSIEST_KIND_DAYS_SQL = """
SELECT domain, event_type, CAST(event_time AS DATE) AS day, count(*) AS events
FROM events
WHERE event_time IS NOT NULL
GROUP BY domain, event_type, CAST(event_time AS DATE)
ORDER BY events DESC, day, domain, event_type
LIMIT 20
"""

# account ids in events, in the snapshot, or both (intersect, except, union all)
ACCOUNT_ID_OVERLAP_SQL = """
SELECT 'both' AS side, account_id FROM (
    SELECT data_id AS account_id FROM events WHERE domain = 'account' AND data_id IS NOT NULL
    INTERSECT SELECT account_id FROM accounts)
UNION ALL
SELECT 'events_only', account_id FROM (
    SELECT data_id AS account_id FROM events WHERE domain = 'account' AND data_id IS NOT NULL
    EXCEPT SELECT account_id FROM accounts)
UNION ALL
SELECT 'snapshot_only', account_id FROM (
    SELECT account_id FROM accounts
    EXCEPT SELECT data_id FROM events WHERE domain = 'account' AND data_id IS NOT NULL)
"""

# string, date and math functions over each event
EVENT_SCALARS_SQL = """
SELECT event_id,
       upper(trim(domain)) AS domain_clean,
       length(line) AS line_chars,
       regexp_extract(`timestamp`, '^([0-9]{4})-', 1) AS year_text,
       CAST(event_time AS DATE) AS day,
       dayofweek(event_time) AS day_of_week,
       round(CAST(data_id AS DOUBLE) / 1000000, 2) AS entity_millions,
       abs(data_id % 97) AS entity_bucket
FROM events
"""

# order items of placed orders from the JSON payload (arrays, structs, generators)
ORDER_ITEM_COUNTS_SQL = """
SELECT event_id, size(items) AS items, element_at(items, 1).sku AS first_sku,
       aggregate(transform(items, i -> coalesce(i.qty, 0)), 0L, (a, q) -> a + q) AS units
FROM (SELECT event_id,
             from_json(get_json_object(line, '$.data.items'),
                       'array<struct<sku:bigint,qty:bigint,unit_price:double>>') AS items
      FROM events WHERE domain = 'shop' AND event_type = 'order-placed')
WHERE items IS NOT NULL
"""

# events per kind in tumbling six-hour windows of event time
SIX_HOUR_WINDOWS_SQL = """
SELECT domain, event_type, window.start AS window_start, window.end AS window_end, count(*) AS events
FROM events
WHERE event_time IS NOT NULL
GROUP BY domain, event_type, window(event_time, '6 hours')
"""


def _run(spark: SparkSession, source_dir: str, query: str) -> DataFrame:
    events = with_event_time(source_events(spark, source_dir))
    return sql_step(
        events,
        query,
        view_name="events",
        tables={
            "accounts": read_table(spark, source_dir, "account_state"),
            "kinds": read_table(spark, source_dir, "event_kinds"),
        },
    )


def sql_project_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """CASE, IN, LIKE and NULL tests: timestamp layouts of shop and billing events."""
    return _run(spark, source_dir, TIMESTAMP_LAYOUTS_SQL)


def sql_join_equi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Left equi join: snapshot accounts with their account events."""
    return _run(spark, source_dir, ACCOUNT_ACTIVITY_SQL)


def sql_join_semi_anti(spark: SparkSession, source_dir: str) -> DataFrame:
    """EXISTS and NOT EXISTS: accounts with activity but no login."""
    return _run(spark, source_dir, ACCOUNTS_WITHOUT_LOGIN_SQL)


def sql_join_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join on an entity and a time interval: events near the snapshot's last change."""
    return _run(spark, source_dir, EVENTS_NEAR_SNAPSHOT_SQL)


def sql_aggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grouped and distinct aggregates with HAVING: a profile of each busy kind."""
    return _run(spark, source_dir, KIND_PROFILE_SQL)


def sql_grouping_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """CUBE: events by domain and month with all subtotals."""
    return _run(spark, source_dir, DOMAIN_MONTH_CUBE_SQL)


def sql_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Analytic and ranking functions with row frames: daily kind trends."""
    return _run(spark, source_dir, DAILY_KIND_TRENDS_SQL)


def sql_top_k(spark: SparkSession, source_dir: str) -> DataFrame:
    """ORDER BY with LIMIT: the busiest kind-days."""
    return _run(spark, source_dir, BUSIEST_KIND_DAYS_SQL)


def sql_set_ops(spark: SparkSession, source_dir: str) -> DataFrame:
    """INTERSECT, EXCEPT and UNION ALL: account ids in events against the snapshot."""
    return _run(spark, source_dir, ACCOUNT_ID_OVERLAP_SQL)


def sql_scalar(spark: SparkSession, source_dir: str) -> DataFrame:
    """String, date and math functions per event."""
    return _run(spark, source_dir, EVENT_SCALARS_SQL)


def sql_nested(spark: SparkSession, source_dir: str) -> DataFrame:
    """JSON, array and struct functions: item counts of placed orders."""
    return _run(spark, source_dir, ORDER_ITEM_COUNTS_SQL)


def sql_time_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tumbling windows in SQL: events per kind per six hours."""
    return _run(spark, source_dir, SIX_HOUR_WINDOWS_SQL)
