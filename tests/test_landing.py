"""Landing lines to latest events: rejects, envelope types, keep-latest rules."""

import datetime as dt
import json

import duckdb

from eventlake.plans.landing import latest_events, rejected_lines
from eventlake.sources.tables import LANDING_SCHEMA

LANDED = dt.datetime(2024, 2, 3, 0, 0)

# made-up landing lines for the test, odd ones included
LINES = [
    '{"event_id":"a","timestamp":"2024-01-31T23:50:00","domain":"account","event_type":"plan-change","data":{"id":1,"plan":"free"}}',
    '{"event_id":"a","timestamp":"2024-02-01T00:10:00","domain":"account","event_type":"plan-change","data":{"id":1,"plan":"pro"}}',
    '{"event_id":"b","timestamp":"2024-02-01T09:00:00","domain":"shop","event_type":"order","data":{"id":2,"total":5.5}}',
    '{"event_id":"b","timestamp":"2024-02-01T09:00:00","domain":"shop","event_type":"order","data":{"id":2,"total":7.5}}',
    '{"event_id":"c","timestamp":null,"domain":"shop","event_type":"order","data":{"id":3,"total":1.5}}',
    '{"event_id":"c","timestamp":"2024-02-01T15:00:00","domain":"shop","event_type":"order","data":{"id":3,"total":2.5}}',
    '{"event_id":"d","timestamp":"2024-02-02T08:00:00","domain":"shop","event_type":"order","data":{"total":9.5}}',
    '{"timestamp":"2024-02-02T13:00:00","domain":"shop","event_type":"order","data":{"id":5,"total":3.5}}',
    "{not json",
    "",
    '[{"event_id":"e"}]',
    '{"event_id":7,"timestamp":"2024-02-02"}',
    '{"event_id":"f","timestamp":12,"domain":" Shop","event_type":null,"data":{"id":"6"}}',
    '{"event_id":"g","timestamp":"","domain":"shop","event_type":"x","data":{"id":1.0}}',
    '<html><body>502 Bad Gateway</body></html>',
]


def _frame(spark, lines):
    rows = [(f"landing/events/p/2024-02-03/f{i % 3}.jsonl", i + 1, LANDED + dt.timedelta(minutes=i), l) for i, l in enumerate(lines)]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_rejects_and_reasons(spark):
    got = sorted((r.line_no, r.reason) for r in rejected_lines(_frame(spark, LINES)).collect())
    assert got == [(8, "no_event_id"), (9, "corrupt"), (10, "corrupt"), (11, "corrupt"), (12, "no_event_id"), (15, "corrupt")]


def test_latest_versions_and_envelope(spark):
    rows = {r.event_id: r for r in latest_events(_frame(spark, LINES)).collect()}
    assert set(rows) == {"a", "b", "c", "d", "f", "g"}
    assert json.loads(rows["a"].line)["data"]["plan"] == "pro"
    assert json.loads(rows["b"].line)["data"]["total"] == 7.5  # tie on time: greater line text
    assert rows["c"].timestamp == "2024-02-01T15:00:00"  # NULL time loses
    assert rows["d"].data_id is None
    f = rows["f"]
    assert (f.timestamp, f.domain, f.event_type, f.data_id, f.year) == (None, " Shop", None, None, None)
    g = rows["g"]
    assert (g.year, g.month, g.day, g.data_id) == ("", "", "", None)
    assert (rows["a"].year, rows["a"].month, rows["a"].day) == ("2024", "02", "01")


def _brute_force_latest(lines):
    best = {}
    for line in lines:
        try:
            doc = json.loads(line)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("event_id"), str):
            continue
        ts = doc.get("timestamp") if isinstance(doc.get("timestamp"), str) else None
        key = (ts is not None, ts or "", line)
        if doc["event_id"] not in best or key > best[doc["event_id"]][0]:
            best[doc["event_id"]] = (key, line)
    return {k: v[1] for k, v in best.items()}


def test_latest_events_match_brute_force_on_tables(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        path = f"{data_dir}/{folder}/landing_lines.parquet"
        lines = [r[0] for r in duckdb.sql(f"SELECT line FROM '{path}'").fetchall()]
        got = {r.event_id: r.line for r in latest_events(spark.read.parquet(path)).select("event_id", "line").collect()}
        assert got == _brute_force_latest(lines)


def test_latest_is_independent_of_order_and_idempotent(spark):
    import random

    shuffled = LINES[:]
    random.Random(7).shuffle(shuffled)
    once = latest_events(_frame(spark, LINES)).drop("landed_at")
    again = latest_events(_frame(spark, shuffled)).drop("landed_at")
    assert sorted(once.collect()) == sorted(again.collect())
