"""Repaired lines, erased accounts, team datasets and step recipes, against plain Python over the same rows."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from eventlake.functions.keys import shard_name_text
from eventlake.plans.erasure import account_erasure, erase_accounts
from eventlake.plans.landing import latest_events, rejected_lines, source_events, valid_lines
from eventlake.plans.quarantine import quarantine_reprocess, read_quarantine, reprocess_quarantine
from eventlake.plans.steps import step_recipe
from eventlake.plans.teams import events_per_team, owner_team_datasets, write_team_datasets
from eventlake.plans.zones import Lake, ingest
from eventlake.sources.tables import LANDING_SCHEMA, landing_lines, read_table
from eventlake.sources.zones import EVENT_COLUMNS, read_zone


def _text(rows):
    return sorted(map(str, rows))


def _event(event_id, day, **more):
    return json.dumps({"event_id": event_id, "timestamp": f"2024-03-{day:02}", "domain": "d", "event_type": "t"} | more)


def test_an_object_that_repeats_a_key_is_valid(spark):
    line = '{"event_id":"a","event_id":"b","data":{"id":1,"id":2}}'
    lines = spark.createDataFrame([("f", 1, None, line)], LANDING_SCHEMA)
    assert [(r.event_id, r.data_id) for r in valid_lines(lines).collect()] == [("b", 2)]
    assert rejected_lines(lines).isEmpty()


def test_repairs_enter_and_the_rest_stays(spark, scratch):
    lake = Lake(scratch)
    lines = [("f", 1, "{broken"), ("f", 2, "{older"), ("f", 3, "{never"), ("f", 4, "{still"), ("f", 5, _event("a", 5)), ("g", 1, "{broken")]
    ingest(spark.createDataFrame([(f, n, None, line) for f, n, line in lines], LANDING_SCHEMA), lake)
    repairs = [
        ("f", 1, "2024-04-01", "{worse"), ("f", 1, "2024-04-02", _event("new", 1)), ("f", 2, "2024-04-01", _event("a", 1)),
        ("f", 4, "2024-04-01", '{"no_id":1}'), ("f", 5, "2024-04-01", _event("a", 9)), ("g", 1, "2024-04-01", None),
    ]
    sent = spark.createDataFrame(repairs, "file_name string, line_no int, sent_at string, line string").withColumn("sent_at", F.col("sent_at").cast("timestamp_ntz"))
    for _ in range(2):
        reprocess_quarantine(spark, lake, sent)
        assert {(r.event_id, r.timestamp) for r in read_zone(spark, lake.raw).collect()} == {("new", "2024-03-01"), ("a", "2024-03-05")}
        held = {(r.file_name, r.line_no): (r.reason, r.line) for r in read_quarantine(spark, lake).collect()}
        assert held == {("f", 3): ("corrupt", "{never"), ("f", 4): ("no_event_id", '{"no_id":1}'), ("g", 1): ("corrupt", None)}


def test_reprocessing_the_whole_quarantine(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.01"
    lines, repairs = landing_lines(spark, tables), read_table(spark, tables, "landing_repairs")
    rejects = {(r.file_name, r.line_no): r.line for r in rejected_lines(lines).collect()}
    for r in sorted(repairs.collect(), key=lambda r: (r.sent_at, r.line)):
        if (r.file_name, r.line_no) in rejects:
            rejects[r.file_name, r.line_no] = r.line
    mended = spark.createDataFrame([(*place, None, line) for place, line in rejects.items()], LANDING_SCHEMA)
    expected = latest_events(lines.unionByName(mended)).select(*EVENT_COLUMNS)
    got = quarantine_reprocess(spark, tables, scratch)
    assert _text(got.select(*EVENT_COLUMNS).collect()) == _text(expected.collect())
    landed = {r.line for r in lines.select("line").collect()}
    rows = got.collect()
    assert all(r.from_repair == (r.line not in landed) for r in rows) and any(r.from_repair for r in rows)
    assert read_quarantine(spark, Lake(scratch)).count() == rejected_lines(mended).count()


def test_erased_accounts_leave_no_line_in_the_lake(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    closed = {r.account_id for r in read_table(spark, tables, "account_state").where("status = 'CLOSED'").collect()}

    def named(r):
        data = json.loads(r.line).get("data") or {}
        own = r.data_id in closed and (r.domain or "").strip(" ").lower() == "account"
        return own or (type(data.get("account_id")) is int and data["account_id"] in closed)

    events = source_events(spark, tables).collect()
    gone = {r.event_id for r in events if named(r)}
    got = account_erasure(spark, tables, scratch)
    assert gone and sorted(r.event_id for r in got.collect()) == sorted(r.event_id for r in events if r.event_id not in gone)
    lake = Lake(scratch)
    assert _text(read_zone(spark, lake.raw).collect()) == _text(got.select(*EVENT_COLUMNS).collect())
    stored = spark.read.option("recursiveFileLookup", True).schema("event_id string").parquet(f"{scratch}/raw", f"{scratch}/trusted")
    assert not gone & {r.event_id for r in stored.collect()}
    before = {str(p): p.stat().st_mtime_ns for p in Path(scratch).rglob("part-*")}
    erase_accounts(spark, lake, spark.createDataFrame([(a,) for a in closed], "account_id bigint"))
    assert {str(p): p.stat().st_mtime_ns for p in Path(scratch).rglob("part-*")} == before


def test_team_datasets(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.01"
    owners = {}
    for r in read_table(spark, tables, "event_kinds").collect():
        owners.setdefault((r.domain, r.event_type), set()).add(r.owner_team)
    expected = [(team, r.event_id, r.line) for r in source_events(spark, tables).collect() for team in owners.get((r.domain, r.event_type), {None})]
    got = owner_team_datasets(spark, tables, scratch)
    assert _text((r.owner_team, r.event_id, r.line) for r in got.collect()) == _text(expected)
    assert {p.name for p in Path(scratch, "teams").iterdir()} == {shard_name_text(team) for team, *_ in expected}


def test_similar_team_names_stay_apart(spark, scratch):
    kinds = spark.createDataFrame([("A/b", "d", "t"), ("a/b", "d", "t"), ("a.b", "d", "t"), ("a b", "d", "x")], "owner_team string, domain string, event_type string")
    events = spark.createDataFrame([("e", None, "d", "t", 1, "{}"), ("f", None, None, "t", 1, "{}")], "event_id string, timestamp string, domain string, event_type string, data_id bigint, line string")
    paths = write_team_datasets(events_per_team(events, kinds), scratch)
    assert len(set(paths)) == 4
    assert {(r.owner_team, r.event_id) for p in paths for r in spark.read.parquet(p).collect()} == {("A/b", "e"), ("a/b", "e"), ("a.b", "e"), (None, "f")}


def test_the_default_recipe_gives_the_raw_zone(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    assert _text(step_recipe(spark, tables).collect()) == _text(source_events(spark, tables).select(*EVENT_COLUMNS).collect())
