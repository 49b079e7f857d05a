"""Payload type unification per kind, with made-up payloads covering each rule."""

import datetime as dt
import json
import re

from eventlake.plans.landing import latest_events
from eventlake.plans.payloads import payload_fields
from eventlake.sources.tables import LANDING_SCHEMA

PAYLOADS = [
    {"id": 1, "n": 1, "x": 1, "b": True, "s": "a", "mix": 1, "nul": None, "arr": [1, 2], "obj": {"z": 1, "a": "q"}, "e": []},
    {"id": 2, "n": 2, "x": 2.5, "b": False, "s": "b", "mix": "one", "nul": None, "arr": [3.5], "obj": {"a": "r", "m": True}},
    {"id": 3, "n": None, "x": 1e3, "mix": True},
]


def test_payload_types_unify(spark):
    rows = [
        ("f", i + 1, dt.datetime(2024, 3, 1), json.dumps({"event_id": f"e{i}", "timestamp": "2024-03-01T00:00:00",
                                                          "domain": "d", "event_type": "t", "data": p}))
        for i, p in enumerate(PAYLOADS)
    ]
    events = latest_events(spark.createDataFrame(rows, LANDING_SCHEMA))
    got = {r.field: (r.spark_type, r.rows_present) for r in payload_fields(events).collect()}
    assert got == {
        "id": ("bigint", 3),
        "n": ("bigint", 2),
        "x": ("double", 3),
        "b": ("boolean", 2),
        "s": ("string", 2),
        "mix": ("string", 3),
        "nul": ("string", 0),
        "arr": ("array<double>", 2),
        "obj": ("struct<a:string,m:boolean,z:bigint>", 2),
        "e": ("array<string>", 1),
    }


def _unify(values):
    """Spark type name unifying JSON values, NULLs ignored (brute-force reference)."""
    values = [v for v in values if v is not None]
    if not values:
        return "string"
    if all(isinstance(v, bool) for v in values):
        return "boolean"
    if all(isinstance(v, int) and not isinstance(v, bool) for v in values):
        return "bigint"
    if all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in values):
        return "double"
    if all(isinstance(v, str) for v in values):
        return "string"
    if all(isinstance(v, list) for v in values):
        return f"array<{_unify([e for v in values for e in v])}>"
    if all(isinstance(v, dict) for v in values):
        keys = sorted({k for v in values for k in v})
        return "struct<" + ",".join(f"{k}:{_unify([v[k] for v in values if k in v])}" for k in keys) + ">"
    return "string"


def test_payload_schema_matches_brute_force_on_tables(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        events = latest_events(spark.read.parquet(f"{data_dir}/{folder}/landing_lines.parquet"))
        fields = {}
        for r in events.select("domain", "event_type", "line").collect():
            data = json.loads(r.line).get("data")
            if not isinstance(data, dict):
                continue
            for key, value in data.items():
                fields.setdefault((r.domain, r.event_type, key), []).append(value)
        expected = {k: (_unify(v), sum(x is not None for x in v)) for k, v in fields.items()}
        got = {(r.domain, r.event_type, r.field): (r.spark_type, r.rows_present) for r in payload_fields(events).collect()}
        assert got == expected


def test_payload_drift_matches_brute_force(spark, data_dir):
    from eventlake.plans.payloads import drift
    from eventlake.sources.tables import read_table

    tables = f"{data_dir}/sf0.01"
    events = latest_events(spark.read.parquet(f"{tables}/landing_lines.parquet"))
    observed = payload_fields(events)
    kinds = read_table(spark, tables, "event_kinds")
    declared = read_table(spark, tables, "kind_fields")
    kind_of = {(r.domain, r.event_type): r.kind_id for r in kinds.collect()}
    seen = {(kind_of[(r.domain, r.event_type)], r.field): r.spark_type
            for r in observed.collect() if (r.domain, r.event_type) in kind_of}
    decl = {(r.kind_id, r.field): r.field_type for r in declared.collect()}
    expected = set()
    for key in set(seen) | set(decl):
        if key not in decl:
            expected.add((*key, "undeclared", None, seen[key]))
        elif key not in seen:
            expected.add((*key, "never_seen", decl[key], None))
        elif sorted(re.split("[<>,]", decl[key])) != sorted(re.split("[<>,]", seen[key])):  # whatever the order of fields
            expected.add((*key, "type_mismatch", decl[key], seen[key]))
    assert {tuple(r) for r in drift(observed, kinds, declared).collect()} == expected


def test_struct_fields_agree_in_any_order_at_any_depth(spark):
    from eventlake.plans.payloads import drift

    kinds = spark.createDataFrame([(1, "d", "t")], "kind_id int, domain string, event_type string")
    seen = "array<struct<a:struct<x:bigint,y:string>,b:bigint>>"
    observed = spark.createDataFrame([("d", "t", f, seen, 1) for f in "pqr"], "domain string, event_type string, field string, spark_type string, rows_present long")
    declared = spark.createDataFrame(
        [(1, "p", "array<struct<b:bigint,a:struct<y:string,x:bigint>>>"), (1, "q", "array<struct<b:bigint,a:struct<y:bigint,x:string>>>"), (1, "r", seen)],
        "kind_id int, field string, field_type string",
    )
    assert [(r.field, r.issue) for r in drift(observed, kinds, declared).collect()] == [("q", "type_mismatch")]
