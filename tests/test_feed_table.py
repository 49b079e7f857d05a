"""A feed table found from the data against types and counts worked out line by line."""

import json

from eventlake.plans.feed_table import column_profile, save_feed_table
from eventlake.plans.landing import valid_lines
from eventlake.sources.tables import LANDING_SCHEMA, landing_lines


def _type(values):
    values = [v for v in values if v is not None]
    if values and all(isinstance(v, bool) for v in values):
        return "boolean"
    if values and all(type(v) in (int, float) for v in values):
        return "bigint" if all(type(v) is int for v in values) else "double"
    if values and all(isinstance(v, list) for v in values):
        return f"array<{_type([x for v in values for x in v])}>"
    if values and all(isinstance(v, dict) for v in values):
        return f"struct<{','.join(f'{k}:{_type([v.get(k) for v in values])}' for k in sorted({k for v in values for k in v}))}>"
    return "string"


def _columns(documents, above=""):
    out = {}
    for key in sorted({k for d in documents for k in d}):
        values = [d.get(key) for d in documents]
        present = [v for v in values if v is not None]
        path = above + key.replace("\\", "\\\\").replace(".", "\\.")
        if present and all(isinstance(v, dict) for v in present):
            out |= _columns(present, f"{path}.")
        else:
            out[path] = (_type(present), len(present))
    return out


def _profile(table):
    return {r.path: (r.spark_type, r.filled) for r in column_profile(table).collect()}


def test_odd_keys_and_mixed_values(spark, scratch):
    documents = [
        {"event_id": "a", "x.y": 1, "data": {"id": 1, "Id": "A", "ID": True, "mixed": {"a": 1}, "nothing": None, "list": [{"p": 1}, {"q": None, "p": 2.5}]}},
        {"event_id": "b", "x": {"y": 2.5}, "data": {"id": 2, "mixed": 7, "list": [], "back\\slash `tick`": "v", "": 0, "it's \"quoted\"": 1, "big": 1e300}},
        {"event_id": "a", "data": {"id": None, "mixed": [1], "empty": {}}},
    ]
    rows = [("f", n, None, json.dumps(d)) for n, d in enumerate(documents)] + [("f", 9, None, "{broken"), ("f", 10, None, '{"no_id": 1}')]
    table = save_feed_table(spark.createDataFrame(rows, LANDING_SCHEMA), f"{scratch}/table")
    assert table.count() == 3
    assert _profile(table) == _columns(documents)
    assert sorted(r["data.mixed"] for r in table.collect()) == ["7", "[1]", '{"a":1}']


def test_no_valid_lines_give_no_rows(spark, scratch):
    rows = spark.createDataFrame([("f", 1, None, "")], LANDING_SCHEMA)
    assert valid_lines(rows).isEmpty()
    table = save_feed_table(rows, f"{scratch}/table")
    assert table.columns == ["event_id"] and table.isEmpty() and _profile(table) == {"event_id": ("string", 0)}


def test_the_whole_feed(spark, data_dir, scratch):
    for folder in ("sf0.01", "odd"):
        lines = landing_lines(spark, f"{data_dir}/{folder}")
        documents = [json.loads(r.line) for r in valid_lines(lines).select("line").collect()]
        table = save_feed_table(lines, f"{scratch}/{folder}")
        assert table.count() == len(documents)
        assert _profile(table) == _columns(documents)
