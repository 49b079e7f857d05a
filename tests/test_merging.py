"""Merges into the raw zone: undated events, moved events, pruned reads; and strict line parsing."""

import json
import os
from collections import Counter
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from eventlake.functions.json import is_json_object_text, parse_document
from eventlake.functions.time import event_time
from eventlake.operators.slicing import split_by_key
from eventlake.plans.accounts import activity_sessions
from eventlake.sinks.parquet import separated, write_sharded
from eventlake.sources.tables import LANDING_SCHEMA
from eventlake.sources.zones import  read_zone


def _lines(spark, *events):
    rows = [("f", n, None, json.dumps({"domain": "d", "event_type": "t", "data": {"id": 1}} | e)) for n, e in enumerate(events)]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def _zone(spark, lake):
    return sorted((r.event_id, r.timestamp) for r in read_zone(spark, lake.raw).collect())


@pytest.mark.parametrize(
    ("line", "sound"),
    [
        ('{"a":1}', True), (' {"a":{"b":[1,2]}} \t', True), ("{}", True), ('{"a":1}{"b":2}', False), ('{"a":1},{"b":2}', False),
        ('{"a":1} junk }', False), ('{"a":1}]', False), ('{"a":1}}', False), ('[{"a":1}]', False), ("", False), ('{"a":', False),
    ],
)
def test_a_line_is_exactly_one_object(spark, line, sound):
    text = F.col("line")
    row = spark.createDataFrame([(line,)], "line string").select(F.coalesce(is_json_object_text(text, parse_document(text)), F.lit(False)))
    assert row.first()[0] is sound


def test_a_trailing_line_break_is_not_part_of_a_time(spark):
    rows = spark.createDataFrame([("2024-03-01\n",), ("2024-03-01T10:00:00\n",), ("2024-03-01",)], "t string")
    assert [r[0] is not None for r in rows.select(event_time(F.col("t"))).collect()] == [False, False, True]


def test_any_number_of_keys_is_split_and_sharded(spark, scratch):
    df = spark.createDataFrame([("a", None, "2024"), ("b", "y", "2024"), ("b", "y", "2025")], "k string, v string, year string")
    assert {tuple(values.values()): part.count() for part, values in split_by_key(df, ["k", "v"])} == {("a", None): 1, ("b", "y"): 2}
    assert sorted(write_sharded(df, f"{scratch}/s", ["k"], ["year"]).values()) == [1, 2]


def test_each_dataset_is_written_from_its_own_files(spark):
    names = ["a.b", "%null", "7", "x=y"]
    df = spark.createDataFrame([(name, f"2024-03-{day:02}", None if day % 2 else "") for name in names for day in range(1, 20)], "name string, day string, v string")
    with separated(df, "name", ["day"]) as together:
        assert Counter(together.collect()) == Counter(df.collect())
        assert together.rdd.getNumPartitions() == len(names)
        assert [together.where(F.col("name") == name).rdd.getNumPartitions() for name in names] == [1] * len(names)
        folder = os.path.dirname(os.path.dirname(unquote(urlparse(together.inputFiles()[0]).path)))
        assert os.path.exists(folder)
    assert not os.path.exists(folder)
