"""Column helpers: event time, dataset names, partition keys, date parts."""

import datetime as dt

from pyspark.sql import functions as F

from eventlake.functions.keys import date_parts, pad_partition_keys, shard_name, shard_name_text
from eventlake.functions.time import event_time, minutes_between, zone_suffix


def test_event_time_layouts(spark):
    cases = {
        "2024-03-05T10:11:12": (dt.datetime(2024, 3, 5, 10, 11, 12), None),
        "2024-03-05 10:11:12": (dt.datetime(2024, 3, 5, 10, 11, 12), None),
        "2024-03-05T10:11:12.5": (dt.datetime(2024, 3, 5, 10, 11, 12, 500000), None),
        "2024-03-05T10:11:12.123456Z": (dt.datetime(2024, 3, 5, 10, 11, 12, 123456), "Z"),
        "2021-01-14T23:30:00-03:00": (dt.datetime(2021, 1, 14, 23, 30), "-03:00"),
        "2024-03-05": (dt.datetime(2024, 3, 5), None),
        "1970-01-01T00:00:00": (dt.datetime(1970, 1, 1), None),
        "05/03/2024 10:11:12": (None, None),
        "2024-13-01T00:00:00": (None, None),
        "2024-02-30": (None, None),
        " 2024-03-05T10:11:12": (None, None),
        "2024-03-05T10:11:12.1234567": (None, None),
        "": (None, None),
        None: (None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "ts string")
    got = {r.ts: (r.t, r.z) for r in df.select("ts", event_time(F.col("ts")).alias("t"), zone_suffix(F.col("ts")).alias("z")).collect()}
    assert got == cases


def test_minutes_round_down(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00", "2024-01-01 00:01:59"), ("2024-01-01 00:02:00", "2024-01-01 00:00:30")], "a string, b string")
    got = [r[0] for r in df.select(minutes_between(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz"))).collect()]
    assert got == [1, -2]


def test_shard_names_are_encoded_and_distinct(spark):
    keys = [("a.b", "c"), ("a", "b.c"), ("o'x", "y"), ("../up", "y"), (None, ""), ("billing", "invoice.issued"), ("Account", "x y"), ("é", "😀")]
    expected = ["a%2Eb.c", "a.b%2Ec", "o%27x.y", "%2E%2E%2Fup.y", "%null.%empty", "billing.invoice%2Eissued", "Account.x%20y", "%C3%A9.%F0%9F%98%80"]
    df = spark.createDataFrame(keys, "k1 string, k2 string")
    got = [r[0] for r in df.select(shard_name("k1", "k2")).collect()]
    assert got == expected
    assert [shard_name_text(*k) for k in keys] == expected
    assert len(set(got)) == len(got)


def test_integral_partition_keys_are_padded(spark):
    df = spark.createDataFrame([(1,), (12,), (2024,), (-1,), (None,)], "p int")
    assert [r.p for r in pad_partition_keys(df, ["p"]).collect()] == ["01", "12", "2024", "-1", None]


def test_date_parts_cut_text_by_position(spark):
    df = spark.createDataFrame([("2024-03-05T10:11:12",), ("2024-03",), ("",), (None,)], "ts string")
    rows = date_parts(df, "ts", hour=True).collect()
    assert [(r.year, r.month, r.day, r.hour) for r in rows] == [
        ("2024", "03", "05", "10"), ("2024", "03", "", ""), ("", "", "", ""), (None, None, None, None)
    ]
