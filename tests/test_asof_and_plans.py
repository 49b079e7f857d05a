"""As-of join against brute force, and the physical plans of the core steps."""

import datetime as dt
import random

from pyspark.sql import functions as F

from eventlake.operators.asof import asof_join
from eventlake.operators.slicing import time_slice
from eventlake.plans.landing import latest_events
from eventlake.plans.zones import Lake, ingest
from eventlake.sources.zones import EVENT_SCHEMA


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(3)
    start = dt.datetime(2024, 3, 1)
    # made-up prices and orders: one hot key, equal times, orders before any price, NULL keys
    prices = [(k, start + dt.timedelta(hours=rng.randrange(24 * 10)), f"l{rng.randrange(1000):04d}", float(i))
              for i, k in enumerate([1] * 300 + [rng.randrange(2, 6) for _ in range(60)])]
    prices += [(1, prices[0][1], "l9999", -1.0)]
    orders = [(i, k, start + dt.timedelta(hours=rng.randrange(-24, 24 * 12)) if i % 17 else None)
              for i, k in enumerate([1] * 200 + [rng.randrange(1, 8) for _ in range(80)] + [None] * 3)]
    right = spark.createDataFrame(prices, "sku bigint, t timestamp_ntz, line string, price double")
    left = spark.createDataFrame(orders, "id int, sku bigint, ot timestamp_ntz")
    got = {r.id: (r.price, r.t) for r in asof_join(left, right, "sku", "ot", "sku", "t", "line", ["price"]).collect()}
    expected = {}
    for oid, sku, ot in orders:
        best = None
        for psku, t, line, price in prices:
            if sku is not None and ot is not None and psku == sku and t <= ot and (best is None or (t, line) > best[0]):
                best = ((t, line), price)
        expected[oid] = (best[1], best[0][0]) if best else (None, None)
    assert got == expected


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_events_limit_rows_before_the_shuffle(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/landing_lines.parquet")
    plan = _plan(latest_events(lines))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_time_slice_reaches_the_scan(spark, data_dir, scratch):
    lake = Lake(scratch)
    ingest(spark.read.parquet(f"{data_dir}/sf0.001/landing_lines.parquet"), lake)
    zone = spark.read.schema(EVENT_SCHEMA).parquet(lake.raw).withColumn("ts", F.col("timestamp").try_cast("timestamp_ntz"))
    sliced = time_slice(zone, "ts", "2024-04-10 12:00:00", "2024-04-20 12:00:00", ("year", "month", "day"))
    plan = _plan(sliced)
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
    assert "ReadSchema" in plan
