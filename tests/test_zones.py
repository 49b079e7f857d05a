"""Raw and trusted zones on disk: round trips, layout, gate, merges and streams."""

import os
import time

import pytest
from pyspark.sql import functions as F
from eventlake.plans.landing import latest_events
from eventlake.plans.zones import Lake, ingest, publish, read_trusted, zone_diff
from eventlake.sources.tables import landing_lines
from eventlake.sources.zones import EVENT_COLUMNS, read_zone


def _rows(df):
    return sorted(tuple(r) for r in df.select(*EVENT_COLUMNS).collect())


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


def test_raw_zone_round_trip(spark, tables, scratch):
    lake = Lake(scratch)
    lines = landing_lines(spark, tables)
    ingest(lines, lake)
    assert _rows(read_zone(spark, lake.raw)) == _rows(latest_events(lines))
    assert os.path.isdir(f"{lake.raw}/year=2024/month=03")
    assert spark.read.parquet(lake.quarantine).count() == 49


def test_publish_layout_and_diff(spark, tables, scratch):
    lake = Lake(scratch)
    ingest(landing_lines(spark, tables), lake)
    raw = read_zone(spark, lake.raw)
    shards = publish(raw, lake)
    assert "billing.invoice%2Eissued" in shards
    assert os.path.isdir(f"{lake.trusted}/account.login/year=2024")
    trusted = read_trusted(spark, lake, list(shards))
    assert zone_diff(raw, trusted).count() == 0
    assert sum(shards.values()) == raw.count()


# -- streams over a landing folder built by the test -----------------------------------------


def _landing_folder(spark, lines_df, folder):
    """One Parquet file per landing file, modification times in landing order."""
    names = [r.file_name for r in lines_df.groupBy("file_name").agg(F.min("landed_at").alias("t")).orderBy("t", "file_name").collect()]
    base = time.time() - 10 * len(names) - 100
    for i, name in enumerate(names):
        out = f"{folder}/load-{i:05d}"
        lines_df.where(F.col("file_name") == name).coalesce(1).write.parquet(out)
        for f in os.listdir(out):
            os.utime(os.path.join(out, f), (base + 10 * i, base + 10 * i))
    return folder


def _sample_lines(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/landing_lines.parquet")
    return lines.dropDuplicates(["file_name", "line_no"])
