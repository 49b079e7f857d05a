"""Save modes on a second write, and per-kind typed datasets."""

from pathlib import Path

from pyspark.sql import functions as F

from eventlake.functions.keys import shard_name_text
from eventlake.plans.landing import source_events
from eventlake.plans.payloads import kind_typed_datasets
from eventlake.plans.teams import COLUMNS, write_team_datasets
from eventlake.plans.zones import save_mode_outcomes
from eventlake.sinks.parquet import write_partitioned
from eventlake.sources.tables import read_table


def test_save_mode_outcomes(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    n = source_events(spark, tables).count()
    got = {r.mode: (r.second_failed, r.rows_after) for r in save_mode_outcomes(spark, tables, scratch).collect()}
    assert got == {"error": (True, n), "overwrite": (False, n), "append": (False, 2 * n), "ignore": (False, n)}


def test_typed_datasets_hold_each_kind_with_declared_fields(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    events = source_events(spark, tables)
    expected_rows = {
        (r.domain, r.event_type): r["count"] for r in events.groupBy("domain", "event_type").count().collect()
    }
    declared = {}
    for r in read_table(spark, tables, "kind_fields").collect():
        declared.setdefault(r.kind_id, {})[r.field] = r.field_type
    summary = kind_typed_datasets(spark, tables, scratch).collect()
    assert sum(r.rows for r in summary) == sum(expected_rows.values())
    for r in summary:
        assert r.rows == expected_rows.get((r.domain, r.event_type), 0)
        if r.rows == 0:
            continue  # a kind without events writes no files
        written = spark.read.parquet(f"{scratch}/typed/{shard_name_text(r.domain, r.event_type)}")
        assert written.where("line IS NULL").isEmpty()
        payload = written.schema["payload"].dataType
        if r.kind_id is None:  # not registered
            assert payload.simpleString() == "map<string,string>"
            continue
        assert sorted(payload.fieldNames()) == sorted(declared[r.kind_id])
        for field in payload.fields:
            assert field.dataType.simpleString() == declared[r.kind_id][field.name]
    logins = spark.read.parquet(f"{scratch}/typed/account.login")
    assert logins.where(F.col("payload.success").isNotNull()).count() > 0


def test_rows_that_lie_together_are_not_shuffled_again(spark, scratch):
    rows = spark.range(0, 30, 1, 3).withColumn("day", F.lit("01"))
    write_partitioned(rows, f"{scratch}/days", ["day"], together=True)
    assert len(list(Path(scratch, "days", "day=01").glob("part-*"))) == 3


def test_the_events_of_one_team_are_written_by_several_tasks(spark, scratch):
    day = F.date_format(F.date_add(F.lit("2024-03-01").cast("date"), F.col("id").cast("int")), "yyyy-MM-dd")
    values = {"owner_team": F.lit("shop"), "event_id": F.col("id").cast("string"), "timestamp": day, "data_id": F.col("id")}
    events = spark.range(60).select(*(values.get(c, F.lit("x")).alias(c) for c in COLUMNS))
    [path] = write_team_datasets(events, f"{scratch}/teams")
    assert len(list(Path(path).glob("part-*"))) > 1
    assert sorted(spark.read.parquet(path).collect()) == sorted(events.collect())
