"""First and final revenue against running every day's reports on the lines known at the time."""

import datetime as dt
import json

from pyspark.sql import functions as F

from eventlake.plans.commerce import revenue
from eventlake.plans.landing import latest_events
from eventlake.plans.restatement import restated_revenue, revenue_restatement
from eventlake.sources.tables import LANDING_SCHEMA, landing_lines

ZERO = (0.0, 0)


def _reports(lines):
    """Every report made on its own: the feed as known two days after a day began, and today."""
    def report(known):
        return {(r.day, r.currency): (round(r.revenue, 6), r.payments) for r in revenue(latest_events(known)).collect()}

    final = report(lines)
    first_day, last_day = dt.date(2024, 3, 1), dt.date(2024, 6, 3)
    first = {}
    for n in range((last_day - first_day).days):
        day = first_day + dt.timedelta(n)
        made = F.lit(f"{day + dt.timedelta(2)} 00:00:00").cast("timestamp_ntz")
        first |= {key: value for key, value in report(lines.where(F.col("landed_at") < made)).items() if key[0] == day}
    return {key: (*first.get(key, ZERO), *final.get(key, ZERO)) for key in first.keys() | final.keys()}


def _found(df):
    return {(r.day, r.currency): (round(r.first_revenue, 6), r.first_payments, round(r.final_revenue, 6), r.final_payments) for r in df.collect()}


def _payment(event_id, time, amount, landed, status="succeeded", kind="payment", currency="EUR"):
    line = {"event_id": event_id, "timestamp": time, "domain": "shop", "event_type": kind, "data": {"amount": amount, "status": status, "currency": currency}}
    return "f", 1, landed and dt.datetime.fromisoformat(landed), json.dumps(line)


def test_versions_count_while_they_are_the_latest_known(spark):
    rows = [
        _payment("corrected", "2024-04-01T10:00:00", 10, "2024-04-01T10:05:00"), _payment("corrected", "2024-04-01T11:00:00", 15, "2024-04-09T00:00:00"),
        _payment("late", "2024-04-01T10:00:00", 7, "2024-04-03T00:00:00"),
        _payment("moved", "2024-04-01T10:00:00", 3, "2024-04-01T10:05:00"), _payment("moved", "2024-04-02T10:00:00", 3, "2024-04-03T12:00:00"),
        _payment("failed", "2024-04-05T10:00:00", 5, "2024-04-05T10:05:00"), _payment("failed", "2024-04-05T11:00:00", 5, "2024-05-01T00:00:00", "failed"),
        # the greater version landed first, so the older one never counts
        _payment("disordered", "2024-04-07T11:00:00", 9, "2024-04-07T12:00:00", currency=None), _payment("disordered", "2024-04-07T10:00:00", 8, "2024-04-07T13:00:00"),
        _payment("retyped", "2024-04-08T10:00:00", 2, "2024-04-08T10:00:00"), _payment("retyped", "2024-04-08T12:00:00", 2, "2024-04-08T12:00:00", kind="refund"),
        _payment("unknown landing", "2024-04-01T10:00:00", 1, None),
    ]
    day = dt.date
    assert _found(restated_revenue(spark.createDataFrame(rows, LANDING_SCHEMA))) == {
        (day(2024, 4, 1), "EUR"): (13.0, 2, 23.0, 3), (day(2024, 4, 2), "EUR"): (3.0, 1, 3.0, 1),
        (day(2024, 4, 5), "EUR"): (5.0, 1, 0.0, 0), (day(2024, 4, 7), None): (9.0, 1, 9.0, 1),
    }


def test_one_pass_equals_a_report_per_day(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    found = _found(revenue_restatement(spark, tables))
    assert {key: value for key, value in found.items() if key[0].year == 2024 and dt.date(2024, 3, 1) <= key[0] < dt.date(2024, 6, 3)} == {
        key: value for key, value in _reports(landing_lines(spark, tables).cache()).items() if dt.date(2024, 3, 1) <= key[0] < dt.date(2024, 6, 3)
    }
