"""The quality scorecard on a few made-up events."""

import datetime as dt
import json

from eventlake.plans.quality import scorecard
from eventlake.sources.tables import LANDING_SCHEMA


def test_redeliveries_lower_uniqueness_and_a_silent_kind_does_not_pass(spark):
    at = dt.datetime(2024, 3, 1, 12)

    def line(event_id, event_type):
        return json.dumps({"event_id": event_id, "timestamp": at.isoformat(), "domain": "shop", "event_type": event_type, "data": {"id": 1}})

    sent = [("a", "sent-twice"), ("a", "sent-twice"), ("b", "sent-once")]
    lines = spark.createDataFrame([("f", n, at, line(*x)) for n, x in enumerate(sent)], LANDING_SCHEMA)
    kinds = spark.createDataFrame(
        [(1, "shop", "sent-twice", True, 60), (2, "shop", "sent-once", True, 60), (3, "shop", "silent", True, 60)],
        "kind_id int, domain string, event_type string, active boolean, max_delay_minutes int",
    )
    fields = spark.createDataFrame(
        [(k, "id", "bigint", True, None) for k in (1, 2, 3)],
        "kind_id int, field string, field_type string, required boolean, allowed_values array<string>",
    )
    accounts = spark.createDataFrame([], "account_id bigint, status string")
    scored = scorecard(lines, kinds, fields, accounts)
    # rules that the card doesn't show cost a pass over all lines each
    assert "corrupt_line" not in scored._jdf.queryExecution().optimizedPlan().toString()
    card = {r.event_type: r for r in scored.collect()}
    assert card["sent-twice"].uniqueness == 0.5 and card["sent-once"].uniqueness == 1.0
    assert card["silent"].events == 0 and card["silent"].uniqueness is None and not card["silent"].passed
