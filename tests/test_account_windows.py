"""Sessions and status history of one very active account, against brute force.

The feed is made up for the test: one hot account with sessions crossing midnight, gaps of
exactly and just over 30 minutes, several days of continuous activity, plus a quiet account.
"""

import datetime as dt
import json
import random

from eventlake.plans.accounts import activity_sessions, status_history
from eventlake.plans.landing import latest_events
from eventlake.sources.tables import LANDING_SCHEMA

IDLE = dt.timedelta(minutes=30)


def _feed(spark):
    rng = random.Random(11)
    t = dt.datetime(2024, 3, 1, 22, 0)
    rows, n = [], 0
    statuses = ["ACTIVE", "SUSPENDED", "PENDING"]
    for _ in range(600):
        step = rng.choice([dt.timedelta(minutes=30), dt.timedelta(minutes=30, seconds=1), dt.timedelta(minutes=5),
                           dt.timedelta(minutes=29), dt.timedelta(hours=3), dt.timedelta(seconds=0)])
        t += step
        for account in ([500000017] if rng.random() < 0.9 else [7]):
            kind = rng.choice(["login", "status-change", "plan-change"])
            data = {"id": account}
            if kind == "status-change":
                data.update(old_status=rng.choice(statuses), new_status=rng.choice(statuses))
            n += 1
            line = json.dumps({"event_id": f"e{n:05d}", "timestamp": t.isoformat(), "domain": "account",
                               "event_type": kind, "data": data})
            rows.append(("landing/events/id/f.jsonl", n, t, line))
    return rows, latest_events(spark.createDataFrame(rows, LANDING_SCHEMA))


def test_sessions_match_brute_force(spark):
    rows, events = _feed(spark)
    per_account = {}
    for _, _, t, line in rows:
        doc = json.loads(line)
        per_account.setdefault(doc["data"]["id"], []).append((t, doc["event_type"]))
    expected = set()
    for account, evs in per_account.items():
        evs.sort()
        current = [evs[0]]
        for e in evs[1:]:
            if e[0] - current[-1][0] > IDLE:
                expected.add((account, current[0][0], current[-1][0] + IDLE, len(current), len({k for _, k in current})))
                current = []
            current.append(e)
        expected.add((account, current[0][0], current[-1][0] + IDLE, len(current), len({k for _, k in current})))
    got = {tuple(r) for r in activity_sessions(events).collect()}
    assert got == expected


def test_status_history_matches_brute_force(spark):
    rows, events = _feed(spark)
    changes = {}
    for _, _, t, line in rows:
        doc = json.loads(line)
        if doc["event_type"] == "status-change":
            changes.setdefault(doc["data"]["id"], []).append((t, line, doc))
    expected = set()
    for account, evs in changes.items():
        evs.sort(key=lambda e: (e[0], e[1]))
        for i, (t, line, doc) in enumerate(evs):
            nxt = evs[i + 1][0] if i + 1 < len(evs) else None
            prev = evs[i - 1][2]["data"]["new_status"] if i else None
            old = doc["data"]["old_status"]
            expected.add((doc["event_id"], account, doc["data"]["new_status"], t, nxt, prev, old,
                          prev is not None and old is not None and prev != old))
    got = {tuple(r) for r in status_history(events).collect()}
    assert got == expected
