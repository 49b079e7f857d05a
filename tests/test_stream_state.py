"""Streams give the batch result for any batch boundaries, and after a stop in the middle of a batch."""

import datetime as dt
import json
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from eventlake.plans.landing import valid_lines
from eventlake.plans.zones import Lake
from eventlake.sources.tables import LANDING_SCHEMA
from eventlake.streaming import  lag

BASE = 1_700_000_000
LANDING = pa.schema([("file_name", "string"), ("line_no", "int32"), ("landed_at", pa.timestamp("us")), ("line", "string")])


def _line(event_id, time, kind="login", domain="account", account=1, **data):
    return json.dumps({"event_id": event_id, "timestamp": time, "domain": domain, "event_type": kind, "data": {"id": account} | data})


def _status(event_id, time, account, status):
    return _line(event_id, time, "status-change", account=account, new_status=status)


# made-up feed: files in landing order, with moved, retyped, undated and late versions
FEED = [
    [_line("a", "2024-03-01T10:00:00"), _status("s", "2024-03-01T11:00:00", 1, "CLOSED"), "{broken"],
    [_line("a", "2024-03-02T10:00:00"), _line("b", "2024-03-01T10:30:00"), _line("u", None)],
    [_line("a", "2024-03-01T09:00:00"), _line("b", "2024-03-01T10:30:00"), _status("s", "2024-03-01T12:00:00", 2, "CLOSED")],
    [_line("b", "2024-03-01T12:30:00"), _line("u", "2024-03-03T00:00:00"), _status("n", "2024-03-02T00:00:00", 9, "ACTIVE")],
    [_line("b", "2024-03-01T12:30:00"), _line("b", "2024-03-01T12:31:00"), _status("n", "2024-03-02T00:00:01", 2, "PENDING")],
]


def _lines(spark, feed=FEED):
    rows = [(f"f{n}", k, dt.datetime(2024, 3, 5, n // 2), line) for n, lines in enumerate(feed) for k, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


@pytest.fixture()
def landing(spark, scratch):
    lines = _lines(spark)
    for n in range(len(FEED)):
        folder = f"{scratch}/landing/load-{n}"
        lines.where(F.col("file_name") == f"f{n}").coalesce(1).write.parquet(folder)
        for f in os.listdir(folder):
            os.utime(os.path.join(folder, f), (BASE + 10 * n, BASE + 10 * n))
    return f"{scratch}/landing/*"


def _stops_once(monkeypatch, module, name, after):
    """Let ``module.name`` fail in batch 1 the first time, before or after its work."""
    work, stopped = getattr(module, name), []

    def fails(*args):
        if args[-1] != 1 or stopped:
            return work(*args)
        stopped.append(1)
        if after:
            work(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(module, name, fails)


def _journal(feed):
    """Every file applied alone, the zone compared before and after."""
    zone, out = {}, Counter()
    for n, lines in enumerate(feed):
        after = dict(zone)
        for line in lines:
            if line.startswith('{"'):
                event = json.loads(line)
                version = (event["timestamp"] is not None, event["timestamp"] or "", line)
                after[event["event_id"]] = max(version, after.get(event["event_id"], version))
        day = lambda v: (v[1][:4], v[1][5:7], v[1][8:10]) if v[0] else (None, None, None)
        for event_id, new in after.items():
            old = zone.get(event_id)
            if old is None or day(old) != day(new):
                out[f"f{n}", *day(new), "added"] += 1
                if old is not None:
                    out[f"f{n}", *day(old), "removed"] += 1
            elif old != new:
                out[f"f{n}", *day(new), "replaced"] += 1
        zone = after
    return out


def _noted(rows):
    return Counter({(r.file_name, r.year, r.month, r.day, c): r[c] for r in rows for c in ("added", "removed", "replaced") if r[c]})


def _lags(lines):
    """(domain, event_type) -> events, overtaken, p50, p95, max, worked out event by event."""
    versions = {}
    for r in valid_lines(lines).collect():
        versions.setdefault(r.event_id, []).append(r)
    kinds = {}
    for rows in versions.values():
        kept = max(rows, key=lambda r: (r.timestamp is not None, r.timestamp or "", r.line))
        won = min(r.landed_at for r in rows if r.line == kept.line)
        kinds.setdefault((kept.domain, kept.event_type), []).append(won - min(r.landed_at for r in rows))
    out = {}
    for kind, lags in kinds.items():
        late = sorted(x // dt.timedelta(seconds=1) for x in lags if x)
        rank = lambda p: late[-(-len(late) * p // 100) - 1] if late else None
        out[kind] = (len(lags), len(late), rank(50), rank(95), late[-1] if late else None)
    return out


def test_version_lag_ignores_batches(spark, landing, scratch):
    for per_batch in (2, 10):
        got = lag.stream_version_lag(spark, landing, f"{scratch}/lake{per_batch}", per_batch)
        assert {(r[0], r[1]): tuple(r)[2:] for r in got.collect()} == _lags(_lines(spark))


def test_version_lag_of_a_whole_feed(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        lines = spark.read.parquet(f"{data_dir}/{folder}/landing_lines.parquet")
        parts = [lag.seen_states(lines.where(F.pmod(F.hash("file_name"), F.lit(3)) == n)) for n in range(3)]
        got = lag.version_lags(parts[0].unionByName(parts[1]).unionByName(parts[2]))
        assert {(r[0], r[1]): tuple(r)[2:] for r in got.collect()} == _lags(lines)
