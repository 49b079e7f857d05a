"""Estimates stay within their stated bounds of the exact answers."""

import pytest

from eventlake.plans import accounts, delivery, estimates


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


def test_daily_active_estimate_within_five_percent(spark, tables):
    exact = {r.day: (r.active_accounts, r.logins) for r in accounts.daily_active_accounts(spark, tables).collect()}
    est = {r.day: (r.active_accounts_est, r.logins) for r in estimates.approx_daily_active_accounts(spark, tables).collect()}
    assert set(est) == set(exact)
    for day, (n, logins) in exact.items():
        assert abs(est[day][0] - n) <= 0.05 * n
        assert est[day][1] == logins


def test_delay_quantiles_within_one_percent_of_rank(spark, tables):
    from eventlake.plans.delivery import landing_delays
    from eventlake.plans.landing import source_events

    delays = {}
    for r in landing_delays(source_events(spark, tables)).collect():
        delays.setdefault((r.domain, r.event_type), []).append(r.delay_s)
    exact = {(r.domain, r.event_type): r for r in delivery.landing_delay_by_kind(spark, tables).collect()}
    for r in estimates.approx_landing_delay_quantiles(spark, tables).collect():
        key = (r.domain, r.event_type)
        values = sorted(delays[key])
        n = len(values)
        assert r.events == n and r.max_s == exact[key].max_s
        for est, p in ((r.p50_s_est, 50), (r.p95_s_est, 95)):
            target = (p * n + 99) // 100
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, "an estimate is one of the kind's delays"
            assert min(abs(k - target) for k in ranks) <= max(1, n // 100)


def test_heavy_entities_bounds(spark, tables):
    from eventlake.plans.landing import source_events

    counts, totals = {}, {}
    for r in source_events(spark, tables).where("data_id IS NOT NULL").select("domain", "event_type", "data_id").collect():
        key = (r.domain, r.event_type)
        counts[key + (r.data_id,)] = counts.get(key + (r.data_id,), 0) + 1
        totals[key] = totals.get(key, 0) + 1
    got = {(r.domain, r.event_type, r.data_id): r.events_est for r in estimates.approx_heavy_entities(spark, tables).collect()}
    for key, n in counts.items():
        share = n / totals[key[:2]]
        if share >= 0.01:
            assert key in got and abs(got[key] - n) <= 0.02 * n
        if share < 0.008:
            assert key not in got
