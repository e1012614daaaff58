"""Daily summaries answer periods like the rows themselves, within the errors they state."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import events as ev
from shelfwise.operators import reports
from shelfwise.operators import summaries as S
from shelfwise.sources.tables import read_table


@pytest.mark.parametrize("first, last", [("2026-01-01", "2026-06-30"), ("2026-03-05", "2026-03-31")])
def test_feed_health_of_any_period(spark, small_root, first, last):
    raw = read_table(spark, small_root, "stock_events")
    daily = S.daily_feed_health(raw)
    got = {r.user_id: r for r in S.feed_health(daily.where(F.col("day").between(first, last))).collect()}
    period = F.to_date("received_at").between(first, last)
    rows = defaultdict(list)
    for r in ev.prepared_events(raw.where(period)).collect():
        rows[r.user_id or 0].append(r)
    assert got.keys() == rows.keys()
    assert sum(r.redelivered for r in got.values()) == raw.where(period).count() - sum(map(len, rows.values()))
    for tenant, events in rows.items():
        r, lags = got[tenant], sorted((e.received_at - e.event_time) / dt.timedelta(milliseconds=1) for e in events if e.event_time)
        assert (r.messages, r.rejected) == (len(events), sum(not e.is_valid for e in events))
        for p, value in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            if not lags:
                assert value is None
                continue
            ranks = [i for i, x in enumerate(lags) if abs(x - value) < 1e-6]
            assert min(abs(i - p * (len(lags) - 1)) for i in ranks) <= max(1, 0.01 * len(lags))


def test_sales_profile_of_any_period(spark, small_root):
    sales = read_table(spark, small_root, "sales_transactions")
    daily = S.daily_sales(sales)
    for first, last in ((None, None), (dt.date(2026, 2, 10), dt.date(2026, 5, 1))):
        rows = sales.where(F.to_date("timestamp").between(first, last)) if first else sales
        want = {r.user_id: r.asDict() for r in reports.sales_profile(rows).collect()}
        got = {r.user_id: r.asDict() for r in S.sales_profile_between(daily, first, last).collect()}
        assert got.keys() == want.keys()
        for tenant, r in got.items():
            assert abs(r.pop("distinct_products") / want[tenant].pop("distinct_products") - 1) <= 0.03
            assert abs(r.pop("mean_quantity") - want[tenant].pop("mean_quantity")) < 1e-9
            assert r == want[tenant]
