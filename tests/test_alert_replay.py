"""Alerts replayed on past trades, against plain loops over reports and trades."""

from __future__ import annotations

import datetime as dt

from series import week

from zonescan import queries as q
from zonescan.plans.alerts import replay_zone_alerts
from zonescan.sources.trades import ingest_trades
from zonescan.sources.tables import read_table

REPORTS = "as_of timestamp, symbol string, zone_ts timestamp, zone_low double, zone_high double"
TRADES = "symbol string, trade_id bigint, ts timestamp, price double"


def _plain_alerts(reports, trades) -> set:
    found = set()
    for as_of, symbol, zone_ts, low, high in reports:
        begins = as_of + dt.timedelta(days=7)
        hits = [(ts, i, p) for s, i, ts, p in trades if s == symbol and low <= p <= high and begins <= ts < begins + dt.timedelta(days=7)]
        if hits:
            ts, trade_id, price = min(hits)
            found.add((as_of, symbol, zone_ts, low, high, trade_id, ts, price, len(hits)))
    return found


def test_only_the_latest_report_raises_alerts(spark):
    second, midweek = dt.timedelta(seconds=1), dt.timedelta(days=2, hours=5)
    reports = [(week(w) + shift, s, week(0), 10.0, 12.5) for w in (5, 6, 8) for shift in (dt.timedelta(0), midweek) for s in ("AAA", "BBB")]
    reports.append((week(5), "AAA", week(1), 12.5, 400.0))
    times = [week(6) - second, week(6), week(7) - second, week(7), week(6) + midweek, week(7) + midweek - second, week(12)]
    trades = [("AAA", 10 * n + k, ts, price) for n, ts in enumerate(times) for k, price in enumerate((9.99, 10.0, 12.5, 12.51, 12.5))]
    got = replay_zone_alerts(spark.createDataFrame(reports, REPORTS), spark.createDataFrame(trades, TRADES))
    expected = _plain_alerts(reports, trades)
    assert {tuple(r) for r in got.collect()} == expected and len(expected) > 3
    assert not replay_zone_alerts(spark.createDataFrame([], REPORTS), spark.createDataFrame(trades, TRADES)).collect()


def test_replay_of_stored_trades(spark, sf01):
    columns = ("as_of", "symbol", "zone_ts", "zone_low", "zone_high")
    reports = [tuple(r) for r in q.walk_forward_by_zone(spark, sf01).select(*columns).collect()]
    symbols = {r[1] for r in reports}
    clean = ingest_trades(read_table(spark, sf01, "trades")).select("symbol", "trade_id", "ts", "price")
    trades = [tuple(r) for r in clean.collect() if r["symbol"] in symbols]
    first, last = min(t[2] for t in trades), max(t[2] for t in trades)
    near = [r for r in reports if first - dt.timedelta(days=14) <= r[0] <= last]
    assert {tuple(r) for r in q.replay_zone_alerts(spark, sf01).collect()} == _plain_alerts(near, trades)
