"""Reports and analyses: laws that tie them to the scan tables, on the smaller data folders."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from zonescan import queries as q
from zonescan.plans import report as R
from zonescan.plans import walk_forward
from zonescan.plans import zones as Z
from zonescan.sources import price_bars as P
from zonescan.sources.tables import read_table


def test_sweep_default_point_matches_the_plain_backtest(spark, sf01):
    sweep = {(r["green_multiple"], r["red_multiple"]): r for r in q.leg_multiple_sweep(spark, sf01).collect()}
    assert len(sweep) == 12
    zb = q.zone_backtest(spark, sf01)
    agg = zb.agg(F.count(F.lit(1)), F.sum("entries"), F.sum("bounced_1m"), F.sum("bounced_2m"), F.avg("likelihood")).first()
    row = sweep[(1.7, 2.0)]
    assert row["zones"] == agg[0] and row["entries"] == agg[1]
    assert row["rate_1m"] == pytest.approx(agg[2] / agg[1] * 100)
    assert row["rate_2m"] == pytest.approx(agg[3] / agg[1] * 100)
    assert row["mean_likelihood"] == pytest.approx(agg[4])


def test_zone_funnel_narrows(spark, sf01):
    rows = q.zone_funnel(spark, sf01).collect()
    assert rows
    for r in rows:
        assert r["possible"] >= r["demand"] >= r["good"] >= r["followed"] >= r["reported"]
        assert r["good"] >= r["fresh"] >= r["reported"]
    assert sum(r["reported"] for r in rows) == Z.reported_zones(q.weekly(spark, sf01)).count()


def test_multi_interval_rows_equal_single_interval_runs(spark, sf01):
    both = q.multi_interval_zones(spark, sf01)
    raw = read_table(spark, sf01, "price_bars")
    for interval in ("1d", "1wk"):
        bars = P.clean_bars(raw, interval)
        zones = Z.base_candle_zone(bars, interval=interval).join(Z.fresh_zones(bars), ["symbol", "ts"])
        want = zones.select("symbol", F.lit(interval).alias("interval"), "ts", "zone_low", "zone_high", "is_fresh")
        got = both.filter(F.col("interval") == interval)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_index_summary_median_is_the_lower_median(spark, sf01):
    reports = q.report_all_indexes(spark, sf01)
    summary = {r["index_key"]: r for r in q.index_zone_summary(spark, sf01).collect()}
    for key, row in summary.items():
        values = sorted(r[0] for r in reports.filter(F.col("index_key") == key).select("pct_away").collect())
        assert row["zones"] == len(values)
        if values:
            assert row["median_pct_away"] == values[math.ceil(len(values) / 2) - 1]
        else:
            assert row["median_pct_away"] is None


def test_report_rows_follow_the_report_filter(spark, sf01):
    key = q.largest_index(spark, sf01)
    report = q.proximity_report_weekly(spark, sf01, key)
    members = q.resolved_members(spark, sf01).filter(F.col("index_key") == key).select("symbol").distinct()
    bars = q.weekly(spark, sf01).join(members, "symbol", "left_semi")
    zones = Z.reported_zones(bars)
    assert report.count() == zones.count()
    for r in report.collect():
        assert r["status"] == ("IN ZONE" if r["pct_away"] == 0 else "%.1f%% away" % r["pct_away"])


def test_walk_forward_uses_only_the_past(spark, sf01):
    wf = q.walk_forward_scan(spark, sf01)
    assert wf.count() > 0
    assert wf.filter(F.col("zone_ts") > F.col("as_of")).count() == 0
    # The newest as-of week sees the whole history, so it reports what the scan reports today.
    weeks = [r[0] for r in wf.select("as_of").distinct().orderBy("as_of").collect()]
    gaps = [(b - a).days for a, b in zip(weeks, weeks[1:])]
    assert min(gaps) == 7 and all(days % 7 == 0 for days in gaps)  # weeks without a zone have no row
    bars = q.weekly(spark, sf01)
    columns = ["symbol", "zone_ts", "zone_low", "zone_high", "current_price"]
    for as_of in (weeks[-1], weeks[len(weeks) // 2]):
        then = {tuple(r) for r in wf.filter(F.col("as_of") == as_of).select(columns).collect()}
        plain = {tuple(r) for r in Z.reported_zones(bars.filter(F.col("ts") <= as_of)).select(columns).collect()}
        assert then == plain and then


REPLAYED = ["symbol", "zone_ts", "zone_low", "zone_high", "current_price", "pct_away", "likelihood"]


def test_replay_equals_plain_scans_of_the_cut_history(spark, sf001, sf01):
    for folder, every in ((sf001, 20), (sf01, 90)):
        bars = q.weekly(spark, folder)
        replay: dict = {}
        for r in q.walk_forward_by_zone(spark, folder).collect():
            replay.setdefault(r["as_of"], set()).add(tuple(r[c] for c in REPLAYED))
        runs = sorted(r[0] for r in bars.select("ts").distinct().collect())
        for run in {*runs[::-every], *runs[-2:]}:
            plain = Z.reported_zones(bars.filter(F.col("ts") <= run)).withColumnRenamed("pct_from_zone", "pct_away")
            assert replay.get(run, set()) == {tuple(r) for r in plain.select(REPLAYED).collect()}, run
        assert sum(map(len, replay.values())) > 100


def test_replayed_returns_are_the_next_entries(spark, sf01):
    flags = {(r["symbol"], r["ts"]): (r["bounced_4"], r["bounced_8"]) for r in q.bounce_flags(spark, sf01).collect()}
    lows: dict = {}
    for r in q.weekly(spark, sf01).orderBy("ts").collect():
        lows.setdefault(r["symbol"], []).append((r["ts"], r["low"]))
    returned = 0
    for r in q.walk_forward_by_zone(spark, sf01).collect():
        back = next((t for t, low in lows[r["symbol"]] if t > r["as_of"] and 0.95 * r["zone_low"] <= low <= r["zone_high"]), None)
        assert r["return_ts"] == back
        assert (r["bounced_1m"], r["bounced_2m"]) == flags.get((r["symbol"], back), (None, None))
        returned += back is not None
    assert returned > 50


def test_likelihood_check_counts_each_zone_once(spark, sf01):
    first: dict = {}
    for r in q.walk_forward_by_zone(spark, sf01).orderBy("as_of").collect():
        first.setdefault((r["symbol"], r["zone_ts"]), r)
    expected: dict = {}
    for r in first.values():
        one = expected.setdefault(int(r["likelihood"] // 10 * 10), [0] * 4)
        for i, counts in enumerate((True, r["return_ts"] is not None, r["bounced_1m"], r["bounced_2m"])):
            one[i] += bool(counts)
    rows = q.likelihood_check(spark, sf01).collect()
    assert {r["bucket"]: [r["zones"], r["returned"], r["bounced_1m"], r["bounced_2m"]] for r in rows} == expected
    for r in rows:
        assert r["rate_1m"] == (100 * r["bounced_1m"] / r["returned"] if r["returned"] else None)

    by_year = q.zone_returns_vs_chance(spark, sf01).collect()
    for horizon, bounced in ((4, "bounced_1m"), (8, "bounced_2m")):
        own = [r for r in by_year if r["horizon"] == horizon]
        assert sum(r["returned"] for r in own) == sum(r["returned"] for r in rows) > 0
        assert sum(r["bounced"] for r in own) == sum(r[bounced] for r in rows)


def test_replay_of_no_bars_is_empty(spark, sf001):
    none = q.weekly(spark, sf001).filter(F.lit(False))
    assert walk_forward.walk_forward_by_zone(none).count() == 0 == walk_forward.walk_forward_scan(none).count()


def test_bounce_buckets_add_up(spark, sf01):
    buckets = q.bounce_rate_by_base_body(spark, sf01).collect()
    zb = q.zone_backtest(spark, sf01)
    assert sum(r["zones"] for r in buckets) == zb.count()
    assert sum(r["entries"] for r in buckets) == zb.agg(F.sum("entries")).first()[0]
    assert all(r["bucket"] % 10 == 0 and 0 <= r["bucket"] <= 100 for r in buckets)


def test_approx_quantiles_are_values_near_the_exact_rank(spark, sf01):
    got = {r["symbol"]: r for r in q.approx_move_quantiles(spark, sf01).collect()}
    pct = Z.pct_change(q.weekly(spark, sf01)).filter(F.col("pct").isNotNull())
    for sym, values in pct.groupBy("symbol").agg(F.sort_array(F.collect_list("pct")).alias("v")).collect():
        n = len(values)
        r = got[sym]
        assert r["n"] == n
        for p, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
