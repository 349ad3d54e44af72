"""Bar files, bars against trades, zone lifetimes and shared price ranges, against plain Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from zonescan import queries as q
from zonescan.operators.range_join import overlap_join
from zonescan.plans import zones as Z
from zonescan.sources.bar_files import load_bar_files

HEADER = "symbol,interval,date,open,high,low,close,volume,fetched_at"


def test_overlap_join_equals_a_nested_loop(spark):
    draw = random.Random(6)
    edges = [0.0, 1.0, 5.0, 5.1, 50.0, 300.0, 301.0, 4000.0]

    def ranges(start: int) -> list[tuple]:
        made = [(start + i, draw.choice("ab"), draw.choice(edges), draw.choice(edges)) for i in range(60)]
        return made + [(start + 60, "a", None, 5.0), (start + 61, "a", float("nan"), 5.0), (start + 62, None, 1.0, 5.0)]

    left, right = ranges(0), ranges(100)
    joined = overlap_join(
        spark.createDataFrame(left, "i int, k string, lo double, hi double"),
        spark.createDataFrame(right, "j int, k string, low double, high double"), ["k"], ("lo", "hi"), ("low", "high"),
    )
    expected = [
        (i, j) for i, k, lo, hi in left for j, k2, low, high in right
        if k == k2 and k and None not in (lo, low) and lo <= hi and low <= high and lo <= high and low <= hi
    ]
    assert sorted((r["i"], r["j"]) for r in joined.collect()) == sorted(expected) and expected


def test_confluent_zones_equal_a_nested_loop(spark, sf01):
    sides = []
    for bars, interval in ((q.weekly(spark, sf01), "1wk"), (q.daily(spark, sf01), "1d")):
        sides.append(Z.reported_zones(bars, interval=interval).collect())
    expected = {}
    for w in sides[0]:
        for d in sides[1]:
            low, high = max(w["zone_low"], d["zone_low"]), min(w["zone_high"], d["zone_high"])
            if w["symbol"] == d["symbol"] and low <= high:
                price = d["current_price"]
                away = max(low - price, price - high, 0.0) / low * 100
                expected[w["symbol"], w["zone_ts"], d["zone_ts"]] = (low, high, price, pytest.approx(away), w["likelihood"], d["likelihood"])
    rows = q.confluent_zones(spark, sf01).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in rows} == expected and len(rows) == len(expected) > 0


def test_zone_lifetimes_equal_a_plain_search(spark, sf01):
    series: dict = {}
    for r in q.weekly(spark, sf01).orderBy("ts").collect():
        series.setdefault(r["symbol"], []).append(r)
    fresh = {(r["symbol"], r["ts"]): r["is_fresh"] for r in q.fresh_zones(spark, sf01).collect()}
    rows = q.zone_lifetimes(spark, sf01).collect()
    assert {(r["symbol"], r["ts"]) for r in rows} == fresh.keys() and len(rows) == len(fresh)
    for r in rows:
        bars = series[r["symbol"]]
        at = next(i for i, b in enumerate(bars) if b["ts"] == r["ts"])
        end = next((i for i in range(at + 1, len(bars)) if bars[i]["low"] <= bars[at]["low"]), len(bars))
        held = bars[at + 1 : end]
        assert (r["broken_ts"], r["bars_held"]) == (bars[end]["ts"] if end < len(bars) else None, len(held))
        peak = (max(b["close"] for b in held) - bars[at]["open"]) / bars[at]["open"] * 100 if held else None
        assert r["peak_gain_pct"] == (peak if peak is None else pytest.approx(peak))
        assert fresh[r["symbol"], r["ts"]] == (r["broken_ts"] is None and r["bars_held"] > 0)


def test_reconciled_days_cover_both_sides(spark, sf01):
    traded = {(r["symbol"], r["bar_ts"]): r for r in q.build_bars_1d(spark, sf01).collect()}
    first, last = (of(ts for _, ts in traded) for of in (min, max))
    provided = {(r["symbol"], r["ts"]): r for r in q.daily(spark, sf01).collect() if first <= r["ts"] <= last}
    rows = q.reconcile_daily_bars(spark, sf01).collect()
    assert {(r["symbol"], r["ts"]) for r in rows} == traded.keys() | provided.keys() and len(rows) == len(traded.keys() | provided.keys())
    for r in rows:
        t, p = traded.get((r["symbol"], r["ts"])), provided.get((r["symbol"], r["ts"]))
        outside = bool(t and p) and (t["high"] > p["high"] or t["low"] < p["low"])
        assert r["result"] == ("no_bar" if not p else "no_trades" if not t else "outside" if outside else "inside")
        assert (r["excess_pct"] is None) == (not (t and p)) and bool(r["excess_pct"]) == outside
        assert (r["trade_close"], r["bar_close"]) == (t and t["close"], p and p["close"])
    assert sum(r["n_trades"] for r in rows) == q.ingest_trades(spark, sf01).count()


def test_bar_files_reject_series_with_unreadable_prices(spark, tmp_path):
    # Made-up lines of a provider's file.
    lines = [
        "GOOD,1wk,2024-01-01T00:00:00Z,10.5,12,9,11,1000.0,2024-01-02T00:00:00.000001Z",
        "GOOD,1wk,2024-01-08T00:00:00Z,11,12,10,,1000.0,2024-01-09T00:00:00Z",  # not filled in yet
        "GOOD,1wk,2024-01-15T00:00:00Z,0,12,10,11,1000.0,2024-01-16T00:00:00Z",
        "GOOD,1d,2024-01-01T00:00:00Z,10,12,9,oops,1000.0,2024-01-02T00:00:00Z",
        "GOOD,1d,2024-01-02T00:00:00Z,10,12,9,11,1000.0,2024-01-03T00:00:00Z",
        "MENDED,1wk,2024-01-01T00:00:00Z,N/A,12,9,11,1000.0,2024-01-02T00:00:00Z",
        "MENDED,1wk,2024-01-01T00:00:00Z,10,12,9,11,1000.0,2024-01-03T00:00:00Z",
        "BAD,1wk,2024-01-01T00:00:00Z,10,12,9,11,1000.0,2024-01-02T00:00:00Z",
        "BAD,1wk,2024-01-08T00:00:00Z,N/A,12,9,11,1000.0,2024-01-09T00:00:00Z",
        "EMPTY,1wk,2024-01-08T00:00:00Z,N/A,12,9,11,,2024-01-09T00:00:00Z",
    ]
    (tmp_path / "files").mkdir()
    for i, part in enumerate((lines[::2], lines[1::2])):
        (tmp_path / "files" / f"{i}.csv").write_text("\n".join([HEADER, *part]) + "\n")
    loaded = load_bar_files(spark, str(tmp_path / "files"), str(tmp_path / "out"))
    assert loaded.columns == q.P.CLEAN_BARS_SCHEMA.names
    got = sorted((r["symbol"], r["interval"], r["open"], r["vol"], r["fetched_at"].microsecond) for r in loaded.collect())
    assert got == [("GOOD", "1wk", 10.5, 1000.0, 1), ("MENDED", "1wk", 10.0, 1000.0, 0)]
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected"))
    assert sorted(map(tuple, rejected.collect())) == [("BAD", "1wk", 2, "open: N/A"), ("GOOD", "1d", 2, "close: oops")]
