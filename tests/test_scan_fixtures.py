"""Small hand-made series with known answers: averages, pivots, legs, freshness, follow-through,
base candle, zone entries, bounces and the per-zone backtest."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from series import by_ts, make_bars, week
from zonescan.operators.bounce import with_bounce_flags, with_first_crossing
from zonescan.operators.scan import annotate, leg_columns
from zonescan.operators.zone_counts import zone_entry_pairs
from zonescan.plans import zones as Z


def _uptrend(n=20):
    return [(100 + 2 * i - 1, 100 + 2 * i + 2, 100 + 2 * i - 3, 100 + 2 * i) for i in range(n)]


def test_average_moves_uptrend(spark):
    row = Z.average_moves(make_bars(spark, _uptrend())).first()
    assert row["avg_green"] > 0
    assert row["avg_red"] is None
    assert row["avg_all"] is not None


def test_average_moves_mixed(spark):
    opens = [100, 105, 103, 108, 106, 110]
    closes = [105, 103, 108, 106, 110, 108]
    bars = [(o, max(o, c) + 1, min(o, c) - 1, c) for o, c in zip(opens, closes)]
    row = Z.average_moves(make_bars(spark, bars)).first()
    assert row["avg_green"] > 0 and row["avg_red"] < 0


def test_resistance_at_peak(spark):
    opens = [90, 92, 94, 96, 98, 96, 94, 92, 90]
    bars = [(o, o + 2, o - 3, o - 1) for o in opens]
    flags = [r[0] for r in by_ts(Z.resistance_points(make_bars(spark, bars)), "is_resistance")]
    assert flags == [False, False, False, False, True, False, False, False, False]


def test_support_at_trough(spark):
    opens = [98, 96, 94, 92, 90, 92, 94, 96, 98]
    bars = [(o, o + 3, o - 2, o + 1) for o in opens]
    flags = [r[0] for r in by_ts(Z.support_points(make_bars(spark, bars)), "is_support")]
    assert flags == [False, False, False, False, True, False, False, False, False]


def test_pivots_need_full_reach(spark):
    # Fewer than 9 bars: no bar has four neighbours on each side.
    opens = [90, 92, 94, 98, 94, 92, 90, 88]
    bars = [(o, o + 2, o - 3, o - 1) for o in opens]
    res = Z.resistance_points(make_bars(spark, bars)).filter("is_resistance").count()
    sup = Z.support_points(make_bars(spark, bars)).filter("is_support").count()
    assert res == 0 and sup == 0


def test_flat_prices_mark_every_interior_bar_as_support(spark):
    bars = [(50, 50, 50, 50)] * 12
    flags = [r[0] for r in by_ts(Z.support_points(make_bars(spark, bars)), "is_support")]
    assert flags == [False] * 4 + [True] * 4 + [False] * 4
    assert Z.leg_candles(make_bars(spark, bars)).filter("is_leg_out or is_leg_in").count() == 0


@pytest.mark.parametrize(
    "pct, expected",
    [
        ([1, 1, 1, 1, 3.5, 1], (True, False)),
        ([-1, -1, -1, -1, -4.5, -1], (False, True)),
        ([1, 1, 1, 1, 1.5, 1], (False, False)),
    ],
)
def test_leg_marks(spark, pct, expected):
    df = spark.createDataFrame([(i, float(p), 2.0, -2.0) for i, p in enumerate(pct)], "i int, pct double, avg_green double, avg_red double")
    rows = df.select("i", *leg_columns(F.lit(1.7), F.lit(2.0))).orderBy("i").collect()
    assert (rows[4]["is_leg_out"], rows[4]["is_leg_in"]) == expected
    assert not any(r["is_leg_out"] or r["is_leg_in"] for r in rows if r["i"] != 4)


def _fresh_of(spark, later_lows):
    bars = [(96, 99, 95, 98)] + [(lo + 1, lo + 3, lo, lo + 2) for lo in later_lows]
    rows = by_ts(annotate(make_bars(spark, bars)), "is_fresh")
    return rows[0][0]


def test_freshness(spark):
    assert _fresh_of(spark, [98, 99, 100]) is True
    assert _fresh_of(spark, [98, 93, 100]) is False
    assert _fresh_of(spark, []) is False


def _follow_through_series():
    opens = [95, 96, 97] + [100 + 3 * i for i in range(9)]
    closes = [96, 97, 98] + [103 + 3 * i for i in range(9)]
    highs = [98, 99, 101] + [106 + 3 * i for i in range(9)]
    lows = [80, 94, 95] + [98 + 3 * i for i in range(9)]
    return list(zip(opens, highs, lows, closes))


def test_follow_through_and_base_candle(spark):
    rows = annotate(make_bars(spark, _follow_through_series())).orderBy("ts").collect()
    dz = rows[3]
    assert dz["follow_through"] == "Y"
    assert dz["zone_low"] == 80.0
    assert dz["zone_high"] == 97.0
    assert dz["base"]["ts"] == week(1)
    assert dz["entry_price"] == 100.0 and dz["current_price"] == 127.0


@pytest.mark.parametrize("later, expected", [(5, "N"), (6, "Y"), (7, "Y")])
def test_follow_through_maturity_green_run(spark, later, expected):
    # Three green bars follow the zone bar; they only count once at least 2k bars exist after it.
    bars = [(100, 102, 99, 101)] + [(100 + i, 103 + i, 99 + i, 102 + i) for i in range(later)]
    rows = annotate(make_bars(spark, bars)).orderBy("ts").collect()
    assert rows[0]["follow_through"] == expected


@pytest.mark.parametrize("later, expected", [(7, "N"), (8, "Y")])
def test_follow_through_maturity_with_red_bar(spark, later, expected):
    colours = ["G", "R", "G", "G"] + ["G"] * (later - 4)
    bars = [(100, 102, 99, 101)]
    for i, c in enumerate(colours):
        o, cl = (100 + i, 101 + i) if c == "G" else (101 + i, 100 + i)
        bars.append((o, cl + 2, o - 2, cl))
    rows = annotate(make_bars(spark, bars)).orderBy("ts").collect()
    assert rows[0]["follow_through"] == expected


def test_base_candle_ties_take_the_earliest_and_fallback_is_previous_bar(spark):
    # Bars 0-2 all pass with equal range: the earliest wins.
    equal = [(100, 102, 99, 101)] * 3 + [(101, 110, 100, 109)]
    base = annotate(make_bars(spark, equal)).orderBy("ts").collect()[3]["base"]
    assert base["ts"] == week(0)
    # No candidate passes (bodies fill the range): the bar just before the zone bar is used.
    none_pass = [(100, 110, 100, 110), (110, 120, 110, 120), (120, 130, 120, 130), (130, 140, 129, 139)]
    row = annotate(make_bars(spark, none_pass)).orderBy("ts").collect()[3]
    assert row["base"]["ts"] == week(2)
    assert row["zone_high"] == 130.0 and row["zone_low"] == 100.0


def _with_zone(bars, low, high, price=None):
    """The annotated series with its first bar as a zone of the given bounds."""
    values = {"is_good": F.col("ts") == week(0), "follow_through": F.lit("Y"), "is_fresh": F.lit(True)}
    values |= {n: F.lit(v).cast("double") for n, v in (("zone_low", low), ("zone_high", high), ("current_price", price))}
    return annotate(bars).withColumns(values)


def test_zone_entries(spark):
    lows = [92, 98, 88, 105, 110]
    bars = make_bars(spark, [(lo + 1, lo + 3, lo, lo + 2) for lo in lows])
    got = zone_entry_pairs(_with_zone(bars, 90, 100), F.col("is_good")).orderBy("entry_ts").collect()
    assert [r["entry_low"] for r in got] == [92.0, 98.0, 88.0]


def test_no_zone_entries(spark):
    lows = [195, 205, 215]
    bars = make_bars(spark, [(lo + 1, lo + 3, lo, lo + 2) for lo in lows])
    assert zone_entry_pairs(_with_zone(bars, 90, 100), F.col("is_good")).count() == 0


@pytest.mark.parametrize(
    "closes, expected",
    [([100, 95, 98, 106, 110, 115], True), ([100, 95, 96, 97, 98, 99], False), ([100, 95], False)],
)
def test_bounce_after_entry(spark, closes, expected):
    bars = make_bars(spark, [(c, c + 1, c, c) for c in closes])
    flags = by_ts(with_bounce_flags(bars), "bounced_4")
    assert flags[1][0] is expected


def test_first_crossing_reports_the_first_bar(spark):
    closes = [100, 95, 98, 106, 110, 115, 90, 90, 90, 90]
    bars = make_bars(spark, [(c, c + 1, c, c) for c in closes])
    row = by_ts(with_first_crossing(bars), "bounced_4", "gain_4", "cross_ts_4", "bounced_8")[1]
    assert row[0] is True and row[3] is True
    assert row[1] == pytest.approx((106 - 95) / 95 * 100)
    assert row[2] == week(3)
    last = by_ts(with_first_crossing(bars), "bounced_8", "gain_8", "cross_ts_8")[-1]
    assert last == (False, None, None)


def test_backtest_with_entries(spark):
    bars = make_bars(spark, [(100 + 2 * i - 1, 100 + 2 * i + 3, 100 + 2 * i - 3, 100 + 2 * i) for i in range(20)])
    row = Z.score_annotated(_with_zone(bars, 95, 102, 138)).first()
    assert row["entries"] == 3
    assert row["likelihood"] is not None
    assert row["pct_from_zone"] == pytest.approx(37.9)


def test_backtest_without_entries(spark):
    bars = make_bars(spark, [(lo + 1, lo + 5, lo, lo + 3) for lo in range(195, 240, 5)])
    row = Z.score_annotated(_with_zone(bars, 90, 100, 248)).first()
    assert row["entries"] == 0 and row["likelihood"] == 0.0 and row["rate_1m"] == 0.0
    assert row["pct_from_zone"] > 0
