"""Scalar rules of a single bar: % change, base-candle test, distance to a zone, rounding and text."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from zonescan.functions.candles import (
    band_zone,
    body_pct,
    candle_colour,
    distance_to_zone,
    is_base_candle,
    pct_change,
    pct_from_zone,
)
from zonescan.functions.numbers import format_fixed, parse_number, round_even


def _eval(spark, ddl, rows, expr):
    return [r[0] for r in spark.createDataFrame(rows, ddl).select(expr).collect()]


def test_pct_change_cases(spark):
    got = _eval(
        spark,
        "cur double, prev double",
        [(110.0, 100.0), (90.0, 100.0), (100.0, 100.0), (10.0, 0.0), (None, 100.0), (100.0, None)],
        pct_change(F.col("cur"), F.col("prev")),
    )
    assert got[:3] == [10.0, -10.0, 0.0]
    assert got[3] == math.inf
    assert got[4] is None and got[5] is None


@pytest.mark.parametrize(
    "bar, expected",
    [
        ((100, 102, 99, 105), True),
        ((100, 104, 99, 105), False),  # body 4 of range 6 is above half
        ((100, 100, 98, 102), True),
        ((100, 100, 100, 100), True),  # zero range counts as a base
        ((100, 101, 89, 101), False),  # long lower wick
        ((100, 101, 100, 112), False),  # long upper wick
        ((100, 102, 97, 105), True),
    ],
)
def test_base_candle(spark, bar, expected):
    o, c, lo, hi = (float(v) for v in bar)
    got = _eval(
        spark,
        "o double, c double, lo double, hi double",
        [(o, c, lo, hi)],
        is_base_candle(F.col("o"), F.col("c"), F.col("lo"), F.col("hi")),
    )
    assert got == [expected]


def test_distance_to_zone(spark):
    got = _eval(
        spark,
        "p double",
        [(95.0,), (110.0,), (85.0,), (90.0,), (100.0,)],
        distance_to_zone(F.col("p"), F.lit(90.0), F.lit(100.0)),
    )
    assert got == [0.0, 10.0, 5.0, 0.0, 0.0]


def test_pct_from_zone_zero_floor(spark):
    got = _eval(spark, "d double, lo double", [(5.0, 0.0), (5.0, 50.0)], pct_from_zone(F.col("d"), F.col("lo")))
    assert got == [0.0, 10.0]


def test_colour_equal_is_green(spark):
    got = _eval(
        spark, "o double, c double", [(1.0, 1.0), (1.0, 2.0), (2.0, 1.0)], candle_colour(F.col("o"), F.col("c"))
    )
    assert got == ["Green", "Green", "Red"]


def test_body_pct(spark):
    got = _eval(
        spark,
        "o double, c double, lo double, hi double",
        [(100.0, 102.0, 99.0, 105.0), (100.0, 100.0, 100.0, 100.0), (10.0, 11.0, 9.0, 12.0)],
        body_pct(F.col("o"), F.col("c"), F.col("lo"), F.col("hi")),
    )
    assert got == [33.3, 0.0, 33.3]


def test_band_zone(spark):
    lo, hi = band_zone(F.col("p"), 0.03)
    row = spark.createDataFrame([(100.0,)], "p double").select(lo, hi).first()
    assert row[0] == pytest.approx(97.0) and row[1] == pytest.approx(103.0)


def test_round_even_ties(spark):
    got = _eval(spark, "x double", [(0.25,), (0.35,), (12.25,), (-0.25,)], round_even(F.col("x"), 1))
    assert got == [0.2, 0.4, 12.2, -0.2]


@pytest.mark.parametrize(
    "x, text",
    [
        (12.25, "12.2"),  # exact binary tie goes to even, like %.1f
        (0.15, "0.1"),  # stored just below 0.15
        (2.675, "2.7"),
        (-0.04, "-0.0"),
        (0.0, "0.0"),
        (10.5, "10.5"),
        (-3.96, "-4.0"),
        (float("nan"), "nan"),
        (float("inf"), "inf"),
    ],
)
def test_format_fixed_matches_printf(spark, x, text):
    got = _eval(spark, "x double", [(x,)], format_fixed(F.col("x"), 1))
    assert got == [text]
    if math.isfinite(x):
        assert text == "%.1f" % x


def test_format_fixed_agrees_with_printf_on_many_values(spark):
    values = [i / 400.0 for i in range(-4000, 4000)] + [k + 0.05 for k in range(0, 300)]
    got = _eval(spark, "x double", [(v,) for v in values], format_fixed(F.col("x"), 1))
    assert got == ["%.1f" % v for v in values]


def test_parse_number(spark):
    texts = ["1.5", " 2 ", "", None, "N/A", "nan", "1,234.50", "—", "-3e2", ".5", "inf"]
    got = _eval(spark, "t string", [(t,) for t in texts], parse_number(F.col("t")))
    assert got[:2] == [1.5, 2.0]
    assert got[2] is None and got[3] is None and got[4] is None
    assert math.isnan(got[5])
    assert got[6] is None and got[7] is None
    assert got[8:] == [-300.0, 0.5, math.inf]
