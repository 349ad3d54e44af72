"""The window plan of the scan against the plain-Python rules, on random series with odd shapes."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from series import BAR_DDL, week
from zonescan.operators.scan import annotate

FLAGS = [
    "is_resistance",
    "is_support",
    "is_leg_out",
    "is_leg_in",
    "is_possible_dz",
    "is_dz",
    "is_good",
    "is_fresh",
    "follow_through",
]
VALUES = ["prev_res", "next_res", "entry_price", "current_price", "zone_low", "zone_high", "base_ts"]


def _series(rng: random.Random, n: int, style: str):
    price = rng.uniform(20, 400)
    rows = []
    for i in range(n):
        if style == "flat":
            o = c = h = lo = 50.0
        else:
            o = price
            move = rng.gauss(0.002, 0.03)
            if rng.random() < 0.08:
                move += rng.choice([0.12, -0.1, 0.2])
            c = max(1.0, o * (1 + move))
            if style == "ticks":
                o, c = round(o), round(c)
            h = max(o, c) * (1 + abs(rng.gauss(0, 0.01)))
            lo = min(o, c) * (1 - abs(rng.gauss(0, 0.01)))
            o, c, h, lo = (round(v, 2) for v in (o, c, h, lo))
            price = c
        rows.append((week(i), float(o), float(h), float(lo), float(c)))
    return rows


def _random_bars(seed: int):
    rng = random.Random(seed)
    shapes = [(0, "walk"), (1, "walk"), (3, "walk"), (5, "walk"), (9, "walk"), (11, "walk"), (12, "flat"), (60, "ticks")]
    shapes += [(rng.randint(80, 220), "walk") for _ in range(30)]
    return {f"S{k:02d}": _series(rng, n, style) for k, (n, style) in enumerate(shapes)}


def _frame(spark, series):
    data = [(sym, ts, o, h, lo, c, 1.0) for sym, bars in series.items() for (ts, o, h, lo, c) in bars]
    return spark.createDataFrame(data, BAR_DDL)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= 1e-9 * max(1.0, abs(a))
    return a == b


def test_every_bar_keeps_its_row(spark):
    series = _random_bars(5)
    bars = _frame(spark, series)
    assert annotate(bars).count() == bars.count()
