"""Standalone backtest of given zones, first crossings, ranking and zone resolution."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from test_scan_model import _frame, _random_bars
from zonescan.plans import zones as Z

ZONE_DDL = "ticker string, zone_low double, zone_high double"


def _crossings(closes, lows, i):
    gains = [(k, (closes[i + k] - lows[i]) / lows[i] * 100) for k in range(1, 9) if i + k < len(closes)]
    out = {}
    for n in (4, 8):
        g = [(k, v) for k, v in gains if k <= n]
        hit = [(k, v) for k, v in g if v >= 5]
        if hit:
            out[n] = (True, hit[0][1], i + hit[0][0])
        else:
            out[n] = (False, max((v for _, v in g), default=None), None)
    return out


def _model_stats(bars, zl, zh):
    ts = [b[0] for b in bars]
    lows = [b[3] for b in bars]
    closes = [b[4] for b in bars]
    entries = [i for i in range(len(bars)) if 0.95 * zl <= lows[i] <= zh]
    b1 = b2 = 0
    gains = []
    example = None
    for i in entries:
        x = _crossings(closes, lows, i)
        if x[4][0]:
            b1 += 1
        if x[8][0]:
            b2 += 1
        if x[4][0] or x[8][0]:
            pick = x[4] if x[4][0] else x[8]
            gains.append(pick[1])
            if example is None:
                example = (
                    ts[i].strftime("%Y-%m-%d"),
                    lows[i],
                    "%.1f-%.1f" % (zl, zh),
                    ts[pick[2]].strftime("%Y-%m-%d"),
                    pick[1],
                )
    n = len(entries)
    current = closes[-1]
    dist = 0.0 if zl <= current <= zh else min(abs(current - zl), abs(current - zh))
    return {
        "entries": n,
        "bounced_1m": b1,
        "bounced_2m": b2,
        "success_rate_1m": b1 / n * 100 if n else 0.0,
        "success_rate_2m": b2 / n * 100 if n else 0.0,
        "avg_gain_when_bounced": sum(gains) / len(gains) if gains else None,
        "example_bounce": example,
        "current_price": current,
        "distance": dist,
        "pct_from_zone": 0.0 if zl == 0 else dist / zl * 100,
    }


def test_first_crossing_matches_the_rules(spark):
    series = _random_bars(8)
    got = {(r["symbol"], r["ts"]): r for r in Z.first_crossing(_frame(spark, series)).collect()}
    for sym, rows in series.items():
        closes = [b[4] for b in rows]
        lows = [b[3] for b in rows]
        for i, b in enumerate(rows):
            r = got[(sym, b[0])]
            x = _crossings(closes, lows, i)
            for n in (4, 8):
                hit, gain, k = x[n]
                assert r[f"bounced_{n}"] is hit
                assert r[f"gain_{n}"] == (pytest.approx(gain) if gain is not None else None)
                assert r[f"cross_ts_{n}"] == (rows[k][0] if k is not None else None)
            if r["bounced_4"]:
                assert r["cross_ts_8"] == r["cross_ts_4"]


def _requests(spark, rows):
    ddl = (
        "source string, row_no bigint, ticker string, dz_date string, leg_out_low double, base_low double, "
        "base_high double, zone_low double, zone_high double, base_body_pct double"
    )
    return spark.createDataFrame(rows, ddl)
