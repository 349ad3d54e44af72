"""OHLC bars from clean trades written as plain SQL (DuckDB dialect) over the raw ``trades`` table.

A second statement of ``zonescan.operators.bars.build_bars``: bars start at epoch-aligned 15-minute,
hour and day boundaries and at Monday 00:00 UTC; trades are ordered by (ts, trade_id).
"""

from __future__ import annotations

from zonescan.sources.trades_sql import _JUDGED

_BAR_START = {
    "15m": "make_timestamp((epoch_us(ts) // 900000000) * 900000000)",
    "1h": "date_trunc('hour', ts)",
    "1d": "date_trunc('day', ts)",
    "1wk": "date_trunc('week', ts)",
}


def _bars_sql(interval: str) -> str:
    return _JUDGED + f"""
SELECT symbol, CAST({_BAR_START[interval]} AS TIMESTAMPTZ) AS bar_ts,
  first(price ORDER BY ts, trade_id) AS open, max(price) AS high, min(price) AS low,
  last(price ORDER BY ts, trade_id) AS close, CAST(sum(qty) AS DOUBLE) AS vol, count(*) AS n_trades
FROM clean GROUP BY ALL"""


BUILD_BARS_15M_SQL = _bars_sql("15m")
BUILD_BARS_1H_SQL = _bars_sql("1h")
BUILD_BARS_1D_SQL = _bars_sql("1d")
BUILD_BARS_1WK_SQL = _bars_sql("1wk")
