"""Trade validation and arrival statistics written as plain SQL (DuckDB dialect) over ``trades``.

A second statement of ``zonescan.sources.trades``: a print is valid when its trimmed, upper-cased
symbol is non-empty, its price is a positive number and its quantity positive; a trade_id is one
trade however often it was replayed, and its earliest arrival counts.
"""

from __future__ import annotations

_JUDGED = r"""
WITH judged AS (
  SELECT *,
    upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS sym,
    CASE WHEN symbol IS NULL OR regexp_replace(symbol, '^\s+|\s+$', '', 'g') = '' THEN 'symbol'
         WHEN price IS NULL OR isnan(price) OR price <= 0 THEN 'price'
         WHEN qty IS NULL OR qty <= 0 THEN 'qty' END AS reason
  FROM trades
),
clean AS (
  SELECT trade_id, sym AS symbol, venue, ts, price, qty, conditions,
    min(recv_ts) OVER (PARTITION BY trade_id) AS recv_ts
  FROM judged WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY recv_ts) = 1
)"""

INGEST_TRADES_SQL = _JUDGED + """
SELECT trade_id, symbol, venue, ts, price, qty, conditions, recv_ts FROM clean"""

TRADE_QUARANTINE_SQL = _JUDGED + """
SELECT trade_id, reason, symbol, price, qty, count(*) OVER (PARTITION BY trade_id) AS copies
FROM judged
QUALIFY bool_or(reason IS NOT NULL) OVER (PARTITION BY trade_id)
    AND row_number() OVER (PARTITION BY trade_id ORDER BY reason IS NULL, recv_ts) = 1"""

LATE_TRADES_SQL = _JUDGED + """,
delays AS (
  SELECT symbol, CAST(ts AS DATE) AS day, (epoch_us(recv_ts) - epoch_us(ts)) / 1e6 AS delay FROM clean
)
SELECT symbol, day, count(*) AS n_trades,
  count(CASE WHEN delay > 60 THEN 1 END) AS n_late_1m,
  count(CASE WHEN delay > 3600 THEN 1 END) AS n_late_1h,
  count(CASE WHEN delay > 86400 THEN 1 END) AS n_late_1d,
  max(delay) AS max_delay_s
FROM delays GROUP BY ALL"""
