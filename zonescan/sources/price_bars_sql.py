"""Provider-bar cleaning written as plain SQL (DuckDB dialect) over the raw ``price_bars`` table.

A second statement of ``zonescan.sources.price_bars`` and ``weekly_from_daily``: the latest fetch of
each bar key decides, an incomplete or non-positive latest fetch is quarantined, never replaced.
"""

from __future__ import annotations

_JUDGED = """
WITH latest AS (
  SELECT * FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, "interval", bar_ts ORDER BY fetched_at DESC) = 1
),
judged AS (
  SELECT *,
    CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
              OR isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) THEN 'missing'
         WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'nonpositive' END AS reason
  FROM latest
)"""

CLEAN_BARS_SQL = _JUDGED + """
SELECT symbol, "interval", bar_ts AS ts, open, high, low, close, CAST(volume AS DOUBLE) AS vol, fetched_at
FROM judged WHERE reason IS NULL"""

BAR_QUARANTINE_SQL = _JUDGED + """
SELECT symbol, "interval", bar_ts AS ts, reason, fetched_at FROM judged WHERE reason IS NOT NULL"""

SYMBOL_BAR_COVERAGE_SQL = _JUDGED + """,
per_key AS (
  SELECT symbol, "interval", bar_ts, count(*) AS n_rows, count(DISTINCT fetched_at) AS fetches
  FROM price_bars GROUP BY ALL
),
distinct_rows AS (
  SELECT symbol, "interval", count(*) AS n_distinct FROM (SELECT DISTINCT * FROM price_bars) GROUP BY ALL
)
SELECT k.symbol, k."interval",
  min(CASE WHEN j.reason IS NULL THEN k.bar_ts END) AS first_ts,
  max(CASE WHEN j.reason IS NULL THEN k.bar_ts END) AS last_ts,
  count(CASE WHEN j.reason IS NULL THEN 1 END) AS clean,
  count(CASE WHEN j.reason IS NOT NULL THEN 1 END) AS dropped,
  count(CASE WHEN k.fetches > 1 THEN 1 END) AS revised,
  sum(k.n_rows) - any_value(d.n_distinct) AS duplicate_rows
FROM per_key k
JOIN judged j USING (symbol, "interval", bar_ts)
JOIN distinct_rows d USING (symbol, "interval")
GROUP BY k.symbol, k."interval\""""

WEEKLY_FROM_DAILY_SQL = _JUDGED + """
SELECT symbol, date_trunc('week', bar_ts) AS week_ts,
  first(open ORDER BY bar_ts) AS open, max(high) AS high, min(low) AS low,
  last(close ORDER BY bar_ts) AS close, sum(CAST(volume AS DOUBLE)) AS vol, count(*) AS days
FROM judged WHERE reason IS NULL AND "interval" = '1d'
GROUP BY ALL"""
