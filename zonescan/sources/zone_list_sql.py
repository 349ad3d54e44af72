"""Scan-list parsing written as plain SQL (DuckDB dialect) over ``zone_requests`` and ``manual_zones``.

A second statement of ``zonescan.sources.zone_list``: fields are trimmed, numbers parse as plain
decimals or exponent literals (plus nan/inf), anything else is NULL, and rows without a ticker or
leg-out price are dropped.
"""

from __future__ import annotations


def _number(c: str) -> str:
    t = rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
    return f"""(CASE
      WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({t} AS DOUBLE)
      WHEN lower({t}) IN ('nan', '+nan', '-nan') THEN CAST('nan' AS DOUBLE)
      WHEN lower({t}) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE)
      WHEN lower({t}) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) END)"""


_PARSED = rf"""
WITH parsed AS (
  SELECT row_no,
    regexp_replace(stock, '^\s+|\s+$', '', 'g') AS ticker,
    nullif(regexp_replace(date, '^\s+|\s+$', '', 'g'), '') AS dz_date,
    {_number('green_leg_out_low_price')} AS leg_out_low,
    {_number('base_candle_low')} AS base_low,
    {_number('base_candle_high')} AS base_high,
    {_number('base_candle_body_pct')} AS base_body_pct
  FROM zone_requests
),
zone_list AS (
  SELECT * FROM parsed WHERE ticker IS NOT NULL AND ticker <> '' AND leg_out_low IS NOT NULL
)"""

READ_ZONE_LIST_SQL = _PARSED + "\nSELECT * FROM zone_list"

ZONE_LIST_WITH_MANUAL_SQL = _PARSED + """
SELECT 'csv' AS source, row_no, ticker, dz_date, leg_out_low, base_low, base_high,
  CAST(NULL AS DOUBLE) AS zone_low, CAST(NULL AS DOUBLE) AS zone_high, base_body_pct
FROM zone_list
UNION ALL
SELECT 'manual', CAST(NULL AS BIGINT), ticker, CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
  CAST(NULL AS DOUBLE), zone_low, zone_high, base_body_pct
FROM manual_zones WHERE ticker NOT IN (SELECT ticker FROM zone_list)"""

BAND_ZONES_SQL = _PARSED + """
SELECT row_no, leg_out_low - leg_out_low * 0.03 AS band_low, leg_out_low + leg_out_low * 0.03 AS band_high
FROM zone_list"""
