"""Member-list cleaning and resolution written as plain SQL (DuckDB dialect) over the raw tables.

A second statement of ``zonescan.sources.members``: live lists are cleaned per exchange pattern,
an index takes its live list when that has rows and its built-in list otherwise, and a composite
index is the ordered union of its two components without repeats.
"""

from __future__ import annotations

from zonescan.sources.price_bars_sql import _JUDGED

_CLEAN_LIVE = r"""
clean_live AS (
  SELECT m.index_key, m.position,
    upper(regexp_replace(m.raw_symbol, '^\s+|\s+$', '', 'g')) || coalesce(c.symbol_suffix, '') AS symbol
  FROM index_members m JOIN index_catalog c USING (index_key)
  WHERE m.raw_symbol IS NOT NULL AND (
    (c.exchange = 'NSE' AND regexp_full_match(upper(regexp_replace(m.raw_symbol, '^\s+|\s+$', '', 'g')), '[A-Z0-9&.-]+'))
    OR (c.exchange = 'NASDAQ' AND regexp_full_match(upper(regexp_replace(m.raw_symbol, '^\s+|\s+$', '', 'g')), '[A-Z0-9.-]+')))
)"""

_RESOLVED = _CLEAN_LIVE + """,
plain_keys AS (
  SELECT index_key FROM index_catalog WHERE first_component IS NULL OR second_component IS NULL
),
plain AS (
  SELECT index_key, position, symbol, 'live' AS source FROM clean_live WHERE index_key IN (SELECT index_key FROM plain_keys)
  UNION ALL
  SELECT index_key, position, symbol, 'fallback' AS source FROM fallback_members
  WHERE index_key IN (SELECT index_key FROM plain_keys)
    AND index_key NOT IN (SELECT index_key FROM clean_live)
),
comp AS (
  SELECT index_key, first_component AS c1, second_component AS c2 FROM index_catalog
  WHERE first_component IS NOT NULL AND second_component IS NOT NULL
    AND first_component IN (SELECT index_key FROM plain) AND second_component IN (SELECT index_key FROM plain)
),
parts AS (
  SELECT comp.index_key, 1 AS part, comp.c1 AS component, p.symbol, min(p.position) AS pos
  FROM comp JOIN plain p ON p.index_key = comp.c1 GROUP BY ALL
  UNION ALL
  SELECT comp.index_key, 2 AS part, comp.c2 AS component, p.symbol, min(p.position) AS pos
  FROM comp JOIN plain p ON p.index_key = comp.c2 GROUP BY ALL
),
composite AS (
  SELECT index_key, CAST(row_number() OVER (PARTITION BY index_key ORDER BY part, pos) AS INTEGER) AS position,
    symbol, component
  FROM (SELECT * FROM parts QUALIFY row_number() OVER (PARTITION BY index_key, symbol ORDER BY part) = 1)
),
resolved AS (
  SELECT * FROM plain
  UNION ALL
  SELECT index_key, position, symbol, 'composite' AS source FROM composite
)"""

CLEAN_INDEX_SYMBOLS_SQL = "WITH " + _CLEAN_LIVE + "\nSELECT index_key, position, symbol FROM clean_live"

CLEAN_INDEX_SYMBOLS_OLDER_SQL = r"""
WITH s AS (
  SELECT m.index_key, m.position, upper(regexp_replace(m.raw_symbol, '^\s+|\s+$', '', 'g')) AS s
  FROM index_members m JOIN index_catalog c USING (index_key)
  WHERE c.exchange = 'NSE' AND m.raw_symbol IS NOT NULL
)
SELECT index_key, position, s || '.NS' AS symbol FROM s
WHERE s NOT IN ('DUMMYHDLVR', 'SYMBOL', 'JERSEY') AND NOT contains(s, 'NIFTY')
  AND regexp_full_match(replace(s, '-', ''), '[\p{L}\p{N}]+')"""

COMPOSITE_INDEX_MEMBERS_SQL = "WITH " + _RESOLVED + "\nSELECT index_key, position, symbol, component FROM composite"

RESOLVE_INDEX_MEMBERS_SQL = "WITH " + _RESOLVED + "\nSELECT index_key, position, symbol, source FROM resolved"

INDEX_MEMBER_ERRORS_SQL = "WITH " + _RESOLVED + """
SELECT index_key,
  CASE WHEN first_component IS NOT NULL AND second_component IS NOT NULL THEN 'component missing' ELSE 'no list' END AS reason
FROM index_catalog WHERE index_key NOT IN (SELECT index_key FROM resolved)"""

_WEEKLY = _JUDGED.replace("WITH ", "", 1) + """,
weekly AS (
  SELECT symbol, "interval", bar_ts AS ts, open, high, low, close, CAST(volume AS DOUBLE) AS vol, fetched_at
  FROM judged WHERE reason IS NULL AND "interval" = '1wk'
)"""

MISSING_SYMBOLS_SQL = "WITH " + _RESOLVED + "," + _WEEKLY + """
SELECT index_key, symbol, min(position) AS first_position FROM resolved
WHERE symbol NOT IN (SELECT symbol FROM weekly)
GROUP BY ALL"""

RESTRICT_BARS_TO_LARGEST_INDEX_SQL = "WITH " + _RESOLVED + "," + _WEEKLY + """,
largest AS (
  SELECT index_key FROM resolved GROUP BY index_key ORDER BY count(DISTINCT symbol) DESC, index_key LIMIT 1
)
SELECT * FROM weekly
WHERE symbol IN (SELECT symbol FROM resolved WHERE index_key = (SELECT index_key FROM largest))"""
