"""The scan's tables written as plain SQL (DuckDB dialect) over the raw input tables.

They restate the rules of ``zonescan.plans.zones`` in a second, independent form and are used to
check the Spark plans on real data: same inputs, same rows.  Weekly bars, default parameters.
Rounding that must match to the last digit uses ``round_even(x * 10^d, 0) / 10^d``, the SQL form of
``rint``.  Window frames are spelled out rather than relying on defaults.
"""

from __future__ import annotations


def _clean_bars_cte(interval: str) -> str:
    return f"""
latest AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, "interval", bar_ts ORDER BY fetched_at DESC) AS rn
  FROM price_bars WHERE "interval" = '{interval}'
),
bars AS (
  SELECT symbol, bar_ts AS ts, open, high, low, close, CAST(volume AS DOUBLE) AS vol
  FROM latest
  WHERE rn = 1
    AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
    AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)
    AND open > 0 AND high > 0 AND low > 0 AND close > 0
)"""


def _is_base(o: str, c: str, lo: str, hi: str) -> str:
    rng = f"abs({hi} - {lo})"
    return f"""(CASE WHEN {rng} = 0 THEN true
      WHEN abs({c} - {o}) / {rng} * 100 > 50 THEN false
      WHEN (least({o}, {c}) - {lo}) / {rng} > 0.6 THEN false
      WHEN ({hi} - greatest({o}, {c})) / {rng} > 0.6 THEN false
      ELSE true END)"""


def _body_pct(o: str, c: str, lo: str, hi: str) -> str:
    rng = f"abs({hi} - {lo})"
    return f"(CASE WHEN {rng} > 0 THEN round_even(abs({c} - {o}) / {rng} * 100 * 10, 0) / 10 ELSE 0.0 END)"


_W = "PARTITION BY symbol ORDER BY ts"

_ANNOTATED_CTES = f"""
s1 AS (
  SELECT *,
    CASE WHEN open <= close THEN 'Green' ELSE 'Red' END AS colour,
    (close - lag(close, 1) OVER ({_W})) / lag(close, 1) OVER ({_W}) * 100 AS pct,
    CAST(ceil(greatest(open, close)) AS DOUBLE) AS max_value,
    CAST(floor(least(open, close)) AS DOUBLE) AS min_value,
    row_number() OVER ({_W}) AS rn,
    count(*) OVER (PARTITION BY symbol) AS cnt,
    {_is_base('open', 'close', 'low', 'high')} AS is_base,
    {_body_pct('open', 'close', 'low', 'high')} AS body_pct,
    abs(high - low) AS rng,
    strftime(date_trunc('week', ts AT TIME ZONE 'UTC'), '%Y-%m-%d') AS label
  FROM bars
),
s2 AS (
  SELECT *,
    avg(CASE WHEN pct >= 0 THEN pct END) OVER (PARTITION BY symbol) AS avg_green,
    avg(CASE WHEN pct < 0 THEN pct END) OVER (PARTITION BY symbol) AS avg_red,
    avg(pct) OVER (PARTITION BY symbol) AS avg_all,
    {", ".join(f"lag(max_value, {k}) OVER ({_W}) AS mb{k}" for k in range(1, 6))},
    {", ".join(f"lead(max_value, {k}) OVER ({_W}) AS ma{k}" for k in range(1, 6))},
    max(max_value) OVER ({_W} ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING) AS near_max,
    min(min_value) OVER ({_W} ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING) AS near_min,
    count(*) OVER ({_W} ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING) AS near_n
  FROM s1
),
s3 AS (
  SELECT *,
    coalesce(pct / nullif(avg_red, 0) >= 2.0, false) AS is_leg_in,
    coalesce(pct / nullif(avg_red, 0) >= 2.0, false) = false
      AND coalesce(pct / nullif(avg_green, 0) >= 1.7, false) AS is_leg_out,
    coalesce(max_value >= mb1 AND mb1 > mb2 AND mb2 > mb3 AND mb3 > mb4
             AND max_value >= ma1 AND ma1 > ma2 AND ma2 > ma3 AND ma3 > ma4, false)
      OR coalesce(max_value >= near_max AND max_value > mb5 AND max_value > ma5, false) AS is_resistance,
    near_n = 9 AND min_value <= near_min AS is_support
  FROM s2
),
s4 AS (
  SELECT *,
    is_leg_out
      AND coalesce(max(CAST(is_support AS INTEGER)) OVER ({_W} ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING), 0) = 1
      AND coalesce(max(CAST(is_resistance AS INTEGER)) OVER ({_W} ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING), 0) = 0
      AND coalesce(max(CAST(is_leg_in AS INTEGER)) OVER ({_W} ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING), 0) = 0
      AS is_possible_dz
  FROM s3
),
s5 AS (
  SELECT *,
    is_possible_dz
      AND NOT coalesce(lead(is_possible_dz, 1) OVER ({_W}), false)
      AND NOT coalesce(lead(is_possible_dz, 2) OVER ({_W}), false) AS is_dz,
    coalesce(last_value(CASE WHEN is_resistance THEN max_value END IGNORE NULLS)
             OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS prev_res,
    coalesce(first_value(CASE WHEN is_resistance THEN max_value END IGNORE NULLS)
             OVER ({_W} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), CAST('inf' AS DOUBLE)) AS next_res,
    min(low) OVER ({_W} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_min_low,
    cnt - rn AS n_after,
    last_value(close) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_close,
    {", ".join(f"lead(colour, {k}) OVER ({_W}) AS nc{k}" for k in range(1, 5))},
    {", ".join(f"lag({c}, {k}) OVER ({_W}) AS {c}{k}" for k in (1, 2, 3) for c in ("open", "close", "low", "high", "ts", "is_base", "rng", "body_pct", "label"))},
    min(low) OVER ({_W} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS candidates_low
  FROM s4
),
s6 AS (
  SELECT *,
    is_dz AND prev_res < next_res AS is_good,
    coalesce(later_min_low > low, false) AS is_fresh,
    CASE WHEN n_after >= 2 THEN nc1 END AS c1,
    CASE WHEN n_after >= 4 THEN nc2 END AS c2,
    CASE WHEN n_after >= 6 THEN nc3 END AS c3,
    CASE WHEN n_after >= 8 THEN nc4 END AS c4,
    CASE WHEN is_base3 AND (NOT is_base2 OR rng3 <= rng2) AND (NOT is_base1 OR rng3 <= rng1) THEN 3
         WHEN is_base2 AND (NOT is_base1 OR rng2 <= rng1) THEN 2
         ELSE 1 END AS pick
  FROM s5
),
annotated AS (
  SELECT *,
    coalesce(c1 = 'Green' AND c2 = 'Green' AND c3 = 'Green', false)
      OR coalesce(c1 = 'Green' AND c2 = 'Red' AND c3 = 'Green' AND c4 = 'Green', false)
      OR coalesce(c1 = 'Green' AND c2 = 'Green' AND c3 = 'Red' AND c4 = 'Green', false) AS ft,
    CASE pick WHEN 3 THEN ts3 WHEN 2 THEN ts2 ELSE ts1 END AS base_ts,
    CASE pick WHEN 3 THEN label3 WHEN 2 THEN label2 ELSE label1 END AS base_label,
    CASE pick WHEN 3 THEN greatest(open3, close3) WHEN 2 THEN greatest(open2, close2) ELSE greatest(open1, close1) END AS zone_high,
    CASE pick WHEN 3 THEN body_pct3 WHEN 2 THEN body_pct2 ELSE body_pct1 END AS base_body_pct,
    candidates_low AS zone_low
  FROM s6
),
zones AS (
  SELECT symbol, ts, open, close, low, is_fresh, later_min_low, ft, base_ts, base_label, zone_low, zone_high, base_body_pct,
    prev_res, next_res, is_base1, open1, close1,
    CASE WHEN ft THEN open END AS entry_price,
    CASE WHEN ft THEN last_close END AS current_price
  FROM annotated WHERE is_good
)"""


def _with(interval: str, extra: str = "") -> str:
    return "WITH " + _clean_bars_cte(interval) + "," + _ANNOTATED_CTES + extra + "\n"


_BOUNCE_CTE = f""",
bounces AS (
  SELECT symbol, ts, low,
    coalesce((max(close) OVER ({_W} ROWS BETWEEN 1 FOLLOWING AND 4 FOLLOWING) - low) / low * 100 >= 5, false) AS bounced_4,
    coalesce((max(close) OVER ({_W} ROWS BETWEEN 1 FOLLOWING AND 8 FOLLOWING) - low) / low * 100 >= 5, false) AS bounced_8
  FROM bars
),
entries AS (
  SELECT z.symbol, z.ts AS zone_ts, b.ts AS entry_ts, b.low AS entry_low, b.bounced_4, b.bounced_8
  FROM zones z JOIN bounces b
    ON b.symbol = z.symbol AND b.low >= 0.95 * z.zone_low AND b.low <= z.zone_high
  WHERE z.ft AND z.is_fresh
),
scored AS (
  SELECT z.symbol, z.ts, z.zone_low, z.zone_high, z.current_price, z.base_body_pct,
    count(e.entry_ts) AS entries,
    count(CASE WHEN e.bounced_4 THEN 1 END) AS bounced_1m,
    count(CASE WHEN e.bounced_8 THEN 1 END) AS bounced_2m
  FROM zones z LEFT JOIN entries e ON e.symbol = z.symbol AND e.zone_ts = z.ts
  WHERE z.ft AND z.is_fresh AND z.zone_low IS NOT NULL AND z.zone_high IS NOT NULL AND z.current_price IS NOT NULL
  GROUP BY ALL
),
backtest AS (
  SELECT *,
    CASE WHEN entries > 0 THEN bounced_1m / entries * 100 ELSE 0.0 END AS rate_1m,
    CASE WHEN entries > 0 THEN bounced_2m / entries * 100 ELSE 0.0 END AS rate_2m,
    CASE WHEN current_price BETWEEN zone_low AND zone_high THEN 0.0
         ELSE least(abs(current_price - zone_low), abs(current_price - zone_high)) END AS distance
  FROM scored
),
backtest2 AS (
  SELECT *,
    CASE WHEN entries > 0 THEN round_even((0.4 * rate_1m + 0.6 * rate_2m) * 10, 0) / 10 ELSE 0.0 END AS likelihood,
    round_even((CASE WHEN zone_low = 0 THEN 0.0 ELSE distance / zone_low * 100 END) * 10, 0) / 10 AS pct_from_zone
  FROM backtest
)"""

CLEAN_WEEKLY_BARS_SQL = "WITH " + _clean_bars_cte("1wk") + "\nSELECT symbol, ts, open, high, low, close, vol FROM bars"

CANDLE_COLOUR_SQL = _with("1wk") + "SELECT symbol, ts, colour FROM annotated"
PCT_CHANGE_SQL = _with("1wk") + "SELECT symbol, ts, pct FROM annotated"
BODY_BOUNDS_SQL = _with("1wk") + "SELECT symbol, ts, max_value, min_value FROM annotated"
BASE_CANDLE_FLAG_SQL = _with("1wk") + "SELECT symbol, ts, is_base FROM annotated"
BASE_BODY_PCT_SQL = _with("1wk") + "SELECT symbol, ts, body_pct FROM annotated"
WEEK_LABEL_SQL = _with("1wk") + "SELECT symbol, ts, label FROM annotated"
AVERAGE_MOVES_SQL = _with("1wk") + "SELECT DISTINCT symbol, avg_green, avg_red, avg_all FROM annotated"
LEG_CANDLES_SQL = _with("1wk") + (
    "SELECT symbol, ts, CASE WHEN is_leg_in THEN 'red_leg_in' WHEN is_leg_out THEN 'green_leg_out' END AS leg, "
    "is_leg_out, is_leg_in FROM annotated"
)
RESISTANCE_POINTS_SQL = _with("1wk") + "SELECT symbol, ts, is_resistance, max_value FROM annotated"
SUPPORT_POINTS_SQL = _with("1wk") + "SELECT symbol, ts, is_support, min_value FROM annotated"
POSSIBLE_DEMAND_ZONES_SQL = _with("1wk") + "SELECT symbol, ts, is_possible_dz FROM annotated"
DEMAND_ZONES_SQL = _with("1wk") + "SELECT symbol, ts, open, high, low, close FROM annotated WHERE is_dz"
GOOD_DEMAND_ZONES_SQL = _with("1wk") + "SELECT symbol, ts, prev_res, next_res FROM zones"
FRESH_ZONES_SQL = _with("1wk") + "SELECT symbol, ts, is_fresh, later_min_low FROM zones"
FOLLOW_THROUGH_SQL = _with("1wk") + (
    "SELECT symbol, ts, CASE WHEN ft THEN 'Y' ELSE 'N' END AS follow_through, entry_price, current_price FROM zones"
)
BASE_CANDLE_ZONE_SQL = _with("1wk") + (
    "SELECT symbol, ts, base_ts, base_label, zone_low, zone_high, base_body_pct FROM zones WHERE ft"
)
BASE_BEFORE_LEG_SQL = _with("1wk") + (
    "SELECT symbol, ts, CASE WHEN ft AND is_base1 AND greatest(open1, close1) <= least(open, close) "
    "+ (greatest(open, close) - least(open, close)) / 3 THEN 'Y' ELSE 'N' END AS with_base FROM zones"
)
GAIN_SINCE_ENTRY_SQL = _with("1wk") + (
    "SELECT symbol, ts, CASE WHEN entry_price IS NULL OR current_price IS NULL THEN NULL "
    "WHEN entry_price = current_price THEN 0.0 ELSE (current_price - entry_price) / entry_price * 100 END AS gain_pct FROM zones"
)
BOUNCE_FLAGS_SQL = _with("1wk", _BOUNCE_CTE) + "SELECT symbol, ts, bounced_4, bounced_8 FROM bounces"
ZONE_ENTRIES_SQL = _with("1wk", _BOUNCE_CTE) + "SELECT symbol, zone_ts, entry_ts, entry_low FROM entries"
ZONE_BACKTEST_SQL = _with("1wk", _BOUNCE_CTE) + (
    "SELECT symbol, ts, entries, bounced_1m, bounced_2m, rate_1m, rate_2m, likelihood, distance, pct_from_zone FROM backtest2"
)
