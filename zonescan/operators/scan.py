"""The demand-zone scan as window expressions over each symbol's bar series.

Input: bars with ``symbol, ts, open, high, low, close`` for one interval, ``(symbol, ts)`` unique.
``annotate`` adds every per-bar signal in a fixed sequence of window stages that all share one
partitioning (the series key, normally ``symbol``):

1. colour, previous close, body bounds and pivots (lags/leads up to 5 bars, +-4-bar max/min);
2. whole-history averages of up and down moves, then legs;
3. possible demand zones (6-bar look-back over pivot and leg flags);
4. demand zones (2-bar look-ahead), previous resistance, base-candle candidates, follow-through
   colours, bounce flags (``bounced_<n>`` for the short and long horizon);
5. a descending pass for "everything after this bar" values (later minimum low, next
   resistance).  Spark evaluates frames ending at UNBOUNDED FOLLOWING by re-scanning the rest of
   the partition for every row, so those are computed as running values of the reversed order,
   which costs one extra in-partition sort and no shuffle.

Everything a step needs lies within its own symbol, so the plan has exactly one shuffle (by
series key).  A series is one symbol at one interval, so its length is bounded by the calendar
(about 260 weekly or 1,300 daily bars over five years; 15-minute bars stay near 10^5), not by how
much data the table holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonescan.functions.candles import (
    GREEN,
    RED,
    bar_range,
    body_bottom_floor,
    body_pct,
    body_top_ceil,
    candle_colour,
    is_base_candle,
    pct_change,
)
from zonescan.functions.numbers import INF
from zonescan.functions.text import floor_ts, utc_day_text, utc_text
from zonescan.operators.bounce import KEYS, bounce_columns
from zonescan.params import DEFAULT, ScanParams

GREEN_LEG_OUT = "green_leg_out"
RED_LEG_IN = "red_leg_in"


def series_window(keys: Sequence[str] = KEYS):
    return Window.partitionBy(*keys).orderBy(F.col("ts"))


def reverse_window(keys: Sequence[str] = KEYS):
    return Window.partitionBy(*keys).orderBy(F.col("ts").desc())


def _flag(c: Column) -> Column:
    """A comparison that is false (never NULL) when a compared bar is missing."""
    return F.coalesce(c, F.lit(False))


def week_label(ts: Column, interval: str) -> Column:
    """Monday date (yyyy-MM-dd) of the bar's week for weekly scans, else the bar time text."""
    if interval == "1wk":
        return utc_day_text(floor_ts(ts, "1wk"))
    return utc_text(ts)


def _any_in(flag: Column, w) -> Column:
    """Whether ``flag`` holds on some bar of frame ``w``; an empty frame counts as no."""
    return F.coalesce(F.max(flag.cast("int")).over(w), F.lit(0)) == 1


def with_moves(bars: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Colour, % change against the previous close, and whole-history average moves per series."""
    w = series_window(keys)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    step1 = bars.select(
        "*",
        candle_colour(F.col("open"), F.col("close")).alias("colour"),
        F.lag("close", 1).over(w).alias("prev_close"),
    ).withColumn("pct", F.try_divide(F.col("close") - F.col("prev_close"), F.col("prev_close")) * 100)
    return step1.select(
        "*",
        F.avg(F.when(F.col("pct") >= 0, F.col("pct"))).over(whole).alias("avg_green"),
        F.avg(F.when(F.col("pct") < 0, F.col("pct"))).over(whole).alias("avg_red"),
        F.avg("pct").over(whole).alias("avg_all"),
    )


def leg_columns(green_multiple: Column, red_multiple: Column) -> list[Column]:
    """leg / is_leg_out / is_leg_in from ``pct`` and the averages (red leg-ins take precedence)."""
    red = _flag(F.try_divide(F.col("pct"), F.col("avg_red")) >= red_multiple)
    green = _flag(F.try_divide(F.col("pct"), F.col("avg_green")) >= green_multiple)
    leg = F.when(red, F.lit(RED_LEG_IN)).when(green, F.lit(GREEN_LEG_OUT))
    return [
        leg.alias("leg"),
        (~red & green).alias("is_leg_out"),
        red.alias("is_leg_in"),
    ]


def pivot_columns(keys: Sequence[str] = KEYS) -> list[Column]:
    """Resistance and support flags from rounded body bounds (``max_value``/``min_value``).

    Resistance: a staircase (m0 >= m-1 > m-2 > m-3 > m-4, mirrored forward) or a dominant high
    (>= every bar within 4 on each side and > the 5th bar on each side).  Support: the bar has 4
    bars on each side and its min_value is <= all of them.  ``resistance_lag`` is the number of later
    bars after which a resistance shows as one: a dominant high needs one more than a staircase.
    """
    w = series_window(keys)
    m = F.col("max_value")
    n = F.col("min_value")

    def mb(k: int) -> Column:
        return F.lag("max_value", k).over(w)

    def ma(k: int) -> Column:
        return F.lead("max_value", k).over(w)

    stair = (m >= mb(1)) & (mb(1) > mb(2)) & (mb(2) > mb(3)) & (mb(3) > mb(4))
    stair = stair & (m >= ma(1)) & (ma(1) > ma(2)) & (ma(2) > ma(3)) & (ma(3) > ma(4))
    near = w.rowsBetween(-4, 4)
    dominant = (m >= F.max("max_value").over(near)) & (m > mb(5)) & (m > ma(5))
    support = (F.count(F.lit(1)).over(near) == 9) & (n <= F.min("min_value").over(near))
    return [
        (_flag(stair) | _flag(dominant)).alias("is_resistance"),
        _flag(support).alias("is_support"),
        F.when(_flag(stair), F.lit(4)).otherwise(F.lit(5)).alias("resistance_lag"),
    ]


def annotate(
    bars: DataFrame,
    params: ScanParams = DEFAULT,
    interval: str = "1wk",
    keys: Sequence[str] = KEYS,
    leg_multiples: tuple[Column, Column] | None = None,
) -> DataFrame:
    """All per-bar scan signals of the current rule set (see the module docstring for the stages).

    ``leg_multiples`` replaces the green/red multiples by columns, so one pass can evaluate a
    grid of multiples when the grid point is part of ``keys``.
    """
    w = series_window(keys)
    lookback = w.rowsBetween(-params.dz_lookback, -1)
    if leg_multiples is None:
        leg_multiples = (F.lit(params.green_multiple), F.lit(params.red_multiple))

    base = bars.select(
        "*",
        body_top_ceil(F.col("open"), F.col("close")).alias("max_value"),
        body_bottom_floor(F.col("open"), F.col("close")).alias("min_value"),
        is_base_candle(F.col("open"), F.col("close"), F.col("low"), F.col("high"), params).alias("is_base"),
        body_pct(F.col("open"), F.col("close"), F.col("low"), F.col("high")).alias("body_pct"),
        bar_range(F.col("low"), F.col("high")).alias("bar_range"),
        week_label(F.col("ts"), interval).alias("label"),
    )
    moved = with_moves(base, keys)
    stage1 = moved.select("*", *pivot_columns(keys), *leg_columns(*leg_multiples))

    possible = (
        F.col("is_leg_out")
        & _any_in(F.col("is_support"), lookback)
        & ~_any_in(F.col("is_resistance"), lookback)
        & ~_any_in(F.col("is_leg_in"), lookback)
    )
    stage2 = stage1.select("*", possible.alias("is_possible_dz"))

    reach = [_flag(F.lead("is_possible_dz", k).over(w)) for k in range(1, params.collapse_reach + 1)]
    is_dz = F.col("is_possible_dz")
    for nxt in reach:
        is_dz = is_dz & ~nxt
    res_value = F.when(F.col("is_resistance"), F.col("max_value"))
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    candidate = F.struct(
        F.col("bar_range").alias("range"),
        F.col("ts").alias("ts"),
        F.col("is_base").alias("is_base"),
        F.col("open").alias("open"),
        F.col("close").alias("close"),
        F.col("low").alias("low"),
        F.col("high").alias("high"),
        F.col("body_pct").alias("body_pct"),
        F.col("label").alias("label"),
    )
    stage3 = stage2.select(
        "*",
        is_dz.alias("is_dz"),
        F.coalesce(F.last(res_value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0.0)).alias("prev_res"),
        F.array(*[F.lag(candidate, k).over(w) for k in (3, 2, 1)]).alias("candidates"),
        F.min("low").over(w.rowsBetween(-3, -1)).alias("candidates_low"),
        (F.count(F.lit(1)).over(whole) - F.row_number().over(w)).alias("n_after"),
        F.last("close").over(whole).alias("last_close"),
        *[F.lead("colour", k).over(w).alias(f"next_colour_{k}") for k in (1, 2, 3, 4)],
        *bounce_columns(params, keys),
    )

    rev = reverse_window(keys)
    after = rev.rowsBetween(Window.unboundedPreceding, -1)
    stage4 = stage3.select(
        "*",
        F.min("low").over(after).alias("later_min_low"),
        F.coalesce(F.last(res_value, ignorenulls=True).over(after), F.lit(INF)).alias("next_res"),
    )
    return stage4.select("*", *_zone_columns(params))


def _zone_columns(params: ScanParams) -> list[Column]:
    """Zone-level values, meaningful on demand-zone bars (computed for every bar, cheap)."""
    is_good = F.col("is_dz") & (F.col("prev_res") < F.col("next_res"))
    is_fresh = _flag(F.col("later_min_low") > F.col("low"))

    def colour(k: int) -> Column:
        # The k-th later colour only counts once at least 2k bars follow the zone.
        return F.when(F.col("n_after") >= 2 * k, F.col(f"next_colour_{k}"))

    c1, c2, c3, c4 = colour(1), colour(2), colour(3), colour(4)
    g, r = F.lit(GREEN), F.lit(RED)
    ft = _flag((c1 == g) & (c2 == g) & (c3 == g)) | _flag((c1 == g) & (c2 == r) & (c3 == g) & (c4 == g)) | _flag(
        (c1 == g) & (c2 == g) & (c3 == r) & (c4 == g)
    )
    entry = F.when(ft, F.col("open"))
    current = F.when(ft, F.col("last_close"))

    passing = F.filter("candidates", lambda x: x.isNotNull() & x["is_base"])
    fallback = F.element_at("candidates", -1)
    base = F.when(F.size(passing) > 0, F.array_min(passing)).otherwise(fallback)

    prev = F.element_at("candidates", -1)
    lo = F.least(F.col("open"), F.col("close"))
    hi = F.greatest(F.col("open"), F.col("close"))
    with_base = F.when(~ft, F.lit("N")).when(
        _flag(prev["is_base"] & (F.greatest(prev["open"], prev["close"]) <= lo + (hi - lo) / 3)), F.lit("Y")
    ).otherwise(F.lit("N"))

    return [
        is_good.alias("is_good"),
        is_fresh.alias("is_fresh"),
        F.when(ft, F.lit("Y")).otherwise(F.lit("N")).alias("follow_through"),
        entry.alias("entry_price"),
        current.alias("current_price"),
        pct_change(current, entry).alias("gain_pct"),
        base.alias("base"),
        F.col("candidates_low").alias("zone_low"),
        F.greatest(base["open"], base["close"]).alias("zone_high"),
        with_base.alias("with_base"),
    ]


def demand_zone_rows(annotated: DataFrame) -> DataFrame:
    """Rows of demand-zone bars that lie between ascending resistances ("good" zones)."""
    return annotated.filter(F.col("is_good"))
