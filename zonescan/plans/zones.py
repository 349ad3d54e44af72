"""Per-bar and per-zone scan queries over clean bars of one interval.

Each function takes bars (``symbol, ts, open, high, low, close``, one interval, unique per
``(symbol, ts)``) and returns one of the scan's tables.  They all derive from
``zonescan.operators.scan.annotate``; Catalyst prunes the window expressions a query does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonescan.functions.candles import body_pct as body_pct_expr
from zonescan.functions.candles import (
    body_bottom_floor,
    body_top_ceil,
    candle_colour as colour_expr,
    distance_to_zone,
    is_base_candle,
    pct_from_zone,
)
from zonescan.functions.numbers import round_even
from zonescan.operators.bounce import with_bounce_flags, with_first_crossing
from zonescan.operators.scan import annotate, series_window, week_label as week_label_expr
from zonescan.operators.zone_counts import zone_entry_counts, zone_entry_pairs
from zonescan.params import DEFAULT, ScanParams

BAR_KEY = ["symbol", "ts"]


# ---- per-bar expressions --------------------------------------------------------------------


def candle_colour(bars: DataFrame) -> DataFrame:
    return bars.select(*BAR_KEY, colour_expr(F.col("open"), F.col("close")).alias("colour"))


def pct_change(bars: DataFrame) -> DataFrame:
    prev = F.lag("close", 1).over(series_window())
    return bars.select(*BAR_KEY, (F.try_divide(F.col("close") - prev, prev) * 100).alias("pct"))


def body_bounds(bars: DataFrame) -> DataFrame:
    return bars.select(
        *BAR_KEY,
        body_top_ceil(F.col("open"), F.col("close")).alias("max_value"),
        body_bottom_floor(F.col("open"), F.col("close")).alias("min_value"),
    )


def base_candle_flag(bars: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    return bars.select(
        *BAR_KEY, is_base_candle(F.col("open"), F.col("close"), F.col("low"), F.col("high"), params).alias("is_base")
    )


def base_body_pct(bars: DataFrame) -> DataFrame:
    return bars.select(*BAR_KEY, body_pct_expr(F.col("open"), F.col("close"), F.col("low"), F.col("high")).alias("body_pct"))


def week_label(bars: DataFrame, interval: str = "1wk") -> DataFrame:
    return bars.select(*BAR_KEY, week_label_expr(F.col("ts"), interval).alias("label"))


def average_moves(bars: DataFrame) -> DataFrame:
    """Per symbol: mean % change of up bars, of down bars, and of all bars (whole history)."""
    pct = pct_change(bars)
    return pct.groupBy("symbol").agg(
        F.avg(F.when(F.col("pct") >= 0, F.col("pct"))).alias("avg_green"),
        F.avg(F.when(F.col("pct") < 0, F.col("pct"))).alias("avg_red"),
        F.avg("pct").alias("avg_all"),
    )


# ---- window signals -------------------------------------------------------------------------


def leg_candles(bars: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    return annotate(bars, params).select(*BAR_KEY, "leg", "is_leg_out", "is_leg_in")


def resistance_points(bars: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    return annotate(bars, params).select(*BAR_KEY, "is_resistance", "max_value")


def support_points(bars: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    return annotate(bars, params).select(*BAR_KEY, "is_support", "min_value")


def possible_demand_zones(bars: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    return annotate(bars, params).select(*BAR_KEY, "is_possible_dz")


def demand_zones(bars: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    return annotate(bars, params).filter(F.col("is_dz")).select(*BAR_KEY, "open", "high", "low", "close")


def good_demand_zones(bars: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    return annotate(bars, params).filter(F.col("is_good")).select(*BAR_KEY, "prev_res", "next_res")


def fresh_zones(bars: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    return annotate(bars, params).filter(F.col("is_good")).select(*BAR_KEY, "is_fresh", "later_min_low")


def zone_lifetimes(bars: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    """When price first fell back to each good zone's low, how long the zone held and how far price rose.

    Columns: symbol, ts, broken_ts (first later bar whose low is at or below the zone bar's, null if none),
    bars_held (later bars before it), peak_gain_pct (from the zone bar's open to the highest close of those
    bars, null if there are none).  Each bar meets the zones before it in its series, so nothing is joined.
    """
    zone = F.when(F.col("is_good"), F.struct("ts", "open", "low"))
    so_far = series_window().rowsBetween(Window.unboundedPreceding, 0)
    series = annotate(bars, params).select("symbol", "ts", "low", "close", F.collect_list(zone).over(so_far).alias("zones"))
    met = series.select("symbol", "ts", "low", "close", F.explode("zones").alias("zone"))
    of_zone = Window.partitionBy("symbol", "zone.ts").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    later = F.col("ts") > F.col("zone.ts")
    breaks = later & (F.col("low") <= F.col("zone.low"))
    judged = met.select("*", later.alias("later"), F.min(F.when(breaks, F.col("ts"))).over(of_zone).alias("broken_ts"))
    held = F.col("later") & F.col("broken_ts").isNull()
    return judged.groupBy("symbol", F.col("zone.ts").alias("zone_ts"), F.col("zone.open").alias("open")).agg(
        F.min("broken_ts").alias("broken_ts"), F.count_if(held).alias("bars_held"), F.max(F.when(held, F.col("close"))).alias("peak")
    ).select(
        "symbol", F.col("zone_ts").alias("ts"), "broken_ts", "bars_held", (F.try_divide(F.col("peak") - F.col("open"), F.col("open")) * 100).alias("peak_gain_pct")
    )


def follow_through(bars: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    return (
        annotate(bars, params)
        .filter(F.col("is_good"))
        .select(*BAR_KEY, "follow_through", "entry_price", "current_price")
    )


def base_candle_zone(bars: DataFrame, params: ScanParams = DEFAULT, interval: str = "1wk") -> DataFrame:
    return (
        annotate(bars, params, interval)
        .filter(F.col("is_good") & (F.col("follow_through") == "Y"))
        .select(
            *BAR_KEY,
            F.col("base.ts").alias("base_ts"),
            F.col("base.label").alias("base_label"),
            "zone_low",
            "zone_high",
            F.col("base.body_pct").alias("base_body_pct"),
        )
    )


def base_before_leg(bars: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    return annotate(bars, params).filter(F.col("is_good")).select(*BAR_KEY, "with_base")


def gain_since_entry(bars: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    return annotate(bars, params).filter(F.col("is_good")).select(*BAR_KEY, "gain_pct")


# ---- bounces and backtest -------------------------------------------------------------------


def bounce_flags(bars: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    n1, n2 = params.short_horizon, params.long_horizon
    return with_bounce_flags(bars.select(*BAR_KEY, "low", "close"), params).select(
        *BAR_KEY, F.col(f"bounced_{n1}").alias("bounced_4"), F.col(f"bounced_{n2}").alias("bounced_8")
    )


def first_crossing(bars: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    n1, n2 = params.short_horizon, params.long_horizon
    fc = with_first_crossing(bars.select(*BAR_KEY, "low", "close"), params)
    return fc.select(
        *BAR_KEY,
        F.col(f"bounced_{n1}").alias("bounced_4"),
        F.col(f"gain_{n1}").alias("gain_4"),
        F.col(f"cross_ts_{n1}").alias("cross_ts_4"),
        F.col(f"bounced_{n2}").alias("bounced_8"),
        F.col(f"gain_{n2}").alias("gain_8"),
        F.col(f"cross_ts_{n2}").alias("cross_ts_8"),
    )


def zone_entries(bars: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    """Bars whose low entered a fresh, followed-through good zone of their symbol (any time)."""
    is_zone = F.col("is_good") & (F.col("follow_through") == "Y") & F.col("is_fresh")
    return zone_entry_pairs(annotate(bars, params), is_zone, params)


ZONE_PAYLOAD = [
    "follow_through",
    "is_fresh",
    "entry_price",
    "current_price",
    "gain_pct",
    "zone_low",
    "zone_high",
]


def is_backtestable() -> Column:
    """Zone bars the backtest scores: good, followed through, fresh, with bounds and current price."""
    return (
        F.col("is_good")
        & (F.col("follow_through") == "Y")
        & F.col("is_fresh")
        & F.col("zone_low").isNotNull()
        & F.col("zone_high").isNotNull()
        & F.col("current_price").isNotNull()
    )


def score_counts(counted: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    """Rates, likelihood and distance from per-zone entry and bounce counts."""
    n = F.col("entries")
    rate1 = F.when(n > 0, F.col("bounced_1m") / n * 100).otherwise(F.lit(0.0))
    rate2 = F.when(n > 0, F.col("bounced_2m") / n * 100).otherwise(F.lit(0.0))
    likelihood = F.when(
        n > 0, round_even(F.lit(params.short_weight) * rate1 + F.lit(params.long_weight) * rate2, 1)
    ).otherwise(F.lit(0.0))
    distance = distance_to_zone(F.col("current_price"), F.col("zone_low"), F.col("zone_high"))
    return counted.select(
        "*",
        rate1.alias("rate_1m"),
        rate2.alias("rate_2m"),
        likelihood.alias("likelihood"),
        distance.alias("distance"),
        round_even(pct_from_zone(distance, F.col("zone_low")), 1).alias("pct_from_zone"),
    )


def score_annotated(
    annotated: DataFrame, params: ScanParams = DEFAULT, series_keys: tuple[str, ...] = ("symbol",)
) -> DataFrame:
    """Backtest of every scoreable zone of an annotated series table, in one pass over it."""
    payload = [F.col(c) for c in ZONE_PAYLOAD] + [
        F.col("base.ts").alias("base_ts"),
        F.col("base.body_pct").alias("base_body_pct"),
    ]
    counted = zone_entry_counts(annotated, is_backtestable(), payload, params, series_keys)
    return score_counts(counted, params)


def backtested_zones(bars: DataFrame, params: ScanParams = DEFAULT, interval: str = "1wk") -> DataFrame:
    """Scoreable zones of the scan (followed through, fresh, bounded) with their backtest."""
    return score_annotated(annotate(bars, params, interval), params)


def reported_zones(bars: DataFrame, params: ScanParams = DEFAULT, interval: str = "1wk") -> DataFrame:
    """Zones a proximity report lists: scored zones with a positive gain and a known distance."""
    return backtested_zones(bars, params, interval).filter(
        F.col("gain_pct").isNotNull() & (F.col("gain_pct") > 0) & F.col("pct_from_zone").isNotNull()
    )


def zone_backtest(bars: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    return backtested_zones(bars, params).select(
        "symbol",
        F.col("zone_ts").alias("ts"),
        F.col("entries").cast("long").alias("entries"),
        F.col("bounced_1m").cast("long").alias("bounced_1m"),
        F.col("bounced_2m").cast("long").alias("bounced_2m"),
        "rate_1m",
        "rate_2m",
        "likelihood",
        "distance",
        "pct_from_zone",
    )
