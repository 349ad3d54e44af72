"""Per-bar candle expressions: colour, body bounds, base-candle test, body size, moves and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonescan.functions.numbers import INF, round_even
from zonescan.params import DEFAULT, ScanParams

GREEN = "Green"
RED = "Red"


def candle_colour(open_: Column, close: Column) -> Column:
    """'Green' when the bar closes at or above its open, else 'Red'."""
    return F.when(open_ <= close, F.lit(GREEN)).otherwise(F.lit(RED))


def body_top_ceil(open_: Column, close: Column) -> Column:
    """Body top rounded up to a whole price (the value resistance is judged on)."""
    return F.ceil(F.greatest(open_, close)).cast("double")


def body_bottom_floor(open_: Column, close: Column) -> Column:
    """Body bottom rounded down to a whole price (the value support is judged on)."""
    return F.floor(F.least(open_, close)).cast("double")


def bar_range(low: Column, high: Column) -> Column:
    return F.abs(high - low)


def is_base_candle(
    open_: Column, close: Column, low: Column, high: Column, params: ScanParams = DEFAULT
) -> Column:
    """Base candle: a zero range, or a body at most half the range and no wick above 60 % of it."""
    rng = bar_range(low, high)
    body = F.abs(close - open_)
    lower_wick = F.least(open_, close) - low
    upper_wick = high - F.greatest(open_, close)
    return (
        F.when(rng == 0, F.lit(True))
        .when(F.try_divide(body, rng) * 100 > F.lit(params.base_body_max_pct), F.lit(False))
        .when(F.try_divide(lower_wick, rng) > F.lit(params.base_wick_max_ratio), F.lit(False))
        .when(F.try_divide(upper_wick, rng) > F.lit(params.base_wick_max_ratio), F.lit(False))
        .otherwise(F.lit(True))
    )


def body_pct(open_: Column, close: Column, low: Column, high: Column) -> Column:
    """Body as % of range, one decimal (ties to even); 0.0 for a zero range."""
    rng = bar_range(low, high)
    return F.when(rng > 0, round_even(F.try_divide(F.abs(close - open_), rng) * 100, 1)).otherwise(
        F.lit(0.0)
    )


def pct_change(current: Column, previous: Column) -> Column:
    """% change from ``previous`` to ``current``: 0.0 when equal, +inf from 0, NULL if either is NULL."""
    return (
        F.when(current.isNull() | previous.isNull(), F.lit(None).cast("double"))
        .when(current == previous, F.lit(0.0))
        .when(previous == 0, F.lit(INF))
        .otherwise(F.try_divide(current - previous, previous) * 100)
    )


def distance_to_zone(price: Column, zone_low: Column, zone_high: Column) -> Column:
    """0 inside the zone (bounds included), else the distance to the nearer edge."""
    return F.when((zone_low <= price) & (price <= zone_high), F.lit(0.0)).otherwise(
        F.least(F.abs(price - zone_low), F.abs(price - zone_high))
    )


def pct_from_zone(distance: Column, zone_low: Column) -> Column:
    """Distance as % of the zone floor; 0 when the floor is 0."""
    return F.when(zone_low == 0, F.lit(0.0)).otherwise(F.try_divide(distance, zone_low) * 100)


def band_zone(price: Column, band: float) -> tuple[Column, Column]:
    """(low, high) of a +-band fallback zone around a price; NaN stays NaN."""
    return price - price * F.lit(band), price + price * F.lit(band)
