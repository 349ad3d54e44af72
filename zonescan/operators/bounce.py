"""Bounce outcomes of every bar: did a later close rise enough above this bar's low, and when first.

Both are bounded look-ahead windows (at most ``long_horizon`` bars) over the series, evaluated
once per bar; a zone backtest then only joins entry bars to these flags and counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonescan.params import DEFAULT, ScanParams

KEYS = ("symbol",)


def series_window(keys: Sequence[str] = KEYS):
    return Window.partitionBy(*keys).orderBy(F.col("ts"))


def bounce_gain(close: Column, low: Column) -> Column:
    return F.try_divide(close - low, low) * 100


def bounce_columns(params: ScanParams = DEFAULT, keys: Sequence[str] = KEYS) -> list[Column]:
    """bounced_<short> / bounced_<long>: some close among the next n bars is >= min gain above this low.

    The gain is increasing in the close, so the best close of the frame decides; a bar with no
    later bar did not bounce.
    """
    w = series_window(keys)
    out = []
    for n in (params.short_horizon, params.long_horizon):
        best = F.max("close").over(w.rowsBetween(1, n))
        out.append(F.coalesce(bounce_gain(best, F.col("low")) >= F.lit(params.min_bounce_pct), F.lit(False)).alias(f"bounced_{n}"))
    return out


def with_bounce_flags(bars: DataFrame, params: ScanParams = DEFAULT, keys: Sequence[str] = KEYS) -> DataFrame:
    return bars.select("*", *bounce_columns(params, keys))


def with_first_crossing(bars: DataFrame, params: ScanParams = DEFAULT, keys: Sequence[str] = KEYS) -> DataFrame:
    """For each horizon n: bounced_n, gain_n (first crossing gain, else best gain) and cross_ts_n.

    The later bars' (ts, gain) pairs are gathered into a short array of at most ``long_horizon``
    entries; the first crossing is the first element passing the threshold.
    """
    w = series_window(keys)
    long_n = params.long_horizon
    steps = F.array(
        *[
            F.struct(
                F.lead("ts", k).over(w).alias("ts"),
                bounce_gain(F.lead("close", k).over(w), F.col("low")).alias("gain"),
            )
            for k in range(1, long_n + 1)
        ]
    )
    staged = bars.select("*", steps.alias("_steps"))
    cols = []
    for n in (params.short_horizon, params.long_horizon):
        window_n = F.filter(F.slice("_steps", 1, n), lambda s: s["ts"].isNotNull())
        crossed = F.filter(window_n, lambda s: s["gain"] >= F.lit(params.min_bounce_pct))
        first = F.try_element_at(crossed, F.lit(1))
        best = F.array_max(F.transform(window_n, lambda s: s["gain"]))
        bounced = F.size(crossed) > 0
        cols += [
            bounced.alias(f"bounced_{n}"),
            F.when(bounced, first["gain"]).otherwise(best).alias(f"gain_{n}"),
            F.when(bounced, first["ts"]).alias(f"cross_ts_{n}"),
        ]
    return staged.select(*[c for c in bars.columns], *cols)
