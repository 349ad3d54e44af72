"""Price-range join: match points (bar lows, trade prices) to price ranges (zones) of the same symbol.

A plain equi-join on symbol with a ``lo <= v <= hi`` residual compares every point of a symbol with
every range of that symbol, so a symbol holding a large share of the points would put all of them
against all of its ranges in one task.  Here the price axis is cut into log-spaced buckets: each
range is exploded into the few buckets it overlaps, each point gets its single bucket, and the
join key is (symbol, bucket).  Only points in overlapping buckets are compared, a hot symbol is
spread over many join keys, and every matching pair is produced exactly once because a point
lies in one bucket.

The bucket function is monotone, so ``lo <= v <= hi`` implies ``b(lo) <= b(v) <= b(hi)``: no match is
lost.  Bucket numbers are clamped to a fixed span on both sides (non-positive prices fall in the
lowest bucket, infinite ones in the highest), which keeps that property for any input and bounds
the explosion of degenerate ranges.  NaN bounds match nothing.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescan.operators.joins import broadcast_if_small


DEFAULT_STEP = 0.05
_MIN_PRICE = 1e-6
_MAX_PRICE = 1e12


def _bucket_fn(step: float):
    log_step = math.log1p(step)
    b_min = math.floor(math.log(_MIN_PRICE) / log_step)
    b_max = math.floor(math.log(_MAX_PRICE) / log_step)

    def bucket(x: Column) -> Column:
        raw = F.floor(F.log(F.least(F.greatest(x, F.lit(_MIN_PRICE)), F.lit(_MAX_PRICE))) / F.lit(log_step))
        return (
            F.when(x.isNull() | F.isnan(x), F.lit(None).cast("long"))
            .when(x <= F.lit(_MIN_PRICE), F.lit(b_min).cast("long"))
            .when(x >= F.lit(_MAX_PRICE), F.lit(b_max).cast("long"))
            .otherwise(F.least(F.greatest(raw, F.lit(b_min)), F.lit(b_max)).cast("long"))
        )

    return bucket


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    value: str,
    lo: str,
    hi: str,
    step: float = DEFAULT_STEP,
    broadcast_max_rows: int | None = None,
) -> DataFrame:
    """Inner join of ``points`` and ``ranges`` on ``keys`` where ``ranges.lo <= points.value <= ranges.hi``.

    Column names other than ``keys`` must not clash between the two sides.  The result has the
    columns of both sides (keys once).  With ``broadcast_max_rows``, the bucketed ranges are
    broadcast when a count shows at most that many rows, so the points are not shuffled at all
    (meant for a few zones against very many trades); larger range tables are shuffle-joined.
    """
    bucket = _bucket_fn(step)
    lo_c, hi_c = F.col(lo), F.col(hi)
    valid = lo_c.isNotNull() & hi_c.isNotNull() & ~F.isnan(lo_c) & ~F.isnan(hi_c) & (lo_c <= hi_c)
    exploded = ranges.filter(valid).withColumn(
        "_bucket", F.explode(F.sequence(bucket(lo_c), bucket(hi_c)))
    )
    if broadcast_max_rows is not None:
        exploded = broadcast_if_small(exploded, broadcast_max_rows)
    bucketed = points.withColumn("_bucket", bucket(F.col(value))).filter(F.col("_bucket").isNotNull())
    joined = bucketed.join(exploded, [*keys, "_bucket"], "inner")
    v = F.col(value)
    return joined.filter((lo_c <= v) & (v <= hi_c)).drop("_bucket")


def overlap_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_range: tuple[str, str], right_range: tuple[str, str], step: float = DEFAULT_STEP
) -> DataFrame:
    """Inner join of price ranges that share at least one price, equal edges included.

    Both sides go to every price bucket they reach into.  A pair is made only in the bucket where the
    prices that it shares begin, so it comes once however many buckets it has in common.  Column names
    other than ``keys`` must not clash; ranges without both bounds, or with the low above the high, match
    nothing.
    """
    bucket = _bucket_fn(step)
    sides = []
    for side, (lo, hi) in ((left, left_range), (right, right_range)):
        lo_c, hi_c = F.col(lo), F.col(hi)
        whole = side.filter(lo_c.isNotNull() & hi_c.isNotNull() & ~F.isnan(lo_c) & ~F.isnan(hi_c) & (lo_c <= hi_c))
        sides.append(whole.withColumn("_bucket", F.explode(F.sequence(bucket(lo_c), bucket(hi_c)))))
    (lo1, hi1), (lo2, hi2) = left_range, right_range
    met = sides[0].join(sides[1], [*keys, "_bucket"]).filter((F.col(lo1) <= F.col(hi2)) & (F.col(lo2) <= F.col(hi1)))
    return met.filter(F.col("_bucket") == bucket(F.greatest(lo1, lo2))).drop("_bucket")


def time_bucket(width_micros: int):
    """Bucket function for timestamps: whole ``width_micros`` steps since the epoch."""

    def bucket(ts: Column) -> Column:
        m = F.unix_micros(ts)
        return ((m - F.pmod(m, F.lit(width_micros))) / F.lit(width_micros)).cast("long")

    return bucket


def interval_lookup(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    value: str,
    start: str,
    end: str,
    width_micros: int,
    how: str = "inner",
) -> DataFrame:
    """Join of ``points`` to ``intervals`` of the same keys with ``start < value <= end``.

    Intervals are bucketed by time (each exploded over the buckets it spans, which is one or two
    for consecutive bars) and points by their single bucket, so the join key is (keys, bucket)
    and no point meets intervals outside its bucket.  When the intervals of a key do not overlap,
    each point matches at most one interval: an as-of lookup without a window over the points.
    ``how='left'`` keeps points without an interval (interval columns NULL).
    """
    bucket = time_bucket(width_micros)
    exploded = intervals.filter(F.col(start) < F.col(end)).withColumn(
        "_bucket", F.explode(F.sequence(bucket(F.col(start)), bucket(F.col(end))))
    )
    p = points.withColumn("_bucket", bucket(F.col(value))).alias("_p")
    i = exploded.alias("_i")
    cond = F.col("_p._bucket") == F.col("_i._bucket")
    for k in keys:
        cond = cond & (F.col(f"_p.{k}") == F.col(f"_i.{k}"))
    cond = cond & (F.col(f"_i.{start}") < F.col(f"_p.{value}")) & (F.col(f"_p.{value}") <= F.col(f"_i.{end}"))
    joined = p.join(i, cond, how)
    other = [c for c in intervals.columns if c not in keys]
    return joined.select("_p.*", *[F.col(f"_i.{c}") for c in other]).drop("_bucket")
