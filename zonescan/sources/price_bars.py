"""Provider bars: pick the latest fetch of every bar, keep the complete ones, quarantine the rest.

A bar key is (symbol, interval, bar_ts).  The provider may deliver a key several times (revisions
with a later ``fetched_at``, plus exact copies).  The latest version is found with a grouped
``max_by`` rather than a ranking window: the aggregate combines map-side, so a key that was
fetched millions of times still ships one partial row per map task instead of all its copies
landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonescan.params import INTERVALS

KEY = ["symbol", "interval", "bar_ts"]
_VALUES = ["open", "high", "low", "close", "volume", "fetched_at"]
PRICES = ["open", "high", "low", "close"]

CLEAN_BARS_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("vol", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)


def _check_interval(interval: str | None) -> None:
    if interval is not None and interval not in ("1d", "1wk"):
        if interval in INTERVALS:
            raise ValueError(f"provider bars come as 1d or 1wk, not {interval!r}; build {interval} bars from trades")
        raise ValueError(f"unknown interval {interval!r}")


# Provider column names (any case) and the bar-table names they map to.
PROVIDER_COLUMNS = {
    "date": "bar_ts",
    "datetime": "bar_ts",
    "open": "open",
    "high": "high",
    "low": "low",
    "close": "close",
    "volume": "volume",
}


def _number(value: Column, kind: str, name: str, strict: bool) -> Column:
    number = value.try_cast(kind)
    if not strict:
        return number
    text = F.concat(F.lit(f"{name} is not a number: "), value.cast("string"))
    return F.when(value.isNotNull() & number.isNull(), F.raise_error(text).cast(kind)).otherwise(number)


def normalise_provider_columns(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Provider bars with the bar-table column names and types.

    ``Date``/``Datetime`` (any case) become ``bar_ts``; ``Open``, ``High``, ``Low``, ``Close`` and
    ``Volume`` become lower case.  Prices are coerced to double and the volume to bigint with
    ``try_cast``, so a value that is not a number becomes NULL (and the bar is then quarantined by
    ``clean_bars``) instead of failing the job.  With ``strict`` such a value is an error.  Other
    columns are kept as they are.
    """
    cols = []
    for name in raw.columns:
        target = PROVIDER_COLUMNS.get(name.lower(), name)
        c = F.col(f"`{name}`")
        if target in PRICES:
            c = _number(c, "double", target, strict)
        elif target == "volume":  # text such as 1000.0 is a whole number too
            c = _number(c, "decimal(38,6)", target, strict).try_cast("bigint")
        elif target == "bar_ts":
            c = c.try_cast("timestamp")
        cols.append(c.alias(target))
    return raw.select(cols)


def in_window(bars: DataFrame, start=None, end=None, column: str = "bar_ts") -> DataFrame:
    """Rows with ``start <= column < end`` (either bound optional): a scan's history window.

    Both bounds are arguments, never the current time, so a run can be repeated exactly.
    """
    if start is not None:
        bars = bars.filter(F.col(column) >= F.lit(start))
    if end is not None:
        bars = bars.filter(F.col(column) < F.lit(end))
    return bars


def latest_versions(price_bars: DataFrame, interval: str | None = None, start=None, end=None) -> DataFrame:
    """One row per bar key with the values of its latest fetch and a ``problem`` column.

    ``problem`` is NULL for a usable bar, 'missing' when a price or the volume is NULL/NaN, and
    'nonpositive' when a price is <= 0.  ``interval`` (1d/1wk) and the ``[start, end)`` window of
    bar times are applied before the aggregation so that they reach the Parquet scan.
    """
    _check_interval(interval)
    bars = in_window(price_bars, start, end)
    if interval is not None:
        bars = bars.filter(F.col("interval") == F.lit(interval))
    latest = bars.groupBy(*KEY).agg(
        F.max_by(F.struct(*_VALUES), F.col("fetched_at")).alias("v")
    )
    missing = F.lit(False)
    for c in PRICES:
        missing = missing | F.col(f"v.{c}").isNull() | F.isnan(F.col(f"v.{c}"))
    missing = missing | F.col("v.volume").isNull()
    nonpositive = F.lit(False)
    for c in PRICES:
        nonpositive = nonpositive | (F.col(f"v.{c}") <= 0)
    problem = F.when(missing, F.lit("missing")).when(nonpositive, F.lit("nonpositive"))
    return latest.select(*KEY, *[F.col(f"v.{c}").alias(c) for c in _VALUES], problem.alias("problem"))


def clean_bars(price_bars: DataFrame, interval: str | None = None, start=None, end=None) -> DataFrame:
    """Usable bars: the latest fetch of each key when it is complete and all prices are > 0.

    An older complete version never replaces an incomplete latest one.  Columns follow
    ``CLEAN_BARS_SCHEMA`` (``ts`` = bar start, ``vol`` = volume as double).  ``start``/``end``
    limit the history to bars with ``start <= ts < end``.
    """
    if any(c not in price_bars.columns for c in KEY + PRICES + ["fetched_at"]):
        return price_bars.sparkSession.createDataFrame([], CLEAN_BARS_SCHEMA)
    v = latest_versions(price_bars, interval, start, end)
    return v.filter(F.col("problem").isNull()).select(
        "symbol",
        "interval",
        F.col("bar_ts").alias("ts"),
        *PRICES,
        F.col("volume").cast("double").alias("vol"),
        "fetched_at",
    )


def bar_quarantine(price_bars: DataFrame, interval: str | None = None) -> DataFrame:
    """Bar keys whose latest fetch is unusable, with the reason ('missing' or 'nonpositive')."""
    v = latest_versions(price_bars, interval)
    return v.filter(F.col("problem").isNotNull()).select(
        "symbol", "interval", F.col("bar_ts").alias("ts"), F.col("problem").alias("reason"), "fetched_at"
    )


def symbol_bar_coverage(price_bars: DataFrame) -> DataFrame:
    """Per (symbol, interval): span of clean bars, clean / dropped / revised keys, duplicate rows.

    Three aggregation levels, all map-side combinable: rows -> distinct rows -> keys ->
    (symbol, interval).  Exact copies collapse in the first level.
    """
    distinct_rows = price_bars.groupBy(*KEY, *_VALUES).agg(F.count(F.lit(1)).alias("n"))
    keyed = distinct_rows.groupBy(*KEY).agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("fetched_at").alias("fetches"),
        F.max_by(F.struct(*_VALUES), F.col("fetched_at")).alias("v"),
    )
    missing = F.lit(False)
    for c in PRICES:
        missing = missing | F.col(f"v.{c}").isNull() | F.isnan(F.col(f"v.{c}"))
    missing = missing | F.col("v.volume").isNull()
    nonpositive = F.lit(False)
    for c in PRICES:
        nonpositive = nonpositive | (F.col(f"v.{c}") <= 0)
    usable = ~(missing | F.coalesce(nonpositive, F.lit(False)))
    keyed = keyed.withColumn("usable", usable)
    return keyed.groupBy("symbol", "interval").agg(
        F.min(F.when(F.col("usable"), F.col("bar_ts"))).alias("first_ts"),
        F.max(F.when(F.col("usable"), F.col("bar_ts"))).alias("last_ts"),
        F.count(F.when(F.col("usable"), F.lit(1))).alias("clean"),
        F.count(F.when(~F.col("usable"), F.lit(1))).alias("dropped"),
        F.count(F.when(F.col("fetches") > 1, F.lit(1))).alias("revised"),
        F.sum(F.col("rows") - F.col("distinct_rows")).cast("long").alias("duplicate_rows"),
    )


def write_clean_bars(bars: DataFrame, path: str) -> None:
    """Store clean bars partitioned by interval (each scan then reads one interval's files)."""
    bars.write.mode("overwrite").partitionBy("interval").parquet(path)
