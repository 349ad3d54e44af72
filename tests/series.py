"""Small bar series for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

BAR_DDL = "symbol string, ts timestamp, open double, high double, low double, close double, vol double"

MONDAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def week(i: int) -> dt.datetime:
    """Monday of the i-th week after 2024-01-01 (naive UTC, as Spark returns it)."""
    return (MONDAY + dt.timedelta(weeks=i)).replace(tzinfo=None)


def make_bars(spark: SparkSession, rows, symbol: str = "AAA") -> DataFrame:
    """Weekly bars from (open, high, low, close) tuples, one week apart, in the given order."""
    data = [(symbol, week(i), float(o), float(h), float(lo), float(c), 1000.0) for i, (o, h, lo, c) in enumerate(rows)]
    return spark.createDataFrame(data, BAR_DDL)


def by_ts(df: DataFrame, *cols: str) -> list:
    """Rows ordered by (symbol, ts) as plain tuples of the chosen columns."""
    return [tuple(r) for r in df.orderBy("symbol", "ts").select(*cols).collect()]
