"""Bar building: OHLC bars from clean trades, and weekly bars from daily bars.

Both are one grouped aggregation on (symbol, bar start).  ``min_by``/``max_by`` on a total order
give open and close without sorting, and every aggregate combines map-side, so a symbol holding a
large share of all trades is pre-reduced to one row per bar and map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescan.functions.text import floor_ts, utc_date
from zonescan.params import INTERVALS


def trade_order() -> Column:
    """Order of trades by (ts, trade_id) as one number, which hash aggregation can hold, unlike a struct."""
    micros = F.unix_micros("ts").cast("decimal(18,0)") * F.lit("1" + "0" * 19).cast("decimal(20,0)")
    return (micros + F.col("trade_id").cast("decimal(19,0)")).cast("decimal(38,0)")


def build_bars(clean_trades: DataFrame, interval: str) -> DataFrame:
    """OHLC bars of ``interval`` (15m, 1h, 1d, 1wk) from clean trades.

    Bars start at epoch-aligned 15-minute, hour and day boundaries and at Monday 00:00 UTC for
    weeks.  Trades are ordered by (ts, trade_id), which is total, for open and close.  Intervals
    without trades produce no row.
    """
    if interval not in INTERVALS:
        raise ValueError(f"unknown interval {interval!r}")
    order = trade_order()
    return (
        clean_trades.select("symbol", "ts", "trade_id", "price", "qty", floor_ts(F.col("ts"), interval).alias("bar_ts"))
        .groupBy("symbol", "bar_ts")
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.sum("qty").cast("double").alias("vol"),
            F.count(F.lit(1)).alias("n_trades"),
        )
    )


def partial_bars(clean_trades: DataFrame) -> DataFrame:
    """15-minute bars that can still be merged: with the order of the trades that gave open and close."""
    trades = clean_trades.select(
        "symbol", floor_ts(F.col("ts"), "15m").alias("bar_ts"), F.col("price").alias("open"), F.col("price").alias("high"), F.col("price").alias("low"),
        F.col("price").alias("close"), F.col("qty").alias("qty"), F.lit(1).cast("bigint").alias("n_trades"),
        trade_order().alias("first"), trade_order().alias("last"),
    )
    return trades.groupBy("symbol", "bar_ts").agg(*_merged(), F.sum("qty").alias("qty"), F.min("first").alias("first"), F.max("last").alias("last"))


def _merged() -> list[Column]:
    return [
        F.min_by("open", "first").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "last").alias("close"),
        F.sum("n_trades").alias("n_trades"),
    ]


def bars_from_partials(parts: DataFrame) -> dict[str, DataFrame]:
    """Finished bars of every interval from partial bars, in any number and order.

    The partial bars are dealt by symbol and week once, which serves all intervals, as none crosses a week.
    """
    dealt = parts.withColumn("week", floor_ts(F.col("bar_ts"), "1wk")).repartition("symbol", "week")
    return {
        interval: dealt.groupBy("symbol", "week", floor_ts(F.col("bar_ts"), interval).alias("start"))
        .agg(*_merged(), F.sum("qty").cast("double").alias("vol"))
        .select("symbol", F.col("start").alias("bar_ts"), "open", "high", "low", "close", "vol", "n_trades")
        for interval in INTERVALS
    }


def bars_as_series(bars: DataFrame) -> DataFrame:
    """Trade-built bars in the shape the scanners read (``ts`` instead of ``bar_ts``)."""
    return bars.select("symbol", F.col("bar_ts").alias("ts"), "open", "high", "low", "close", "vol")


def weekly_from_daily(daily: DataFrame) -> DataFrame:
    """Monday-based weekly bars from clean daily bars (``ts`` = day start)."""
    return (
        daily.select("symbol", "ts", "open", "high", "low", "close", "vol", floor_ts(F.col("ts"), "1wk").alias("week_ts"))
        .groupBy("symbol", "week_ts")
        .agg(
            F.min_by("open", F.col("ts")).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", F.col("ts")).alias("close"),
            F.sum("vol").alias("vol"),
            F.count(F.lit(1)).alias("days"),
        )
    )


def write_bars(bars: DataFrame, path: str) -> None:
    """Store trade-built bars partitioned by UTC date; overwriting makes a re-run idempotent.

    Rows are dealt by ranges of date and symbol, so the number of files follows the data and a day
    with very many bars is split.
    """
    (
        bars.withColumn("bar_date", utc_date(F.col("bar_ts")))
        .repartitionByRange("bar_date", "symbol")
        .sortWithinPartitions("bar_date", "symbol", "bar_ts")
        .write.mode("overwrite")
        .partitionBy("bar_date")
        .parquet(path)
    )
