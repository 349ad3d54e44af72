"""Bars of all intervals, kept up to date as batches of trades arrive, late trades and replays included.

A refresh stores two things as one version: the trades that the table didn't know yet, and the partial bars
of just these trades.  Partial bars keep the order of the trades behind open and close, so
readers merge those of all batches, however late a trade came.  Nothing stored is ever rewritten, and a
refresh that fails half way, or is repeated, changes no bar.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescan.operators.bars import bars_from_partials, partial_bars
from zonescan.sources.price_bars import in_window
from zonescan.sources.trades import ingest_trades, validate
from zonescan.sources.versioned import VersionedTable

BARS, TRADES = "bars", "trades"


def quarterly_cuts(trades: DataFrame) -> list[dt.datetime]:
    """The starts of quarters between the first and the last arrival."""
    first, last = trades.agg(F.min("recv_ts"), F.max("recv_ts")).first()
    if first is None:
        return []
    starts = [dt.datetime(y, m, 1, tzinfo=dt.timezone.utc) for y in range(first.year, last.year + 1) for m in (1, 4, 7, 10)]
    return [s for s in starts if first < s.replace(tzinfo=None) <= last]


def arrival_batches(trades: DataFrame, cuts: list[dt.datetime]) -> list[DataFrame]:
    """The trades in batches by arrival; each cut begins a new batch."""
    bounds = [None, *sorted(cuts), None]
    return [in_window(trades, lo, hi, "recv_ts") for lo, hi in zip(bounds[:-1], bounds[1:])]


class TradeBarTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.versions = spark, VersionedTable(spark, root)

    def refresh(self, batch: DataFrame) -> None:
        """Take up a batch of raw trades that arrived after those of earlier batches."""
        trades = ingest_trades(batch, ["symbol", "ts", "price", "qty"]).drop("recv_ts")
        known = self.versions.read_all(TRADES)
        if known is not None:
            # A replay has the time of its trade, so only that span of the known trades is read.
            first, last = validate(batch).where("reason is null").agg(F.min("ts"), F.max("ts")).first()
            span = F.col("ts").between(F.lit(first).cast("timestamp"), F.lit(last).cast("timestamp"))
            trades = trades.join(known.where(span).select("trade_id"), "trade_id", "left_anti")
        # Sorted files let readers skip what lies outside a span of time.
        new = self.versions.stage(trades.sortWithinPartitions("ts"), TRADES)
        if new.isEmpty():
            return
        self.versions.stage(partial_bars(new), BARS)
        self.versions.record()

    def bars(self) -> DataFrame:
        """``symbol, interval, bar_ts`` and the bar's values, of every interval; no rows before the first trade."""
        parts = self.versions.read_all(BARS)
        if parts is None:
            none = "trade_id bigint, symbol string, ts timestamp, price double, qty bigint"
            parts = partial_bars(self.spark.createDataFrame([], none))
        made = [
            bars.select("symbol", F.lit(interval).alias("interval"), "bar_ts", "open", "high", "low", "close", "vol", "n_trades")
            for interval, bars in bars_from_partials(parts).items()
        ]
        return reduce(DataFrame.unionByName, made)
