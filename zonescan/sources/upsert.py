"""Merging fetched provider bars into a bar table: each bar keeps its most recent fetch.

The stored table carries, per bar key, the values of the latest fetch and the set of fetch times
seen.  A merge unions the stored rows with a batch and aggregates per key (``max_by`` on the fetch
time, ``array_union`` of the fetch-time sets), so merging is order-free and idempotent: repeating a
batch, splitting the input differently or shuffling rows inside a batch gives the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescan.sources.price_bars import in_window
from zonescan.sources.versioned import VersionedTable

KEY = ["symbol", "interval", "bar_ts"]
VALUES = ["open", "high", "low", "close", "volume", "fetched_at"]


def _as_stored(batch: DataFrame) -> DataFrame:
    return batch.select(*KEY, *VALUES, F.array("fetched_at").alias("fetches"))


def merge_bars(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Stored rows merged with a batch of fetched bars (stored layout: values + ``fetches``)."""
    rows = _as_stored(batch) if stored is None else stored.unionByName(_as_stored(batch))
    merged = rows.groupBy(*KEY).agg(
        F.max_by(F.struct(*VALUES), F.col("fetched_at")).alias("v"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("fetches")))).alias("fetches"),
    )
    return merged.select(*KEY, *[F.col(f"v.{c}").alias(c) for c in VALUES], "fetches")


def published(stored: DataFrame) -> DataFrame:
    """The bar table as users read it: latest values and the number of distinct fetches."""
    return stored.select(*KEY, *VALUES, F.size("fetches").cast("long").alias("versions"))


def fetch_batches(price_bars: DataFrame, cuts: list[dt.datetime]) -> list[DataFrame]:
    """The bars in batches by fetch time; each cut begins a new batch."""
    bounds = [None, *sorted(cuts), None]
    return [in_window(price_bars, lo, hi, "fetched_at") for lo, hi in zip(bounds[:-1], bounds[1:])]


def yearly_cuts(price_bars: DataFrame) -> list[dt.datetime]:
    """The new years between the first and the last fetch."""
    first, last = price_bars.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    return [] if first is None else [dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc) for y in range(first.year + 1, last.year + 1)]


def merge_price_bars_in_batches(
    spark: SparkSession, price_bars: DataFrame, cuts: list[dt.datetime], root: str
) -> DataFrame:
    """Merge ``price_bars`` into the versioned table at ``root`` batch by batch (split at ``cuts``).

    Each batch is one committed version, so a failure leaves the table at the last whole batch.
    """
    table = VersionedTable(spark, root)
    for batch in fetch_batches(price_bars, cuts):
        table.commit(merge_bars(table.read(), batch))
    stored = table.read()
    if stored is None:
        return spark.createDataFrame([], "symbol string, interval string, bar_ts timestamp, open double, high double, "
                                     "low double, close double, volume bigint, fetched_at timestamp, versions bigint")
    return published(stored)
