"""A stored table of reported weekly zones, kept up to date as the provider's bars arrive.

A refresh merges a batch of fetched bars, finds the symbols whose usable weekly bars differ from before,
scans only those and replaces their zones.  Bars and zones are parts of one version of the table, so a
refresh that fails half way leaves both as they were, and repeating a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescan.operators.joins import broadcast_if_small
from zonescan.params import DEFAULT, ScanParams
from zonescan.plans.report import proximity_rows
from zonescan.sources.price_bars import PRICES, clean_bars
from zonescan.sources.upsert import merge_bars
from zonescan.sources.versioned import VersionedTable

BARS, ZONES = "bars", "zones"
INTERVAL = "1wk"


def changed_symbols(before: DataFrame | None, after: DataFrame, batch: DataFrame) -> DataFrame:
    """Symbols of the batch whose usable weekly bars have other times or prices after it than before.

    A bar that both states have counts once in each, so its counts cancel out.
    """
    touched = broadcast_if_small(batch.where(F.col("interval") == INTERVAL).select("symbol").distinct())
    states = [(after, 1)] + ([] if before is None else [(before, -1)])
    rows = None
    for bars, sign in states:
        own = clean_bars(bars, INTERVAL).join(touched, "symbol", "left_semi").select("symbol", "ts", *PRICES, F.lit(sign).alias("sign"))
        rows = own if rows is None else rows.unionByName(own)
    differing = rows.groupBy("symbol", "ts", *PRICES).agg(F.sum("sign").alias("sign")).where("sign != 0")
    return differing.select("symbol").distinct()


class ZoneTable:
    def __init__(self, spark: SparkSession, root: str, params: ScanParams = DEFAULT):
        self.versions, self.params = VersionedTable(spark, root), params
        self.spark = spark

    def zones(self) -> DataFrame:
        """The reported zones of all symbols, as of the last refresh; no rows before the first."""
        stored = self.versions.read(ZONES)
        return proximity_rows(_no_bars(self.spark), self.params) if stored is None else stored

    def refresh(self, batch: DataFrame) -> int:
        """Take up a batch of fetched bars; returns the number of the table's new version."""
        before, zones = self.versions.read(BARS), self.versions.read(ZONES)
        after = self.versions.stage(merge_bars(before, batch), BARS)
        changed = broadcast_if_small(changed_symbols(before, after, batch))
        scanned = proximity_rows(clean_bars(after, INTERVAL).join(changed, "symbol", "left_semi"), self.params)
        if zones is not None:
            kept = zones.join(changed.withColumnRenamed("symbol", "stock"), "stock", "left_anti")
            scanned = scanned.unionByName(kept)
        self.versions.stage(scanned, ZONES)
        return self.versions.record()


def _no_bars(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "symbol string, ts timestamp, open double, high double, low double, close double")
