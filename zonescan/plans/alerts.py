"""Zone-touch alerts: the first trade that printed inside a reported zone, live or in a replay of past reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescan.functions.text import MICROS_PER_DAY, MICROS_PER_WEEK, shift_ts
from zonescan.operators.range_join import range_join

# A weekly zone is known once its week has closed: touches count from 7 days after the zone bar.
TOUCH_DELAY_MICROS = 7 * MICROS_PER_DAY
# Bucketed zone ranges up to this many rows (about 50 bytes each) are broadcast to the trades.
ZONE_BROADCAST_ROWS = 1_000_000


def alert_zones(reported: DataFrame) -> DataFrame:
    """The zone table alerts watch: (symbol, zone_ts, zone_low, zone_high), unrounded."""
    return reported.select("symbol", "zone_ts", "zone_low", "zone_high")


def touching_trades(zones: DataFrame, clean_trades: DataFrame) -> DataFrame:
    """Trades of the zone's symbol priced inside the zone, at least a week after the zone bar.

    The price condition is a bucketed range join: the zone side is broadcast when a count bounds
    it, so trades are not shuffled; otherwise a symbol with a large share of all trades is split
    over many (symbol, price bucket) keys, and only trades near a zone are compared.
    """
    ranges = zones.select(
        "symbol", "zone_ts", F.col("zone_low").alias("_lo"), F.col("zone_high").alias("_hi")
    )
    points = clean_trades.select("symbol", "trade_id", "ts", "price", "recv_ts")
    hits = range_join(points, ranges, ["symbol"], "price", "_lo", "_hi", broadcast_max_rows=ZONE_BROADCAST_ROWS)
    return hits.filter(F.col("ts") >= shift_ts(F.col("zone_ts"), TOUCH_DELAY_MICROS)).select(
        "symbol", "zone_ts", F.col("_lo").alias("zone_low"), F.col("_hi").alias("zone_high"), "trade_id", "ts", "price", "recv_ts"
    )


def zone_touch_alerts(zones: DataFrame, clean_trades: DataFrame) -> DataFrame:
    """Per zone with a touch: the first touching trade by (ts, trade_id) and the number of touches."""
    hits = touching_trades(zones, clean_trades)
    first = hits.groupBy("symbol", "zone_ts", "zone_low", "zone_high").agg(
        F.min_by(F.struct("trade_id", "ts", "price"), F.struct("ts", "trade_id")).alias("t"),
        F.count(F.lit(1)).alias("touches"),
    )
    return first.select(
        "symbol", "zone_ts", "zone_low", "zone_high", "t.trade_id", "t.ts", "t.price", "touches"
    )


def trades_in_force(reports: DataFrame, clean_trades: DataFrame) -> DataFrame:
    """Trades inside a zone while the weekly report that listed it was the latest one.

    ``reports`` has ``as_of``, the newest bar of each report, with ``symbol, zone_ts, zone_low, zone_high``.  That
    bar's week must close first, so a report is in force from 7 to 14 days after it.  Zones and trades
    meet by symbol, week and price bucket, so a trade isn't compared with the reports of other weeks.
    """
    week = lambda micros: F.floor(micros / F.lit(MICROS_PER_WEEK))
    begins = F.unix_micros("as_of") + MICROS_PER_WEEK
    ranges = reports.select(
        "as_of", "symbol", "zone_ts", "zone_low", "zone_high",
        F.explode(F.sequence(week(begins), week(begins + MICROS_PER_WEEK - 1))).alias("week"),
    )
    points = clean_trades.select("symbol", "trade_id", "ts", "price", week(F.unix_micros("ts")).alias("week"))
    hits = range_join(points, ranges, ["symbol", "week"], "price", "zone_low", "zone_high", broadcast_max_rows=ZONE_BROADCAST_ROWS)
    since = F.unix_micros("ts") - begins
    return hits.where((since >= 0) & (since < MICROS_PER_WEEK)).drop("week")


def replay_zone_alerts(reports: DataFrame, clean_trades: DataFrame) -> DataFrame:
    """Per report and zone with a touch while in force: the first trade by (ts, trade_id) and the number of touches."""
    alerts = trades_in_force(reports, clean_trades).groupBy("as_of", "symbol", "zone_ts", "zone_low", "zone_high").agg(
        F.min(F.struct("ts", "trade_id", "price")).alias("t"), F.count("*").alias("touches")
    )
    return alerts.select("as_of", "symbol", "zone_ts", "zone_low", "zone_high", "t.trade_id", "t.ts", "t.price", "touches")
