"""Proximity reports and the analyses built on them.

A proximity report lists, for an index's members, the fresh followed-through demand zones with a
positive gain since entry, nearest the current price first, with the bounce likelihood from the
zone backtest.  All symbols are scanned in one plan; an index only filters the bars up front.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescan.functions.candles import distance_to_zone, pct_from_zone
from zonescan.functions.numbers import round_even
from zonescan.operators.joins import broadcast_if_small
from zonescan.operators.range_join import overlap_join
from zonescan.operators.scan import annotate
from zonescan.params import DEFAULT, ScanParams
from zonescan.plans.zones import reported_zones, score_annotated
from zonescan.sources.members import members_of, require_index

REPORT_COLUMNS = [
    "stock",
    "zone_ts",
    "current_price",
    "zone_low",
    "zone_high",
    "pct_away",
    "status",
    "base_body_pct",
    "likelihood_to_bounce_pct",
]
REPORT_ORDER = ["pct_away", "stock", "zone_ts"]


def status_label(pct_away):
    """'IN ZONE' when the distance (already rounded to one decimal) is 0, else e.g. '12.3% away'.

    The value is the double nearest a one-decimal number, so plain formatting is exact here.
    """
    return F.when(pct_away == 0, F.lit("IN ZONE")).otherwise(F.concat(F.format_string("%.1f", pct_away), F.lit("% away")))


def format_report(zones: DataFrame) -> DataFrame:
    """Report rows from reported zones: prices to 2 decimals, status label, likelihood."""
    pct = F.col("pct_from_zone")
    return zones.select(
        F.col("symbol").alias("stock"),
        "zone_ts",
        round_even(F.col("current_price"), 2).alias("current_price"),
        round_even(F.col("zone_low"), 2).alias("zone_low"),
        round_even(F.col("zone_high"), 2).alias("zone_high"),
        pct.alias("pct_away"),
        status_label(pct).alias("status"),
        "base_body_pct",
        F.col("likelihood").alias("likelihood_to_bounce_pct"),
    )


def proximity_rows(bars: DataFrame, params: ScanParams = DEFAULT, interval: str = "1wk") -> DataFrame:
    """Report rows for every symbol of ``bars`` (no index filter)."""
    return format_report(reported_zones(bars, params, interval))


def proximity_report(
    bars: DataFrame,
    resolved_members: DataFrame,
    index_catalog: DataFrame,
    index_key: str,
    params: ScanParams = DEFAULT,
    interval: str = "1wk",
) -> DataFrame:
    """The proximity report of one index; an index missing from the catalog is an error."""
    require_index(index_catalog, index_key)
    members = broadcast_if_small(members_of(resolved_members, index_key))
    return proximity_rows(bars.join(members, "symbol", "left_semi"), params, interval)


def report_all_indexes(bars: DataFrame, resolved_members: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    """Weekly report rows of every index with members, computed in one scan of all member symbols.

    Scan results depend only on the symbol's own bars, so each symbol is scanned once and its
    rows are repeated for every index that lists it.
    """
    pairs = resolved_members.select("index_key", F.col("symbol").alias("stock")).distinct()
    symbols = broadcast_if_small(resolved_members.select("symbol").distinct())
    rows = proximity_rows(bars.join(symbols, "symbol", "left_semi"), params)
    return pairs.join(rows, "stock", "inner").select("index_key", *REPORT_COLUMNS)


def index_zone_summary(resolved_members: DataFrame, bars: DataFrame, all_reports: DataFrame) -> DataFrame:
    """Per index: member list source, members, members with bars, report rows, rows in zone, median distance."""
    symbols_with_bars = bars.select("symbol").distinct().withColumn("has_bars", F.lit(True))
    members = (
        resolved_members.select("index_key", "source", "symbol")
        .distinct()
        .join(symbols_with_bars, "symbol", "left")
        .groupBy("index_key")
        .agg(
            F.first("source").alias("source"),
            F.count_distinct("symbol").alias("members"),
            F.count_distinct(F.when(F.col("has_bars"), F.col("symbol"))).alias("with_bars"),
        )
    )
    zones = all_reports.groupBy("index_key").agg(
        F.count(F.lit(1)).alias("zones"),
        F.count(F.when(F.col("status") == "IN ZONE", F.lit(1))).alias("in_zone"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY pct_away)").alias("median_pct_away"),
    )
    return members.join(zones, "index_key", "left").select(
        "index_key",
        "source",
        "members",
        "with_bars",
        F.coalesce(F.col("zones"), F.lit(0)).cast("long").alias("zones"),
        F.coalesce(F.col("in_zone"), F.lit(0)).cast("long").alias("in_zone"),
        F.col("median_pct_away").cast("double").alias("median_pct_away"),
    )


def zone_funnel(bars: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    """Per symbol: how many bars pass each stage from leg-out to reported zone."""
    a = annotate(bars, params)
    counts = a.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count(F.when(F.col("is_leg_out"), F.lit(1))).alias("leg_outs"),
        F.count(F.when(F.col("is_possible_dz"), F.lit(1))).alias("possible"),
        F.count(F.when(F.col("is_dz"), F.lit(1))).alias("demand"),
        F.count(F.when(F.col("is_good"), F.lit(1))).alias("good"),
        F.count(F.when(F.col("is_good") & F.col("is_fresh"), F.lit(1))).alias("fresh"),
        F.count(F.when(F.col("is_good") & (F.col("follow_through") == "Y"), F.lit(1))).alias("followed"),
    )
    reported = reported_zones(bars, params).groupBy("symbol").agg(F.count(F.lit(1)).alias("reported"))
    return counts.join(reported, "symbol", "left").select(
        *[F.col(c).cast("long").alias(c) if c != "symbol" else F.col(c) for c in counts.columns],
        F.coalesce(F.col("reported"), F.lit(0)).cast("long").alias("reported"),
    )


def bounce_rate_by_base_body(bars: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    """Pooled bounce rates of backtested zones by base body size bucket (0, 10, ..., 100 %)."""
    from zonescan.plans.zones import backtested_zones

    z = backtested_zones(bars, params).withColumn(
        "bucket", (F.floor(F.col("base_body_pct") / 10) * 10).cast("int")
    )
    agg = z.filter(F.col("bucket").isNotNull()).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("zones"),
        F.sum("entries").cast("long").alias("entries"),
        F.sum("bounced_1m").cast("long").alias("bounced_1m"),
        F.sum("bounced_2m").cast("long").alias("bounced_2m"),
        F.avg("likelihood").alias("mean_likelihood"),
    )
    n = F.col("entries")
    return agg.select(
        "bucket",
        "zones",
        "entries",
        "bounced_1m",
        "bounced_2m",
        F.when(n > 0, F.col("bounced_1m") / n * 100).alias("rate_1m"),
        F.when(n > 0, F.col("bounced_2m") / n * 100).alias("rate_2m"),
        "mean_likelihood",
    )


GREEN_GRID = (1.5, 1.7, 2.0, 2.5)
RED_GRID = (1.5, 2.0, 2.5)


def leg_multiple_sweep(
    bars: DataFrame,
    params: ScanParams = DEFAULT,
    green_grid: tuple[float, ...] = GREEN_GRID,
    red_grid: tuple[float, ...] = RED_GRID,
) -> DataFrame:
    """Zone counts and pooled bounce rates of the scan under a grid of leg multiples.

    Every bar is repeated once per grid point (the grid is a fixed parameter, so the work is the
    grid size times one scan) and the series windows are keyed by (grid point, symbol): all grid
    points run in the same stages of one plan.
    """
    grid = [(g, r) for g in green_grid for r in red_grid]
    points = F.array(*[F.struct(F.lit(g).alias("green_multiple"), F.lit(r).alias("red_multiple")) for g, r in grid])
    repeated = bars.select("*", F.explode(points).alias("_g")).select(
        "*", F.col("_g.green_multiple").alias("green_multiple"), F.col("_g.red_multiple").alias("red_multiple")
    ).drop("_g")
    keys = ("green_multiple", "red_multiple", "symbol")
    a = annotate(
        repeated, params, keys=keys, leg_multiples=(F.col("green_multiple"), F.col("red_multiple"))
    )
    scored = score_annotated(a, params, series_keys=keys)
    per_point = scored.groupBy("green_multiple", "red_multiple").agg(
        F.count(F.lit(1)).alias("zones"),
        F.sum("entries").cast("long").alias("entries"),
        F.sum("bounced_1m").alias("b1"),
        F.sum("bounced_2m").alias("b2"),
        F.avg("likelihood").alias("mean_likelihood"),
    )
    spark = bars.sparkSession
    all_points = spark.createDataFrame(grid, "green_multiple double, red_multiple double")
    n = F.col("entries")
    return all_points.join(per_point, ["green_multiple", "red_multiple"], "left").select(
        "green_multiple",
        "red_multiple",
        F.coalesce(F.col("zones"), F.lit(0)).cast("long").alias("zones"),
        F.coalesce(n, F.lit(0)).cast("long").alias("entries"),
        F.when(n > 0, F.col("b1") / n * 100).alias("rate_1m"),
        F.when(n > 0, F.col("b2") / n * 100).alias("rate_2m"),
        "mean_likelihood",
    )


def multi_interval_zones(clean_both: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    """Followed-through zones of daily and weekly bars side by side, in one pass keyed by interval."""
    a = annotate(clean_both.filter(F.col("interval").isin("1d", "1wk")), params, keys=("interval", "symbol"))
    return a.filter(F.col("is_good") & (F.col("follow_through") == "Y")).select(
        "symbol", "interval", "ts", "zone_low", "zone_high", "is_fresh"
    )


def confluent_zones(weekly: DataFrame, daily: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    """Price ranges that a reported weekly and a reported daily zone of a symbol share.

    One row per overlapping pair: symbol, weekly_ts, daily_ts, shared_low, shared_high, current_price (the
    newest daily close), pct_away (its distance from the shared range, unrounded) and the likelihood of
    either zone.
    """
    sides = [
        reported_zones(bars, params, interval).select(
            "symbol",
            F.col("zone_ts").alias(f"{name}_ts"),
            F.col("zone_low").alias(f"{name}_low"),
            F.col("zone_high").alias(f"{name}_high"),
            F.col("likelihood").alias(f"{name}_likelihood"),
            *([F.col("current_price")] if name == "daily" else []),
        )
        for name, bars, interval in (("weekly", weekly, "1wk"), ("daily", daily, "1d"))
    ]
    shared = overlap_join(*sides, ["symbol"], ("weekly_low", "weekly_high"), ("daily_low", "daily_high")).select(
        "*", F.greatest("weekly_low", "daily_low").alias("shared_low"), F.least("weekly_high", "daily_high").alias("shared_high")
    )
    distance = distance_to_zone(F.col("current_price"), F.col("shared_low"), F.col("shared_high"))
    return shared.select(
        "symbol", "weekly_ts", "daily_ts", "shared_low", "shared_high", "current_price",
        pct_from_zone(distance, F.col("shared_low")).alias("pct_away"), "weekly_likelihood", "daily_likelihood",
    )


def intraday_demand_zones(hourly_bars: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    """Demand zones on hourly bars built from trades (hours without trades are not bars)."""
    a = annotate(hourly_bars, params, interval="1h")
    return a.filter(F.col("is_dz")).select("symbol", "ts", "open", "high", "low", "close")
