"""Ready-made jobs over a folder of input tables: one function per table the library produces.

Every function takes a ``SparkSession`` and the folder holding the input tables
(``trades``, ``price_bars``, ``index_catalog``, ``index_members``, ``fallback_members``,
``zone_requests``, ``manual_zones`` as ``<name>.parquet``) and returns a DataFrame.  Scans use
weekly bars unless their name says otherwise.  Functions that keep state (merges, streams) write
under the session's shared folder (``zonescan.session.shared_dir``).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescan.operators.bars import bars_as_series, build_bars, weekly_from_daily as weekly_bars
from zonescan.operators.joins import broadcast_if_small
from zonescan.params import DEFAULT
from zonescan.plans import older as O
from zonescan.plans import report as R
from zonescan.plans import report_changes as C
from zonescan.plans import walk_forward as W
from zonescan.plans import zones as Z
from zonescan.plans.alerts import alert_zones, replay_zone_alerts as replay_alerts, touching_trades, trades_in_force, zone_touch_alerts as touch_alerts
from zonescan.plans.reconcile import reconcile_daily_bars as reconcile
from zonescan.plans.zone_table import ZoneTable
from zonescan.session import shared_dir
from zonescan.sources import members as M
from zonescan.sources import price_bars as P
from zonescan.sources import trades as T
from zonescan.sources.tables import Tables, table_path
from zonescan.sources.trade_bars import TradeBarTable, arrival_batches, quarterly_cuts
from zonescan.sources.upsert import fetch_batches, merge_price_bars_in_batches, yearly_cuts
from zonescan.streaming import feed


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.clean_bars(_t(spark, data_dir).price_bars, "1wk")


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.clean_bars(_t(spark, data_dir).price_bars, "1d")


def resolved_members(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return M.resolve_index_members(t.index_catalog, t.index_members, t.fallback_members)


def largest_index(spark: SparkSession, data_dir: str) -> str:
    """The index with the most distinct members (ties by key): the default scope of index reports."""
    rows = (
        resolved_members(spark, data_dir)
        .groupBy("index_key")
        .agg(F.count_distinct("symbol").alias("n"))
        .orderBy(F.desc("n"), "index_key")
        .limit(1)
        .collect()
    )
    if not rows:
        raise M.UnknownIndexError("no index has members")
    return rows[0]["index_key"]


def largest_older_index(spark: SparkSession, data_dir: str) -> str:
    """The NSE index with the most members under the older cleaning rules."""
    t = _t(spark, data_dir)
    rows = (
        M.clean_index_symbols_older(t.index_members, t.index_catalog)
        .groupBy("index_key")
        .agg(F.count_distinct("symbol").alias("n"))
        .orderBy(F.desc("n"), "index_key")
        .limit(1)
        .collect()
    )
    if rows:
        return rows[0]["index_key"]
    nse = t.index_catalog.filter(F.col("exchange") == "NSE").orderBy("index_key").limit(1).collect()
    if not nse:
        raise M.UnknownIndexError("the catalog has no NSE index")
    return nse[0]["index_key"]


# ---- provider bars --------------------------------------------------------------------------


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.clean_bars(_t(spark, data_dir).price_bars)


def bar_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.bar_quarantine(_t(spark, data_dir).price_bars)


def symbol_bar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.symbol_bar_coverage(_t(spark, data_dir).price_bars)


def reconcile_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which bars built from trades and the provider's bars disagree, or one of them is missing."""
    return reconcile(build_bars_1d(spark, data_dir), daily(spark, data_dir))


def upsert_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge price_bars into a fresh bar table in yearly batches of fetch time; returns the final table."""
    bars = _t(spark, data_dir).price_bars
    root = os.path.join(shared_dir(spark), f"price-bars-{uuid.uuid4().hex}")
    return merge_price_bars_in_batches(spark, bars, yearly_cuts(bars), root)


def weekly_from_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_bars(daily(spark, data_dir))


# ---- trades ---------------------------------------------------------------------------------


def ingest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.ingest_trades(_t(spark, data_dir).trades)


def trade_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.trade_quarantine(_t(spark, data_dir).trades)


def late_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.late_trades(ingest_trades(spark, data_dir))


def build_bars_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_bars(ingest_trades(spark, data_dir), "15m")


def build_bars_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_bars(ingest_trades(spark, data_dir), "1h")


def build_bars_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_bars(ingest_trades(spark, data_dir), "1d")


def build_bars_1wk(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_bars(ingest_trades(spark, data_dir), "1wk")


def refresh_trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Takes up the trades quarter by quarter and returns the bars of all intervals."""
    trades = _t(spark, data_dir).trades
    table = TradeBarTable(spark, os.path.join(shared_dir(spark), f"trade-bars-{uuid.uuid4().hex}"))
    for batch in arrival_batches(trades, quarterly_cuts(trades)):
        table.refresh(batch)
    return table.bars()


def intraday_demand_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.intraday_demand_zones(bars_as_series(build_bars_1h(spark, data_dir)))


# ---- members --------------------------------------------------------------------------------


def clean_index_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return M.clean_index_symbols(t.index_members, t.index_catalog)


def clean_index_symbols_older(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return M.clean_index_symbols_older(t.index_members, t.index_catalog)


def resolve_index_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolved_members(spark, data_dir)


def composite_index_members(spark: SparkSession, data_dir: str) -> DataFrame:
    plain = resolved_members(spark, data_dir).filter(F.col("source") != M.SOURCE_COMPOSITE)
    return M.composite_index_members(_t(spark, data_dir).index_catalog, plain)


def index_member_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.index_member_errors(_t(spark, data_dir).index_catalog, resolved_members(spark, data_dir))


def restrict_bars_to_members(spark: SparkSession, data_dir: str) -> DataFrame:
    key = largest_index(spark, data_dir)
    M.require_index(_t(spark, data_dir).index_catalog, key)
    return M.restrict_bars_to_members(weekly(spark, data_dir), resolved_members(spark, data_dir), key)


def missing_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.missing_symbols(resolved_members(spark, data_dir), weekly(spark, data_dir))


# ---- per-bar scan tables --------------------------------------------------------------------


def candle_colour(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.candle_colour(weekly(spark, data_dir))


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.pct_change(weekly(spark, data_dir))


def body_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.body_bounds(weekly(spark, data_dir))


def base_candle_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.base_candle_flag(weekly(spark, data_dir))


def base_body_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.base_body_pct(weekly(spark, data_dir))


def week_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.week_label(weekly(spark, data_dir))


def average_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.average_moves(weekly(spark, data_dir))


def approx_move_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: number of weekly % changes and approximate 5th/50th/95th percentiles (GK sketch)."""
    pct = Z.pct_change(weekly(spark, data_dir)).filter(F.col("pct").isNotNull())
    q = pct.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("pct", [0.05, 0.5, 0.95], 10000).alias("q"),
    )
    return q.select("symbol", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))


def leg_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.leg_candles(weekly(spark, data_dir))


def resistance_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.resistance_points(weekly(spark, data_dir))


def support_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.support_points(weekly(spark, data_dir))


def possible_demand_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.possible_demand_zones(weekly(spark, data_dir))


def demand_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.demand_zones(weekly(spark, data_dir))


def good_demand_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.good_demand_zones(weekly(spark, data_dir))


def fresh_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.fresh_zones(weekly(spark, data_dir))


def zone_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.zone_lifetimes(weekly(spark, data_dir))


def follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.follow_through(weekly(spark, data_dir))


def base_candle_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.base_candle_zone(weekly(spark, data_dir))


def base_before_leg(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.base_before_leg(weekly(spark, data_dir))


def gain_since_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.gain_since_entry(weekly(spark, data_dir))


def bounce_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.bounce_flags(weekly(spark, data_dir))


def first_crossing(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.first_crossing(weekly(spark, data_dir))


def zone_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.zone_entries(weekly(spark, data_dir))


def zone_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.zone_backtest(weekly(spark, data_dir))


def multi_interval_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.multi_interval_zones(P.clean_bars(_t(spark, data_dir).price_bars))


def confluent_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.confluent_zones(weekly(spark, data_dir), daily(spark, data_dir))


# ---- reports --------------------------------------------------------------------------------


def proximity_report_weekly(spark: SparkSession, data_dir: str, index_key: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    key = index_key or largest_index(spark, data_dir)
    return R.proximity_report(weekly(spark, data_dir), resolved_members(spark, data_dir), t.index_catalog, key)


def proximity_report_daily(spark: SparkSession, data_dir: str, index_key: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    key = index_key or largest_index(spark, data_dir)
    return R.proximity_report(daily(spark, data_dir), resolved_members(spark, data_dir), t.index_catalog, key, interval="1d")


def report_all_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.report_all_indexes(weekly(spark, data_dir), resolved_members(spark, data_dir))


def report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds the changes of all weekly runs to a fresh change table and returns it."""
    path = os.path.join(shared_dir(spark), f"report-changes-{uuid.uuid4().hex}")
    C.append_changes(C.report_changes(_t(spark, data_dir).price_bars, resolved_members(spark, data_dir)), path)
    return spark.read.parquet(path)


def refresh_zone_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Takes up the provider's bars year by year and returns the stored table of reported weekly zones."""
    bars = _t(spark, data_dir).price_bars
    table = ZoneTable(spark, os.path.join(shared_dir(spark), f"zones-{uuid.uuid4().hex}"))
    for batch in fetch_batches(bars, yearly_cuts(bars)):
        table.refresh(batch)
    return table.zones()


def index_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    members = resolved_members(spark, data_dir)
    bars = weekly(spark, data_dir)
    return R.index_zone_summary(members, bars, R.report_all_indexes(bars, members))


def zone_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.zone_funnel(weekly(spark, data_dir))


def bounce_rate_by_base_body(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.bounce_rate_by_base_body(weekly(spark, data_dir))


def leg_multiple_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.leg_multiple_sweep(weekly(spark, data_dir))


def walk_forward_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.walk_forward_scan(weekly(spark, data_dir))


def walk_forward_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone that a weekly scan would have reported in any past week, and what price did next."""
    return W.walk_forward_by_zone(weekly(spark, data_dir))


def likelihood_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported bounce likelihoods against how often price bounced when it came back to the zone."""
    return W.likelihood_check(weekly(spark, data_dir))


def zone_returns_vs_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether price bounces more often from a reported zone than from any week of the same symbol."""
    return W.zone_returns_vs_chance(weekly(spark, data_dir))


def zone_touch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First trade inside each reported weekly zone.

    Valid prints are matched with the zones first; only trades with a print inside a zone are then
    looked up with all their copies and reduced to one row each, so the trades aren't shuffled.
    """
    shared_dir(spark)
    zones = alert_zones(Z.reported_zones(weekly(spark, data_dir))).checkpoint()
    trades = _t(spark, data_dir).trades
    prints = T.validate(trades).filter(F.col("reason").isNull())
    touching = touching_trades(zones, prints).select("trade_id").distinct().checkpoint()
    return touch_alerts(zones, T.ingest_trades(trades.join(broadcast_if_small(touching), "trade_id", "left_semi")))


def replay_zone_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts that past weekly reports would have raised: trades inside a zone while its report was the latest.

    As with ``zone_touch_alerts``, only trades with a print inside a zone are reduced to one row each.
    """
    shared_dir(spark)
    columns = ("as_of", "symbol", "zone_ts", "zone_low", "zone_high")
    reports = W.walk_forward_by_zone(weekly(spark, data_dir)).select(*columns).checkpoint()
    trades = _t(spark, data_dir).trades
    prints = T.validate(trades).filter(F.col("reason").isNull())
    touching = trades_in_force(reports, prints).select("trade_id").distinct().checkpoint()
    return replay_alerts(reports, T.ingest_trades(trades.join(broadcast_if_small(touching), "trade_id", "left_semi")))


# ---- backtest of a zone list ----------------------------------------------------------------


# ---- older rule set -------------------------------------------------------------------------


def older_pivots(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.older_pivots(weekly(spark, data_dir))


def older_demand_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.older_demand_zones(weekly(spark, data_dir))


def older_good_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.older_good_zones(weekly(spark, data_dir))


def older_fresh_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.older_fresh_zones(weekly(spark, data_dir))


def older_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.older_follow_through(weekly(spark, data_dir))


def older_scan_report(spark: SparkSession, data_dir: str, index_key: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    key = index_key or largest_older_index(spark, data_dir)
    M.require_index(t.index_catalog, key)
    listed = M.clean_index_symbols_older(t.index_members, t.index_catalog).filter(F.col("index_key") == key)
    bars = weekly(spark, data_dir).join(listed.select("symbol").distinct(), "symbol", "left_semi")
    return O.older_scan_report(bars)


# ---- trade feed read as a stream ------------------------------------------------------------


def _feed(data_dir: str) -> str:
    """The trades table as the source of a stream."""
    return feed.stored_table(table_path(data_dir, "trades"))


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays the trades table as a stream into a latest-price table and returns that table."""
    run = os.path.join(shared_dir(spark), f"latest-price-{uuid.uuid4().hex}")
    table = feed.run_latest_prices(
        spark, _feed(data_dir), os.path.join(run, "table"), os.path.join(run, "checkpoint")
    )
    out = table.read()
    if out is None:
        return spark.createDataFrame([], "symbol string, ts timestamp, price double, trade_id bigint")
    return out


def stream_zone_touch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays the trades table as a stream against the reported weekly zones; returns the alerts."""
    run = os.path.join(shared_dir(spark), f"touch-alerts-{uuid.uuid4().hex}")
    zone_table = os.path.join(run, "zones")
    alert_zones(Z.reported_zones(weekly(spark, data_dir))).write.mode("overwrite").parquet(zone_table)
    alerts = os.path.join(run, "alerts")
    feed.run_zone_touch_alerts(spark, _feed(data_dir), zone_table, alerts, os.path.join(run, "checkpoint"))
    return feed.read_alerts(spark, alerts)
