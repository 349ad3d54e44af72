"""Input cleaning: provider bars, trades, bar building, bar-table merges and member lists.

Laws are checked on the smallest data folder and on the folder of odd rows; member-list cases
re-create small scraped tables.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from zonescan import queries as q
from zonescan.operators.bars import build_bars
from zonescan.sources import members as M
from zonescan.sources import price_bars as P
from zonescan.sources import trades as T
from zonescan.sources.tables import TRADES, read_table
from zonescan.sources.upsert import merge_price_bars_in_batches

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_clean_and_quarantined_bars_split_every_key(spark, folder):
    raw = read_table(spark, folder, "price_bars")
    keys = raw.select("symbol", "interval", F.col("bar_ts").alias("ts")).distinct()
    clean = q.clean_bars(spark, folder).select("symbol", "interval", "ts")
    dropped = q.bar_quarantine(spark, folder).select("symbol", "interval", "ts")
    assert clean.intersect(dropped).count() == 0
    assert clean.union(dropped).distinct().count() == keys.count()
    assert clean.count() == clean.distinct().count()


def test_incomplete_latest_fetch_is_not_replaced_by_an_older_one(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [
        ("A", "1d", t0, 10.0, 11.0, 9.0, 10.5, 100, t0),
        ("A", "1d", t0, 10.0, 11.0, 9.0, float("nan"), 100, t0 + dt.timedelta(days=1)),
        ("B", "1d", t0, 10.0, 11.0, 0.0, 10.5, 100, t0),
        ("C", "1d", t0, 10.0, 11.0, 9.0, 10.5, None, t0),
        ("D", "1d", t0, 10.0, 11.0, 9.0, 10.5, 100, t0),
        ("D", "1d", t0, 10.0, 11.0, 9.0, 10.5, 100, t0),
    ]
    df = spark.createDataFrame(
        rows,
        "symbol string, interval string, bar_ts timestamp, open double, high double, low double, close double, volume bigint, fetched_at timestamp",
    )
    assert [r["symbol"] for r in P.clean_bars(df).collect()] == ["D"]
    reasons = {r["symbol"]: r["reason"] for r in P.bar_quarantine(df).collect()}
    assert reasons == {"A": "missing", "B": "nonpositive", "C": "missing"}


def test_missing_price_column_gives_empty_bars(spark):
    df = spark.createDataFrame([("A", "1d", dt.datetime(2024, 1, 1))], "symbol string, interval string, bar_ts timestamp")
    out = P.clean_bars(df)
    assert out.count() == 0
    assert out.columns == ["symbol", "interval", "ts", "open", "high", "low", "close", "vol", "fetched_at"]


def test_unknown_interval_is_an_error(spark, sf001):
    with pytest.raises(ValueError):
        P.clean_bars(read_table(spark, sf001, "price_bars"), "2wk")


def test_trades_split_into_clean_and_quarantined(spark, folder):
    raw = read_table(spark, folder, "trades")
    clean = q.ingest_trades(spark, folder)
    bad = q.trade_quarantine(spark, folder)
    valid_ids = T.validate(raw).filter(F.col("reason").isNull()).select("trade_id").distinct()
    assert clean.count() == valid_ids.count() == clean.select("trade_id").distinct().count()
    all_ids = raw.select("trade_id").distinct()
    assert clean.select("trade_id").union(bad.select("trade_id")).distinct().count() == all_ids.count()
    copies = raw.groupBy("trade_id").count()
    mismatched = bad.join(copies, "trade_id").filter(F.col("copies") != F.col("count")).count()
    assert mismatched == 0


def test_ingest_keeps_the_earliest_arrival_and_cleans_symbols(spark):
    # Trade prints made up for the test, with deliberately broken prices, quantities and symbols.
    t = dt.datetime(2025, 3, 3, 9, 30, tzinfo=UTC)
    rows = [
        (1, " korvalin.ns", "NSE", t, 10.0, 5, None, t + dt.timedelta(seconds=2)),
        (1, " korvalin.ns", "NSE", t, 10.0, 5, None, t + dt.timedelta(seconds=1)),
        (2, "KORVALIN.NS", "NSE", t, float("nan"), 5, None, t),
        (3, "   ", "NSE", t, 10.0, 5, None, t),
        (4, "ABC", "XNAS", t, 10.0, 0, None, t),
        (5, None, "XNAS", t, -1.0, None, None, t),
    ]
    df = spark.createDataFrame(rows, TRADES)
    clean = T.ingest_trades(df).collect()
    assert [(r["trade_id"], r["symbol"], r["recv_ts"]) for r in clean] == [(1, "KORVALIN.NS", (t + dt.timedelta(seconds=1)).replace(tzinfo=None))]
    reasons = {r["trade_id"]: r["reason"] for r in T.trade_quarantine(df).collect()}
    assert reasons == {2: "price", 3: "symbol", 4: "qty", 5: "symbol"}


@pytest.mark.parametrize("interval", ["15m", "1h", "1d", "1wk"])
def test_bar_laws(spark, folder, interval):
    clean = q.ingest_trades(spark, folder)
    bars = build_bars(clean, interval)
    bad = bars.filter((F.col("low") > F.col("open")) | (F.col("low") > F.col("close")) | (F.col("open") > F.col("high")) | (F.col("close") > F.col("high")))
    assert bad.count() == 0
    assert bars.agg(F.sum("vol")).first()[0] == float(clean.agg(F.sum("qty")).first()[0])
    assert bars.agg(F.sum("n_trades")).first()[0] == clean.count()
    if interval == "1wk":
        assert bars.filter(F.dayofweek("bar_ts") != 2).count() == 0


def test_bars_open_and_close_follow_time_then_trade_id(spark):
    t = dt.datetime(2025, 3, 3, 9, 30, tzinfo=UTC)
    rows = [
        (5, "A", "NSE", t, 10.0, 1, None, t),
        (4, "A", "NSE", t, 11.0, 1, None, t),  # same time, smaller id: first
        (6, "A", "NSE", t + dt.timedelta(minutes=14, seconds=59), 12.0, 2, None, t),
        (7, "A", "NSE", t + dt.timedelta(minutes=15), 13.0, 3, None, t),
    ]
    df = spark.createDataFrame(rows, TRADES)
    got = [tuple(r) for r in build_bars(df, "15m").orderBy("bar_ts").select("open", "high", "low", "close", "vol", "n_trades").collect()]
    assert got == [(11.0, 12.0, 10.0, 12.0, 4.0, 3), (13.0, 13.0, 13.0, 13.0, 3.0, 1)]


def test_upsert_does_not_depend_on_cuts_or_repeats(spark, sf001, tmp_path):
    bars = read_table(spark, sf001, "price_bars")
    one = merge_price_bars_in_batches(spark, bars, [], str(tmp_path / "one"))
    cuts = [dt.datetime(2022, 6, 1, tzinfo=UTC), dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2025, 6, 1, tzinfo=UTC)]
    many = merge_price_bars_in_batches(spark, bars, cuts, str(tmp_path / "many"))
    again = merge_price_bars_in_batches(spark, bars.union(bars), cuts[1:], str(tmp_path / "many"))
    key = ["symbol", "interval", "bar_ts"]
    assert one.count() == bars.select(*key).distinct().count()
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    assert again.exceptAll(one).count() == 0 and one.exceptAll(again).count() == 0
    revised = bars.groupBy(*key).agg(F.count_distinct("fetched_at").alias("versions"))
    assert one.join(revised, key).filter(one["versions"] != revised["versions"]).count() == 0


# ---- member lists ----
# The catalog, scraped lists and built-in lists below are made up for the tests; the tickers only
# look like real ones.


CATALOG_DDL = "index_key string, exchange string, symbol_suffix string, display_name string, first_component string, second_component string"
MEMBERS_DDL = "index_key string, raw_symbol string, company string, position int, fetched_at timestamp"
FALLBACK_DDL = "index_key string, symbol string, position int"
NOW = dt.datetime(2025, 1, 1)


def _catalog(spark):
    return spark.createDataFrame(
        [
            ("nse_a", "NSE", ".NS", "NSE A", None, None),
            ("nse_b", "NSE", ".NS", "NSE B", None, None),
            ("nse_ab", "NSE", ".NS", "NSE A+B", "nse_a", "nse_b"),
            ("nasdaq_x", "NASDAQ", None, "Nasdaq X", None, None),
            ("nse_empty", "NSE", ".NS", "Nothing", None, None),
            ("nse_bad", "NSE", ".NS", "Broken composite", "nse_a", "nse_empty"),
        ],
        CATALOG_DDL,
    )


def _members(spark):
    rows = [
        ("nse_a", "RELIANCE", "Reliance", 1),
        ("nse_a", " tcs ", "Tata", 2),
        ("nse_a", "M&M", "Mahindra", 3),
        ("nse_a", "ABC*", "Footnote", 4),
        ("nse_a", "NIFTY AUTO", None, 5),
        ("nse_a", "SYMBOL", None, 6),
        ("nse_a", None, None, 7),
        ("nse_a", "BAJAJ-AUTO", "Bajaj", 8),
        ("nse_a", "TCS", "Tata again", 9),
        ("nasdaq_x", "AAPL", "Apple", 1),
        ("nasdaq_x", "msft", "Microsoft", 2),
        ("nasdaq_x", "M&M", "not a NASDAQ ticker", 3),
        ("unknown", "ZZZ", "no catalog row", 1),
    ]
    return spark.createDataFrame([(*r, NOW) for r in rows], MEMBERS_DDL)


def _fallback(spark):
    rows = [("nse_b", "TCS.NS", 1), ("nse_b", "INFY.NS", 2), ("nse_b", "RELIANCE.NS", 3), ("nasdaq_x", "GOOGL", 1)]
    return spark.createDataFrame(rows, FALLBACK_DDL)


def test_live_symbols_are_cleaned_and_suffixed(spark):
    got = sorted((r["index_key"], r["position"], r["symbol"]) for r in M.clean_index_symbols(_members(spark), _catalog(spark)).collect())
    assert got == [
        ("nasdaq_x", 1, "AAPL"),
        ("nasdaq_x", 2, "MSFT"),
        ("nse_a", 1, "RELIANCE.NS"),
        ("nse_a", 2, "TCS.NS"),
        ("nse_a", 3, "M&M.NS"),
        ("nse_a", 6, "SYMBOL.NS"),
        ("nse_a", 8, "BAJAJ-AUTO.NS"),
        ("nse_a", 9, "TCS.NS"),
    ]


def test_older_cleaning_is_stricter(spark):
    got = sorted((r["position"], r["symbol"]) for r in M.clean_index_symbols_older(_members(spark), _catalog(spark)).collect())
    assert got == [(1, "RELIANCE.NS"), (2, "TCS.NS"), (8, "BAJAJ-AUTO.NS"), (9, "TCS.NS")]


def test_live_list_wins_then_fallback_then_composite(spark):
    resolved = M.resolve_index_members(_catalog(spark), _members(spark), _fallback(spark))
    by_index = {}
    for r in resolved.orderBy("index_key", "position").collect():
        by_index.setdefault(r["index_key"], []).append((r["symbol"], r["source"]))
    assert by_index["nasdaq_x"] == [("AAPL", "live"), ("MSFT", "live")]
    assert [s for s, src in by_index["nse_b"]] == ["TCS.NS", "INFY.NS", "RELIANCE.NS"]
    assert {src for _, src in by_index["nse_b"]} == {"fallback"}
    assert by_index["nse_ab"] == [
        (s, "composite") for s in ["RELIANCE.NS", "TCS.NS", "M&M.NS", "SYMBOL.NS", "BAJAJ-AUTO.NS", "INFY.NS"]
    ]
    assert "nse_empty" not in by_index and "nse_bad" not in by_index
    errors = {r["index_key"]: r["reason"] for r in M.index_member_errors(_catalog(spark), resolved).collect()}
    assert errors == {"nse_empty": "no list", "nse_bad": "component missing"}


def test_members_without_bars_are_listed(spark):
    resolved = M.resolve_index_members(_catalog(spark), _members(spark), _fallback(spark)).filter("index_key = 'nasdaq_x'")
    bars = spark.createDataFrame([("AAPL", NOW), ("MSFT", NOW)], "symbol string, ts timestamp")
    got = [(r["symbol"], r["first_position"]) for r in M.missing_symbols(resolved, bars).collect()]
    assert got == []
    bars = spark.createDataFrame([("AAPL", NOW)], "symbol string, ts timestamp")
    got = [(r["symbol"], r["first_position"]) for r in M.missing_symbols(resolved, bars).collect()]
    assert got == [("MSFT", 2)]


def test_unknown_index_is_an_error(spark):
    with pytest.raises(M.UnknownIndexError):
        M.require_index(_catalog(spark), "no_such_index")


def test_history_window_is_start_inclusive_end_exclusive(spark, sf001):
    raw = read_table(spark, sf001, "price_bars")
    start, end = dt.datetime(2023, 1, 2, tzinfo=UTC), dt.datetime(2024, 1, 1, tzinfo=UTC)
    window = P.clean_bars(raw, "1wk", start, end)
    full = P.clean_bars(raw, "1wk")
    want = full.filter((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))
    assert window.exceptAll(want).count() == 0 and want.exceptAll(window).count() == 0
    assert window.count() > 0
    # The window is applied below the latest-version aggregate, next to the scan.
    plan = window._jdf.queryExecution().optimizedPlan().toString().splitlines()
    aggregate = next(i for i, line in enumerate(plan) if "Aggregate" in line)
    window_filter = next(i for i, line in enumerate(plan) if "Filter" in line and "bar_ts" in line and ">=" in line)
    assert window_filter > aggregate and "Relation" in plan[window_filter + 1]


def test_provider_columns_are_normalised_and_bad_numbers_quarantined(spark):
    # Provider rows made up for the test, with capitalised names and one unparseable close.
    rows = [
        ("A", "1d", "2024-01-01 00:00:00", "10.5", "11", "10", "10.8", "1000.0", dt.datetime(2024, 1, 2)),
        ("A", "1d", "2024-01-02 00:00:00", "10.8", "11", "10", "n/a", "100", dt.datetime(2024, 1, 3)),
    ]
    raw = spark.createDataFrame(
        rows, "symbol string, interval string, Date string, Open string, High string, Low string, Close string, Volume string, fetched_at timestamp"
    )
    df = P.normalise_provider_columns(raw)
    assert df.columns == ["symbol", "interval", "bar_ts", "open", "high", "low", "close", "volume", "fetched_at"]
    assert [r["ts"] for r in P.clean_bars(df).collect()] == [dt.datetime(2024, 1, 1)]
    assert df.orderBy("bar_ts").first()["volume"] == 1000
    assert [r["reason"] for r in P.bar_quarantine(df).collect()] == ["missing"]
    with pytest.raises(Exception, match="close is not a number: n/a"):
        P.normalise_provider_columns(raw, strict=True).collect()
