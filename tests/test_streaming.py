"""Trade-feed jobs read as streams: finished bars, latest prices and zone-touch alerts.

The feeds are small invented trade tables written as Parquet files in arrival order.  A feed that
ends would never close its last bars, so the bar tests append one end-of-feed print far in the
future.  It is a valid print (invalid ones do not move the clock), and its own bar can never
close, so it only moves the clock and never reaches the bar table.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from zonescan.operators.bars import build_bars
from zonescan.plans.alerts import zone_touch_alerts
from zonescan.sources.tables import TRADES
from zonescan.sources.trades import ingest_trades
from zonescan.streaming import feed

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 3, 3, 9, 0, tzinfo=UTC)
END = dt.datetime(2100, 1, 1, tzinfo=UTC)


def _trades(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        ts = T0 + dt.timedelta(seconds=rng.randint(0, 6 * 3600))
        delay = rng.choice([1, 5, 30, 120, 1800, 5400, 2 * 86400])
        sym = rng.choice(["AAA", " aaa", "BBB", "CCC.NS"])
        price = rng.choice([round(rng.uniform(90, 110), 2)] * 9 + [float("nan")])
        qty = rng.choice([1, 5, 10, 0])
        row = (i, sym, "NSE", ts, price, qty, None, ts + dt.timedelta(seconds=delay))
        rows.append(row)
        if rng.random() < 0.1:  # a replay of the same print, arriving later
            rows.append(row[:-1] + (row[-1] + dt.timedelta(seconds=rng.randint(1, 4000)),))
    rows.sort(key=lambda r: r[-1])
    return rows


def _write_feed(spark, rows, path, parts=1):
    df = spark.createDataFrame(rows, TRADES)
    df.coalesce(1).write.mode("append").parquet(path) if parts == 1 else df.repartition(parts).write.mode("append").parquet(path)


def _end_marker(spark, path):
    spark.createDataFrame([(-1, "END-OF-FEED", "END", END, 1.0, 1, None, END)], TRADES).coalesce(1).write.mode("append").parquet(path)


def _counted(spark, rows, lateness_s):
    """Trades the stream should count: earliest arrival by bar end + lateness (batch form)."""
    clean = ingest_trades(spark.createDataFrame(rows, TRADES))
    bar_end = F.timestamp_seconds(F.floor(F.unix_timestamp("ts") / 900) * 900 + 900 + lateness_s)
    return clean.filter(F.col("recv_ts") <= bar_end)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_bars_equal_batch_bars_of_counted_trades(spark, tmp_path):
    rows = _trades(1)
    src = str(tmp_path / "feed")
    _write_feed(spark, rows, src)
    _end_marker(spark, src)
    feed.run_finished_bars(spark, src, str(tmp_path / "bars"), str(tmp_path / "ck"), lateness_seconds=3600)
    got = spark.read.parquet(str(tmp_path / "bars"))
    want = build_bars(_counted(spark, rows, 3600), "15m")
    _same(got.select(*want.columns), want)


def test_late_trades_are_kept_once_whatever_the_batches(spark, tmp_path):
    rows = _trades(7)
    clean = ingest_trades(spark.createDataFrame(rows, TRADES))
    want = sorted(r[0] for r in clean.join(_counted(spark, rows, 3600), "trade_id", "left_anti").select("trade_id").collect())
    assert want
    for name, size in (("one", len(rows)), ("many", len(rows) // 3)):
        src, late = str(tmp_path / f"{name}-feed"), str(tmp_path / f"{name}-late")
        for start in range(0, len(rows), size):
            _write_feed(spark, rows[start : start + size], src)
            if start + size >= len(rows):
                _end_marker(spark, src)
            feed.run_finished_bars(spark, src, str(tmp_path / f"{name}-bars"), str(tmp_path / f"{name}-ck"), late_table=late)
        assert sorted(r["trade_id"] for r in spark.read.parquet(late).collect()) == want


@pytest.mark.parametrize("interval", ["15m", "1h"])
def test_replay_days_later_is_no_late_trade(spark, tmp_path, interval):
    src, late, bars = (str(tmp_path / name) for name in ("feed", "late", "bars"))
    trade = (1, "AAA", "NSE", T0, 100.0, 5, None, T0)  # invented, like its neighbour and the replay
    day = dt.timedelta(days=1)
    for rows in ([trade], [(2, "AAA", "NSE", T0 + 3 * day, 90.0, 1, None, T0 + 3 * day), (*trade[:-1], T0 + 3 * day)]):
        _write_feed(spark, rows, src)
        feed.run_finished_bars(spark, src, bars, str(tmp_path / "ck"), interval=interval, late_table=late)
    _end_marker(spark, src)
    feed.run_finished_bars(spark, src, bars, str(tmp_path / "ck"), interval=interval, late_table=late)
    assert spark.read.parquet(late).count() == 0
    assert sorted(map(tuple, spark.read.parquet(bars).select("close", "n_trades").collect())) == [(90.0, 1), (100.0, 1)]


def test_trade_stamped_in_the_future_closes_no_bar(spark, tmp_path):
    src, bars = str(tmp_path / "feed"), str(tmp_path / "bars")
    minute = dt.timedelta(minutes=1)
    wrong = (1, "BBB", "NSE", T0 + dt.timedelta(days=9), 7.0, 1, None, T0)  # invented: a clock set wrongly
    for rows in ([wrong, (2, "AAA", "NSE", T0, 100.0, 5, None, T0)], [(3, "AAA", "NSE", T0 + minute, 101.0, 5, None, T0 + minute)]):
        _write_feed(spark, rows, src)
        feed.run_finished_bars(spark, src, bars, str(tmp_path / "ck"))
    _end_marker(spark, src)
    feed.run_finished_bars(spark, src, bars, str(tmp_path / "ck"))
    got = spark.read.parquet(bars).where("symbol = 'AAA'").select("open", "close", "n_trades")
    assert list(map(tuple, got.collect())) == [(100.0, 101.0, 2)]


def test_trades_printed_once_in_time_are_not_stored(spark, tmp_path):
    src, bars, state = (str(tmp_path / name) for name in ("feed", "bars", "state"))
    second = dt.timedelta(seconds=1)
    _write_feed(spark, [(i, "AAA", "NSE", T0 + i * second, 100.0, 1, None, T0 + i * second) for i in range(6400)], src)  # invented
    _end_marker(spark, src)
    feed.run_finished_bars(spark, src, bars, state)
    assert spark.read.parquet(bars).agg(F.sum("n_trades")).first()[0] == 6400
    files = [str(f) for f in (tmp_path / "state").rglob("*.parquet") if f.is_file()]
    assert sum(spark.read.parquet(f).count() for f in files) < 200


def test_repeated_ids_are_found_whatever_their_number(spark):
    def blocks(ids):
        rows = [(i, T0, T0) for i in ids]
        return feed.id_blocks(spark.createDataFrame(rows, "trade_id bigint, bar_ts timestamp, recv_ts timestamp"))

    top = 2**63 - 1
    ids = [-top - 1, -65, -65, -64, -1, 0, 0, 1, 63, 64, 64, 127, 128, 1000, 1000, top, top]
    twice = {i for i, n in Counter(ids).items() if n > 1}
    assert {tuple(r) for r in feed.repeated_ids(blocks(ids), None).collect()} == {(i, False) for i in twice}
    earlier = blocks([-1, 64, 65, 5000]).unionByName(blocks([-1, 128]))
    got = dict(map(tuple, feed.repeated_ids(blocks(ids), earlier).collect()))
    assert got == {i: i in (-1, 64, 128) for i in twice | {-1, 128}}
    # Of ids given three times or more, the whole block may be named, but none is missed.
    assert {7, 9} <= {r["trade_id"] for r in feed.repeated_ids(blocks([7, 7, 7, 8, 9, 9, 9, 9, 9]), None).collect()}


def test_stream_bars_with_ample_lateness_equal_batch_bars(spark, tmp_path):
    rows = _trades(2)
    src = str(tmp_path / "feed")
    _write_feed(spark, rows, src)
    _end_marker(spark, src)
    feed.run_finished_bars(spark, src, str(tmp_path / "bars"), str(tmp_path / "ck"), lateness_seconds=10 * 86400)
    got = spark.read.parquet(str(tmp_path / "bars"))
    want = build_bars(ingest_trades(spark.createDataFrame(rows, TRADES)), "15m")
    _same(got.select(*want.columns), want)


def test_stream_bars_resume_from_checkpoint(spark, tmp_path):
    rows = _trades(3)
    src = str(tmp_path / "feed")
    half = len(rows) // 2
    _write_feed(spark, rows[:half], src)
    feed.run_finished_bars(spark, src, str(tmp_path / "bars"), str(tmp_path / "ck"))
    _write_feed(spark, rows[half:], src)
    _end_marker(spark, src)
    feed.run_finished_bars(spark, src, str(tmp_path / "bars"), str(tmp_path / "ck"))
    got = spark.read.parquet(str(tmp_path / "bars"))
    want = build_bars(_counted(spark, rows, 3600), "15m")
    _same(got.select(*want.columns), want)


def test_latest_price_stream_and_restart(spark, tmp_path):
    rows = _trades(4)
    src = str(tmp_path / "feed")
    half = len(rows) // 2
    _write_feed(spark, rows[:half], src)
    feed.run_latest_prices(spark, src, str(tmp_path / "t"), str(tmp_path / "ck"))
    _write_feed(spark, rows[half:], src)
    table = feed.run_latest_prices(spark, src, str(tmp_path / "t"), str(tmp_path / "ck"))
    got = table.read()
    clean = ingest_trades(spark.createDataFrame(rows, TRADES))
    want = clean.groupBy("symbol").agg(F.max_by(F.struct("ts", "price", "trade_id"), F.struct("ts", "trade_id")).alias("t"))
    want = want.select("symbol", "t.ts", "t.price", "t.trade_id")
    _same(got.select(*want.columns), want)


def _zones(spark):
    return spark.createDataFrame(
        [("AAA", T0 - dt.timedelta(days=8), 95.0, 100.0), ("BBB", T0 - dt.timedelta(days=3), 95.0, 100.0), ("CCC.NS", T0, 0.5, 1.0)],
        "symbol string, zone_ts timestamp, zone_low double, zone_high double",
    )


def test_zone_touch_alerts_batch(spark):
    rows = _trades(5)
    clean = ingest_trades(spark.createDataFrame(rows, TRADES))
    got = {r["symbol"]: r for r in zone_touch_alerts(_zones(spark), clean).collect()}
    # BBB's zone is younger than a week at every trade; nothing trades near CCC's zone.
    assert set(got) == {"AAA"}
    touches = clean.filter((F.col("symbol") == "AAA") & F.col("price").between(95.0, 100.0))
    first = touches.orderBy("ts", "trade_id").first()
    assert (got["AAA"]["trade_id"], got["AAA"]["touches"]) == (first["trade_id"], touches.count())


def test_zone_touch_alert_stream_fires_once_per_zone(spark, tmp_path):
    rows = _trades(6)
    zone_table = str(tmp_path / "zones")
    _zones(spark).write.parquet(zone_table)
    src = str(tmp_path / "feed")
    half = len(rows) // 2
    _write_feed(spark, rows[:half], src)
    alerts = str(tmp_path / "alerts")
    feed.run_zone_touch_alerts(spark, src, zone_table, alerts, str(tmp_path / "ck"))
    _write_feed(spark, rows[half:], src)
    feed.run_zone_touch_alerts(spark, src, zone_table, alerts, str(tmp_path / "ck"))
    got = feed.read_alerts(spark, alerts).collect()
    assert [r["symbol"] for r in got] == ["AAA"]
    clean = ingest_trades(spark.createDataFrame(rows, TRADES))
    touches = clean.filter(
        (F.col("symbol") == "AAA") & F.col("price").between(95.0, 100.0)
    ).orderBy("recv_ts", "trade_id").first()
    assert got[0]["trade_id"] == touches["trade_id"]
