"""Bars merged from bars: equal to bars built from all trades at once, in any batches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from zonescan import queries as q
from zonescan.operators.bars import bars_from_partials, partial_bars
from zonescan.params import INTERVALS
from zonescan.sources import trade_bars
from zonescan.sources.tables import read_table
from zonescan.sources.trade_bars import TradeBarTable, arrival_batches


def utc(*when: int) -> dt.datetime:
    return dt.datetime(*when, tzinfo=dt.timezone.utc)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_refreshed_bars_equal_bars_of_all_trades(spark, sf001, tmp_path):
    trades = read_table(spark, sf001, "trades")
    want = []
    for interval, build in zip(INTERVALS, (q.build_bars_15m, q.build_bars_1h, q.build_bars_1d, q.build_bars_1wk)):
        bars = build(spark, sf001)
        want += rows(bars.select("symbol", F.lit(interval).alias("interval"), *bars.columns[1:]))
    assert rows(q.refresh_trade_bars(spark, sf001)) == sorted(want)
    table = TradeBarTable(spark, str(tmp_path))
    assert table.bars().count() == 0
    for batch in arrival_batches(trades, [utc(2025, 2, 3, 15, 20), utc(2025, 9, 9)]):  # within a session
        table.refresh(batch.orderBy(F.rand(2)))
        table.refresh(batch)
    assert rows(table.bars()) == sorted(want)
    assert table.versions.current_version() == 3  # repeated batches add nothing


def test_failed_refresh_changes_no_bar(spark, sf001, tmp_path, monkeypatch):
    early, late = arrival_batches(read_table(spark, sf001, "trades"), [utc(2025, 6, 1)])
    table = TradeBarTable(spark, str(tmp_path))
    table.refresh(early)
    before = rows(table.bars())

    def fail(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as patched:
        patched.setattr(trade_bars, "partial_bars", fail)  # the trades' ids are written by then
        with pytest.raises(RuntimeError, match="lost"):
            table.refresh(late)
    assert rows(table.bars()) == before
    table.refresh(late)
    assert rows(table.bars()) == rows(q.refresh_trade_bars(spark, sf001)) != before


def test_bars_of_every_interval_take_one_shuffle(spark, capsys):
    trades = spark.createDataFrame([], "trade_id bigint, symbol string, ts timestamp, price double, qty bigint")
    parts = spark.createDataFrame([], partial_bars(trades).schema)
    for bars in bars_from_partials(parts).values():
        bars.explain()
        assert capsys.readouterr().out.count("Exchange") == 1
