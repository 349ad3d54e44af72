"""The stored table of reported zones: equal to one full scan whatever the batches, and safe to repeat."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from zonescan import queries as q
from zonescan.plans import zone_table
from zonescan.plans.report import proximity_rows
from zonescan.plans.zone_table import ZoneTable, changed_symbols
from zonescan.sources.tables import read_table
from zonescan.sources.upsert import fetch_batches, merge_bars


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def utc(*date: int) -> dt.datetime:
    return dt.datetime(*date, tzinfo=dt.timezone.utc)


def test_refreshed_table_equals_one_full_scan(spark, sf001, sf01, tmp_path):
    assert rows(q.refresh_zone_table(spark, sf01)) == rows(proximity_rows(q.weekly(spark, sf01)))
    bars = read_table(spark, sf001, "price_bars")
    table = ZoneTable(spark, str(tmp_path))
    assert table.zones().count() == 0
    for batch in fetch_batches(bars, [utc(2023, 5, 17), utc(2025, 12, 22)]):
        table.refresh(batch.orderBy(F.rand(1)))
        table.refresh(batch)
    full = rows(proximity_rows(q.weekly(spark, sf001)))
    assert rows(table.zones()) == full and full


def test_failed_refresh_leaves_the_table_as_it_was(spark, sf001, tmp_path, monkeypatch):
    early, late = fetch_batches(read_table(spark, sf001, "price_bars"), [utc(2025, 1, 1)])
    table = ZoneTable(spark, str(tmp_path))
    table.refresh(early)
    before = rows(table.zones())

    def fail(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as patched:
        patched.setattr(zone_table, "proximity_rows", fail)  # the bars are written by then
        with pytest.raises(RuntimeError, match="lost"):
            table.refresh(late)
    assert rows(table.zones()) == before
    table.refresh(late)
    assert rows(table.zones()) == rows(proximity_rows(q.weekly(spark, sf001))) != before


def test_only_symbols_with_other_usable_bars_are_changed(spark):
    columns = "symbol string, interval string, bar_ts timestamp, open double, high double, low double, close double, volume long, fetched_at timestamp"

    def bar(symbol: str, week: int, close: float | None, fetched: int, interval: str = "1wk") -> tuple:
        return symbol, interval, utc(2024, 1, week), 5.0, 9.0, 4.0, close, 10, utc(2024, 2, fetched)

    old = [bar(s, 1, 6.0, 1) for s in ("SAME", "NEW", "REVISED", "LOST", "DAILY", "ABSENT")]
    new = [
        bar("SAME", 1, 6.0, 2), bar("NEW", 8, 7.0, 2), bar("REVISED", 1, 6.5, 2), bar("LOST", 1, None, 2),
        bar("DAILY", 1, 7.0, 2, "1d"), bar("FIRST", 1, 7.0, 2), bar("NEVER", 1, None, 2),
    ]
    before, batch = merge_bars(None, spark.createDataFrame(old, columns)), spark.createDataFrame(new, columns)
    found = changed_symbols(before, merge_bars(before, batch), batch)
    assert {r[0] for r in found.collect()} == {"NEW", "REVISED", "LOST", "FIRST"}
