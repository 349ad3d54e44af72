"""Changes between report runs: each run on the bars fetched by then, each change stored once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from zonescan import queries as q
from zonescan.plans import report_changes as C
from zonescan.plans.report import proximity_rows
from zonescan.sources.price_bars import clean_bars
from zonescan.sources.tables import read_table


def test_runs_see_only_what_was_fetched_by_then(spark, sf01):
    bars = read_table(spark, sf01, "price_bars")
    runs = C.every_monday(bars)
    assert all(b - a == dt.timedelta(weeks=1) and a.weekday() == 0 for a, b in zip(runs, runs[1:]))
    reports: dict = {}
    for r in C.reports_by_run(bars, runs).collect():
        reports.setdefault(r["run"], set()).add(tuple(r)[1:])
    revised = bars.where("interval = '1wk'").groupBy("symbol", "bar_ts").agg(F.max("fetched_at").alias("f"), F.count_distinct("fetched_at").alias("n"))
    corrections = [r[0] for r in revised.where("n > 1").orderBy("f").select("f").collect()]
    after = [sum(run.replace(tzinfo=None) < c for run in runs) + 1 for c in corrections[-60::30]]
    for run in {len(runs), len(runs) // 2, *after, *(n - 1 for n in after)}:
        known = clean_bars(bars.where(F.col("fetched_at") <= F.lit(runs[run - 1])), "1wk")
        assert reports.get(run, set()) == {tuple(r) for r in proximity_rows(known).collect()}, run


def test_changes_alternate_and_add_up_to_the_last_report(spark, sf01):
    last: dict = {}
    for r in q.report_changes(spark, sf01).orderBy("run_ts").collect():
        zone = r["index_key"], r["stock"], r["zone_ts"]
        assert r["change"] == ("left" if last.get(zone) == "entered" else "entered")
        last[zone] = r["change"]
    now = {(r["index_key"], r["stock"], r["zone_ts"]) for r in q.report_all_indexes(spark, sf01).collect()}
    assert {zone for zone, change in last.items() if change == "entered"} == now and now


def test_repeated_run_adds_no_change_twice(spark, sf001, tmp_path):
    bars, members = read_table(spark, sf001, "price_bars"), q.resolved_members(spark, sf001)
    runs, path = C.every_monday(bars), str(tmp_path / "changes")
    for some in (runs[:-30], runs, runs):
        C.append_changes(C.report_changes(bars, members, some), path)
    stored = sorted(map(tuple, spark.read.parquet(path).collect()), key=repr)
    assert stored == sorted(map(tuple, C.report_changes(bars, members).collect()), key=repr) and stored
    assert C.report_changes(bars.where(F.lit(False)), members, runs).count() == 0
