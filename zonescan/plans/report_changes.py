"""Zones that entered or left an index's weekly report from one run to the next.

A run knows the provider's bars that were fetched by then, so later corrections must not reach back into
earlier runs.  Every version of a bar is known to a span of runs.  Where a symbol's bars only grow at the
end, all its runs can be replayed in one pass; a correction, or a bar that comes late, begins a new
stretch of runs with a series of its own.  So the work grows with corrections, not with runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonescan.functions.text import MICROS_PER_WEEK, floor_ts
from zonescan.operators.range_join import interval_lookup
from zonescan.params import DEFAULT, ScanParams
from zonescan.plans.report import REPORT_COLUMNS, format_report
from zonescan.plans.walk_forward import replay_series
from zonescan.sources.price_bars import PRICES

INTERVAL = "1wk"
CHANGE_KEY = ["run_ts", "index_key", "stock", "zone_ts"]
_LONG_AGO = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def every_monday(price_bars: DataFrame) -> list[dt.datetime]:
    """Mondays after the earliest weekly bar, up to the first one after the latest."""
    week = F.unix_micros(floor_ts(F.col("bar_ts"), "1wk"))
    first, last = price_bars.where(F.col("interval") == INTERVAL).agg(F.min(week), F.max(week)).first()
    if first is None:
        return []
    return [_LONG_AGO + dt.timedelta(microseconds=m) for m in range(first + MICROS_PER_WEEK, last + MICROS_PER_WEEK + 1, MICROS_PER_WEEK)]


def known_series(price_bars: DataFrame, runs: list[dt.datetime]) -> DataFrame:
    """Usable weekly bars as the runs knew them: ``symbol`` (symbol, stretch), ts, prices, run, last_run.

    Runs are numbered from 1.  A stretch of runs knows one series of bars, which only grows at its end.
    """
    last = len(runs)
    spans = price_bars.sparkSession.createDataFrame(
        list(zip([_LONG_AGO, *runs], runs, range(1, last + 1))), "after timestamp, until timestamp, run int"
    )
    fetches = price_bars.where(F.col("interval") == INTERVAL).groupBy("symbol", F.col("bar_ts").alias("ts"), "fetched_at").agg(
        F.max(F.struct(*PRICES, "volume")).alias("v")
    )
    numbers = [F.col(f"v.{c}") for c in PRICES]
    usable = F.col("v.volume").isNotNull()
    for c in numbers:
        usable = usable & F.coalesce((c > 0) & ~F.isnan(c), F.lit(False))
    seen = interval_lookup(fetches.withColumn("usable", usable), F.broadcast(spans), [], "fetched_at", "after", "until", MICROS_PER_WEEK)
    # Of several versions that one run is the first to see, it knows the newest only.
    newest = seen.groupBy("symbol", "ts", "run").agg(F.max_by(F.struct("v", "usable"), "fetched_at").alias("bar"))
    of_bar = Window.partitionBy("symbol", "ts").orderBy("run")
    versions = newest.select("symbol", "ts", "run", "bar.*", F.lead("run", 1).over(of_bar).alias("replaced")).where("usable")

    by_run = Window.partitionBy("symbol").orderBy("run").rangeBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("symbol")
    late = F.when(F.col("ts") < F.max("ts").over(by_run), F.col("run"))
    breaks = versions.withColumn("late", late).select(
        "*", F.array_union(F.collect_set("late").over(whole), F.collect_set("replaced").over(whole)).alias("breaks")
    )
    starts = F.array_sort(F.array_union(F.array(F.lit(1)), "breaks"))
    stretches = F.transform(starts, lambda s, i: F.struct(s.alias("start"), (F.coalesce(F.get(starts, i + 1), F.lit(last + 1)) - 1).alias("stop")))
    known = F.filter(stretches, lambda s: (s["stop"] >= F.col("run")) & (F.col("replaced").isNull() | (s["start"] < F.col("replaced"))))
    return breaks.select("symbol", "ts", "v.*", "run", F.explode(known).alias("s")).select(
        F.struct("symbol", F.col("s.start").alias("start")).alias("symbol"), "ts", *PRICES,
        F.greatest("run", "s.start").alias("run"), F.col("s.stop").alias("last_run"),
    )


def reports_by_run(price_bars: DataFrame, runs: list[dt.datetime], params: ScanParams = DEFAULT) -> DataFrame:
    """The weekly report rows of all symbols at each run, on the bars fetched by then: run and report columns."""
    replay = replay_series(known_series(price_bars, runs), params)
    rows = replay.withColumn("symbol", F.struct(F.col("symbol.symbol").alias("name"), "run"))
    return format_report(rows).select(F.col("stock.run").alias("run"), F.col("stock.name").alias("stock"), *REPORT_COLUMNS[1:])


def report_changes(
    price_bars: DataFrame, resolved_members: DataFrame, runs: list[dt.datetime] | None = None, params: ScanParams = DEFAULT
) -> DataFrame:
    """Zones in exactly one of two neighbouring runs of an index's report: run_ts (of the later), index_key,
    stock, zone_ts, change ('entered' or 'left') and the report's columns, from the report that has the zone.

    ``runs`` are times in rising order, by default every Monday.  All runs use the same member lists.
    """
    runs = every_monday(price_bars) if runs is None else runs
    of_zone = Window.partitionBy("stock", "zone_ts").orderBy("run")
    reports = reports_by_run(price_bars, runs, params).select(
        "*", F.lag("run", 1).over(of_zone).alias("before"), F.lead("run", 1).over(of_zone).alias("after")
    )
    entered = F.when((F.col("run") > 1) & (F.coalesce("before", F.lit(0)) < F.col("run") - 1), F.struct("run", F.lit("entered").alias("change")))
    left = F.when(
        (F.col("run") < len(runs)) & (F.coalesce("after", F.lit(len(runs) + 1)) > F.col("run") + 1),
        F.struct((F.col("run") + 1).alias("run"), F.lit("left").alias("change")),
    )
    changes = reports.select(*REPORT_COLUMNS, F.explode(F.array_compact(F.array(entered, left))).alias("c"))
    times = price_bars.sparkSession.createDataFrame(list(enumerate(runs, 1)), "run int, run_ts timestamp")
    members = resolved_members.select("index_key", F.col("symbol").alias("stock")).distinct()
    return (
        changes.select("*", "c.*").join(F.broadcast(times), "run").join(members, "stock")
        .select("run_ts", "index_key", "stock", "zone_ts", "change", *REPORT_COLUMNS[2:])
    )


def append_changes(changes: DataFrame, path: str) -> None:
    """Add changes to the stored table at ``path``, but for those that it has: a repeated run adds none."""
    changes.limit(0).write.mode("append").parquet(path)  # so that there is a table to compare with
    stored = changes.sparkSession.read.schema(changes.schema).parquet(path)
    changes.join(stored.select(CHANGE_KEY), CHANGE_KEY, "left_anti").write.mode("append").parquet(path)
