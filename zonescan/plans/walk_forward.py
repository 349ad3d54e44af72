"""Walk-forward replay: the zones that a scan would have reported at any past time, and what followed.

A run at time W sees the bars up to W only: averages, pivots, freshness, follow-through, price and
likelihood are those of that time.  Scanning the cut history for every W would cost the square of the
history.  Instead, one pass per symbol finds for each zone what can still change as bars arrive:

* Follow-through needs at least six later bars.  By then all pivots around the zone are settled, but for
  the next resistance, which shows a known number of bars after it stands.
* Which moves count as legs depends on the average moves so far.  These are running values, and the
  zone needs only its own move and the deepest fall before it (and those of the two bars after it, which
  would take its place) to be judged against them.
* Entries, bounces and the first bar that falls back to the zone's low are events at known bars, so
  running sums over a zone's events give its backtest at any time.

Every bar meets the few zones of its symbol that it could have reported or that it touches.  The work
grows with zones and weeks, all steps share the scan's partitioning by symbol, and the number of run
times is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonescan.functions.candles import GREEN, RED, pct_change
from zonescan.functions.text import MICROS_PER_WEEK, floor_ts
from zonescan.operators.bounce import bounce_gain
from zonescan.operators.scan import annotate, reverse_window, series_window
from zonescan.params import DEFAULT, ScanParams
from zonescan.plans.zones import score_counts

DEFAULT_EVERY_WEEKS = 1
DEFAULT_HORIZON = 13


def _numbered(times: DataFrame) -> DataFrame:
    """Distinct run times with their order; there are only as many as the calendar has bars."""
    return times.distinct().withColumn("run", F.row_number().over(Window.orderBy("as_of")))


def _any(flag: Column, w) -> Column:
    return F.coalesce(F.bool_or(flag).over(w), F.lit(False))


def _series(bars: DataFrame, params: ScanParams) -> DataFrame:
    """Every bar with the running values a run at that bar uses, and what never changes about its zone."""
    w, rev = series_window(), reverse_window()
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(-params.dz_lookback, -1)
    up, down = F.when(F.col("pct") >= 0, F.col("pct")), F.when(F.col("pct") < 0, F.col("pct"))
    n = F.row_number().over(w)
    bounce = F.coalesce(
        *(F.when(bounce_gain(F.lead("close", k).over(w), F.col("low")) >= params.min_bounce_pct, F.lit(k)) for k in range(1, params.long_horizon + 1))
    )
    staged = annotate(bars, params).select(
        "symbol", "ts", "run", "last_run", "open", "low", "close", "zone_low", "zone_high", "prev_res", "max_value", "is_resistance", "resistance_lag",
        F.col("base.body_pct").alias("base_body_pct"),
        F.col(f"bounced_{params.short_horizon}").alias("bounced_short"),
        F.col(f"bounced_{params.long_horizon}").alias("bounced_long"),
        *[f"next_colour_{k}" for k in (1, 2, 3, 4)],
        n.alias("n"),
        # A run without a new bar of the symbol sees its newest one.
        F.coalesce(F.lead("run", 1).over(w) - 1, "last_run").alias("until_run"),
        F.avg(up).over(so_far).alias("avg_green"),
        F.avg(down).over(so_far).alias("avg_red"),
        bounce.alias("bounce_after"),
        F.struct(
            (_any(F.col("is_support"), before) & ~_any(F.col("is_resistance"), before)).alias("placed"),
            F.col("pct").alias("pct"),
            F.min("pct").over(before).alias("fall"),
        ).alias("move"),
    )
    resistance = F.when(F.col("is_resistance"), F.struct(F.col("max_value").alias("value"), (F.col("n") + F.col("resistance_lag")).alias("shows")))
    c1, c2, c3, c4 = (F.col(f"next_colour_{k}") for k in (1, 2, 3, 4))
    g, r = F.lit(GREEN), F.lit(RED)
    # The k-th later colour counts once 2k bars have followed.
    followed = F.when((c1 == g) & (c2 == g) & (c3 == g), F.lit(6)).when((c1 == g) & (c4 == g) & (c2 != c3) & c2.isin(GREEN, RED) & c3.isin(GREEN, RED), F.lit(8))
    lowest_average = F.min(F.when(F.col("avg_green") > 0, F.col("avg_green"))).over(whole)
    zone = F.struct(
        F.col("ts").alias("zone_ts"), "n", "open", "low", "zone_low", "zone_high", "prev_res", "base_body_pct", "move",
        (F.col("n") + followed).alias("first_n"),
        F.array(*(F.lead("move", k).over(w) for k in range(1, params.collapse_reach + 1))).alias("later_moves"),
        F.last(resistance, ignorenulls=True).over(rev.rowsBetween(Window.unboundedPreceding, -1)).alias("next_res"),
    )
    possible = (
        followed.isNotNull() & F.col("move.placed") & F.col("zone_low").isNotNull() & F.col("zone_high").isNotNull()
        & (F.try_divide(F.col("move.pct"), lowest_average) >= params.green_multiple)
    )
    return staged.select("*", F.when(possible, zone).alias("zone"))


def _is_leg_out(move: Column, params: ScanParams) -> Column:
    """Whether a run at this bar takes a move for the start of a zone, by the averages so far."""

    def falls(pct: Column) -> Column:
        return F.coalesce(F.try_divide(pct, F.col("avg_red")) >= params.red_multiple, F.lit(False))

    rises = F.try_divide(move["pct"], F.col("avg_green")) >= params.green_multiple
    return F.coalesce(move["placed"] & rises & ~falls(move["pct"]) & ~falls(move["fall"]), F.lit(False))


def replay_zones(bars: DataFrame, params: ScanParams = DEFAULT, extra_runs: DataFrame | None = None) -> DataFrame:
    """One row per run and zone that a scan of the bars up to the run's time would report.

    There is a run at every bar time of any symbol, and at the times of ``extra_runs`` (``as_of``).  The
    columns are those of ``replay_series``, with as_of in place of run.  No bars give no rows.
    """
    times = bars.select(F.col("ts").alias("as_of"))
    calendar = _numbered(times if extra_runs is None else times.unionByName(extra_runs))
    last_run = calendar.agg(F.max("run")).first()[0] or 0
    numbered = bars.join(F.broadcast(calendar.withColumnRenamed("as_of", "ts")), "ts").withColumn("last_run", F.lit(last_run))
    return replay_series(numbered, params).join(F.broadcast(calendar), "run").drop("run")


def replay_series(bars: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    """One row per numbered run and zone that a scan of the bars known to that run would report.

    ``bars`` has, beside the bar columns, ``run``, the first run that knows a bar, which never falls from
    one bar to the next, and ``last_run``, the last one that knows the series like this.

    Columns: run, symbol, bar_ts (the symbol's newest bar then), zone_ts, zone_low, zone_high,
    base_body_pct, current_price, gain_pct, the backtest columns of ``score_counts`` as of then, and
    from the whole series: return_ts (first later bar whose low enters the zone), bounced_short and
    bounced_long (whether price bounced from that bar).
    """
    whole = series_window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    series = _series(bars, params).withColumn("zones", F.collect_list("zone").over(whole))

    def enters(z: Column) -> Column:
        return (params.entry_floor_ratio * z["zone_low"] <= F.col("low")) & (F.col("low") <= z["zone_high"])

    def breaks(z: Column) -> Column:
        return (F.col("n") > z["n"]) & (F.col("low") <= z["low"])

    def reports(z: Column) -> Column:
        """All that a run at this bar asks of a zone, but that no bar has broken it."""
        replaced = F.exists(z["later_moves"], lambda m: _is_leg_out(m, params))
        rising = (F.col("n") < z["next_res"]["shows"]) | (z["prev_res"] < z["next_res"]["value"])
        gain = pct_change(F.col("close"), z["open"]) > 0
        return (F.col("n") >= z["first_n"]) & gain & _is_leg_out(z["move"], params) & ~replaced & F.coalesce(rising, F.lit(True))

    met = series.select("*", F.explode(F.filter("zones", lambda z: enters(z) | breaks(z) | reports(z))).alias("z"))
    z = F.col("z")
    events = met.select(
        "symbol", "ts", "n", "run", "until_run", "close", "bounced_short", "bounced_long", "bounce_after", "z",
        enters(z).alias("enters"), breaks(z).alias("breaks"), reports(z).alias("reports"),
        # An entry that bounces counts again at the bar where it does.
        F.explode(F.when(enters(z) & F.col("bounce_after").isNotNull(), F.array(F.lit(0), "bounce_after")).otherwise(F.array(F.lit(0)))).alias("later"),
    )
    now = F.col("later") == 0
    by_time = Window.partitionBy("symbol", "z.zone_ts").orderBy("at")
    so_far = by_time.rangeBetween(Window.unboundedPreceding, 0)
    from_last = Window.partitionBy("symbol", "z.zone_ts").orderBy(F.col("at").desc())
    entry = F.when(now & F.col("enters"), F.struct("ts", "bounced_short", "bounced_long"))

    def number(flag: Column) -> Column:
        return F.sum(flag.cast("long")).over(so_far)

    judged = events.withColumn("at", F.col("n") + F.col("later")).select(
        "*",
        number(now & F.col("enters")).alias("entries"),
        number(~now & (F.col("later") <= params.short_horizon)).alias("bounced_1m"),
        number(~now).alias("bounced_2m"),
        F.bool_or(now & F.col("breaks")).over(so_far).alias("broken"),
        F.last(entry, ignorenulls=True).over(from_last.rangeBetween(Window.unboundedPreceding, -1)).alias("back"),
    )
    known = F.col("run") <= F.col("until_run")  # else the same run knows the next bar too
    reported = judged.where(now & F.col("reports") & ~F.col("broken") & known).select(
        F.explode(F.sequence("run", "until_run")).alias("run"),
        "symbol", F.col("ts").alias("bar_ts"), "z.zone_ts", "z.zone_low", "z.zone_high", "z.base_body_pct",
        F.col("close").alias("current_price"), pct_change(F.col("close"), z["open"]).alias("gain_pct"), "entries", "bounced_1m", "bounced_2m",
        F.col("back.ts").alias("return_ts"), F.col("back.bounced_short").alias("bounced_short"), F.col("back.bounced_long").alias("bounced_long"),
    )
    return score_counts(reported, params).where(F.col("pct_from_zone").isNotNull())


def walk_forward_by_zone(bars: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    """Every zone that each past run would have reported, and whether price bounced when it next came back."""
    return replay_zones(bars, params).select(
        "as_of", "symbol", "zone_ts", "zone_low", "zone_high", "current_price", F.col("pct_from_zone").alias("pct_away"), "likelihood",
        "return_ts", F.col("bounced_short").alias("bounced_1m"), F.col("bounced_long").alias("bounced_2m"),
    )


def first_reports(bars: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    """Each zone once, as the first run that reported it saw it, and its next return."""
    replay = walk_forward_by_zone(bars, params)
    columns = [c for c in replay.columns if c not in ("symbol", "zone_ts")]
    first = replay.groupBy("symbol", "zone_ts").agg(F.min_by(F.struct(*columns), "as_of").alias("first"))
    return first.select("symbol", "zone_ts", "first.*")


def likelihood_check(bars: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    """Reported likelihoods in steps of 10 % against how often price then bounced from the zone.

    A zone counts once, with what its first report said; a zone that price hasn't come back to has no
    outcome yet.
    """
    returned = F.col("return_ts").isNotNull()
    by_bucket = first_reports(bars, params).groupBy((F.floor(F.col("likelihood") / 10) * 10).cast("int").alias("bucket")).agg(
        F.count("*").alias("zones"),
        F.count_if(returned).alias("returned"),
        F.count_if(returned & F.col("bounced_1m")).alias("bounced_1m"),
        F.count_if(returned & F.col("bounced_2m")).alias("bounced_2m"),
        F.avg("likelihood").alias("mean_likelihood"),
    )
    rates = (F.try_divide(F.col(f"bounced_{m}"), F.col("returned")) * 100 for m in ("1m", "2m"))
    return by_bucket.select(
        "bucket", "zones", "returned", "bounced_1m", "bounced_2m", *(r.alias(f"rate_{m}") for r, m in zip(rates, ("1m", "2m"))), "mean_likelihood"
    )


def zone_returns_vs_chance(bars: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    """Bounces after returns to a reported zone, by year, against the chance of a bounce after any bar.

    A symbol's chance is the share of its bars that price bounced from within the horizon; ``z_score``
    tells by how many standard deviations the returns did better, null where chance leaves none.
    """
    horizons = [(params.short_horizon, "bounced_1m"), (params.long_horizon, "bounced_2m")]
    flags = annotate(bars, params).groupBy("symbol").agg(
        *(F.avg(F.col(f"bounced_{h}").cast("double")).alias(f"chance_{h}") for h, _ in horizons)
    )
    outcomes = F.array(
        *(F.struct(F.lit(h).alias("horizon"), F.col(c).alias("bounced"), F.col(f"chance_{h}").alias("chance")) for h, c in horizons)
    )
    returns = first_reports(bars, params).where(F.col("return_ts").isNotNull()).join(flags, "symbol")
    by_year = returns.select(F.year("return_ts").alias("year"), F.inline(outcomes)).groupBy("year", "horizon").agg(
        F.count("*").alias("returned"),
        F.count_if("bounced").alias("bounced"),
        F.sum("chance").alias("expected"),
        F.sum(F.col("chance") * (1 - F.col("chance"))).alias("variance"),
    )
    z_score = F.try_divide(F.col("bounced") - F.col("expected"), F.sqrt("variance"))
    return by_year.select("year", "horizon", "returned", "bounced", "expected", z_score.alias("z_score"))


def walk_forward_scan(
    bars: DataFrame,
    params: ScanParams = DEFAULT,
    every_weeks: int = DEFAULT_EVERY_WEEKS,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Zones the weekly scan would have reported at the end of each scheduled week, with what happened next.

    The schedule runs back from the newest week in steps of ``every_weeks``.  Columns: as_of, symbol,
    zone_ts, zone_low, zone_high, current_price (close at as_of), pct_away, likelihood, entered_next
    (some low within the next ``horizon`` bars reached the zone top), next_min_low, return_next_pct
    (close ``horizon`` bars later vs the as-of close; NULL when the history ends first).
    """
    step = every_weeks * MICROS_PER_WEEK
    week = F.unix_micros(floor_ts(F.col("ts"), "1wk"))
    first, newest = bars.agg(F.min(week), F.max(week)).first()
    if newest is None:
        first, newest = 0, -step
    weeks = bars.sparkSession.range(newest - (newest - first) // step * step, newest + 1, step)
    # Runs at the last moment of each week see all of its bars.
    schedule = weeks.select(F.timestamp_micros(F.col("id") + MICROS_PER_WEEK - 1).alias("as_of"))
    reported = replay_zones(bars, params, schedule).join(F.broadcast(schedule), "as_of", "left_semi")
    w = series_window()
    forward = bars.select(
        "symbol",
        F.col("ts").alias("bar_ts"),
        F.min("low").over(w.rowsBetween(1, horizon)).alias("next_min_low"),
        F.lead("close", horizon).over(w).alias("close_later"),
    )
    return reported.join(forward, ["symbol", "bar_ts"]).select(
        "as_of",
        "symbol",
        "zone_ts",
        "zone_low",
        "zone_high",
        "current_price",
        F.col("pct_from_zone").alias("pct_away"),
        "likelihood",
        F.coalesce(F.col("next_min_low") <= F.col("zone_high"), F.lit(False)).alias("entered_next"),
        "next_min_low",
        (F.try_divide(F.col("close_later") - F.col("current_price"), F.col("current_price")) * 100).alias("return_next_pct"),
    )
