"""The older scanner's rule set, kept for comparison with the current one.

It differs from the current rules in its pivots (one label per bar, support overriding
resistance, wider strict tests), keeps the *first* of neighbouring zone marks, lets a missing
previous resistance wrap around to the symbol's last one, treats a zone without later bars as
fresh, reads the next four colours directly, and reports the gain as text ordered as text.
Same execution shape as ``zonescan.operators.scan``: window stages over one series partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonescan.functions.candles import GREEN, RED, body_bottom_floor, body_top_ceil, pct_change
from zonescan.functions.numbers import INF, signed_negative, with_fixed_text
from zonescan.operators.ranking import competition_rank
from zonescan.operators.scan import KEYS, leg_columns, reverse_window, series_window, with_moves
from zonescan.params import DEFAULT, ScanParams

SUPPORT = "support"
RESISTANCE = "resistance"


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def older_pivot_column(keys=KEYS) -> Column:
    """'support', 'resistance' or NULL by the older pivot rules."""
    w = series_window(keys)

    def m(k: int) -> Column:
        return F.col("max_value") if k == 0 else (F.lag("max_value", -k) if k < 0 else F.lead("max_value", k)).over(w)

    def n(k: int) -> Column:
        return F.col("min_value") if k == 0 else (F.lag("min_value", -k) if k < 0 else F.lead("min_value", k)).over(w)

    stair_res = (m(0) >= m(-1)) & (m(-1) > m(-2)) & (m(-2) > m(-3)) & (m(-3) > m(-4))
    stair_res = stair_res & (m(0) >= m(1)) & (m(1) > m(2)) & (m(2) > m(3)) & (m(3) > m(4))
    peak = (m(0) >= m(-1)) & (m(0) >= m(1))
    for k in (2, 3, 4, 5):
        peak = peak & (m(0) > m(-k)) & (m(0) > m(k))
    stair_sup = (n(0) <= n(-1)) & (n(-1) < n(-2)) & (n(-2) < n(-3)) & (n(-3) < n(-4))
    stair_sup = stair_sup & (n(0) <= n(1)) & (n(1) < n(2)) & (n(2) < n(3)) & (n(3) < n(4))
    trough = F.lit(True)
    for k in (1, 2):
        trough = trough & (n(0) <= n(-k)) & (n(0) <= n(k))
    for k in (3, 4):
        trough = trough & (n(0) < n(-k)) & (n(0) < n(k))
    support = _flag(stair_sup) | _flag(trough)
    resistance = _flag(stair_res) | _flag(peak)
    return F.when(support, F.lit(SUPPORT)).when(resistance, F.lit(RESISTANCE))


def annotate_older(bars: DataFrame, params: ScanParams = DEFAULT, keys=KEYS) -> DataFrame:
    """Per-bar signals of the older rules (pivot label, zone mark, wrap-around resistances, ...)."""
    w = series_window(keys)
    lookback = w.rowsBetween(-params.dz_lookback, -1)
    base = bars.select(
        "*",
        body_top_ceil(F.col("open"), F.col("close")).alias("max_value"),
        body_bottom_floor(F.col("open"), F.col("close")).alias("min_value"),
    )
    moved = with_moves(base, keys)
    stage1 = moved.select(
        "*", older_pivot_column(keys).alias("pivot"), *leg_columns(F.lit(params.green_multiple), F.lit(params.red_multiple))
    )

    def any_in(flag: Column) -> Column:
        return F.coalesce(F.max(flag.cast("int")).over(lookback), F.lit(0)) == 1

    mark = (
        F.col("is_leg_out")
        & any_in(F.col("pivot") == SUPPORT)
        & ~any_in(F.col("pivot") == RESISTANCE)
        & ~any_in(F.col("is_leg_in"))
    )
    stage2 = stage1.select("*", _flag(mark).alias("is_mark"))
    is_dz = F.col("is_mark")
    for k in range(1, params.collapse_reach + 1):
        is_dz = is_dz & ~_flag(F.lag("is_mark", k).over(w))
    res_value = F.when(F.col("pivot") == RESISTANCE, F.col("max_value"))
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stage3 = stage2.select(
        "*",
        is_dz.alias("is_dz"),
        F.last(res_value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("res_before"),
        F.last(res_value, ignorenulls=True).over(whole).alias("res_last"),
        (F.count(F.lit(1)).over(whole) - F.row_number().over(w)).alias("n_after"),
        F.last("close").over(whole).alias("last_close"),
        *[F.lead("colour", k).over(w).alias(f"next_colour_{k}") for k in (1, 2, 3, 4)],
    )
    after = reverse_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    stage4 = stage3.select(
        "*",
        F.min("low").over(after).alias("later_min_low"),
        F.coalesce(F.last(res_value, ignorenulls=True).over(after), F.lit(INF)).alias("next_res"),
    )
    prev_res = F.coalesce(F.col("res_before"), F.col("res_last"), F.lit(0.0))
    g, r = F.lit(GREEN), F.lit(RED)
    c1, c2, c3, c4 = (F.col(f"next_colour_{k}") for k in (1, 2, 3, 4))
    mature = F.col("n_after") >= 4
    pattern = _flag((c1 == g) & (c2 == g) & (c3 == g)) | _flag((c1 == g) & (c2 == r) & (c3 == g) & (c4 == g)) | _flag(
        (c1 == g) & (c2 == g) & (c3 == r) & (c4 == g)
    )
    entry = F.when(mature, F.col("open"))
    current = F.when(mature, F.col("last_close"))
    marked = stage4.select(
        "*",
        prev_res.alias("prev_res"),
        (F.col("is_dz") & (prev_res < F.col("next_res"))).alias("is_good"),
        F.when((F.col("n_after") == 0) | _flag(F.col("later_min_low") > F.col("low")), F.lit("Y"))
        .otherwise(F.lit("N"))
        .alias("fresh"),
        F.when(mature & pattern, F.lit("Y")).otherwise(F.lit("N")).alias("follow_through"),
        entry.alias("entry_price"),
        current.alias("current_price"),
    )
    gained = marked.withColumn("gain_pct", pct_change(F.col("current_price"), F.col("entry_price")))
    return with_fixed_text(gained, "gain_pct", "gain_text", 1)


def older_pivots(bars: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    base = bars.select(
        "*",
        body_top_ceil(F.col("open"), F.col("close")).alias("max_value"),
        body_bottom_floor(F.col("open"), F.col("close")).alias("min_value"),
    )
    return base.select("symbol", "ts", older_pivot_column().alias("pivot"), "max_value")


def older_demand_zones(bars: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    return annotate_older(bars, params).filter(F.col("is_dz")).select("symbol", "ts", "low")


def older_good_zones(bars: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    return annotate_older(bars, params).filter(F.col("is_good")).select("symbol", "ts", "prev_res", "next_res")


def older_fresh_zones(bars: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    return annotate_older(bars, params).filter(F.col("is_good")).select("symbol", "ts", "fresh")


def older_follow_through(bars: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    return (
        annotate_older(bars, params)
        .filter(F.col("is_good"))
        .select("symbol", "ts", "follow_through", "entry_price", "current_price", "gain_text")
    )


def older_scan_report(bars: DataFrame, params: ScanParams = DEFAULT) -> DataFrame:
    """Followed-through older zones whose gain text does not start with '-', fresh or not.

    ``text_rank`` orders rows by the gain *text* ('10.5' before '9.9'), as the older report did.
    """
    a = annotate_older(bars, params)
    # The gain text starts with '-' exactly when the gain carries a minus sign; testing the number
    # keeps the text expression out of the filter.
    gain = F.col("gain_pct")
    rows = a.filter(
        F.col("is_good") & (F.col("follow_through") == "Y") & gain.isNotNull() & ~F.coalesce(signed_negative(gain), F.lit(False))
    ).select(
        F.col("symbol").alias("stock"),
        F.col("ts").alias("date"),
        "fresh",
        "follow_through",
        F.col("current_price").alias("current_closing_price"),
        F.col("entry_price").alias("green_leg_out_low_price"),
        F.col("gain_text").alias("percentage_of_change"),
    )
    return competition_rank(rows, "percentage_of_change", "text_rank")
