"""Daily bars built from trades against the provider's, to find missing days and wrong prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescan.session import shared_dir


def reconcile_daily_bars(traded: DataFrame, provided: DataFrame) -> DataFrame:
    """Every symbol and day that either side has, over the days that the trades span.

    ``traded`` are daily bars built from trades, ``provided`` clean provider bars.  ``result`` is 'no_bar' or
    'no_trades' where one side lacks the day, 'outside' where trades ran above the provider's high or
    below its low, else 'inside'.  ``excess_pct`` is how far outside, in percent of the provider's close.
    Without trades there is nothing to compare, so no rows.
    """
    shared_dir(traded.sparkSession)
    t = traded.select(
        "symbol", F.col("bar_ts").alias("ts"), F.col("high").alias("t_high"), F.col("low").alias("t_low"), F.col("close").alias("trade_close"), "n_trades"
    ).checkpoint()  # read for its span and for the join
    first, last = t.agg(F.min("ts"), F.max("ts")).first()
    span = F.col("ts").between(F.lit(first).cast("timestamp"), F.lit(last).cast("timestamp"))
    p = provided.where(span).select("symbol", "ts", "high", "low", F.col("close").alias("bar_close"))
    both = t.join(p, ["symbol", "ts"], "full")
    has_trades, has_bar = F.col("n_trades").isNotNull(), F.col("bar_close").isNotNull()
    excess = F.greatest(F.col("t_high") - F.col("high"), F.col("low") - F.col("t_low"), F.lit(0.0)) / F.col("bar_close") * 100
    result = F.when(~has_bar, "no_bar").when(~has_trades, "no_trades").when(F.col("excess_pct") > 0, "outside").otherwise("inside")
    return both.withColumn("excess_pct", F.when(has_trades & has_bar, excess)).select(
        "symbol", "ts", result.alias("result"), "excess_pct", "trade_close", "bar_close", F.coalesce("n_trades", F.lit(0)).cast("bigint").alias("n_trades")
    )
