"""Raw trade prints: validation, replay removal, quarantine and arrival-delay statistics.

A trade is identified by ``trade_id``; feed replays repeat its content with a later ``recv_ts``.
All per-trade work is one grouped aggregation on ``trade_id`` (map-side combinable, so a trade
replayed very many times costs one partial row per map task), and the clean and quarantined
outputs are two filters of that one aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescan.functions.text import MICROS_PER_SECOND, strip_text, utc_date

_CONTENT = ["symbol", "venue", "ts", "price", "qty", "conditions"]

CLEAN_TRADE_COLUMNS = ["trade_id", "symbol", "venue", "ts", "price", "qty", "conditions", "recv_ts"]


def clean_symbol(raw: Column) -> Column:
    """Ticker as traded: surrounding white space removed, upper case."""
    return F.upper(strip_text(raw))


def rejection_reason(symbol: Column, price: Column, qty: Column) -> Column:
    """First broken rule of a raw print: 'symbol', 'price' or 'qty'; NULL for a valid print."""
    return (
        F.when(symbol.isNull() | (strip_text(symbol) == ""), F.lit("symbol"))
        .when(price.isNull() | F.isnan(price) | (price <= 0), F.lit("price"))
        .when(qty.isNull() | (qty <= 0), F.lit("qty"))
    )


def validate(trades: DataFrame) -> DataFrame:
    """Row-level validation without de-duplication: adds ``reason`` and the cleaned symbol.

    Stateless, so it serves batch and streaming reads alike.
    """
    return trades.select(
        "trade_id",
        clean_symbol(F.col("symbol")).alias("symbol"),
        F.col("symbol").alias("raw_symbol"),
        "venue",
        "ts",
        "price",
        "qty",
        "conditions",
        "recv_ts",
        rejection_reason(F.col("symbol"), F.col("price"), F.col("qty")).alias("reason"),
    )


def settle(trades: DataFrame) -> DataFrame:
    """One row per trade_id: its content, earliest arrival, number of copies and rejection reason.

    A trade with any rejected print is rejected: its content and reason are those of its earliest
    rejected print.  Replays carry the same content, so this only matters for a feed that reuses
    an id for different prints.
    """
    v = validate(trades)
    rejected_first = F.struct(F.col("reason").isNull(), F.col("recv_ts"))
    per_trade = v.groupBy("trade_id").agg(
        F.min_by(
            F.struct("symbol", "raw_symbol", "venue", "ts", "price", "qty", "conditions", "reason"),
            rejected_first,
        ).alias("t"),
        F.min("recv_ts").alias("recv_ts"),
        F.count(F.lit(1)).alias("copies"),
    )
    return per_trade.select(
        "trade_id",
        *[F.col(f"t.{c}").alias(c) for c in ["symbol", "raw_symbol", "venue", "ts", "price", "qty", "conditions", "reason"]],
        "recv_ts",
        "copies",
    )


def ingest_trades(trades: DataFrame, content: list[str] = _CONTENT) -> DataFrame:
    """Clean trades: valid prints, one row per trade_id, with its earliest ``recv_ts`` and the ``content`` columns."""
    return first_prints(validate(trades).filter(F.col("reason").isNull()), content)


def first_prints(valid: DataFrame, content: list[str]) -> DataFrame:
    """One row per trade_id of valid prints: the ``content`` of its earliest arrival and that ``recv_ts``."""
    return valid.groupBy("trade_id").agg(
        F.min_by(F.struct(*content), F.col("recv_ts")).alias("t"),
        F.min("recv_ts").alias("recv_ts"),
    ).select("trade_id", *[F.col(f"t.{c}").alias(c) for c in content], "recv_ts")


def trade_quarantine(trades: DataFrame) -> DataFrame:
    """Rejected trades with the first rule they break, their raw fields and number of copies."""
    s = settle(trades)
    return s.filter(F.col("reason").isNotNull()).select(
        "trade_id",
        "reason",
        F.col("raw_symbol").alias("symbol"),
        "price",
        "qty",
        "copies",
    )


def with_trade_date(clean: DataFrame) -> DataFrame:
    return clean.withColumn("trade_date", utc_date(F.col("ts")))


def write_clean_trades(clean: DataFrame, path: str) -> None:
    """Store clean trades partitioned by UTC trade date; overwriting makes a re-run idempotent.

    Rows are dealt by ranges of date and trade_id: a large day is split over several tasks, and the
    number of files follows the data, not tasks times dates.
    """
    (
        with_trade_date(clean)
        .repartitionByRange("trade_date", "trade_id")
        .sortWithinPartitions("trade_date")
        .write.mode("overwrite")
        .partitionBy("trade_date")
        .parquet(path)
    )


def late_trades(clean: DataFrame) -> DataFrame:
    """Arrival delay of clean trades per (symbol, UTC day): counts past 1 min / 1 h / 1 day and the maximum."""
    delay = (F.unix_micros("recv_ts") - F.unix_micros("ts")) / F.lit(float(MICROS_PER_SECOND))
    return (
        clean.select("symbol", utc_date(F.col("ts")).alias("day"), delay.alias("delay"))
        .groupBy("symbol", "day")
        .agg(
            F.count(F.lit(1)).alias("n_trades"),
            F.count(F.when(F.col("delay") > 60, F.lit(1))).alias("n_late_1m"),
            F.count(F.when(F.col("delay") > 3600, F.lit(1))).alias("n_late_1h"),
            F.count(F.when(F.col("delay") > 86400, F.lit(1))).alias("n_late_1d"),
            F.max("delay").alias("max_delay_s"),
        )
    )
