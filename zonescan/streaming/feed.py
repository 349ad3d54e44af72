"""Jobs on the trade feed read as a stream: finished 15-minute bars, latest prices, zone-touch alerts.

The feed is read with the explicit trade schema from a folder (or file pattern) of Parquet files
in arrival order.  Every job checkpoints its progress and state under a folder the caller names
(normally inside ``spark.checkpoint.dir``), so a stopped job resumes where it left off.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescan.functions.text import BAR_MICROS, floor_ts, shift_ts
from zonescan.operators.bars import build_bars
from zonescan.operators.joins import broadcast_if_small
from zonescan.plans.alerts import touching_trades
from zonescan.sources.tables import TRADES
from zonescan.sources.trades import clean_symbol, first_prints, rejection_reason
from zonescan.sources.versioned import VersionedTable

DEFAULT_LATENESS_SECONDS = 3600


def trade_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TRADES).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def stored_table(path: str) -> str:
    """``path`` as a pattern, which a stream reads in place whether it is a folder or a single file."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def _valid(trades: DataFrame) -> DataFrame:
    """Valid prints with the cleaned symbol (stateless; other columns kept)."""
    return trades.filter(rejection_reason(F.col("symbol"), F.col("price"), F.col("qty")).isNull()).withColumn(
        "symbol", clean_symbol(F.col("symbol"))
    )


def id_blocks(prints: DataFrame) -> DataFrame:
    """The trade ids of valid prints in blocks of 64 neighbours, one bit each, with the times of the block.

    ``ids`` has the bits of all ids, ``twice`` those of ids that occur more than once.  Ids are mostly given in
    order, so the blocks are few.  Where an id occurs three times or more, ``twice`` has its whole block.
    """
    bit = F.expr("shiftleft(1L, cast(trade_id & 63 as int))")
    blocks = prints.groupBy(F.shiftright("trade_id", 6).alias("block")).agg(
        F.bit_or(bit).alias("ids"), F.bit_xor(bit).alias("odd"), F.count(F.lit(1)).alias("n"),
        F.min("bar_ts").alias("first"), F.max("bar_ts").alias("last"), F.max(F.least("bar_ts", "recv_ts")).alias("clock"),
    )
    even = F.col("ids").bitwiseAND(F.bitwise_not("odd"))
    twice = F.when(F.bit_count("ids") + F.bit_count(even) == F.col("n"), even).otherwise(F.col("ids"))
    return blocks.select("block", "ids", twice.alias("twice"), "first", "last", "clock")


def repeated_ids(blocks: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Trade ids that occur more than once in a batch, or in ``earlier`` ones too, which sets ``known``."""
    if earlier is None:
        blocks = blocks.withColumn("known", F.lit(0).cast("bigint"))
    else:
        known = earlier.groupBy("block").agg(F.bit_or("ids").alias("known"))
        blocks = blocks.join(known, "block", "left").withColumn("known", F.coalesce(F.col("ids").bitwiseAND(F.col("known")), F.lit(0)))
    repeated = F.col("twice").bitwiseOR(F.col("known"))
    bits = blocks.where(repeated != 0).withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63)))).where(F.getbit(repeated, F.col("bit")) == 1)
    return bits.select((F.col("block") * 64 + F.col("bit")).alias("trade_id"), (F.getbit("known", F.col("bit")) == 1).alias("known"))


def run_finished_bars(
    spark: SparkSession,
    source: str | DataFrame,
    bar_table: str,
    checkpoint: str,
    lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
    interval: str = "15m",
    late_table: str | None = None,
) -> None:
    """Append finished bars (by default of 15 minutes) of a trade feed to the Parquet table ``bar_table``.

    ``source`` is the feed's folder or a stream of trades.  A trade counts when it first arrives by its bar's
    deadline, the end of the bar plus the allowed lateness; with ``late_table``, the others are appended there,
    each once.  A bar is written once it can no longer change: when the feed's clock has passed its deadline.
    The clock is the latest bar start among valid trades, never ahead of their arrival, so a print with a broken
    price or a time in the future closes no bar.

    Most trades are printed once and in time, and go straight from the feed into their bars.  The others are
    set apart: each batch stores, next to the checkpoint, its repeated and late trades and those of open bars,
    each once, and the ids it had, by which later batches recognise replays.  All tables have a
    ``batch_id=<n>`` folder per batch, which a batch repeated after a restart writes again.
    """
    trades = trade_stream(spark, source) if isinstance(source, str) else source
    seen, apart, clocks = (os.path.join(checkpoint, name) for name in ("seen", "apart", "clock"))
    content = ["symbol", "ts", "price", "qty", "bar_ts", "deadline"]
    late = F.col("recv_ts") > F.col("deadline")

    def take_up(batch: DataFrame, batch_id: int) -> None:
        folder = f"batch_id={batch_id}"
        before = spark.read.parquet(os.path.join(clocks, f"batch_id={batch_id - 1}")).first()["clock"] if batch_id else None
        prints = _valid(batch).withColumn("bar_ts", floor_ts(F.col("ts"), interval))
        prints = prints.withColumn("deadline", shift_ts(F.col("bar_ts"), BAR_MICROS[interval] + lateness_seconds * 1_000_000))
        prints = prints.select("trade_id", *content, "recv_ts")

        # Sorted files let readers skip what lies outside a span of time.
        id_blocks(prints).sortWithinPartitions("first").write.mode("overwrite").parquet(os.path.join(seen, folder))
        blocks = spark.read.schema(ID_BLOCKS).parquet(os.path.join(seen, folder))
        first, last, latest = blocks.agg(*(F.unix_micros(c) for c in (F.min("first"), F.max("last"), F.max("clock")))).first()
        clock = max((c for c in (before, latest) if c is not None), default=None)

        # A replay has the time of its trade, so only that span of the earlier trades is read.
        span = (F.col("first") <= _instant(last)) & (F.col("last") >= _instant(first))
        earlier = spark.read.schema(f"{ID_BLOCKS}, batch_id long").parquet(seen).where((F.col("batch_id") < batch_id) & span) if batch_id else None
        ids = repeated_ids(blocks, earlier).persist()
        repeated = broadcast_if_small(ids, REPEATED_BROADCAST_ROWS)

        new = prints.join(repeated, "trade_id", "left").where("known is null or not known")
        kept = new.where(F.col("known").isNotNull() | F.col("trade_id").isNull() | late | (F.col("deadline") >= _instant(clock)))
        first_prints(kept, content).write.mode("overwrite").parquet(os.path.join(apart, folder))
        stored = spark.read.schema(f"{SET_APART}, batch_id long").parquet(apart)

        closed = F.col("deadline") < _instant(clock)
        if before is not None:
            closed &= F.col("deadline") >= _instant(before)
        straight = prints.where(closed & ~late & F.col("trade_id").isNotNull()).join(repeated, "trade_id", "left_anti")
        counted = straight.unionByName(stored.where((F.col("batch_id") <= batch_id) & closed & ~late).drop("batch_id"))
        build_bars(counted, interval).write.mode("overwrite").parquet(os.path.join(bar_table, folder))
        if late_table:
            stored.where((F.col("batch_id") == batch_id) & late).drop("batch_id").write.mode("overwrite").parquet(os.path.join(late_table, folder))
        ids.unpersist()
        spark.createDataFrame([(clock,)], "clock bigint").coalesce(1).write.mode("overwrite").parquet(os.path.join(clocks, folder))

    query = (
        trades.writeStream.option("checkpointLocation", os.path.join(checkpoint, "feed")).foreachBatch(take_up).trigger(availableNow=True).start()
    )
    query.awaitTermination()


ID_BLOCKS = "block bigint, ids bigint, twice bigint, first timestamp, last timestamp, clock timestamp"
SET_APART = "trade_id bigint, symbol string, ts timestamp, price double, qty bigint, bar_ts timestamp, deadline timestamp, recv_ts timestamp"
# Ids of repeated trades up to this many (about 30 bytes each) are broadcast to the trades.
REPEATED_BROADCAST_ROWS = 5_000_000


def _instant(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def latest_prices(trades: DataFrame) -> DataFrame:
    """Latest valid trade per symbol by (ts, trade_id): a late print replaces it only if later in event time."""
    order = F.struct("ts", "trade_id")
    return (
        _valid(trades)
        .groupBy("symbol")
        .agg(F.max_by(F.struct("ts", "price", "trade_id"), order).alias("t"))
        .select("symbol", "t.ts", "t.price", "t.trade_id")
    )


def merge_latest(stored: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert of latest prices: per symbol the later of the stored and the updated trade."""
    both = updates if stored is None else stored.unionByName(updates)
    order = F.struct("ts", "trade_id")
    return both.groupBy("symbol").agg(F.max_by(F.struct("ts", "price", "trade_id"), order).alias("t")).select(
        "symbol", "t.ts", "t.price", "t.trade_id"
    )


def run_latest_prices(spark: SparkSession, source: str, table_root: str, checkpoint: str) -> VersionedTable:
    """Keep the latest price per symbol in a versioned table, one merge per micro-batch.

    The merge keeps the maximum, so replaying a batch after a restart leaves the table unchanged.
    """
    table = VersionedTable(spark, table_root)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        table.commit(merge_latest(table.read(), batch))

    query = (
        latest_prices(trade_stream(spark, source))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table


def first_touches(batch: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone, the touching trade of this batch that arrived first (ties by trade_id)."""
    hits = touching_trades(zones, _valid(batch))
    return hits.groupBy("symbol", "zone_ts").agg(
        F.min_by(F.struct("trade_id", "ts", "price", "recv_ts"), F.struct("recv_ts", "trade_id")).alias("t")
    ).select("symbol", "zone_ts", "t.trade_id", "t.ts", "t.price", "t.recv_ts")


def run_zone_touch_alerts(spark: SparkSession, source: str, zone_table: str, alert_table: str, checkpoint: str) -> None:
    """Append one alert per zone, for its first touching trade, to ``alert_table``.

    ``zone_table`` holds the zones to watch (Parquet; static for the run).  Each micro-batch writes
    its new alerts to its own ``batch_id=<n>`` folder after removing zones alerted by earlier
    batches, so a batch replayed after a restart rewrites the same folder and no alert repeats.
    """
    zones = spark.read.parquet(zone_table)

    def alert(batch: DataFrame, batch_id: int) -> None:
        new = first_touches(batch, zones)
        try:
            earlier = (
                spark.read.schema(ALERT_SCHEMA).parquet(alert_table)
                .filter(F.col("batch_id") < batch_id)
                .select("symbol", "zone_ts")
            )
            new = new.join(earlier, ["symbol", "zone_ts"], "left_anti")
        except AnalysisException:
            pass
        new.write.mode("overwrite").parquet(os.path.join(alert_table, f"batch_id={batch_id}"))

    query = (
        trade_stream(spark, source)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(alert)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


ALERT_SCHEMA = "symbol string, zone_ts timestamp, trade_id bigint, ts timestamp, price double, recv_ts timestamp, batch_id long"


def read_alerts(spark: SparkSession, alert_table: str) -> DataFrame:
    try:
        alerts = spark.read.schema(ALERT_SCHEMA).parquet(alert_table)
    except AnalysisException:
        alerts = spark.createDataFrame([], ALERT_SCHEMA)
    return alerts.select("symbol", "zone_ts", "trade_id", "ts", "price", "recv_ts")
