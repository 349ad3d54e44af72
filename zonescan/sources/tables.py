"""Readers for the input tables, each with an explicit schema.

Every reader takes the folder that holds the tables (``<dir>/<name>.parquet``).  Columns are read by
name and cast to the declared type, so a file with extra columns still reads; a file missing a
required column yields an empty frame of the declared schema instead of failing half-way through a
job.  Timestamps are instants (UTC).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRADES = T.StructType(
    [
        T.StructField("trade_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("venue", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("qty", T.LongType()),
        T.StructField("conditions", T.StringType()),
        T.StructField("recv_ts", T.TimestampType()),
    ]
)

PRICE_BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("bar_ts", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

INDEX_CATALOG = T.StructType(
    [
        T.StructField("index_key", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("symbol_suffix", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("first_component", T.StringType()),
        T.StructField("second_component", T.StringType()),
    ]
)

INDEX_MEMBERS = T.StructType(
    [
        T.StructField("index_key", T.StringType()),
        T.StructField("raw_symbol", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

FALLBACK_MEMBERS = T.StructType(
    [
        T.StructField("index_key", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("position", T.IntegerType()),
    ]
)

ZONE_REQUESTS = T.StructType(
    [
        T.StructField("row_no", T.LongType()),
        T.StructField("stock", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("green_leg_out_low_price", T.StringType()),
        T.StructField("base_candle_low", T.StringType()),
        T.StructField("base_candle_high", T.StringType()),
        T.StructField("base_candle_body_pct", T.StringType()),
    ]
)

MANUAL_ZONES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("zone_low", T.DoubleType()),
        T.StructField("zone_high", T.DoubleType()),
        T.StructField("base_body_pct", T.DoubleType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "trades": TRADES,
    "price_bars": PRICE_BARS,
    "index_catalog": INDEX_CATALOG,
    "index_members": INDEX_MEMBERS,
    "fallback_members": FALLBACK_MEMBERS,
    "zone_requests": ZONE_REQUESTS,
    "manual_zones": MANUAL_ZONES,
}

# Columns without which a table is unusable; the others may be absent and read as NULL.
REQUIRED: dict[str, tuple[str, ...]] = {
    "trades": ("trade_id", "ts", "price", "recv_ts"),
    "price_bars": ("symbol", "interval", "bar_ts", "open", "close", "fetched_at"),
    "index_catalog": ("index_key", "exchange"),
    "index_members": ("index_key", "raw_symbol", "position"),
    "fallback_members": ("index_key", "symbol", "position"),
    "zone_requests": ("row_no", "stock", "green_leg_out_low_price"),
    "manual_zones": ("ticker", "zone_low", "zone_high"),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def conform(df: DataFrame, schema: T.StructType, required: tuple[str, ...] = ()) -> DataFrame:
    """Select ``schema``'s columns from ``df`` with their declared types.

    Missing optional columns become NULL; if a required column is missing the result is an empty
    frame of the schema.
    """
    present = set(df.columns)
    if any(c not in present for c in required):
        return df.sparkSession.createDataFrame([], schema)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its explicit schema (see ``SCHEMAS``)."""
    schema = SCHEMAS[name]
    raw = spark.read.parquet(table_path(data_dir, name))
    return conform(raw, schema, REQUIRED[name])


class Tables:
    """Lazy accessors for the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
