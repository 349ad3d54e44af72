"""Provider bars read from text files, strictly: one unreadable price rejects the whole series.

A scan works on a series without gaps.  A bar that the provider didn't fill in yet is left out, as in the
bar table; but text where a price should be means that the file can't be trusted, and leaving out only
that bar would hide it.  So the series is rejected and listed with what could not be read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonescan.functions.text import strip_text
from zonescan.sources.price_bars import PRICES, normalise_provider_columns

COLUMNS = ["symbol", "interval", "date", "open", "high", "low", "close", "volume", "fetched_at"]
NUMBERS = [*PRICES, "volume"]
STRICT = ["open", "close"]
SERIES = ["symbol", "interval"]
LOADED, REJECTED = "bars", "rejected"


def read_bar_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a folder of CSV files with a header, every field as text; times carry their offset."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in COLUMNS])
    return spark.read.schema(schema).option("header", True).option("enforceSchema", False).csv(path)


def judged_lines(lines: DataFrame) -> DataFrame:
    """The newest line of every bar with its typed values, unless a number field is empty.

    ``unreadable`` holds the text of an open or close that isn't a number, else null.  A high, low or
    volume that isn't a number counts as empty.
    """
    texts = lines.select(*[strip_text(F.col(c)).alias(c) for c in COLUMNS])

    def no_number(c: str):
        number = F.col(c).try_cast("double")
        return F.when((F.col(c) != "") & (number.isNull() | F.isnan(number)), F.concat(F.lit(f"{c}: "), c))

    unreadable = F.coalesce(*map(no_number, STRICT))
    given = F.lit(True)
    for c in NUMBERS:
        given = given & (F.coalesce(F.length(c), F.lit(0)) > 0)
    typed = normalise_provider_columns(texts.select("*", unreadable.alias("unreadable"), given.alias("given"))).withColumn(
        "fetched_at", F.col("fetched_at").try_cast("timestamp")
    )
    newest = typed.groupBy(*SERIES, "bar_ts").agg(F.max_by(F.struct(*NUMBERS, "fetched_at", "unreadable", "given"), "fetched_at").alias("v"))
    lost = F.lit(False)
    for c in ("high", "low", "volume"):
        lost = lost | F.col(c).isNull()
    return newest.select(*SERIES, F.col("bar_ts").alias("ts"), "v.*").where("given").drop("given").where(~lost)


def load_bar_files(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Load the bar files of a folder into ``out`` and return the loaded bars.

    Writes two tables: the usable bars of all series that could be read, in the columns of the clean bar
    table, and ``rejected``: symbol, interval, how many bars it lost, and the first unreadable value.
    """
    lines = judged_lines(read_bar_files(spark, path))
    bad = lines.groupBy(*SERIES).agg(
        F.count("*").alias("bars"), F.min_by("unreadable", F.when(F.col("unreadable").isNotNull(), F.col("ts"))).alias("unreadable")
    )
    bad.where(F.col("unreadable").isNotNull()).write.parquet(os.path.join(out, REJECTED))
    rejected = spark.read.parquet(os.path.join(out, REJECTED))
    positive = F.lit(True)
    for c in PRICES:
        positive = positive & (F.col(c) > 0)
    kept = lines.join(rejected, SERIES, "left_anti").where(positive)
    kept.select(*SERIES, "ts", *PRICES, F.col("volume").cast("double").alias("vol"), "fetched_at").write.parquet(os.path.join(out, LOADED))
    return spark.read.parquet(os.path.join(out, LOADED))
