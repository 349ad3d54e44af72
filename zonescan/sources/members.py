"""Index membership: clean scraped member lists, choose live or built-in lists, form composite indexes.

Member lists are small dimension tables (an index has tens to a few thousand members).  Joins
among them are left to adaptive execution; where a member list filters a bar table it is
broadcast after a row-count check, so the bar table is not shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonescan.functions.text import strip_text
from zonescan.operators.joins import broadcast_if_small

NSE_PATTERN = r"^[A-Z0-9&.-]+$"
NASDAQ_PATTERN = r"^[A-Z0-9.-]+$"
# Header and placeholder rows that the older scanner drops by name.
OLDER_BLOCKLIST = ("DUMMYHDLVR", "SYMBOL", "JERSEY")

SOURCE_LIVE = "live"
SOURCE_FALLBACK = "fallback"
SOURCE_COMPOSITE = "composite"


class UnknownIndexError(ValueError):
    """Raised when a report is asked for an index the catalog does not know."""


def is_composite(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn(
        "is_composite", F.col("first_component").isNotNull() & F.col("second_component").isNotNull()
    )


def clean_index_symbols(index_members: DataFrame, index_catalog: DataFrame) -> DataFrame:
    """Scraped tickers trimmed, upper-cased, checked against the exchange's ticker pattern, suffixed.

    Rows of indexes missing from the catalog are dropped; repeated tickers are kept.
    """
    cat = index_catalog.select("index_key", "exchange", "symbol_suffix")
    s = F.upper(strip_text(F.col("raw_symbol")))
    ok = (
        F.when(F.col("exchange") == "NSE", s.rlike(NSE_PATTERN))
        .when(F.col("exchange") == "NASDAQ", s.rlike(NASDAQ_PATTERN))
        .otherwise(F.lit(False))
    )
    return (
        index_members.join(cat, "index_key", "inner")
        .filter(F.col("raw_symbol").isNotNull() & F.coalesce(ok, F.lit(False)))
        .select("index_key", "position", F.concat(s, F.coalesce(F.col("symbol_suffix"), F.lit(""))).alias("symbol"))
    )


def clean_index_symbols_older(index_members: DataFrame, index_catalog: DataFrame) -> DataFrame:
    """The older scanner's stricter cleaning, NSE lists only.

    Drops the blocklisted header names and anything containing 'NIFTY', and keeps a ticker only if
    it is letters and digits (any script) once hyphens are removed.
    """
    nse = index_catalog.filter(F.col("exchange") == "NSE").select("index_key")
    s = F.upper(strip_text(F.col("raw_symbol")))
    bare = F.regexp_replace(s, "-", "")
    keep = (
        F.col("raw_symbol").isNotNull()
        & ~s.isin(*OLDER_BLOCKLIST)
        & ~s.contains("NIFTY")
        & (bare != "")
        & bare.rlike(r"^[\p{L}\p{N}]+$")
    )
    return (
        index_members.join(nse, "index_key", "left_semi")
        .filter(F.coalesce(keep, F.lit(False)))
        .select("index_key", "position", F.concat(s, F.lit(".NS")).alias("symbol"))
    )


def _plain_lists(index_catalog: DataFrame, clean_live: DataFrame, fallback: DataFrame) -> DataFrame:
    """Non-composite indexes: the live list when it has rows, else the built-in list."""
    plain = is_composite(index_catalog).filter(~F.col("is_composite")).select("index_key")
    live = clean_live.select(
        "index_key", "position", "symbol", F.lit(SOURCE_LIVE).alias("source"), F.lit(1).alias("priority")
    )
    built_in = fallback.select(
        "index_key", "position", "symbol", F.lit(SOURCE_FALLBACK).alias("source"), F.lit(2).alias("priority")
    )
    # One window per index (a member list, bounded by index size) picks the preferred source.
    best = F.min("priority").over(Window.partitionBy("index_key"))
    return (
        live.unionByName(built_in)
        .join(plain, "index_key", "left_semi")
        .withColumn("best", best)
        .filter(F.col("priority") == F.col("best"))
        .select("index_key", "position", "symbol", "source")
    )


def composite_index_members(index_catalog: DataFrame, plain_lists: DataFrame) -> DataFrame:
    """Ordered union of a composite's two component lists, without repeats.

    The first component's symbols come first in position order, then the second's symbols not
    already listed; within a component only a symbol's first position counts.  A composite whose
    component has no list gets no rows.  Each input is read once: the component lists are joined
    to the composites, and windows over one composite's list (bounded by index size) check that
    both parts exist, keep each symbol's first part and number the result.
    """
    comps = is_composite(index_catalog).filter(F.col("is_composite"))
    parts = comps.select(
        F.col("index_key").alias("composite"),
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("part"), F.col("first_component").alias("component")),
                F.struct(F.lit(2).alias("part"), F.col("second_component").alias("component")),
            )
        ).alias("p"),
    ).select("composite", "p.part", "p.component")
    lists = plain_lists.select(F.col("index_key").alias("component"), "symbol", "position")
    firsts = (
        parts.join(lists, "component", "inner")
        .groupBy("composite", "part", "component", "symbol")
        .agg(F.min("position").alias("pos"))
    )
    per_composite = Window.partitionBy("composite")
    per_symbol = Window.partitionBy("composite", "symbol")
    kept = (
        firsts.withColumn("parts", F.max("part").over(per_composite) - F.min("part").over(per_composite))
        .withColumn("first_part", F.min("part").over(per_symbol))
        .filter((F.col("parts") == 1) & (F.col("part") == F.col("first_part")))
    )
    w = Window.partitionBy("composite").orderBy("part", "pos", "symbol")
    return kept.select(
        F.col("composite").alias("index_key"),
        F.row_number().over(w).cast("int").alias("position"),
        "symbol",
        "component",
    )


def resolve_index_members(
    index_catalog: DataFrame, index_members: DataFrame, fallback_members: DataFrame
) -> DataFrame:
    """Member list of every index with its source: 'live', 'fallback' or 'composite'."""
    plain = _plain_lists(index_catalog, clean_index_symbols(index_members, index_catalog), fallback_members)
    composite = composite_index_members(index_catalog, plain).select(
        "index_key", "position", "symbol", F.lit(SOURCE_COMPOSITE).alias("source")
    )
    return plain.unionByName(composite)


def index_member_errors(index_catalog: DataFrame, resolved: DataFrame) -> DataFrame:
    """Catalog indexes without a member list: 'no list', or 'component missing' for composites."""
    return (
        is_composite(index_catalog)
        .join(resolved.select("index_key").distinct(), "index_key", "left_anti")
        .select(
            "index_key",
            F.when(F.col("is_composite"), F.lit("component missing")).otherwise(F.lit("no list")).alias("reason"),
        )
    )


def require_index(index_catalog: DataFrame, index_key: str) -> None:
    """Raise ``UnknownIndexError`` when ``index_key`` is not in the catalog (one tiny lookup)."""
    if index_catalog.filter(F.col("index_key") == F.lit(index_key)).limit(1).count() == 0:
        raise UnknownIndexError(f"unknown index {index_key!r}")


def members_of(resolved: DataFrame, index_key: str) -> DataFrame:
    return resolved.filter(F.col("index_key") == F.lit(index_key)).select("symbol").distinct()


def restrict_bars_to_members(bars: DataFrame, resolved: DataFrame, index_key: str) -> DataFrame:
    """Bars of the symbols listed in ``index_key`` (exact, case-sensitive match)."""
    return bars.join(broadcast_if_small(members_of(resolved, index_key)), "symbol", "left_semi")


def missing_symbols(resolved: DataFrame, bars: DataFrame) -> DataFrame:
    """Members without any bar, with the smallest position they hold in the index."""
    listed = resolved.groupBy("index_key", "symbol").agg(F.min("position").alias("first_position"))
    with_bars = bars.select("symbol").distinct()
    return listed.join(with_bars, "symbol", "left_anti").select("index_key", "symbol", "first_position")
