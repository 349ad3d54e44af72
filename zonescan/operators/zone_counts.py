"""Entry and bounce counts of every zone of a series, in one pass over the annotated series.

A zone's entries are the bars of its own series (any time) whose low lies in
``[entry_floor_ratio * zone_low, zone_high]``.  Zones and bars come from the same annotated table,
so instead of joining that table with itself (which would compute it twice), each row is sent to
the price buckets it needs:

* every bar goes to the log-price bucket of its low (as a point);
* every zone also goes to each bucket its entry range overlaps (as a range), and once more with
  its own columns, so zones without entries are kept.

Within one (series, bucket) partition a window gathers the ranges that cover the bucket (a few
zones of one symbol near one price), each point keeps the ranges that hold its low, and a grouped
sum per zone counts the matches.  A point lies in exactly one bucket, so each (bar, zone) pair is
counted once, and a symbol with very many bars is spread over many buckets.

After the scan's own shuffle by series, the plan adds one shuffle by (series, bucket) and one by
zone.  The same bucketing also lists the (zone, entry bar) pairs themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonescan.operators.range_join import DEFAULT_STEP, _bucket_fn
from zonescan.params import DEFAULT, ScanParams

_POINT, _RANGE, _ZONE = "P", "R", "Z"


def _bucketed(
    annotated: DataFrame,
    is_zone: Column,
    payload: Sequence[Column],
    params: ScanParams,
    series_keys: Sequence[str],
    step: float,
) -> tuple[DataFrame, T.DataType]:
    """Rows sent to their buckets, each with the zone ranges covering its bucket (``_covering``)."""
    bucket = _bucket_fn(step)
    b1, b2 = f"bounced_{params.short_horizon}", f"bounced_{params.long_horizon}"
    lo = F.lit(params.entry_floor_ratio) * F.col("zone_low")
    hi = F.col("zone_high")
    zone = F.coalesce(is_zone, F.lit(False))
    ranged = zone & lo.isNotNull() & hi.isNotNull() & ~F.isnan(lo) & ~F.isnan(hi) & (lo <= hi)

    def tag(b: Column, kind: str) -> Column:
        return F.struct(b.alias("b"), F.lit(kind).alias("kind"))

    low_bucket = bucket(F.col("low"))
    tags = F.concat(
        F.when(low_bucket.isNotNull(), F.array(tag(low_bucket, _POINT))).otherwise(F.array()),
        F.when(ranged, F.transform(F.sequence(bucket(lo), bucket(hi)), lambda b: tag(b, _RANGE))).otherwise(F.array()),
        F.when(zone, F.array(tag(F.lit(None).cast("long"), _ZONE))).otherwise(F.array()),
    )
    rows = annotated.select(
        *series_keys,
        "ts",
        "low",
        F.col(b1).cast("int").alias("_b1"),
        F.col(b2).cast("int").alias("_b2"),
        lo.alias("_lo"),
        hi.alias("_hi"),
        F.when(zone, F.struct(*payload)).alias("_payload"),
        F.explode(tags).alias("_tag"),
    ).select("*", F.col("_tag.b").alias("_bucket"), F.col("_tag.kind").alias("_kind")).drop("_tag")
    payload_type = rows.schema["_payload"].dataType

    # Ranges covering this (series, bucket): a handful of one symbol's zones near one price.
    per_bucket = Window.partitionBy(*series_keys, "_bucket")
    covering = F.collect_list(
        F.when(
            F.col("_kind") == _RANGE,
            F.struct(F.col("ts").alias("zone_ts"), F.col("_lo").alias("lo"), F.col("_hi").alias("hi")),
        )
    ).over(per_bucket)
    staged = rows.select(*series_keys, "ts", "low", "_b1", "_b2", "_payload", "_kind", covering.alias("_covering"))
    return staged, payload_type


def _holding(low: Column):
    return F.filter("_covering", lambda r: (r["lo"] <= low) & (low <= r["hi"]))


def zone_entry_counts(
    annotated: DataFrame,
    is_zone: Column,
    payload: Sequence[Column],
    params: ScanParams = DEFAULT,
    series_keys: Sequence[str] = ("symbol",),
    step: float = DEFAULT_STEP,
) -> DataFrame:
    """One row per zone row of ``annotated`` (where ``is_zone``) with its ``payload`` and counts.

    ``annotated`` has ``series_keys``, ``ts``, ``low``, ``zone_low``, ``zone_high`` and the bounce
    flags ``bounced_<short>`` / ``bounced_<long>`` of ``params``.  ``payload`` are named columns of
    the zone row to keep.  The result has ``series_keys``, ``zone_ts``, the payload columns,
    ``entries``, ``bounced_1m`` and ``bounced_2m`` (counts over the zone's entries).
    """
    staged, payload_type = _bucketed(annotated, is_zone, payload, params, series_keys, step)

    def contribution(zone_ts: Column, n: int, flag1: Column, flag2: Column, kept: Column) -> Column:
        return F.struct(
            zone_ts.alias("zone_ts"), F.lit(n).alias("n"), flag1.alias("b1"), flag2.alias("b2"), kept.alias("payload")
        )

    no_payload = F.lit(None).cast(payload_type)
    # A point contributes one entry to each covering zone that holds its low; a zone row
    # contributes its own columns and no entry.  Other rows contribute nothing (NULL array).
    contributions = F.when(
        F.col("_kind") == _POINT,
        F.transform(
            _holding(F.col("low")),
            lambda r: contribution(r["zone_ts"], 1, F.col("_b1"), F.col("_b2"), no_payload),
        ),
    ).when(
        F.col("_kind") == _ZONE,
        F.array(contribution(F.col("ts"), 0, F.lit(0), F.lit(0), F.col("_payload"))),
    )
    parts = staged.select(*series_keys, F.explode(contributions).alias("c")).select(*series_keys, "c.*")
    counted = parts.groupBy(*series_keys, "zone_ts").agg(
        F.sum("n").cast("long").alias("entries"),
        F.sum("b1").cast("long").alias("bounced_1m"),
        F.sum("b2").cast("long").alias("bounced_2m"),
        F.first("payload", ignorenulls=True).alias("_payload"),
    )
    names = [f.name for f in payload_type.fields]
    return counted.filter(F.col("_payload").isNotNull()).select(
        *series_keys, "zone_ts", *[F.col(f"_payload.{n}").alias(n) for n in names], "entries", "bounced_1m", "bounced_2m"
    )


def zone_entry_pairs(
    annotated: DataFrame,
    is_zone: Column,
    params: ScanParams = DEFAULT,
    series_keys: Sequence[str] = ("symbol",),
    step: float = DEFAULT_STEP,
) -> DataFrame:
    """Every (zone, entry bar) pair of ``annotated``: ``series_keys``, zone_ts, entry_ts, entry_low."""
    staged, _ = _bucketed(annotated, is_zone, [F.col("ts").alias("ts")], params, series_keys, step)
    points = staged.filter(F.col("_kind") == _POINT)
    return points.select(
        *series_keys, F.col("ts").alias("entry_ts"), F.col("low").alias("entry_low"), F.explode(_holding(F.col("low"))).alias("z")
    ).select(*series_keys, F.col("z.zone_ts").alias("zone_ts"), "entry_ts", "entry_low")
