"""Text and time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (including no-break and ideographic spaces).
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
MICROS_PER_WEEK = 7 * MICROS_PER_DAY
# 1970-01-05 was the first Monday after the epoch; weeks are counted from it.
_MONDAY_OFFSET = 4 * MICROS_PER_DAY

BAR_MICROS = {
    "15m": 15 * 60 * MICROS_PER_SECOND,
    "1h": 3600 * MICROS_PER_SECOND,
    "1d": MICROS_PER_DAY,
    "1wk": MICROS_PER_WEEK,
}


def strip_text(c: Column) -> Column:
    """Remove surrounding white space of any kind (not only ASCII spaces)."""
    # Most texts begin and end with a visible ASCII sign, and the pattern is slow.
    bare = c.between("!", "~") & F.substring(c, -1, 1).between("!", "~")
    return F.when(bare, c).otherwise(F.regexp_replace(c, _EDGE_SPACE, ""))


def floor_ts(ts: Column, interval: str) -> Column:
    """Start of the bar containing ``ts``: 15m/1h/1d boundaries from the epoch, Monday 00:00 for 1wk (UTC)."""
    unit = BAR_MICROS[interval]
    offset = _MONDAY_OFFSET if interval == "1wk" else 0
    m = F.unix_micros(ts)
    return F.timestamp_micros(m - F.pmod(m - F.lit(offset), F.lit(unit)))


def shift_ts(ts: Column, micros: int) -> Column:
    """``ts`` moved by an exact number of microseconds (no calendar or time-zone rules)."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(micros))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    m = F.unix_micros(ts)
    days = ((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def date_start_ts(d: Column) -> Column:
    """00:00 UTC of a DATE, as a timestamp."""
    return F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY))


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a timestamp in UTC."""
    m = F.unix_micros(ts)
    secs = ((m - F.pmod(m, F.lit(MICROS_PER_SECOND))) / F.lit(MICROS_PER_SECOND)).cast("long")
    sod = F.pmod(secs, F.lit(86400))
    return F.format_string(
        "%s %02d:%02d:%02d",
        utc_date(ts).cast("string"),
        (sod / 3600).cast("int"),
        (F.pmod(sod, F.lit(3600)) / 60).cast("int"),
        F.pmod(sod, F.lit(60)).cast("int"),
    )


def utc_day_text(ts: Column) -> Column:
    """``yyyy-MM-dd`` of a timestamp in UTC."""
    return utc_date(ts).cast("string")
