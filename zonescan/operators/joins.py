"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The bound is checked by counting at most ``max_rows + 1`` rows, so the check stops early on a
    large input.  Beyond the bound the join falls back to a shuffle join (and adaptive execution
    may still pick a broadcast from the sizes it measures at run time).  Meant for dimension-like
    inputs such as member lists and zone tables, whose plans are cheap to run twice.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
