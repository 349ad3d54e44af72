"""Row-set comparison of a Spark result with the same query in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "trades",
    "price_bars",
    "index_catalog",
    "index_members",
    "fallback_members",
    "zone_requests",
    "manual_zones",
]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
    return out


def _equal(a, b, rel: float) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT:
        return b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT or pd.isna(b)
    if b is None or (not isinstance(b, (list, dict, tuple)) and pd.isna(b)):
        return False
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(spark_df, duck_sql: str, con, key: list[str], rel: float = 1e-9) -> int:
    """Assert that the Spark frame and the DuckDB query return the same rows; returns the row count."""
    left = _normalise(spark_df.toPandas())
    right = _normalise(con.execute(duck_sql).df())
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    left = left.sort_values(key).reset_index(drop=True)
    right = right.sort_values(key).reset_index(drop=True)
    for c in left.columns:
        for i, (a, b) in enumerate(zip(left[c].tolist(), right[c].tolist())):
            if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
                a = None if pd.isna(a) else pd.Timestamp(a)
                b = None if pd.isna(b) else pd.Timestamp(b)
            if hasattr(a, "item") and not isinstance(a, (list, dict)):
                a = a.item()
            if hasattr(b, "item") and not isinstance(b, (list, dict)):
                b = b.item()
            assert _equal(a, b, rel), f"column {c} row {i}: spark {a!r} vs sql {b!r}; key {left.loc[i, key].tolist()}"
    return len(left)
