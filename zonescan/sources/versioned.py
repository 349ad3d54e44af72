"""A table kept as numbered versions, for merges that must be atomic and repeatable.

Each merge writes a complete new version folder ``v=<n>`` and only then records ``n`` in the
``_versions`` folder.  Readers take the highest recorded version, so a merge that fails half way
leaves the table as it was, and repeating a merge (after a restart) writes the same content again.
A version can hold several tables that belong together (``part``); they become current as one.
All reads and writes go through Spark, so any file system Spark can write works.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _version_path(self, n: int, part: str | None = None) -> str:
        return os.path.join(self.root, f"v={n:06d}", *([part] if part else []))

    def current_version(self) -> int:
        try:
            rows = self.spark.read.json(os.path.join(self.root, "_versions")).agg(F.max("version")).collect()
        except AnalysisException:
            return 0
        return int(rows[0][0] or 0)

    def read(self, part: str | None = None) -> DataFrame | None:
        n = self.current_version()
        if n == 0:
            return None
        return self.spark.read.parquet(self._version_path(n, part))

    def read_all(self, part: str) -> DataFrame | None:
        """The rows of a part in all versions together, for parts that only grow."""
        paths = [self._version_path(n, part) for n in range(1, self.current_version() + 1)]
        return self.spark.read.parquet(*paths) if paths else None

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and record it; returns the new version number."""
        self.stage(df)
        return self.record()

    def stage(self, df: DataFrame, part: str | None = None) -> DataFrame:
        """Write a part of the next version, which isn't current yet, and return it as written."""
        path = self._version_path(self.current_version() + 1, part)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def record(self) -> int:
        """Make the staged version the current one; returns its number."""
        n = self.current_version() + 1
        marker = self.spark.createDataFrame([(n,)], "version int")
        marker.coalesce(1).write.mode("overwrite").json(os.path.join(self.root, "_versions", f"n={n:06d}"))
        return n
