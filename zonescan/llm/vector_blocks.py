"""Vectors packed into blocks, and a grid that brings every query block together with every other block."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonescan.session import shared_dir

BLOCK_ROWS = 4096
QUERY_BLOCK_ROWS = 2048
SLICE_ROWS = 256
_BLOCK = "block int, dim int, ids binary, vectors binary"


def usable(vector: Column) -> Column:
    """True for vectors that have components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def pack_blocks(vectors: DataFrame, rows: int) -> tuple[DataFrame, int]:
    """``id, vector`` rows as evenly filled blocks of about ``rows`` vectors, and their number.

    Each block is one partition's share, with a row per vector length in it; the blocks are written
    to the checkpoint folder, so they stay the same when an executor is lost.
    """
    shared_dir(vectors.sparkSession)
    blocks = max(1, -(-vectors.count() // rows))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not sum(b.num_rows for b in held):
            return
        table = pa.Table.from_batches(held).combine_chunks()
        ids, lists = table["id"].to_numpy(), table["vector"].chunk(0)
        lengths = lists.value_lengths().to_numpy()
        values, starts = lists.flatten().to_numpy(), np.cumsum(lengths) - lengths
        for dim in np.unique(lengths):
            own = np.flatnonzero(lengths == dim)
            matrix = values[starts[own][:, None] + np.arange(dim)].astype("<f8")
            yield pa.RecordBatch.from_pylist(
                [{"block": int(table["block"][0].as_py()), "dim": int(dim), "ids": ids[own].astype("<i8").tobytes(), "vectors": matrix.tobytes()}],
                pa.schema([("block", pa.int32()), ("dim", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())]),
            )

    dealt = vectors.select(F.col("id").cast("bigint").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
    return dealt.repartition(blocks).withColumn("block", F.spark_partition_id()).mapInArrow(pack, _BLOCK).checkpoint(), blocks


def unpack(row: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Ids and matrix of a block."""
    return np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["vectors"], "<f8").reshape(-1, row["dim"])


def over_tiles(
    queries: DataFrame, query_blocks: int, candidates: DataFrame, blocks: int,
    tile: Callable[[pd.Series, pd.Series], Iterator[pd.DataFrame]], schema: str,
) -> DataFrame:
    """Rows that ``tile`` makes of each query block and candidate block of the same vector length.

    Every pair of blocks is a group of its own, so a task holds one pair at a time.
    """

    def both(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        made = [
            rows
            for _, q in left.iterrows()
            for _, c in right.iterrows()
            if q["dim"] == c["dim"]
            for rows in tile(q, c)
        ]
        return pd.concat(made) if made else pd.DataFrame({n.split()[0]: [] for n in schema.split(", ")})

    left = queries.withColumn("q", F.col("block")).withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = candidates.withColumn("c", F.col("block")).withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    return left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInPandas(both, schema)


def best_rows(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best of each query: highest score first, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    own = query[order]
    first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1]))) if len(own) else np.zeros(0, int)
    place = np.arange(len(own)) - np.repeat(first, np.diff(np.append(first, len(own))))
    return order[place < k]


def merge_best(found: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the best ``k`` rows of each query over all tiles."""
    best_first = Window.partitionBy("block", "place", "dim").orderBy(F.col("score").desc(), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
