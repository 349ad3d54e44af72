"""Nearest neighbours by inner product from int8 tiles with error bounds.

Vectors are rounded to int8 with a scale of their own.  The product of two int8 blocks gives every
inner product up to a known error, which is enough to rule out almost all pairs of a tile; the
others are computed from the original vectors, and each tile passes on its best rows only.  As the
bounds hold for every pair, the result equals a full search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescan.llm.vector_blocks import BLOCK_ROWS, QUERY_BLOCK_ROWS, SLICE_ROWS, best_rows, merge_best, over_tiles, pack_blocks, unpack, usable

LEVELS = 127
FLOAT32_EXACT = 2**24
PAIRS_AT_ONCE = 200_000
_FOUND = "block int, dim int, place int, query_id bigint, vec_id bigint, score double"


def nearest(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` largest inner products of each query: ``query_id, rank, vec_id, score``.

    Both tables have ``id, vector``.  Rows with a null id, a null, empty or zero vector, or a
    component that is null or not finite take no part.  Rows under the query's own id are no
    candidates, nor are vectors of another length.  Ties go to the smaller id, repeated rows each
    take a rank, and a query with fewer than ``k`` candidates gets all of them.
    """
    zero = F.forall("vector", lambda x: x == 0)
    queries, vectors = (t.where(F.col("id").isNotNull() & usable(F.col("vector")) & ~zero) for t in (queries, vectors))
    packed, query_blocks = pack_blocks(queries, QUERY_BLOCK_ROWS)
    candidates, blocks = pack_blocks(vectors, BLOCK_ROWS)
    return merge_best(over_tiles(packed, query_blocks, candidates, blocks, _tile(k), _FOUND), k)


def quantise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers up to 127, their scales, the norm of the rounded vectors and of the rounding error."""
    scale = np.abs(matrix).max(axis=1) / LEVELS
    scale[scale == 0] = np.finfo(np.float64).tiny
    whole = np.rint(matrix / scale[:, None])
    rounded = whole * scale[:, None]
    return whole.astype(np.int8), scale, np.linalg.norm(rounded, axis=1), np.linalg.norm(matrix - rounded, axis=1)


def _tile(k: int):
    def tile(q: pd.Series, c: pd.Series) -> Iterator[pd.DataFrame]:
        query_ids, left = unpack(q)
        ids, right = unpack(c)
        kind = np.float32 if q["dim"] * LEVELS**2 < FLOAT32_EXACT else np.float64  # exact for whole numbers
        whole, scale, norm, error = quantise(right)
        norm = norm + error  # at least the norm of the original
        right_whole = whole.astype(kind).T
        for start in range(0, len(query_ids), SLICE_ROWS):
            some = slice(start, start + SLICE_ROWS)
            own_whole, own_scale, own_norm, own_error = quantise(left[some])
            scores = (own_whole.astype(kind) @ right_whole) * own_scale[:, None] * scale
            bound = (own_error[:, None] * norm + own_norm[:, None] * error) * (1 + 1e-9) + 1e-12 * own_norm[:, None] * norm
            own = query_ids[some, None] == ids
            least = np.where(own, -np.inf, scores - bound)
            if least.shape[1] > k:
                least = np.partition(least, -k, axis=1)[:, -k:]
            row, column = np.nonzero((scores + bound >= least.min(axis=1)[:, None]) & ~own)
            exact = np.empty(len(row))
            for at in range(0, len(row), PAIRS_AT_ONCE):
                part = slice(at, at + PAIRS_AT_ONCE)
                exact[part] = (left[some][row[part]] * right[column[part]]).sum(axis=1)
            best = best_rows(row, ids[column], exact, k)
            at = start + row[best]
            yield pd.DataFrame({
                "block": q["block"], "dim": q["dim"], "place": at, "query_id": query_ids[at],
                "vec_id": ids[column[best]], "score": exact[best],
            })

    return tile
