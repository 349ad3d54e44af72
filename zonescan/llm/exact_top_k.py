"""Exact top-k search by inner product over integer vectors, by global score histograms.

Every query is scored against all vectors.  A histogram of the scores per query, summed over all
blocks, tells in which range its k-th highest score lies; the next pass divides that range again,
until it holds a single score.  One more pass returns the rows from that score on, and ties at it
go to the smaller ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescan.llm.vector_blocks import BLOCK_ROWS, QUERY_BLOCK_ROWS, SLICE_ROWS, best_rows, merge_best, over_tiles, pack_blocks, unpack, usable

BINS = 64  # a power of two, so that bounds of ranges are exact doubles
_FOUND = "block int, dim int, place int, query_id bigint, vec_id bigint, score bigint"


def exact_top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest integer inner products of each query: ``query_id, rank, vec_id, score``.

    Both tables have ``id, vector`` (arrays of whole numbers).  Rows with a null id, a null or
    empty vector, or a component that is null or not finite take no part.  Rows under the query's
    own id are no candidates, nor are vectors of another length.  Repeated rows each take a rank;
    a query with fewer than ``k`` candidates gets all of them.  Scores are exact up to 2**53.
    """
    queries, vectors = (t.where(F.col("id").isNotNull() & usable(F.col("vector"))) for t in (queries, vectors))
    packed, query_blocks = pack_blocks(queries, QUERY_BLOCK_ROWS)
    candidates, blocks = pack_blocks(vectors, BLOCK_ROWS)
    passes = _passes(packed, candidates)
    width = float(BINS ** (passes - 1))
    state = packed.groupBy("block", "dim").applyInPandas(
        lambda q: _with_state(q, -BINS * width / 2, k), packed.schema.simpleString()[7:-1].replace(":", " ").replace(",", ", ") + ", low binary, need binary"
    )
    for _ in range(passes):
        counts = over_tiles(state, query_blocks, candidates, blocks, _histogram(width), _COUNTS)
        total = counts.groupBy("block", "dim", "place").agg(*(F.sum(b).alias(b) for b in _BIN_NAMES))
        state = (
            state.groupBy("block", "dim").cogroup(total.groupBy("block", "dim")).applyInPandas(_refine(width), state.schema).checkpoint()
        )
        width /= BINS
    return merge_best(over_tiles(state, query_blocks, candidates, blocks, _select(k), _FOUND), k)


_BIN_NAMES = [f"b{i}" for i in range(BINS)]
_COUNTS = "block int, dim int, place int, " + ", ".join(f"{b} bigint" for b in _BIN_NAMES)


def _passes(queries: DataFrame, candidates: DataFrame) -> int:
    """How often a range wide enough for every score is divided until it holds one whole number."""

    @F.pandas_udf("double")
    def longest(dim: pd.Series, data: pd.Series) -> pd.Series:
        return pd.Series([np.sqrt((np.frombuffer(v, "<f8").reshape(-1, d) ** 2).sum(axis=1).max()) for d, v in zip(dim, data, strict=True)])

    norms = [t.agg(F.max(longest("dim", "vectors"))).first()[0] or 0.0 for t in (queries, candidates)]
    return max(1, math.ceil(math.log(2 * norms[0] * norms[1] + 4, BINS)))


def _with_state(q: pd.DataFrame, low: float, k: int) -> pd.DataFrame:
    rows = [len(ids) // 8 for ids in q["ids"]]
    return q.assign(low=[np.full(n, low).tobytes() for n in rows], need=[np.full(n, k, "<i8").tobytes() for n in rows])


def _slices(q: pd.Series, c: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places of some queries, their scores with all candidates, and which of those are their own."""
    query_ids, left = unpack(q)
    ids, right = unpack(c)
    for start in range(0, len(query_ids), SLICE_ROWS):
        some = slice(start, start + SLICE_ROWS)
        yield np.arange(len(query_ids))[some], left[some] @ right.T, query_ids[some, None] == ids


def _histogram(width: float):
    def tile(q: pd.Series, c: pd.Series) -> Iterator[pd.DataFrame]:
        low = np.frombuffer(q["low"])
        for places, scores, own in _slices(q, c):
            scores /= width
            np.floor(scores, out=scores)
            scores -= (low[places] / width)[:, None]
            scores[own] = -1
            np.clip(scores, -1, BINS, out=scores)
            scores += (np.arange(len(places)) * (BINS + 2) + 1)[:, None]
            counts = np.bincount(scores.astype(np.int64).ravel(), minlength=len(places) * (BINS + 2))
            rows = pd.DataFrame(counts.reshape(-1, BINS + 2)[:, 1:-1], columns=_BIN_NAMES)
            rows.insert(0, "place", places)
            rows.insert(0, "dim", q["dim"])
            rows.insert(0, "block", q["block"])
            yield rows

    return tile


def _refine(width: float):
    """Narrow each query's range to the part that holds its k-th highest score."""

    def refine(state: pd.DataFrame, total: pd.DataFrame) -> pd.DataFrame:
        if not len(state) or not len(total):
            return state
        low, need = np.frombuffer(state["low"].iloc[0]).copy(), np.frombuffer(state["need"].iloc[0], "<i8").copy()
        places = total["place"].to_numpy()
        above = total[_BIN_NAMES].to_numpy()[:, ::-1].cumsum(axis=1)  # from the highest range down
        enough = above >= need[places, None]
        at = np.where(enough.any(axis=1), enough.argmax(axis=1), BINS - 1)
        before = np.where(at > 0, above[np.arange(len(at)), at - 1], 0)
        low[places] += (BINS - 1 - at) * width
        need[places] -= before
        return state.assign(low=[low.tobytes()], need=[need.tobytes()])

    return refine


def _select(k: int):
    def tile(q: pd.Series, c: pd.Series) -> Iterator[pd.DataFrame]:
        low, query_ids, ids = np.frombuffer(q["low"]), unpack(q)[0], unpack(c)[0]
        for places, scores, own in _slices(q, c):
            row, column = np.nonzero((scores >= low[places, None]) & ~own)
            found = scores[row, column]
            best = best_rows(row, ids[column], found, k)
            at = places[row[best]]
            yield pd.DataFrame({
                "block": q["block"], "dim": q["dim"], "place": at, "query_id": query_ids[at],
                "vec_id": ids[column[best]], "score": found[best].astype(np.int64),
            })

    return tile
