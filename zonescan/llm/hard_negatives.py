"""Hard negatives: rows of another label that score just below an anchor's nearest rows of its own.

Scores are inner products of whole-numbered vectors.  The anchors of a block are tied into a spanning
tree of short edges.  Where a parent's scores lie within known bounds, a child's lie within the same
bounds widened by the length of the edge times the candidate's norm, as |(child - parent) . x| is at
most |child - parent| |x|.  Only candidates whose bounds reach into the range of scores that an anchor
asks for are scored again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonescan.llm.vector_blocks import BLOCK_ROWS, over_tiles, pack_blocks, unpack, usable
from zonescan.session import shared_dir

ANCHOR_BLOCK_ROWS = 1024
POSITIVES = 5
NEGATIVES = 3
LOWEST_PCT, HIGHEST_PCT = 50, 95
_POSITIVE = "block int, dim int, place int, anchor_id bigint, positive_id bigint, positive_score bigint"
_ASKING = "block int, dim int, ids binary, vectors binary, asked binary, places binary, order binary, parent binary, edges binary"
_NEGATIVE = "block int, dim int, place int, at int, negative_id bigint, negative_score bigint"


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A shortest spanning tree: vectors in an order that has parents first, each one's parent and edge length.

    The first vector is its own parent.
    """
    n = len(vectors)
    squares = np.einsum("ij,ij->i", vectors, vectors)
    nearest, best = np.zeros(n, np.int64), np.full(n, np.inf)
    order, done, at = [0], np.zeros(n, bool), 0
    for _ in range(n - 1):
        done[at] = True
        squared = squares + squares[at] - 2 * (vectors @ vectors[at])
        closer = (squared < best) & ~done
        best[closer], nearest[closer] = squared[closer], at
        at = int(np.argmin(np.where(done, np.inf, best)))
        order.append(at)
    edges = np.linalg.norm(vectors - vectors[nearest], axis=1)
    edges[0] = 0
    return np.array(order), nearest, edges


def bounded_scores(
    anchors: np.ndarray, tree: tuple[np.ndarray, np.ndarray, np.ndarray], candidates: np.ndarray, low: np.ndarray, high: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per anchor: places and exact scores of the candidates that score from ``low`` to ``high``.

    Follows the spanning tree of the anchors.  An anchor that few candidates can reach keeps bounds for its children
    and scores only those few; if bounds have grown so wide that most may reach it, all are scored and
    its children start from exact scores again.
    """
    order, parent, edges = tree
    norms = np.sqrt(np.einsum("ij,ij->i", candidates, candidates))
    slack = 1 + 1e-9  # more than rounding can add to a norm
    children = np.bincount(parent[order[1:]], minlength=len(anchors))
    held: dict[int, tuple[np.ndarray, float]] = {}
    for at in order.tolist():
        up = int(parent[at])
        if at != up:
            scores, width = held[up]
            width += edges[at] * slack
            reach = np.flatnonzero((scores + width * norms >= low[at]) & (scores - width * norms <= high[at]))
            children[up] -= 1
            if not children[up]:
                del held[up]
        if at == up or 2 * len(reach) > len(candidates):
            scores, width, reach = candidates @ anchors[at], 0.0, np.arange(len(candidates))
            exact = scores
        else:
            exact = candidates[reach] @ anchors[at]
        if children[at]:
            held[at] = (scores, width)
        inside = (exact >= low[at]) & (exact <= high[at])
        yield at, reach[inside], exact[inside]


def hard_negatives(
    anchors: DataFrame, rows: DataFrame, scale: int = 1, positives: int = POSITIVES, negatives: int = NEGATIVES
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``, best negatives first.

    Both tables have ``id, label, vector``; components count as ``floor(scale * x)``.  An anchor's
    positives are the ``positives`` other rows of its label with the highest scores.  A positive's
    negatives are the ``negatives`` highest rows of other labels that score from 50 % to 95 % of what it
    does, so a positive below zero has none.  Ties go to smaller ids.

    Rows with a null id or label, a null or empty vector, or a component that is null or not finite take
    no part; vectors of different lengths never meet.  Repeated rows count each on their own.  Scores
    are exact up to 2**53.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    # Labels travel as a first component, so that blocks keep them beside their vectors.
    whole = F.transform("vector", lambda x: F.floor(scale * x.cast("double")).cast("double"))
    anchors, rows = (
        t.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector"))).select(
            "id", F.concat(F.array(F.col("label").cast("double")), whole).alias("vector")
        )
        for t in (anchors, rows)
    )
    packed, anchor_blocks = pack_blocks(anchors, ANCHOR_BLOCK_ROWS)
    candidates, blocks = pack_blocks(rows, BLOCK_ROWS)
    nearest = over_tiles(packed, anchor_blocks, candidates, blocks, _own_label(positives), _POSITIVE)
    chosen = _first(nearest, ["block", "dim", "place"], "positive", positives).withColumnRenamed("rank", "at").checkpoint()
    asking = packed.groupBy("block", "dim").cogroup(chosen.groupBy("block", "dim")).applyInPandas(_with_tree, _ASKING).checkpoint()
    found = over_tiles(asking, anchor_blocks, candidates, blocks, _other_labels(negatives), _NEGATIVE)
    best = _first(found, ["block", "dim", "place", "at"], "negative", negatives)
    return chosen.join(best, ["block", "dim", "place", "at"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def _first(found: DataFrame, keys: list[str], what: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(f"{what}_score").desc(), f"{what}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _labelled(row: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, matrix = unpack(row)
    return ids, matrix[:, 0], np.ascontiguousarray(matrix[:, 1:])


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to smaller ids."""
    if len(scores) > k:
        keep = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return keep[np.lexsort((ids[keep], -scores[keep]))[:k]]
    return np.lexsort((ids, -scores))


def _own_label(k: int):
    def tile(q: pd.Series, c: pd.Series) -> Iterator[pd.DataFrame]:
        anchor_ids, anchor_labels, anchors = _labelled(q)
        ids, labels, vectors = _labelled(c)
        made = []
        for label in np.unique(anchor_labels):
            places, own = np.flatnonzero(anchor_labels == label), np.flatnonzero(labels == label)
            for place, scores in zip(places.tolist(), anchors[places] @ vectors[own].T, strict=True):
                others = ids[own] != anchor_ids[place]
                best = _best(ids[own][others], scores[others], k)
                made += [(place, anchor_ids[place], i, s) for i, s in zip(ids[own][others][best], scores[others][best], strict=True)]
        yield _rows(q, made, ["place", "anchor_id", "positive_id", "positive_score"])

    return tile


def _with_tree(packed: pd.DataFrame, chosen: pd.DataFrame) -> pd.DataFrame:
    """A block with the scores of its positives, and the spanning tree of the anchors that ask for negatives."""
    asked = chosen.loc[chosen["positive_score"] >= 0, ["place", "at", "positive_score"]].to_numpy("<i8")
    if not len(packed) or not len(asked):
        return pd.DataFrame(columns=[c.split()[0] for c in _ASKING.split(", ")])
    places = np.unique(asked[:, 0])
    order, parent, edges = spanning_tree(_labelled(packed.iloc[0])[2][places])
    return packed.assign(
        asked=[asked.tobytes()], places=[places.tobytes()], order=[order.tobytes()], parent=[parent.tobytes()], edges=[edges.tobytes()]
    )


def _other_labels(k: int):
    def tile(q: pd.Series, c: pd.Series) -> Iterator[pd.DataFrame]:
        _, anchor_labels, anchors = _labelled(q)
        ids, labels, vectors = _labelled(c)
        places, *tree = (np.frombuffer(q[name], kind) for name, kind in (("places", "<i8"), ("order", "<i8"), ("parent", "<i8"), ("edges", "<f8")))
        asked: dict[int, list[tuple[int, int]]] = {}
        for place, at, score in np.frombuffer(q["asked"], "<i8").reshape(-1, 3).tolist():
            asked.setdefault(place, []).append((at, score))
        highest, lowest = (np.array([of(s for _, s in asked[p]) for p in places.tolist()], float) for of in (max, min))
        made = []
        scored = bounded_scores(anchors[places], tree, vectors, lowest * LOWEST_PCT / 100, highest * HIGHEST_PCT / 100)
        for number, near, scores in scored:
            place = int(places[number])
            other = labels[near] != anchor_labels[place]
            near, scores = near[other], scores[other]
            for at, score in asked[place]:
                inside = np.flatnonzero((100 * scores >= LOWEST_PCT * score) & (100 * scores <= HIGHEST_PCT * score))
                best = inside[_best(ids[near[inside]], scores[inside], k)]
                made += [(place, at, i, s) for i, s in zip(ids[near[best]], scores[best], strict=True)]
        yield _rows(q, made, ["place", "at", "negative_id", "negative_score"])

    return tile


def _rows(q: pd.Series, made: list[tuple], names: list[str]) -> pd.DataFrame:
    values = np.array(made, np.int64).reshape(-1, len(names))
    return pd.DataFrame({"block": q["block"], "dim": q["dim"], **dict(zip(names, values.T, strict=True))})
