"""Both vector searches against brute force on small tables with ties and odd vectors."""

from __future__ import annotations

import math
import random

import pytest

from zonescan.llm import exact_top_k, nearest_blocks, queries, vector_blocks

VECTORS = "id bigint, vector array<double>"


def brute_force(queries, rows, k):
    out = set()
    for q, a in queries:
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q and len(a) == len(b))
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)}
    return out


@pytest.mark.parametrize("search", [exact_top_k.exact_top_k, nearest_blocks.nearest])
def test_search_equals_brute_force(spark, monkeypatch, search):
    for module in (exact_top_k, nearest_blocks):  # several blocks even for few rows
        monkeypatch.setattr(module, "BLOCK_ROWS", 50)
        monkeypatch.setattr(module, "QUERY_BLOCK_ROWS", 8)
    draw = random.Random(5)
    rows = [(i, [float(draw.randint(-9, 9)) for _ in range(6)]) for i in range(150)]
    rows += [(i, [3.0, 1.0, 4.0, 1.0, 5.0, 9.0]) for i in range(150, 220)]  # one vector many times
    rows += [(300, [1.0, 2.0]), (301, [2.0, -1.0]), (302, [5.0, 5.0])]
    odd = [(400, None), (401, []), (402, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (403, [float("nan")] * 6), (404, [float("inf")] * 6), (None, [1.0] * 6)]
    queries = [r for r in rows if r[0] % 10 == 0]
    found = search(spark.createDataFrame(queries + odd, VECTORS), spark.createDataFrame(rows + odd, VECTORS), 7)
    assert {tuple(r) for r in found.collect()} == brute_force(queries, rows, 7)
    empty = spark.createDataFrame([], VECTORS)
    assert search(empty, spark.createDataFrame(rows, VECTORS), 7).count() == 0
    assert search(spark.createDataFrame(queries, VECTORS), empty, 7).count() == 0


def test_integer_search_leaves_out_vectors_that_are_not_finite(spark, tmp_path):
    rows = [(i, [i / 10, 1.0]) for i in range(30)]
    odd = [(40, [float("nan"), 1.0]), (60, [float("inf"), 1.0]), (61, None), (62, [None, 9.0])]
    spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    found = queries.highest_integer_scores(spark, str(tmp_path))
    assert {tuple(r) for r in found.collect()} == brute_force([r for r in whole if r[0] % 20 == 0], whole, 20)
