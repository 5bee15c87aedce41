"""The search against every inner product computed plainly."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from crashlake.llm import top_k_search


def plain_search(rows, k):
    rows = {(i, tuple(v)) for i, v in rows if i is not None and v is not None and None not in v}
    found = set()
    for query, asked in ((i, v) for i, v in rows if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(asked, v)), i) for i, v in rows if i != query)
        found |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)}
    return found


@pytest.mark.parametrize("count, width, largest", [(0, 3, 5), (1, 3, 5), (15, 3, 2), (400, 8, 3), (900, 32, 40), (60, 4, 10**6), (400, 4, 10**9)])
def test_equal_to_all_products(spark, monkeypatch, count, width, largest):
    monkeypatch.setattr(top_k_search, "LEAST_BLOCKS", (3, 2))
    draw = random.Random(count)
    rows = [(i, [draw.randint(-largest, largest) for _ in range(width)]) for i in range(count)]
    rows += [(1000 + i, [1] * width) for i in range(count // 3)]  # many equal vectors
    rows += [(None, [1] * width), (2000, None), (2005, [1, None, 2]), (2010, []), (2015, [3])] if count else []
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    found = top_k_search.search_top_k(vectors, F.col("vec_id") % 5 == 0, k=7).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_search(rows, 7)


def test_close_scores_beyond_floating_point(spark, monkeypatch):
    monkeypatch.setattr(top_k_search, "LEAST_BLOCKS", (2, 2))
    rows = [(i, [2_000_000_000 + i % 7, 1_000_000_000 - i % 5]) for i in range(100)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    found = top_k_search.search_top_k(vectors, F.col("vec_id") % 5 == 0, k=7).collect()
    assert {tuple(r) for r in found} == plain_search(rows, 7)
