"""Exact search for the highest inner products by reading sorted lists in step.

For each component there is a list of the candidates by its value. A query
reads every list from the end that suits its sign. What has been read bounds
each candidate's score from below and above; reading stops once few candidates
can still reach the best ``k``, and only their scores are computed in full.

Queries and candidates are dealt into blocks. Each pair of blocks is one
group of bounded size, and the best of all groups are merged per query.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATE_BLOCK, QUERY_BLOCK = 8192, 4096
LEAST_BLOCKS = (16, 4)  # of candidates and of queries, to keep a cluster busy with small tables
SLICE = 512  # queries whose bounds are held in memory at a time
DEPTHS = (0.25, 0.5, 0.75, 1.0)  # shares of each list read before the bounds are looked at again


def _matrix(vectors: pd.Series, width: int, kind: type) -> np.ndarray:
    out = np.zeros((len(vectors), width), kind)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, items: np.ndarray, item_ids: np.ndarray, k: int):
    """Yield (query's place, places of its best ``k`` items, their scores); ties go to the smaller id.

    Matrices of Python integers serve products too large for floating point: all
    lists are read, the bounds allow for rounding, and the scores stay exact.
    """
    exact = items.dtype != object
    asked, whole = queries, items
    if not exact:
        queries, items = queries.astype(np.float64), items.astype(np.float64)
    lists = np.sort(items, axis=0)
    last = len(items) - 1
    for start in range(0, len(queries), SLICE):
        part = queries[start : start + SLICE]
        signed = np.hstack([np.maximum(part, 0), np.minimum(part, 0)])
        own = query_ids[start : start + SLICE, None] == item_ids[None, :]
        for depth in DEPTHS if exact else DEPTHS[-1:]:
            read = min(last, math.ceil(depth * len(items)))
            high, low = lists[last - read], lists[read]
            upper = signed @ np.hstack([np.maximum(items, high), np.minimum(items, low)]).T  # what is unread lies beyond
            lower = signed @ np.hstack([np.where(items >= high, items, lists[0]), np.where(items <= low, items, lists[last])]).T
            if not exact:
                rounding = (items.shape[1] + 3) * 2.0**-52 * (np.abs(part) @ np.abs(items).T)
                upper, lower = upper + rounding, lower - rounding
            upper[own] = lower[own] = -np.inf
            if len(items) <= k:
                able = ~own
                break
            able = (upper >= np.partition(lower, -k, axis=1)[:, -k, None]) & ~own
            if able.sum() <= 4 * k * len(part):
                break
        for q, row in enumerate(able):
            places = np.flatnonzero(row)
            scores = (whole[places] @ asked[start + q]).astype(np.int64)
            best = np.lexsort((item_ids[places], -scores))[:k]
            yield start + q, places[best], scores[best]


def _search_blocks(k: int):
    def search(queries: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        found = {"query_id": [], "id": [], "score": []}
        if len(queries) and len(items):
            width = max(queries["vector"].map(len).max(), items["vector"].map(len).max())
            reach = [max(max(map(abs, v), default=0) for v in side["vector"]) for side in (queries, items)]
            bound = width * int(reach[0]) * int(reach[1])
            # Whole numbers up to these bounds are exact in floating point.
            kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else object
            query_ids, item_ids = queries["id"].to_numpy(), items["id"].to_numpy()
            asked, held = (_matrix(side["vector"], width, kind) for side in (queries, items))
            for q, places, scores in best_of_block(asked, query_ids, held, item_ids, k):
                found["query_id"].append(np.full(len(places), query_ids[q]))
                found["id"].append(item_ids[places])
                found["score"].append(scores)
        return pd.DataFrame({c: np.concatenate(v) if v else np.empty(0, np.int64) for c, v in found.items()})

    return search


def search_top_k(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows.

    ``vector`` holds whole numbers; where lengths differ, missing components
    count as zero. Rows whose id, vector or any component is null take no
    part, and rows equal in id and vector count once. Returns ``query_id``,
    ``rank`` from 1, the found row's id under the name of ``key``, and
    ``score``; equal scores rank by the smaller id. A score that doesn't fit a long is an error.
    """
    rows = vectors.where(is_query | ~is_query).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<bigint>").alias("vector"), is_query.alias("query")
    )
    rows = rows.where("id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)").distinct()
    total, asked = rows.agg(F.count("*"), F.count_if("query")).first()
    blocks = max(LEAST_BLOCKS[0], math.ceil(total / CANDIDATE_BLOCK))
    query_blocks = max(LEAST_BLOCKS[1], math.ceil(asked / QUERY_BLOCK))

    def dealt(seed: int, count: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(count))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    queries = rows.where("query").select("id", "vector", dealt(1, query_blocks).alias("of"), every(blocks).alias("block"))
    items = rows.select("id", "vector", every(query_blocks).alias("of"), dealt(2, blocks).alias("block"))
    found = queries.groupBy("block", "of").cogroup(items.groupBy("block", "of")).applyInPandas(
        _search_blocks(k), "query_id long, id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
