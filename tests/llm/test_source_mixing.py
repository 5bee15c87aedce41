"""Target shares, the Poisson distribution of copies, and odd rows."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crashlake.llm import source_mixing


@pytest.fixture(scope="module")
def docs(spark):
    source = F.when(F.col("id") % 3 == 0, "large").when(F.col("id") % 100 == 1, None).otherwise((F.col("id") % 7).cast("string"))
    return spark.range(30_000).select(F.col("id").alias("doc_id"), source.alias("source"), F.lit("t").alias("_chance"))


def test_sources_reach_their_weights(docs):
    weights = {"large": 1.0, None: 1.0, "1": 2.0}
    mixed = source_mixing.mix_sources(docs, weights=weights)
    assert mixed.columns == docs.columns
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == set(weights)
    for name, weight in weights.items():
        assert counts[name] == pytest.approx(weight / 4 * 30_000, rel=0.2 if name is None else 0.05)


def test_copies_follow_the_poisson_distribution(docs):
    mixed = source_mixing.mix_sources(docs, weights={"large": 1.0}, total_rows=25_000)
    counts = Counter(r["count"] for r in mixed.groupBy("doc_id").count().collect())
    for k in range(1, 7):
        assert counts[k] == pytest.approx(10_000 * math.exp(-2.5) * 2.5**k / math.factorial(k), abs=150)


@pytest.mark.parametrize("mean", [0.01, 3.0, 900.0, 20_000.0])
def test_inversion_has_the_right_mean(spark, mean):
    table = spark.range(1).select(source_mixing._poisson_table(F.lit(mean)).alias("p")).first().p
    assert table.up_to[-1] == pytest.approx(1, abs=1e-6)
    chances = [b - a for a, b in zip([0.0, *table.up_to], table.up_to)]
    assert sum((table.first + i) * c for i, c in enumerate(chances)) == pytest.approx(mean, rel=1e-5)


def test_same_copies_again_in_random_order(docs):
    first, second = ([r.doc_id for r in source_mixing.mix_sources(d).collect()] for d in (docs, docs.repartition(5)))
    assert first == second and first != sorted(first)


def test_repeated_null_and_no_rows(spark):
    rows = [(1, "a"), (1, "a"), (None, None), (None, None)]
    mixed = source_mixing.mix_sources(spark.createDataFrame(rows, "doc_id int, source string"), total_rows=40).collect()
    assert all(n % 2 == 0 for n in Counter(mixed).values())
    assert source_mixing.mix_sources(spark.createDataFrame([], "doc_id int, source string")).collect() == []
