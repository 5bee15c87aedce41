"""Held-out accuracy of the compression score, and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from crashlake.llm import compression_quality as quality


def test_held_out_accuracy(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality.fit_quality_model(docs, labels, usable=~held_out)
    scored = quality.score_quality(docs, model).join(labels.where(held_out), "doc_id")
    rows = [(r.quality, r.score) for r in scored.select("quality", "score").collect()]
    assert all(0 <= score <= 1 for _, score in rows)
    good = [s for q, s in rows if q == 1]
    bad = [s for q, s in rows if q == 0]
    assert sum(g > b for g in good for b in bad) / (len(good) * len(bad)) > 0.99
    assert sum(s >= 0.3 for s in good) / len(good) > 0.98


def test_odd_rows(spark):
    # Made up for the test.
    good = [(i, f"plain prose number {i} about rivers and hills", 1) for i in range(40)]
    bad = [(100 + i, f"$$$ BUY{i} %%% NOW!!! {i} ###", 0) for i in range(40)]
    rows = [*good, *bad, (200, None, 1), (None, "x", 1), (201, "", 0), (202, "w", None), (1, "repeated key", 1)]
    docs = spark.createDataFrame([(i, t, "old") for i, t, _ in rows], "doc_id int, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id int, quality int")
    scored = quality.score_quality(docs, quality.fit_quality_model(docs, labels))
    assert scored.columns == docs.columns
    found = scored.collect()
    assert len(found) == len(rows)
    assert all(r.score == 0 for r in found if not r.text)
    assert all(0 <= r.score <= 1 for r in found)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id int, text string")
    labels = spark.createDataFrame([], "doc_id int, quality int")
    model = quality.fit_quality_model(docs, labels)
    assert model is None
    assert [r.score for r in quality.score_quality(docs, model).orderBy("doc_id").collect()] == [0.5, 0.0]
    one_kind = quality.fit_quality_model(docs, spark.createDataFrame([(1, 1)], "doc_id int, quality int"))
    assert quality.score_quality(docs, one_kind).where("doc_id = 1").first().score > 0.5
    assert quality.score_quality(docs.limit(0), one_kind).collect() == []
