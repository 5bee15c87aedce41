"""The whole pipeline over stored documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_good_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, total = docs.columns, docs.count()
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == columns
        left.append(docs.count())
    assert 0.6 * total < left[2] <= left[1] <= left[0] < total
    coded = corpus_pipeline.encode_texts(spark, docs, sf001)
    assert coded.where("NOT decodes_exactly OR n_tokens = 0").isEmpty()
    assert coded.count() == left[-1]
