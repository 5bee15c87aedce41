"""Benchmark passages in documents, against a plain search over word lists."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from crashlake.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_search(docs, items, words):
    """Per document: number of words, covered words, and the items found."""
    passages = []
    for name, text in items:
        found = WORD.findall((text or "").translate(LOWER))
        passages += [(name, found[k : k + words]) for k in range(max(len(found) - words + 1, 1)) if found]
    rows = {}
    for doc, text in docs:
        found, hit, names = WORD.findall((text or "").translate(LOWER)), set(), set()
        for name, passage in passages:
            for k in range(len(found) - len(passage) + 1):
                if found[k : k + len(passage)] == passage:
                    hit |= set(range(k, k + len(passage)))
                    names |= {str(name)} - {"None"}
        rows[doc] = (len(found), sorted(hit), sorted(names))
    return rows


@pytest.mark.parametrize("words, block_chars", [(10, 1 << 20), (3, 300)])
def test_equals_a_plain_search(spark, words, block_chars):
    # Made-up texts of few words, so that passages repeat, overlap and end where texts end.
    choose = random.Random(4)
    vocabulary = ["la", "LA", "été", "x1", "to", "b", "ÉTÉ", "日本"]
    texts = [choose.choice([" ", ", ", "\n"]).join(choose.choices(vocabulary, k=choose.randint(0, 60))) for _ in range(60)]
    items = [(k, choose.choice(texts)[:40]) for k in range(25)] + [(3, "to b"), (None, "la"), (90, None), (91, "..."), (92, "zzz")]
    docs = [*enumerate(texts), (100, None), (101, ""), (102, "la " * 5000), (102, "to b")]
    found = decontamination.find_benchmark_text(
        spark.createDataFrame(docs, "doc_id long, text string").withColumn("Found", F.lit(1)),
        spark.createDataFrame(items, "item_id long, text string"), words=words, block_chars=block_chars,
    )
    assert found.columns == ["doc_id", "text", "found"]
    rows = found.collect()
    assert len(rows) == len(docs)
    for row in rows:
        hit = [k for run in row.found.runs for k in range(run["first"], run["last"] + 1)]
        expected = plain_search([(row.doc_id, row.text)], items, words)[row.doc_id]
        assert (row.found.n_words, hit, row.found["items"]) == expected


def test_removal_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "One two three."), (2, "four"), (3, None)], "doc_id int, text string")
    items = spark.createDataFrame([("a", "TWO three")], "item_id string, text string")
    assert sorted(r.doc_id for r in decontamination.remove_contaminated(docs, items).collect()) == [2, 3]
    assert decontamination.remove_contaminated(docs, items.limit(0)).count() == 3
    assert decontamination.remove_contaminated(docs.limit(0), items).count() == 0
