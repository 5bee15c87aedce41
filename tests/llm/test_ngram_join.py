"""Links and groups against all pairs compared plainly."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from crashlake.llm import ngram_join
from crashlake.llm.components import connected_components
from crashlake.llm.shingles import shingle_sets


def plain_groups(docs: list[tuple], words: int, percent: int) -> set[tuple]:
    sets = {}
    for key, text in docs:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(found[i : i + words]) for i in range(len(found) - words + 1)} or ({tuple(found)} if found else set())
        sets[key] = grams
    group = {key: key for key in sets}
    changed = True
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            least = min(group[a], group[b])
            changed |= (group[a], group[b]) != (least, least)
            group[a] = group[b] = least
    return {(key, len(sets[key]), group[key]) for key in sets}


def near_copies(draw: random.Random, count: int) -> list[tuple]:
    """Made-up texts of all sizes with copies that have more and more words changed."""
    docs = []
    while len(docs) < count:
        text = draw.choices([f"w{k}" for k in range(60)], k=draw.choice([1, 3, 4, 8, 12, 40, 150]))
        for _ in range(draw.choice([1, 1, 2, 6, 20])):
            docs.append((len(docs) * 3 % 1009, " ".join(text)))
            if draw.random() < 0.8:
                text = list(text)
                text[draw.randrange(len(text))] = draw.choice("ABCDEF")
    return docs


@pytest.mark.parametrize("words, percent, block", [(4, 85, 512), (5, 80, 7), (1, 50, 20)])
def test_equal_to_all_pairs(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCS", block)
    docs = near_copies(random.Random(words), 300) + [(2000, None), (2001, ""), (2002, " \n"), (2003, "É x"), (2004, "é X"), (2005, "É\tX")]
    found = ngram_join.link_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), words=words, percent=percent)
    assert {tuple(r) for r in found.collect()} == plain_groups(docs, words, percent)


def test_stored_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = {tuple(r) for r in ngram_join.link_near_duplicates(docs, words=4, percent=85).collect()}
    assert found == plain_groups([(r.doc_id, r.text) for r in docs.collect()], 4, 85)


def test_null_keys_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (1, "a b c d"), (2, "a b c d")], "doc_id long, text string")
    assert {tuple(r) for r in ngram_join.link_near_duplicates(docs).collect()} == {(None, 1, None), (1, 1, 1), (2, 1, 1)}
    assert ngram_join.link_near_duplicates(docs.limit(0)).collect() == []


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(0, 40)] + [(100, k) for k in range(101, 150)] + [(7, 7)]
    random.Random(1).shuffle(links)
    found = {tuple(r) for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {(k, 0) for k in range(1, 41)} | {(k, 100) for k in range(101, 150)}


def test_texts_that_share_a_passage_are_hardly_ever_compared():
    """Only near copies have an equal part beyond those that each text may leave out."""
    draw = random.Random(3)
    notice = [f"notice{k}" for k in range(60)]  # a made-up passage, nearly a quarter of each text
    texts = [" ".join(notice + [f"w{draw.randrange(10**6)}" for _ in range(200)]) for _ in range(60)]
    texts.append(texts[0].replace("notice40", "other"))
    parts = [set(ngram_join._parts(found, 80).tolist()) for found in shingle_sets(pa.array(texts), 5)]
    spare = 256 * 80 // (100 * ngram_join.SPARE)
    assert len(parts[0] & parts[-1]) > 2 * spare
    assert sum(len(a & b) > spare for a in parts[:60] for b in parts[:60] if a is not b) < 0.03 * 60 * 59
