"""Repeated bytes against a plain search of every 50-byte string."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from crashlake.llm import byte_dedup


def plain_dedup(docs: list[tuple]) -> set[tuple]:
    seen: dict[bytes, int] = {}
    found = set()
    for key, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if seen.setdefault(data[at : at + 50], key) < key:
                gone[at : at + 50] = b"\1" * 50
        spans = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        found.add((key, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return found


def rows_of(found) -> set[tuple]:
    return {(r.doc, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()}


@pytest.mark.parametrize(("part", "group"), [(4 << 20, 50), (100, 4)])
def test_equal_to_plain_search(spark, monkeypatch, part, group):
    monkeypatch.setattr(byte_dedup, "GROUP_ROWS", group)
    monkeypatch.setattr(byte_dedup, "PART_BYTES", part)
    draw = random.Random(8)
    letters = "abé \n😀"
    passages = ["".join(draw.choices(letters, k=n)) for n in (30, 45, 49, 50, 51, 70, 300)]
    docs = []
    for i in range(120):
        own = ["".join(draw.choices(letters, k=draw.randint(0, 60))) for _ in range(3)]
        docs.append((i, own[0] + draw.choice(passages) + own[1] + draw.choice(passages) + own[2]))
    docs += [(200, docs[3][1]), (201, docs[3][1]), (202, "a" * 49), (203, "a" * 49), (204, "a" * 50), (205, "a" * 400), (206, None), (207, "")]
    assert rows_of(byte_dedup.remove_repeated_bytes(spark.createDataFrame(docs, "doc_id long, text string"))) == plain_dedup(docs)


def test_rows_with_one_key_are_judged_on_their_own_texts(spark):
    shared = "Made up for the test: a passage that several rows have, long enough to count. "
    docs = [(1, shared), (2, "x" * 7 + shared), (2, shared + "y" * 9), (2, shared + "y" * 9), (2, "short"), (3, "z" + shared)]
    found = byte_dedup.remove_repeated_bytes(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc, bytes(r.kept).decode()) for r in found) == [
        (1, shared), (2, "short"), (2, "x" * 7), (2, "y" * 9), (2, "y" * 9), (3, "z"),
    ]


def test_stored_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert rows_of(byte_dedup.remove_repeated_bytes(docs)) == plain_dedup([(r.doc_id, r.text) for r in docs.collect()])


def test_no_rows(spark):
    assert byte_dedup.remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_only_pieces_that_are_sorted_are_moved(spark, monkeypatch):
    moved = []

    class Counted(byte_dedup.Step):
        def __init__(self, rows):
            super().__init__(rows)
            if "piece" in self.rows.columns:
                moved.append(self.rows.count())

    monkeypatch.setattr(byte_dedup, "Step", Counted)
    draw = random.Random(5)
    passage = "".join(draw.choices("abcdefgh", k=3000))
    edges = ["".join(draw.choices("ijklmnop", k=90)) for _ in range(40)]
    docs = [(k, edges[k] + passage + edges[-k - 1]) for k in range(20)]  # pieces differ only near the passage's ends
    found = rows_of(byte_dedup.remove_repeated_bytes(spark.createDataFrame(docs, "doc_id long, text string")))
    assert found == plain_dedup(docs)
    assert len(moved) == 1 and moved[0] < 20 * 20


@pytest.mark.parametrize("held", [1 << 20, 5])
def test_anchors_travel_in_few_rows(monkeypatch, held):
    monkeypatch.setattr(byte_dedup, "HELD_ANCHORS", held)
    draw = random.Random(3)
    passage = "".join(draw.choices("abcdefgh", k=400))  # made up for the test
    texts = ["".join(draw.choices("ijklmnop", k=300)) + passage * (k % 3) for k in range(60)]
    batches = [
        pa.RecordBatch.from_pydict({"doc": keys, "version": keys, "data": [texts[k].encode() for k in keys]})
        for keys in ([*range(30)], [*range(30, 60)])
    ]
    rows = pa.Table.from_batches(byte_dedup._anchors_by_share(iter(batches), 4)).sort_by("share")
    assert rows.num_rows == 8
    monkeypatch.setattr(byte_dedup, "BATCH_BYTES", 3000)
    sliced = pa.Table.from_batches(byte_dedup._anchors_by_share(iter(batches), 4))
    assert sorted(h for r in sliced["hash"].to_pylist() for h in r) == sorted(h for r in rows["hash"].to_pylist() for h in r)
    anchors = [(r["share"], *a) for r in rows.to_pylist() for a in zip(*(r[c] for c in byte_dedup.ANCHOR_COLUMNS))]
    docs_of = {}
    for _, doc, _, value, place in anchors:
        docs_of.setdefault(value, set()).add(doc)
        assert 0 <= place <= len(texts[doc]) - byte_dedup.ANCHOR
    found = pa.Table.from_batches(byte_dedup._shared_anchors(iter(rows.to_batches()))).to_pylist()
    assert found and sorted(tuple(r.values()) for r in found) == sorted(a[1:] for a in anchors if len(docs_of[a[3]]) > 1)
