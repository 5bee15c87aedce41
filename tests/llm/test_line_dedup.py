"""Repeated line runs against a plain version."""

from __future__ import annotations

import random

from crashlake.llm import line_dedup


def plain_dedup(docs: list[tuple], min_words: int) -> dict:
    """Delete maximal runs of lines that also begin at an earlier line."""
    lines = [(key, at, line) for key, text in sorted(docs) for at, line in enumerate(text.split("\n"))]
    gone = set()
    for i, (key, at, _) in enumerate(lines):
        for j in range(i):
            size = 0
            while (
                i + size < len(lines) and lines[i + size][2] == lines[j + size][2]
                and lines[i + size][0] == key and lines[j + size][0] == lines[j][0]
            ):
                size += 1
            if size and sum(len(lines[i + k][2].split()) for k in range(size)) >= min_words:
                gone |= {(key, at + k) for k in range(size)}
    return {key: "\n".join(line for at, line in enumerate(text.split("\n")) if (key, at) not in gone) for key, text in docs}


def test_equal_to_plain_version(spark):
    draw = random.Random(3)
    pool = [" ".join(draw.choices("abcdefgh", k=draw.randint(1, 6))) for _ in range(400)]
    passages = [draw.choices(pool, k=n) for n in (2, 3, 5, 9)]
    docs = []
    for i in range(60):
        text = [f"only here {i} {k}" for k in range(draw.randint(1, 4))]
        for passage in draw.sample(passages, draw.randint(0, 2)):
            text += [*passage, f"between {i} {draw.random()}"]
        docs.append((i, "\n".join(text)))
    docs.append((100, docs[5][1]))
    found = line_dedup.delete_repeated_lines(spark.createDataFrame(docs, "doc_id int, text string"), min_words=12)
    assert {r.doc_id: r.text for r in found.collect()} == plain_dedup(docs, 12)


def test_short_lines_are_deleted_like_long_ones(spark):
    docs = [(i, f"Page {i}\nAll rights reserved.\n{'Menu' if i % 2 else 'Back to the top'}\nends {i}") for i in range(20)]
    found = line_dedup.delete_repeated_lines(spark.createDataFrame(docs, "doc_id int, text string"))
    kept = {r.doc_id: r.text for r in found.collect()}
    assert kept == plain_dedup(docs, 1)
    assert sum("All rights reserved." in text for text in kept.values()) == 1


def test_odd_rows(spark):
    long = "one two three four five six"  # made up for the test
    rows = [(1, f"{long}\n\nx", "a"), (2, f"y\n \n{long}\n\nz", "b"), (3, long, "c"), (3, long, "c"), (4, None, "d"), (5, "", "e"), (None, f"{long}\nw", "f")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, removed_lines string")
    found = sorted(((r.doc_id or 0, r.text, r.removed_lines) for r in line_dedup.delete_repeated_lines(docs, min_words=6).collect()), key=str)
    # A null key comes first in the order of documents, so its copy stays.
    assert found == sorted([(0, f"{long}\nw", 0), (1, "\nx", 1), (2, "y\n\nz", 1), (3, "", 1), (3, "", 1), (4, None, 0), (5, "", 0)], key=str)
    assert line_dedup.delete_repeated_lines(docs.limit(0)).collect() == []


def test_joins_collect_nothing_on_the_driver(spark, monkeypatch):
    plans = []

    class Seen(line_dedup.Step):
        def __init__(self, rows):
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
            super().__init__(rows)

    monkeypatch.setattr(line_dedup, "Step", Seen)
    docs = spark.createDataFrame([(1, "a b\nc d\ne f"), (2, "a b\nc d\ne f"), (3, "g h")], "doc_id long, text string")
    runs = {(r.doc.key, r.first, r.last) for r in line_dedup.repeated_runs(docs).collect()}
    assert {(2, 0, 0), (2, 1, 1), (2, 2, 2), (2, 0, 2)} == runs
    assert any("SortMergeJoin" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)


def test_a_filter_on_the_result_does_not_edit_texts_again(spark):
    docs = spark.createDataFrame([(1, "a b\nc d"), (2, "a b"), (3, "a b\ne f"), (4, None)], "doc_id long, text string")
    found = line_dedup.delete_repeated_lines(docs).where("removed_lines = 0 OR text != ''").select("doc_id", "text")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert {tuple(r) for r in found.collect()} == {(1, "a b\nc d"), (3, "e f"), (4, None)}
