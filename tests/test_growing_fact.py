"""Merging the batches of a growing fact table: readers see the same rows before, during and after.

All rows here are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from crashlake.layout import JOIN_KEY, STAGED_CRASH_COLUMNS, STAGED_PEOPLE_SCHEMA
from crashlake.operators.cleaning import clean_crashes, clean_people
from crashlake.operators.relational import SplitFact
from crashlake.plans.growing_fact import GrowingFactTable
from crashlake.plans.jobs import STAGED_CRASH_SCHEMA
from crashlake.sinks.staging import StagingCollection
from tests.support import assert_same_rows, spark_rows


def _crashes(spark, *rows):
    values = [dict(doc_id=i, row_id=i, crash_record_id=key, crash_date="2024-05-01T10:00:00") for i, key in rows]
    return spark.createDataFrame([[v.get(c) for c in STAGED_CRASH_COLUMNS] for v in values], STAGED_CRASH_SCHEMA)


def _people(spark, *rows):
    names = STAGED_PEOPLE_SCHEMA.fieldNames()
    values = [dict(person_id=i, crash_record_id=key, age="30") for i, key in rows]
    frame = spark.createDataFrame([[v.get(c) for c in names if c != "crash_date"] for v in values],
                                  ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STAGED_PEOPLE_SCHEMA if f.name != "crash_date"))
    return frame.selectExpr("*", "timestamp_ntz'2024-05-01 10:00:00' AS crash_date").select(names)


class _Growing:
    """A fact table that gets one small batch at a time, and the rows that a full build gives."""

    def __init__(self, spark):
        self.spark, self.batch = spark, 0
        folder = tempfile.mkdtemp(prefix="growing-fact-")
        base = _crashes(spark, ("s1", "K0"), ("s2", "K1"))
        self.crashes = StagingCollection(spark, os.path.join(folder, "crashes"), STAGED_CRASH_SCHEMA, base)
        self.people = StagingCollection(spark, os.path.join(folder, "people"), STAGED_PEOPLE_SCHEMA)
        self.path = os.path.join(folder, "fact")

    @property
    def table(self):
        return GrowingFactTable(self.spark, self.path, self.crashes, self.people)

    def add(self):
        self.batch += 1
        k = self.batch
        self.crashes.write_batch(_crashes(self.spark, (f"d{k}", f"K{k}"), (f"e{k}", "hot"), (f"f{k}", None)), k)
        self.people.write_batch(_people(self.spark, (f"p{k}", f"K{k - 1}"), (f"q{k}", "hot"), (f"q{k}", "hot"), (f"r{k}", "")), k)
        self.table.add_batch(k)

    def check(self, label):
        expected = SplitFact(clean_crashes(self.crashes.read()), clean_people(self.people.read()), JOIN_KEY).rows()
        assert_same_rows(spark_rows(self.table.read()), spark_rows(expected), label)
        assert self.table.added_batches() == list(range(1, self.batch + 1))


def test_merging_changes_no_row_and_later_batches_are_added(spark):
    growing = _Growing(spark)
    for _ in range(3):
        growing.add()
    reader = growing.table.read()
    before = spark_rows(reader)
    growing.table.merge_batches()
    assert_same_rows(spark_rows(reader), before, "a reader from before the merge")
    growing.check("merged")
    growing.table.merge_batches()
    growing.check("merged again")
    growing.table.add_batch(3)  # a retry of a merged batch
    growing.check("batch added again")
    for _ in range(2):
        growing.add()
    growing.check("batches after the merge")
    growing.table.merge_batches()
    growing.check("merged with the earlier part")
    assert len(growing.table._contents().parts) == 1 and not growing.table._contents().recent


@pytest.mark.parametrize("last", ["added", "merges"])
def test_a_stopped_merge_leaves_the_table_as_it_was(spark, monkeypatch, last):
    growing = _Growing(spark)
    growing.add()
    growing.add()
    write = StagingCollection.write_batch

    def stop(self, df, batch_id=None):
        if self.root.endswith(last):
            raise RuntimeError("stopped for the test")
        return write(self, df, batch_id)

    monkeypatch.setattr(StagingCollection, "write_batch", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        growing.table.merge_batches()
    monkeypatch.setattr(StagingCollection, "write_batch", write)
    growing.check("after the stop")
    growing.add()
    growing.table.merge_batches()
    growing.check("merged at last")
