"""Streaming jobs on small made-up export files that arrive in two steps, with a restart in between.

All rows here are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from crashlake.layout import PEOPLE_FIELDS, STAGED_PEOPLE_SCHEMA
from crashlake.operators import ingest, reports
from crashlake.operators.relational import SplitFact
from crashlake.operators.cleaning import clean_crashes, clean_people
from crashlake.plans.jobs import STAGED_CRASH_SCHEMA, load_crash_export
from crashlake.sinks.staging import StagingCollection
from crashlake.streaming import jobs as streaming
from crashlake.streaming.row_ids import SeenRowIds
from tests.support import assert_same_rows, spark_rows

PEOPLE_SCHEMA = "source_file string, line_no bigint, " + ", ".join(f"{c} string" for c in PEOPLE_FIELDS)
ENTRY_SCHEMA = "source_file string, entry_pos bigint, cells array<string>"


def _person(file, line, pid, key, date, injury="NO INJURY"):
    values = dict(person_id=pid, crash_record_id=key, crash_date=date, sex="M", age="30",
                  injury_classification=injury, cell_phone_use="N")
    return (file, line, *[values.get(c) for c in PEOPLE_FIELDS])


def _entry(file, pos, row_id, key, date, hour):
    cells = [None] * 56
    cells[0], cells[8], cells[10], cells[50] = row_id, key, date, hour
    return (file, pos, cells)


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(folder)


def _staging(spark, root):
    base = spark.createDataFrame(
        [("s1", "s1", *([None] * 7), "K1", None, "2024-02-01T10:00:00", *([None] * 39), "10", *([None] * 5))],
        STAGED_CRASH_SCHEMA,
    )
    return base, StagingCollection(spark, os.path.join(root, "crash_staging"), STAGED_CRASH_SCHEMA, base)


FILE1_PEOPLE = [
    _person("people_1.csv", 2, "P1", "K1", "02/01/2024 10:00:00 AM"),
    _person("people_1.csv", 3, "P2", "K1", "02/01/2024 10:00:00 AM"),
    _person("people_bad.csv", 2, "P3", "K2", "02/01/2024 13:00:00 PM"),
    _person("people_bad.csv", 3, "P4", "K2", "02/01/2024 10:00:00 AM"),
]
FILE2_PEOPLE = [
    _person("people_2.csv", 2, "P5", "K2", "03/01/2024 11:00:00 PM"),
    _person("people_2.csv", 2, "P5", "K2", "03/01/2024 11:00:00 PM"),
    _person("people_2.csv", 3, "P6", "K1", "03/01/2024 11:00:00 PM"),
]
FILE1_CRASHES = [
    _entry("crashes_1.json", 0, "r1", "K2", "2024-03-01T23:00:00", "23"),
    _entry("crashes_1.json", 1, "s1", "K1", "2024-02-01T10:00:00", "11"),
    _entry("crashes_1.json", 2, "r2", "K3", "2024-03-02T08:00:00", "8"),
]
FILE2_CRASHES = [
    _entry("crashes_2.json", 0, "r1", "K9", "2024-03-01T23:00:00", "5"),
    _entry("crashes_2.json", 1, "r3", None, "2024-04-01T01:00:00", "1"),
    _entry("crashes_bad.json", 0, "r4", "K4", "2024-04-02T01:00:00", "2"),
    ("crashes_bad.json", 1, []),
]


def test_people_stream_restarts_without_loss_or_repeats(spark):
    root = tempfile.mkdtemp(prefix="stream-people-")
    landing, checkpoint = os.path.join(root, "landing"), os.path.join(root, "checkpoint")
    staging = StagingCollection(spark, os.path.join(root, "staging"), STAGED_PEOPLE_SCHEMA)
    _land(spark, FILE1_PEOPLE, PEOPLE_SCHEMA, os.path.join(landing, "a"))
    first = spark_rows(streaming.stream_people_ingest(spark, os.path.join(landing, "*"), staging, checkpoint))
    assert sorted(r[2] for r in first) == ["P1", "P2"]
    _land(spark, FILE2_PEOPLE, PEOPLE_SCHEMA, os.path.join(landing, "b"))
    final = streaming.stream_people_ingest(spark, os.path.join(landing, "*"), staging, checkpoint)
    batch = ingest.stage_people_rows(spark.createDataFrame(FILE1_PEOPLE + FILE2_PEOPLE, PEOPLE_SCHEMA))
    assert_same_rows(spark_rows(final), spark_rows(batch), "people stream")


def test_crash_stream_matches_one_load(spark):
    root = tempfile.mkdtemp(prefix="stream-crashes-")
    landing, checkpoint = os.path.join(root, "landing"), os.path.join(root, "checkpoint")
    base, staging = _staging(spark, root)
    _land(spark, FILE1_CRASHES, ENTRY_SCHEMA, os.path.join(landing, "a"))
    streaming.stream_crash_ingest(spark, os.path.join(landing, "*"), staging, checkpoint)
    _land(spark, FILE2_CRASHES, ENTRY_SCHEMA, os.path.join(landing, "b"))
    final = streaming.stream_crash_ingest(spark, os.path.join(landing, "*"), staging, checkpoint)
    ids = sorted(r["doc_id"] for r in final.collect())
    assert ids == ["r1", "r2", "r3", "s1"]
    r1 = final.where("doc_id = 'r1'").first()
    assert r1["crash_record_id"] == "K2", "the first delivery of a row_id wins"
    entries = spark.createDataFrame(FILE1_CRASHES + FILE2_CRASHES, ENTRY_SCHEMA)
    one_load = base.unionByName(ingest.new_crash_documents(entries, base.select("doc_id")))
    assert_same_rows(spark_rows(final), spark_rows(one_load), "crash stream")


def test_hourly_counts_follow_arriving_people(spark):
    root = tempfile.mkdtemp(prefix="stream-hours-")
    landing = os.path.join(root, "landing")
    base, _ = _staging(spark, root)
    crashes = base.unionByName(ingest.new_crash_documents(
        spark.createDataFrame(FILE1_CRASHES, ENTRY_SCHEMA), base.select("doc_id")))
    _land(spark, FILE1_PEOPLE, PEOPLE_SCHEMA, os.path.join(landing, "a"))
    first = dict(spark_rows(streaming.stream_hourly_counts(spark, crashes, os.path.join(landing, "*"),
                                                           os.path.join(root, "state"))))
    assert first == {8: 1, 10: 2, 23: 1}
    _land(spark, FILE2_PEOPLE, PEOPLE_SCHEMA, os.path.join(landing, "b"))
    final = streaming.stream_hourly_counts(spark, crashes, os.path.join(landing, "*"), os.path.join(root, "state"))
    people = ingest.stage_people_rows(spark.createDataFrame(FILE1_PEOPLE + FILE2_PEOPLE, PEOPLE_SCHEMA))
    expected = reports.report_by_hour(SplitFact(clean_crashes(crashes), clean_people(people), "crash_record_id"))
    assert_same_rows(spark_rows(final), spark_rows(expected), "hourly counts")


def test_fact_stream_replaces_rows_when_people_arrive(spark):
    root = tempfile.mkdtemp(prefix="stream-fact-")
    crash_landing, people_landing = os.path.join(root, "crashes"), os.path.join(root, "people")
    base, _ = _staging(spark, root)
    _land(spark, FILE1_CRASHES, ENTRY_SCHEMA, os.path.join(crash_landing, "a"))
    _land(spark, FILE1_PEOPLE, PEOPLE_SCHEMA, os.path.join(people_landing, "a"))
    state = os.path.join(root, "state")
    streaming.stream_fact_table(spark, os.path.join(crash_landing, "*"), os.path.join(people_landing, "*"), base, state)
    _land(spark, FILE2_CRASHES, ENTRY_SCHEMA, os.path.join(crash_landing, "b"))
    _land(spark, FILE2_PEOPLE, PEOPLE_SCHEMA, os.path.join(people_landing, "b"))
    final = streaming.stream_fact_table(
        spark, os.path.join(crash_landing, "*"), os.path.join(people_landing, "*"), base, state
    )
    entries = spark.createDataFrame(FILE1_CRASHES + FILE2_CRASHES, ENTRY_SCHEMA)
    crashes = base.unionByName(ingest.new_crash_documents(entries, base.select("doc_id")))
    people = ingest.stage_people_rows(spark.createDataFrame(FILE1_PEOPLE + FILE2_PEOPLE, PEOPLE_SCHEMA))
    expected = SplitFact(clean_crashes(crashes), clean_people(people), "crash_record_id").rows()
    assert_same_rows(spark_rows(final), spark_rows(expected), "fact stream")


def _fact_files(state):
    return {
        os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
        for folder, _, names in os.walk(os.path.join(state, "traffic_incidents")) for name in names
    }


def test_fact_stream_stopped_midway_loses_and_repeats_nothing(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="stream-stop-")
    crash_landing, people_landing = os.path.join(root, "crashes"), os.path.join(root, "people")
    state = os.path.join(root, "state")
    base, _ = _staging(spark, root)

    def run():
        return streaming.stream_fact_table(
            spark, os.path.join(crash_landing, "*"), os.path.join(people_landing, "*"), base, state
        )

    _land(spark, FILE1_CRASHES, ENTRY_SCHEMA, os.path.join(crash_landing, "a"))
    _land(spark, FILE1_PEOPLE, PEOPLE_SCHEMA, os.path.join(people_landing, "a"))
    write = StagingCollection.write_batch

    def stop_before_recording(self, df, batch_id=None):
        if self.root.endswith("/added"):
            raise RuntimeError("stopped for the test")
        return write(self, df, batch_id)

    for people, crashes in ((None, None), (FILE2_PEOPLE, FILE2_CRASHES)):
        before = {}
        if people:
            before = _fact_files(state)
            _land(spark, crashes, ENTRY_SCHEMA, os.path.join(crash_landing, "b"))
            _land(spark, people, PEOPLE_SCHEMA, os.path.join(people_landing, "b"))
        monkeypatch.setattr(StagingCollection, "write_batch", stop_before_recording)
        with pytest.raises(StreamingQueryException):
            run()
        monkeypatch.setattr(StagingCollection, "write_batch", write)
        final = run()
        after = _fact_files(state)
        assert before.items() <= after.items(), "earlier files stay as they are"

    entries = spark.createDataFrame(FILE1_CRASHES + FILE2_CRASHES, ENTRY_SCHEMA)
    crashes = base.unionByName(ingest.new_crash_documents(entries, base.select("doc_id")))
    people = ingest.stage_people_rows(spark.createDataFrame(FILE1_PEOPLE + FILE2_PEOPLE, PEOPLE_SCHEMA))
    expected = SplitFact(clean_crashes(crashes), clean_people(people), "crash_record_id").rows()
    assert_same_rows(spark_rows(final), spark_rows(expected), "fact stream")


def test_stream_after_a_batch_load_stages_nothing_again(spark):
    root = tempfile.mkdtemp(prefix="stream-after-load-")
    _, staging = _staging(spark, root)
    load_crash_export(spark, spark.createDataFrame(FILE1_CRASHES, ENTRY_SCHEMA), staging)
    landing = os.path.join(root, "landing")
    _land(spark, FILE1_CRASHES, ENTRY_SCHEMA, os.path.join(landing, "a"))
    final = streaming.stream_crash_ingest(spark, os.path.join(landing, "*"), staging, os.path.join(root, "checkpoint"))
    assert sorted(r["doc_id"] for r in final.collect()) == ["r1", "r2", "s1"]


def test_crash_stream_stopped_midway_knows_its_row_ids(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="stream-ids-")
    landing, checkpoint = os.path.join(root, "landing"), os.path.join(root, "checkpoint")
    base, staging = _staging(spark, root)

    def run():
        return streaming.stream_crash_ingest(spark, os.path.join(landing, "*"), staging, checkpoint)

    _land(spark, FILE1_CRASHES, ENTRY_SCHEMA, os.path.join(landing, "a"))
    land = SeenRowIds.land

    def stop_after_landing(self, winners, arrival):
        land(self, winners, arrival)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(SeenRowIds, "land", stop_after_landing)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(SeenRowIds, "land", land)
    # Another load stages r3 before the stream starts again and brings it too.
    load_crash_export(spark, spark.createDataFrame([_entry("other.json", 0, "r3", "K7", None, "4")], ENTRY_SCHEMA), staging)
    _land(spark, FILE2_CRASHES, ENTRY_SCHEMA, os.path.join(landing, "b"))
    final = run()
    found = {r["doc_id"]: r["crash_record_id"] for r in final.collect()}
    assert final.count() == len(found), "no document is staged twice"
    assert found == {"s1": "K1", "r1": "K2", "r2": "K3", "r3": "K7"}
    assert_same_rows(spark_rows(run()), spark_rows(final), "a start without new files")


def test_crash_stream_keeps_the_first_of_several_arrivals_without_python_workers(spark):
    root = tempfile.mkdtemp(prefix="stream-arrivals-")
    landing, checkpoint = os.path.join(root, "landing"), os.path.join(root, "checkpoint")
    _, staging = _staging(spark, root)
    _land(spark, FILE1_CRASHES, ENTRY_SCHEMA, os.path.join(landing, "a"))
    _land(spark, FILE2_CRASHES, ENTRY_SCHEMA, os.path.join(landing, "b"))
    for again in ("c", "d"):
        # Two arrivals are staged together; later ones bring the same row_ids with another crash.
        final = streaming.stream_crash_ingest(spark, os.path.join(landing, "*"), staging, checkpoint, max_files_per_trigger=1)
        found = sorted((r["doc_id"], r["crash_record_id"] or "") for r in final.collect())
        assert found == [("r1", "K2"), ("r2", "K3"), ("r3", ""), ("s1", "K1")]
        _land(spark, [_entry("late.json", k, r, "K8", None, "1") for k, r in enumerate(["r1", "r2", "r3", "s1"])],
              ENTRY_SCHEMA, os.path.join(landing, again))
    seen = SeenRowIds(spark, os.path.join(root, "ids"), staging)
    plan = seen.first_arrivals()._jdf.queryExecution().logical().toString()
    assert "Aggregate" in plan and "Pandas" not in plan, "a call for each id would take most of the time"
