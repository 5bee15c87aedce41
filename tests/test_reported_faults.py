"""Inputs that once lost or changed data: stray quotes, extra text after JSON, large matrices and undated rows."""

from __future__ import annotations

import pytest

from crashlake.plans import jobs
from crashlake.sinks.staging import StagingCollection
from crashlake.operators import quality, reports
from crashlake.sources.people_csv import parse_people_csv_text


def test_a_quote_inside_a_field_is_text(spark):
    # Made up for the test.
    body = 'PERSON_ID,CITY,SEX\nO1,5" PIPE,M\nO2,6" PIPE,F\r\nO3,"A ""B"", C\nD",M\nO4,,"X"\n'
    rows = parse_people_csv_text(spark.createDataFrame([("f.csv", body)], "file_name string, body string"))
    found = [tuple(r) for r in rows.orderBy("record_no").select("person_id", "city", "sex").collect()]
    assert found == [("O1", '5" PIPE', "M"), ("O2", '6" PIPE', "F"), ("O3", 'A "B", C\nD', "M"), ("O4", None, "X")]


def test_matrix_with_more_than_ten_thousand_conditions(spark):
    causes = spark.range(10_050).selectExpr(
        "'c' AS prim_contributory_cause", "concat('a', id % 2) AS driver_action", "concat('p', id) AS physical_condition", "1L AS num_cases"
    )
    matrix = reports.report_action_condition_pivot(causes)
    assert matrix.selectExpr("count(*)", "sum(num_cases)").first() == (20_100, 10_050)


def test_undated_rows_have_a_null_lag(spark):
    entries = spark.createDataFrame([("crashes_20240105_a.json", [None] * 10 + ["UNKNOWN"])], "source_file string, cells array<string>")
    people = spark.createDataFrame([("people_20240105_a.csv", "01/03/2024 01:00:00 PM")], "source_file string, crash_date string")
    assert {tuple(r) for r in quality.export_arrival_lag(entries, people).collect()} == {("crashes", None, 1), ("people", 2, 1)}


def test_entries_of_rejected_files_count_as_read(spark):
    rows = [("a.json", 0, ["1"]), ("a.json", 1, ["1"]), ("b.json", 0, ["2"]), ("b.json", 1, None)]
    entries = spark.createDataFrame(rows, "source_file string, entry_pos bigint, cells array<string>")
    collection = StagingCollection(spark, jobs.new_run_folder(spark, "counts"), jobs.STAGED_CRASH_SCHEMA)
    _, counts = jobs.load_crash_export(spark, entries, collection)
    del counts["batch"]
    assert counts == {"entries_read": 4, "rejected": 2, "written": 1, "skipped": 1}


def test_reissued_crashes_are_joined_without_the_driver(spark):
    docs = spark.createDataFrame([("b", "K1"), ("a", "K1"), ("c", "K2"), ("d", None), ("e", None)], "doc_id string, crash_record_id string")
    reissues = quality.crash_record_reissues(docs)
    assert [tuple(r) for r in reissues.collect()] == [("K1", 2, ["a", "b"])]
    assert "Broadcast" not in reissues._jdf.queryExecution().executedPlan().toString()
