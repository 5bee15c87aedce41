"""A small dirty input with results derived by hand, run through the whole pipeline.

All crash and person values here are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashlake.layout import CRASH_FIELDS, PEOPLE_FIELDS
from crashlake.operators import ingest, quality, reports
from crashlake.plans.fact_table import fact_rows, split_fact
from tests.support import spark_rows

# Positions 0, 8, 10, 14, 15, 29, 50, 53, 54, 55 of each entry; r8 ends after position 14.
CRASHES = [
    ["r1", "C1", "2024-01-01T00:00:00", "CLEAR", "DARKNESS", "SPEEDING", "0", "41.88", "-87.63", "POINT A"],
    ["r1", "C9", "2024-05-05T05:00:00", "FOG", "DAWN", "OTHER", "5", "41.5", "-87.5", "POINT Z"],
    ["r2", "C2", "2024-02-10T17:30:00", "RAIN", "DAYLIGHT", "SPEEDING", "17", "41.9", "-87.7", "POINT B"],
    ["r3", "C3", "2024-03-10T02:30:00", "", None, "WEATHER", "", "NaN", "1d", None],
    ["r4", "C4", "2024-04-01T17:00:00", "CLEAR", "DAYLIGHT", "WEATHER", "17.9", "41.88", "-87.63", "POINT A"],
    ["r5", "C5", "2023-12-31T23:59:59", "CLEAR", "DARKNESS", "SPEEDING", "23", "41.9", "-87.7", "POINT B"],
    ["r6", "C6", "junk", "CLEAR", "DAYLIGHT", "WEATHER", "8", "41.9", "-87.7", "POINT B"],
    ["r7", "C7", None, "CLEAR", "DAYLIGHT", "WEATHER", "9", "41.9", "-87.7", "POINT B"],
    ["r8", "C8", "2024-06-01T08:00:00", "SNOW"],
]
POSITIONS = [0, 8, 10, 14, 15, 29, 50, 53, 54, 55]

PEOPLE_HEADER = [
    "person_id", "crash_record_id", "crash_date", "age", "sex", "injury_classification",
    "safety_equipment", "airbag_deployed", "driver_action", "physical_condition", "cell_phone_use",
]
PEOPLE = [
    ["u1", "C1", "01/01/2024 12:00:00 AM", "30", "M", "NO INJURY", "BELT", "NOT DEPLOYED", "NONE", "NORMAL", "N"],
    ["u2", "C1", "01/01/2024 12:00:00 AM", "30", "M", "FATAL", "BELT", "NOT DEPLOYED", "NONE", "NORMAL", ""],
    ["u3", "C1", "01/01/2024 12:00:00 AM", "", "F", "", "", "", "", "", ""],
    ["u4", "C2", "02/10/2024 05:30:00 PM", "0", "F", "FATAL", "NONE", "DEPLOYED, FRONT", "TEXTING", "NORMAL", "Y"],
    ["u5", "C2", "2/10/2024 5:30:00 PM", "45", "X", "FATAL", "NONE", "DEPLOYED, FRONT", "NONE", "IMPAIRED", "N"],
    ["u6", "C3", "03/10/2024 02:30:00 AM", "-5", "M", "", "BELT", "", "NONE", "NORMAL", "N"],
    ["u7", "C4", "12/31/2023 11:59:59 PM", "60", "F", "FATAL", "BELT", "NOT DEPLOYED", "NONE", "NORMAL", "Y"],
    ["u8", "C5", "01/05/2024 09:00:00 AM", "22", "M", "FATAL", "BELT", "NOT DEPLOYED", "NONE", "NORMAL", "Y"],
]


def _entry(values):
    width = POSITIONS[len(values) - 1] + 1
    cells = [None] * width
    for pos, v in zip(POSITIONS, values):
        cells[pos] = v
    return cells


@pytest.fixture(scope="module")
def golden(spark):
    entries = spark.createDataFrame(
        [("crashes_a.json", i, _entry(v)) for i, v in enumerate(CRASHES)],
        "source_file string, entry_pos bigint, cells array<string>",
    )
    empty_staging = spark.createDataFrame([], "doc_id string")
    staging = ingest.new_crash_documents(entries, empty_staging)
    rows = []
    for i, p in enumerate(PEOPLE):
        record = dict(zip(PEOPLE_HEADER, [None if v == "" else v for v in p]))
        # The CSV reader gives NULL for empty fields; keep two of them as '' to exercise both.
        if p[0] == "u2":
            record["cell_phone_use"] = ""
        rows.append(("people_a.csv", i + 2, *[record.get(c) for c in PEOPLE_FIELDS]))
    person_rows = spark.createDataFrame(
        rows, "source_file string, line_no bigint, " + ", ".join(f"{c} string" for c in PEOPLE_FIELDS)
    )
    people = ingest.stage_people_rows(person_rows)
    return staging, people, split_fact(staging, people)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_first_entry_wins_and_short_rows_are_padded(golden):
    staging, _, _ = golden
    docs = {r["doc_id"]: r for r in staging.collect()}
    assert sorted(docs) == ["r1", "r2", "r3", "r4", "r5", "r6", "r7", "r8"]
    assert docs["r1"]["crash_record_id"] == "C1"
    assert docs["r8"]["weather_condition"] == "SNOW" and docs["r8"]["crash_hour"] is None
    assert len(staging.columns) == 1 + len(CRASH_FIELDS)


def test_fact_rows(golden):
    _, _, split = golden
    assert fact_rows(split).count() == 9


def test_by_hour(golden):
    assert _rows(reports.report_by_hour(golden[2])) == [(-1, 2), (0, 3), (8, 1), (17, 3)]


def test_age_sex_injury(golden):
    assert _rows(reports.report_age_sex_injury(golden[2])) == [
        (-5.0, "M", "No Data", 1), (0.0, "F", "FATAL", 1), (30.0, "M", "FATAL", 1), (30.0, "M", "NO INJURY", 1),
    ]


def test_safety(golden):
    assert _rows(reports.report_safety(golden[2])) == [
        ("BELT", "NOT DEPLOYED", "FATAL", 1), ("BELT", "NOT DEPLOYED", "NO INJURY", 1),
        ("BELT", "No Data", "No Data", 1), ("NONE", "DEPLOYED, FRONT", "FATAL", 2),
        ("No Data", "No Data", "No Data", 1),
    ]


def test_environment(golden):
    assert _rows(reports.report_environment(golden[2])) == [
        ("CLEAR", "DARKNESS", 3), ("CLEAR", "DAYLIGHT", 2), ("No Data", "No Data", 1),
        ("RAIN", "DAYLIGHT", 2), ("SNOW", "No Data", 1),
    ]


def test_causes_with_null_groups_last(golden):
    assert _rows(reports.report_causes(golden[2])) == [
        ("No Data", None, None, 1), ("SPEEDING", "NONE", "IMPAIRED", 1), ("SPEEDING", "NONE", "NORMAL", 2),
        ("SPEEDING", "No Data", "No Data", 1), ("SPEEDING", "TEXTING", "NORMAL", 1),
        ("WEATHER", "NONE", "NORMAL", 1), ("WEATHER", None, None, 2),
    ]


def test_cause_frequency(golden):
    causes = reports.cause_counts(golden[2])
    assert _rows(reports.report_cause_frequency(causes)) == [("SPEEDING", 4, 5), ("WEATHER", 2, 3), ("No Data", 1, 1)]


def test_action_condition_matrix(golden):
    causes = reports.cause_counts(golden[2])
    assert _rows(reports.report_action_condition_pivot(causes)) == [
        ("NONE", "IMPAIRED", 1), ("NONE", "NORMAL", 3), ("NONE", "No Data", 0),
        ("No Data", "IMPAIRED", 0), ("No Data", "NORMAL", 0), ("No Data", "No Data", 1),
        ("TEXTING", "IMPAIRED", 0), ("TEXTING", "NORMAL", 1), ("TEXTING", "No Data", 0),
    ]


def test_cell_phone_unknown_last(golden):
    assert _rows(reports.report_cell_phone(golden[2])) == [("N", 3), ("No Data", 2), ("Y", 1), ("Unknown", 3)]


def test_profiles(golden):
    staging, people, _ = golden
    assert _rows(quality.profile_staging(staging, people)) == [("crashes", 8, 6), ("people", 8, 7)]
    ends = {(r["collection"], r["end"]): r["record_id"] for r in quality.profile_oldest_newest(staging, people).collect()}
    assert ends == {
        ("crashes", "oldest"): "r1", ("crashes", "newest"): "r6",
        ("people", "oldest"): "u1", ("people", "newest"): "u6",
    }


def test_ages_per_sex(golden):
    assert _rows(reports.age_values_by_sex(golden[2])) == [("F", 0.0), ("M", -5.0), ("M", 30.0)]


def test_stacked_safety(golden):
    assert _rows(reports.report_safety_stacked(golden[2])) == [
        ("BELT", "NOT DEPLOYED", 2), ("BELT", "No Data", 1), ("NONE", "DEPLOYED, FRONT", 2), ("No Data", "No Data", 1),
    ]


def test_geo_weighted_keeps_sentinels(golden):
    assert _rows(reports.report_geo_weighted(golden[2])) == [
        (-1.0, -1.0, "No Data", 2), (41.88, -87.63, "POINT A", 4), (41.9, -87.7, "POINT B", 3),
    ]


def test_same_counts_over_stored_rows(golden):
    split = golden[2]
    stored = fact_rows(split)
    for report in (reports.report_by_hour, reports.report_causes, reports.report_cell_phone,
                   reports.report_geo_weighted, reports.report_age_sex_injury, reports.report_safety):
        assert _rows(report(stored)) == _rows(report(split)), report.__name__


def test_daylight_saving_time_is_kept(golden):
    crash = golden[2].crashes.where(F.col("crash_record_id") == "C3").first()
    assert str(crash["crash_date"]) == "2024-03-10 02:30:00"
    assert crash["crash_hour"] == -1 and crash["latitude"] == -1.0 and crash["longitude"] == -1.0


def test_later_cutoff_gives_typed_empty_results(spark, golden):
    staging, people, _ = golden
    import datetime as dt

    late = split_fact(staging.where(F.col("doc_id") != "r6"), people, "2030-01-01T00:00:00", dt.datetime(2030, 1, 1))
    assert fact_rows(late).count() == 0
    assert spark_rows(reports.report_by_hour(late)) == []
    assert reports.report_geo_points(late).columns == ["latitude", "longitude", "location"]


def test_sql_over_the_fact_table(spark, golden):
    from crashlake.sources.sql import query_fact_table

    got = query_fact_table(
        spark, fact_rows(golden[2]),
        "SELECT coalesce(crash_hour, -1) AS crash_hour, count(*) AS num_crashes FROM traffic_incidents "
        "GROUP BY 1 ORDER BY 1",
    )
    assert _rows(got) == _rows(reports.report_by_hour(golden[2]))


def test_stacked_environment_and_split_by_sex(golden):
    env = reports.report_environment(golden[2])
    assert _rows(reports.stacked_totals(env, "weather_condition", "num_crashes")) == [
        ("CLEAR", 5), ("No Data", 1), ("RAIN", 2), ("SNOW", 1),
    ]
    parts = reports.split_by_value(reports.report_age_sex_injury(golden[2]), "sex", ["F", "M"])
    assert parts["F"].count() == 1 and parts["M"].count() == 3


def test_age_labels(spark):
    from crashlake.functions import number_label

    df = spark.createDataFrame([(30.0,), (-1.0,), (4.5,)], "age double")
    assert [r[0] for r in df.select(number_label("age")).collect()] == ["30.0", "-1.0", "4.5"]


@pytest.mark.parametrize("mode, second_run_rows", [("replace", 9), ("append", 15)])
def test_rerun_of_the_full_run(spark, mode, second_run_rows):
    import tempfile

    from crashlake.plans.etl import run_crash_etl
    from crashlake.plans.jobs import STAGED_CRASH_SCHEMA

    entries = spark.createDataFrame(
        [("crashes_a.json", i, _entry(v)) for i, v in enumerate(CRASHES)],
        "source_file string, entry_pos bigint, cells array<string>",
    )
    rows = []
    for i, p in enumerate(PEOPLE):
        record = dict(zip(PEOPLE_HEADER, [None if v == "" else v for v in p]))
        rows.append(("people_a.csv", i + 2, *[record.get(c) for c in PEOPLE_FIELDS]))
    person_rows = spark.createDataFrame(
        rows, "source_file string, line_no bigint, " + ", ".join(f"{c} string" for c in PEOPLE_FIELDS)
    )
    base = spark.createDataFrame([], STAGED_CRASH_SCHEMA)
    folder = tempfile.mkdtemp(prefix="golden-run-")
    first = run_crash_etl(spark, entries, base, person_rows, folder, people_mode=mode)
    assert first.fact_rows == 9 and first.crash_load["written"] == 8
    second = run_crash_etl(spark, entries, base, person_rows, folder, people_mode=mode)
    assert second.crash_load["written"] == 0
    assert second.fact_rows == second_run_rows
    by_hour = dict(spark.read.parquet(second.outputs["report_by_hour"]).collect())
    assert sum(by_hour.values()) == second_run_rows
