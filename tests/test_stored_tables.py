"""Tables that persist between runs: deliveries loaded one after another, and SQL over the stored fact table."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crashlake.operators import reports
from crashlake.plans import deliveries, etl, jobs, sql_reports
from crashlake.plans.fact_table import build_and_store, fact_rows
from crashlake.sources import tables
from tests.support import assert_same_rows, spark_rows


@pytest.fixture()
def exports(spark, sf001):
    return [tables.read_table(spark, sf001, t) for t in (tables.CRASH_STAGING, tables.CRASH_EXPORT, tables.PERSON_EXPORT)]


def _plain_ledger(staging, crash_rows, people_rows):
    """The ledger by a loop over deliveries, with rows held in plain lists."""
    def delivery(row):
        found = re.match(r"[^_]*_([0-9]{8})", row["source_file"])
        return found and found[1]

    bad_crashes = {r["source_file"] for r in crash_rows if not r["cells"] or r["cells"][0] is None}
    staged = {r["doc_id"] for r in staging}
    crashes = Counter(r["crash_record_id"] for r in staging if (r["crash_date"] or "") >= "2024-01-01T00:00:00")
    people, ledger = Counter(), []
    for d in sorted({delivery(r) for r in [*crash_rows, *people_rows]}, key=lambda d: (d is None, d)):
        docs = 0
        for r in sorted(crash_rows, key=lambda r: (r["source_file"], r["entry_pos"])):
            if delivery(r) == d and r["source_file"] not in bad_crashes and r["cells"][0] not in staged:
                staged.add(r["cells"][0])
                docs += 1
                cells = r["cells"] + [None] * 56
                if (cells[10] or "") >= "2024-01-01T00:00:00":
                    crashes[cells[8]] += 1
        new = [r for r in people_rows if delivery(r) == d and r["ok"]]
        people.update(r["crash_record_id"] for r in new if r["since"] and r["crash_record_id"])
        ledger.append((d, docs, len(new), sum(n * max(people[k], 1) for k, n in crashes.items())))
    return ledger


def test_ledger_equals_a_plain_loop(spark, exports):
    staging, crash_export, person_export = exports
    # One file without a date in its name, made up for the test.
    undated = F.when(F.col("source_file").startswith("people_2025"), "people.csv").otherwise(F.col("source_file"))
    person_export = person_export.withColumn("source_file", undated)
    accepted = {r[0] for r in jobs.ingest.people_file_audit(person_export).where("accepted").select("source_file").collect()}
    dated = person_export.withColumn("since", jobs.ingest.strict_us_timestamp("crash_date") >= "2024-01-01")
    people = [r.asDict() | {"ok": r["source_file"] in accepted} for r in dated.collect()]
    expected = _plain_ledger(staging.collect(), crash_export.collect(), people)
    folder = jobs.new_run_folder(spark, "ledger")
    store = deliveries.DeliveryStore(spark, folder, staging)
    assert store.load(crash_export, person_export, group_size=150) == len(expected)
    assert_same_rows(spark_rows(store.ledger()), expected, "ledger")
    assert store.fact.read().count() == expected[-1][3]


def test_a_stopped_load_continues_without_loss_or_repeats(spark, exports, sf001, monkeypatch):
    staging, crash_export, person_export = exports
    folder = jobs.new_run_folder(spark, "stopped")
    early = deliveries.delivery_of() < "20240701"
    store = deliveries.DeliveryStore(spark, folder, staging)
    assert store.load(crash_export.where(early), person_export.where(early)) > 0
    before = spark_rows(store.ledger())

    def stop(*_):
        raise InterruptedError

    monkeypatch.setattr(store.fact, "add_batch", stop)  # everything else of the next group is already written
    with pytest.raises(InterruptedError):
        store.load(crash_export, person_export)
    store = deliveries.DeliveryStore(spark, folder, staging)
    assert_same_rows(spark_rows(store.ledger()), before, "after the stop")
    assert store.load(crash_export, person_export) > 0
    assert store.load(crash_export, person_export) == 0, "loaded deliveries add nothing"
    assert_same_rows(spark_rows(store.fact.read()), spark_rows(etl.crash_etl_full_run(spark, sf001)), "fact table")


def test_sql_reports_equal_the_reports(spark, exports, sf001):
    split = jobs._split(spark, sf001)
    found = jobs.sql_reports_from_stored_table(spark, sf001)
    assert found.columns == ["report", *sql_reports.GROUP_COLUMNS, "num_rows"]
    found = found.checkpoint()
    plain = {
        "hour": reports.report_by_hour, "age_sex_injury": reports.report_age_sex_injury, "safety": reports.report_safety,
        "environment": reports.report_environment, "causes": reports.report_causes,
        "cell_phone": reports.report_cell_phone, "geo": reports.report_geo_weighted,
    }
    for name, report in plain.items():
        expected = report(split)
        columns = expected.columns[:-1]
        rows = found.where(F.col("report") == name)
        assert_same_rows(spark_rows(rows.select(*columns, "num_rows")), spark_rows(expected), name)
        others = [c for c in sql_reports.GROUP_COLUMNS if c not in columns]
        assert rows.where(F.coalesce(*[F.col(c).cast("string") for c in others]).isNotNull()).isEmpty()


def test_any_statement_runs_over_the_stored_table(spark, exports, sf001):
    path = jobs.new_run_folder(spark, "any_statement")
    split = jobs._split(spark, sf001)
    build_and_store(split, path)
    found = sql_reports.query_stored_table(
        spark, path, "SELECT sex, max(age) AS oldest FROM traffic_incidents WHERE crash_hour < 6 GROUP BY sex"
    )
    expected = fact_rows(split).where("crash_hour < 6").groupBy("sex").agg(F.max("age"))
    assert_same_rows(spark_rows(found), spark_rows(expected), "statement")
