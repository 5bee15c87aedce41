"""Rerun and layout invariants of the loads and reports."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from crashlake.operators import ingest, reports
from crashlake.operators.relational import SplitFact
from crashlake.plans import jobs
from crashlake.plans import etl
from crashlake.plans.fact_table import fact_rows
from crashlake.sinks.staging import StagingCollection
from crashlake.sources import tables
from tests.support import assert_same_rows, spark_rows


def test_crash_load_twice_stages_nothing_new(spark, sf001):
    run = tempfile.mkdtemp(prefix="rerun-")
    base = tables.read_table(spark, sf001, tables.CRASH_STAGING)
    collection = StagingCollection(spark, os.path.join(run, "s"), jobs.STAGED_CRASH_SCHEMA, base)
    entries = tables.read_table(spark, sf001, tables.CRASH_EXPORT)
    first, counts = jobs.load_crash_export(spark, entries, collection)
    assert counts["written"] == first.count() > 0
    second, counts2 = jobs.load_crash_export(spark, entries, collection)
    assert second.count() == 0 and counts2["written"] == 0
    staged = collection.read()
    assert staged.count() == staged.select("doc_id").distinct().count()


def test_audit_adds_up(spark, sf001):
    audit = jobs.export_file_audit(spark, sf001)
    bad = audit.where(
        F.col("accepted") & (F.col("entries") != F.col("new_docs") + F.col("repeats") + F.col("already_staged"))
    )
    assert bad.count() == 0
    assert audit.where(~F.col("accepted") & (F.col("new_docs") + F.col("repeats") + F.col("already_staged") > 0)).count() == 0
    total_new = audit.agg(F.sum("new_docs")).first()[0]
    assert total_new == jobs.ingest_crash_export(spark, sf001).count()


def test_people_load_twice_doubles(spark, sf001):
    run = tempfile.mkdtemp(prefix="people-")
    collection = StagingCollection(spark, os.path.join(run, "p"), jobs.STAGED_PEOPLE_SCHEMA)
    staged = ingest.stage_people_rows(tables.read_table(spark, sf001, tables.PERSON_EXPORT))
    n = staged.count()
    collection.write_batch(staged, 1)
    collection.write_batch(staged, 2)
    assert collection.read().count() == 2 * n
    collection.write_batch(staged, 2)
    assert collection.read().count() == 2 * n, "rewriting a batch replaces it"


def test_people_files_are_judged_whole(spark, sf001):
    rows = tables.read_table(spark, sf001, tables.PERSON_EXPORT)
    audit = ingest.people_file_audit(rows)
    staged_files = {r[0] for r in ingest.stage_people_rows(rows).select("source_file").distinct().collect()}
    accepted = {r[0] for r in audit.where("accepted AND rows > 0").select("source_file").collect()}
    assert staged_files == accepted
    assert audit.agg(F.sum("staged_rows")).first()[0] == ingest.stage_people_rows(rows).count()


def test_count_reports_sum_to_fact_rows(spark, sf001):
    row = jobs.report_totals_check(spark, sf001).first()
    assert len(set(row)) == 1 and row["fact_rows"] > 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    split = jobs._split(spark, sf001)
    before = spark_rows(reports.report_causes(split))
    facts = spark_rows(fact_rows(split))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert_same_rows(spark_rows(reports.report_causes(split)), before, "causes")
        assert_same_rows(spark_rows(fact_rows(split.__class__(
            split.crashes.repartition(5), split.people.repartition(7), split.key))), facts, "fact")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_histogram_accounts_for_fact_rows(spark, sf001):
    hist = jobs.people_per_crash_histogram(spark, sf001).collect()
    total = sum(max(r["people_count"], 1) * r["num_crash_rows"] for r in hist)
    assert total == fact_rows(jobs._split(spark, sf001)).count()


def test_crashes_without_people_match_null_person_rows(spark, sf001):
    split = jobs._split(spark, sf001)
    docs = jobs.crashes_without_people(spark, sf001).agg(F.coalesce(F.sum("docs"), F.lit(0))).first()[0]
    null_keys = split.crashes.where(F.col("crash_record_id").isNull()).count()
    unmatched = fact_rows(split).where(F.col("injury_classification").isNull()).count()
    assert docs + null_keys == unmatched


def test_checked_broadcast_and_shuffle_paths_agree(spark, sf001):
    from crashlake.operators.relational import anti_join_checked

    rows = tables.read_table(spark, sf001, tables.PERSON_EXPORT)
    bad = ingest.rejected_people_files(rows)
    small = anti_join_checked(rows, bad, "source_file")
    large = anti_join_checked(rows, bad, "source_file", limit=1)
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    assert bad.count() > 1
    assert_same_rows(spark_rows(large), spark_rows(small), "anti join paths")


def test_people_load_reports_rows_read_and_written(spark, sf001):
    run = tempfile.mkdtemp(prefix="people-counts-")
    collection = StagingCollection(spark, os.path.join(run, "p"), jobs.STAGED_PEOPLE_SCHEMA)
    rows = tables.read_table(spark, sf001, tables.PERSON_EXPORT)
    written, counts = jobs.load_people_rows(rows, collection)
    assert counts["rows_read"] == rows.count()
    assert counts["written"] == written.count() == ingest.stage_people_rows(rows).count()
    assert counts["rejected"] == ingest.people_file_audit(rows).where("NOT accepted").agg(F.sum("rows")).first()[0]


def test_refresh_equals_a_full_run(spark, sf001):
    refreshed = spark_rows(etl.refresh_fact_table_incremental(spark, sf001))
    assert_same_rows(refreshed, spark_rows(etl.crash_etl_full_run(spark, sf001)), "refresh")


def test_map_points_repeat_a_crash_with_very_many_people(spark):
    # Made-up rows: one crash with more people than one step expands, one without any.
    crashes = spark.createDataFrame(
        [("K1", 41.5, -87.5, None), ("K2", -1.0, -1.0, "No Data")],
        "crash_record_id string, latitude double, longitude double, location string",
    )
    people = spark.range(10_000).select(F.lit("K1").alias("crash_record_id"), F.lit("N").alias("cell_phone_use"))
    split = SplitFact(crashes, people, "crash_record_id")
    found = reports.report_geo_points(split)
    assert_same_rows(spark_rows(found), spark_rows(reports.report_geo_points(split.rows())), "map points")
    assert found.count() == 10_001
