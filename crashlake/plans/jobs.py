"""Jobs over a folder of stored tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds ``crash_export``, ``crash_staging``, ``person_export`` and
``export_texts`` as Parquet tables. Jobs that write (staging loads, the
fact table, quarantines, database exports) write under a fresh folder of
the workspace named by ``spark.checkpoint.dir``; the input tables are never
modified.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.functions.parsing import blank_to_null, label_or_sentinel
from crashlake.layout import JOIN_KEY, NO_DATA, STAGED_CRASH_COLUMNS, STAGED_PEOPLE_SCHEMA
from crashlake.operators import analytics, ingest, quality, reports
from crashlake.operators.cleaning import clean_crashes, clean_people, people_since
from crashlake.operators.relational import SplitFact
from crashlake.plans import sql_reports
from crashlake.plans.fact_table import build_and_store, fact_rows, split_fact
from crashlake.session import new_run_folder
from crashlake.sinks.fact_store import (
    EmptyLoad,
    export_fact_table_jdbc,
    from_storage_types,
    read_fact_table,
)
from crashlake.sinks.staging import StagingCollection
from crashlake.sources import tables
from crashlake.sources.export_json import (
    crash_file_status,
    loadable_entries,
    parse_crash_export_text,
    rejected_crash_texts,
    rejected_files,
)
from crashlake.sources.people_csv import parse_people_csv_text

log = logging.getLogger(__name__)

STAGED_CRASH_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in STAGED_CRASH_COLUMNS])


# ---------------------------------------------------------------- inputs

def _crash_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.CRASH_EXPORT)


def _crash_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.CRASH_STAGING)


def _person_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.PERSON_EXPORT)


def _export_texts(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    texts = tables.read_table(spark, data_dir, tables.EXPORT_TEXTS)
    return texts.where(F.col("kind") == kind)


def _people_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.stage_people_rows(_person_export(spark, data_dir))


def _split(spark: SparkSession, data_dir: str) -> SplitFact:
    return split_fact(_crash_staging(spark, data_dir), _people_staging(spark, data_dir))


def _stored(rows: DataFrame, run: str) -> DataFrame:
    """``rows`` as a stored table of this run, so that the steps that follow don't compute them again."""
    path = os.path.join(run, "stored_once")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


# ---------------------------------------------------------------- staging loads

def _crash_collection(spark: SparkSession, run: str, base: DataFrame) -> StagingCollection:
    return StagingCollection(spark, os.path.join(run, "crash_staging"), STAGED_CRASH_SCHEMA, base)


def load_crash_export(
    spark: SparkSession, entries: DataFrame, collection: StagingCollection
) -> tuple[DataFrame, dict[str, int]]:
    """Append the new documents of ``entries`` to ``collection``; returns the written rows and counts.

    Entries of rejected files are read and rejected; those of accepted files are
    written or skipped. Raises :class:`EmptyLoad` when the export holds no readable entry.
    """
    obs = Observation(f"crash_entries_{collection.root}")
    accepted = ingest.accepted_crash_entries(entries).observe(obs, F.count(F.lit(1)).alias("accepted"))
    docs = ingest.new_crash_documents(accepted, collection.read().select("doc_id"), accepted=True)
    batch_id, written = collection.write_batch(docs)
    n_accepted, read = int(obs.get.get("accepted", 0)), entries.count()
    if n_accepted == 0:
        raise EmptyLoad("the crash export holds no readable entry")
    n_written = written.count()
    counts = {
        "entries_read": read, "rejected": read - n_accepted, "written": n_written, "skipped": n_accepted - n_written,
        "batch": batch_id,
    }
    log.info("crash load into %s: %s", collection.root, counts)
    return written, counts


def load_people_rows(
    rows: DataFrame, collection: StagingCollection, line_col: str = "line_no"
) -> tuple[DataFrame, dict[str, int]]:
    """Append the rows of accepted people files to ``collection``; returns the written rows and counts.

    Rows read and rows written are counts of the input and of the batch as
    read back; on Parquet both come from file metadata.
    """
    batch_id, written = collection.write_batch(ingest.stage_people_rows(rows, line_col=line_col))
    read = rows.count()
    n_written = written.count()
    counts = {"rows_read": read, "written": n_written, "rejected": read - n_written, "batch": batch_id}
    log.info("people load into %s: %s", collection.root, counts)
    return written, counts


def ingest_crash_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the crash export: new row_ids only, first entry per row_id wins; returns the new documents."""
    run = new_run_folder(spark, "ingest_crash_export")
    collection = _crash_collection(spark, run, _crash_staging(spark, data_dir))
    written, _ = load_crash_export(spark, _crash_export(spark, data_dir), collection)
    return written


def resume_crash_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finish a stopped crash load; returns the whole staging as one uninterrupted load leaves it."""
    run = new_run_folder(spark, "resume_crash_ingest")
    collection = _crash_collection(spark, run, _crash_staging(spark, data_dir))
    load_crash_export(spark, _crash_export(spark, data_dir), collection)
    return collection.read()


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crash export file: entries read, accepted, staged, skipped as repeats or as already staged."""
    return ingest.crash_file_audit(
        _crash_export(spark, data_dir), _crash_staging(spark, data_dir).select("doc_id")
    )


def ingest_people_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the people export to people staging; files with a bad crash date are rejected whole."""
    run = new_run_folder(spark, "ingest_people_export")
    collection = StagingCollection(spark, os.path.join(run, "people_staging"), STAGED_PEOPLE_SCHEMA)
    written, _ = load_people_rows(_person_export(spark, data_dir), collection)
    return written


def people_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.people_file_audit(_person_export(spark, data_dir))


def people_date_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine people rows whose crash date does not parse; written apart from staging."""
    run = new_run_folder(spark, "people_date_violations")
    path = os.path.join(run, "quarantine", "people_dates")
    ingest.people_date_violations(_person_export(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- cleaning and contracts

def clean_crashes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_crashes(_crash_staging(spark, data_dir))


def clean_people_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_people(_people_staging(spark, data_dir))


def validate_crash_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_crash_contract(clean_crashes_job(spark, data_dir))


def validate_people_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_people_contract(clean_people_job(spark, data_dir))


def crash_date_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.crash_date_anomalies(_crash_staging(spark, data_dir))


def crash_conflicting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.crash_conflicting_versions(_crash_staging(spark, data_dir), _crash_export(spark, data_dir))


def crash_record_reissues(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.crash_record_reissues(_crash_staging(spark, data_dir))


def repeated_people_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_people_records(_person_export(spark, data_dir))


def entry_shape_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.entry_shape_violations(_crash_export(spark, data_dir))


def export_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.export_arrival_lag(_crash_export(spark, data_dir), _person_export(spark, data_dir))


def profile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_staging(_crash_staging(spark, data_dir), _people_staging(spark, data_dir))


def profile_oldest_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_oldest_newest(_crash_staging(spark, data_dir), _people_staging(spark, data_dir))


def crashes_without_people(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _split(spark, data_dir)
    return quality.crashes_without_people(s.crashes, s.people)


def people_without_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _split(spark, data_dir)
    return quality.people_without_crash(s.crashes, s.people)


def people_per_crash_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _split(spark, data_dir)
    return quality.people_per_crash_histogram(s.crashes, s.people)


# ---------------------------------------------------------------- fact table

def build_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, join and replace the stored fact table; returns the stored rows with doubles."""
    run = new_run_folder(spark, "build_fact_table")
    path = os.path.join(run, "traffic_incidents")
    build_and_store(_split(spark, data_dir), path)
    return from_storage_types(read_fact_table(spark, path))


def sql_reports_from_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact table once, then answer every report with SQL over the stored rows."""
    path = os.path.join(new_run_folder(spark, "sql_reports"), "traffic_incidents")
    build_and_store(_split(spark, data_dir), path)
    return sql_reports.run_reports(from_storage_types(read_fact_table(spark, path)))


def export_fact_table_to_database(
    spark: SparkSession, data_dir: str, url: str | None = None, table: str = "TRAFFIC_INCIDENTS"
) -> DataFrame:
    """Replace a database table with the fact rows and read it back typed.

    The fact table is stored first, so its join runs in as many tasks as it
    needs, and the few connections to the database only copy stored rows.
    Without ``url`` an in-memory embedded Derby database inside this process
    is used, which opens no port.
    """
    run = new_run_folder(spark, "export_fact_table_to_database")
    db_url = url or f"jdbc:derby:memory:incidents_{os.path.basename(run)};create=true"
    props = {} if url else {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    path = os.path.join(run, "traffic_incidents")
    build_and_store(_split(spark, data_dir), path)
    _, back = export_fact_table_jdbc(read_fact_table(spark, path), db_url, table, props)
    return back


# ---------------------------------------------------------------- reports

def report_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_by_hour(_split(spark, data_dir))


def report_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_by_weekday_hour(_split(spark, data_dir))


def injury_severity_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.injury_severity_by_cause(_split(spark, data_dir))


def report_person_type_injury(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per person type and injury class; the person side keeps its cleaned person_type."""
    split = _split(spark, data_dir)
    people = people_since(_people_staging(spark, data_dir)).select(
        blank_to_null("crash_record_id").alias("crash_record_id"),
        label_or_sentinel("injury_classification", NO_DATA).alias("injury_classification"),
        label_or_sentinel("person_type", NO_DATA).alias("person_type"),
    )
    return reports.report_person_type_injury(SplitFact(split.crashes, people, JOIN_KEY))


def report_by_hour_distinct_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_by_hour_distinct_crashes(_split(spark, data_dir))


def approx_distinct_crashes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_crashes_by_hour(_split(spark, data_dir))


def report_age_sex_injury(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_age_sex_injury(_split(spark, data_dir))


def age_values_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.age_values_by_sex(_split(spark, data_dir))


def report_safety(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_safety(_split(spark, data_dir))


def report_safety_stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_safety_stacked(_split(spark, data_dir))


def report_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_environment(_split(spark, data_dir))


def report_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_causes(_split(spark, data_dir))


def report_cause_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_cause_frequency(reports.cause_counts(_split(spark, data_dir)))


def report_action_condition_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    causes = reports.cause_counts(_split(spark, data_dir))
    return reports.report_action_condition_pivot(_stored(causes, new_run_folder(spark, "report_action_condition_pivot")))


def report_cell_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_cell_phone(_split(spark, data_dir))


def report_geo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_geo_points(_split(spark, data_dir))


def report_geo_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_geo_weighted(_split(spark, data_dir))


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_locations(reports.report_geo_weighted(_split(spark, data_dir)))


def report_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do the count reports add up to the fact rows? The rows are joined and stored once, then read by each report."""
    rows = fact_rows(_split(spark, data_dir)).select(*reports.COUNTED_COLUMNS)
    return reports.report_totals_check(_stored(rows, new_run_folder(spark, "report_totals_check")))


def age_quartiles_by_injury(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.age_quartiles_by_injury(_split(spark, data_dir))


def sample_geo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sample_geo_points(_split(spark, data_dir))


def geo_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.geo_hotspot_clusters(_split(spark, data_dir))


def injury_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.injury_severity_model(fact_rows(_split(spark, data_dir)))


# ---------------------------------------------------------------- raw export texts

def parse_crash_export_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_crash_export_text(_export_texts(spark, data_dir, "crashes"))


def parse_people_csv_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_people_csv_text(_export_texts(spark, data_dir, "people"))


def text_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export files that cannot be loaded, with the first reason that applies."""
    crashes = rejected_crash_texts(_export_texts(spark, data_dir, "crashes")).select(
        "file_name", F.lit("crashes").alias("kind"), "reason"
    )
    records = parse_people_csv_text(_export_texts(spark, data_dir, "people"))
    people = ingest.rejected_people_files(records).select(
        F.col("source_file").alias("file_name"), F.lit("people").alias("kind"),
        F.lit("bad_crash_date").alias("reason"),
    )
    return crashes.unionByName(people)


def ingest_crash_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw crash JSON files, new row_ids only; unreadable files are held back and listed in a quarantine."""
    run = new_run_folder(spark, "ingest_crash_text_files")
    files = _stored(crash_file_status(_export_texts(spark, data_dir, "crashes")), run)
    held_back = os.path.join(run, "quarantine", "crash_texts")
    rejected_files(files).write.mode("overwrite").parquet(held_back)
    collection = _crash_collection(spark, run, _crash_staging(spark, data_dir))
    written, _ = load_crash_export(spark, loadable_entries(files), collection)
    return written


def ingest_people_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw people CSV files with a strictly parsed crash date; bad files are rejected whole and listed."""
    run = new_run_folder(spark, "ingest_people_text_files")
    records = _stored(parse_people_csv_text(_export_texts(spark, data_dir, "people")), run)
    held_back = os.path.join(run, "quarantine", "people_texts")
    ingest.rejected_people_files(records).write.mode("overwrite").parquet(held_back)
    schema = T.StructType(
        [T.StructField("source_file", T.StringType()), T.StructField("record_no", T.LongType())]
        + STAGED_PEOPLE_SCHEMA.fields[2:]
    )
    collection = StagingCollection(spark, os.path.join(run, "people_staging"), schema)
    written, _ = load_people_rows(records, collection, line_col="record_no")
    return written

