"""Each job with a SQL statement of its result must return the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from crashlake.plans import etl, jobs
from crashlake.plans.oracles import ORACLE_SQL
from tests.support import assert_same_rows, duckdb_rows, spark_rows

JOBS = {
    "clean_crashes": jobs.clean_crashes_job,
    "clean_people": jobs.clean_people_job,
    "ingest_people_export": jobs.ingest_people_export,
    "build_fact_table": jobs.build_fact_table,
    "report_by_hour": jobs.report_by_hour,
    "report_by_hour_distinct_crashes": jobs.report_by_hour_distinct_crashes,
    "report_by_weekday_hour": jobs.report_by_weekday_hour,
    "injury_severity_by_cause": jobs.injury_severity_by_cause,
    "report_person_type_injury": jobs.report_person_type_injury,
    "report_age_sex_injury": jobs.report_age_sex_injury,
    "age_values_by_sex": jobs.age_values_by_sex,
    "report_safety": jobs.report_safety,
    "report_safety_stacked": jobs.report_safety_stacked,
    "report_environment": jobs.report_environment,
    "report_causes": jobs.report_causes,
    "report_cause_frequency": jobs.report_cause_frequency,
    "report_action_condition_pivot": jobs.report_action_condition_pivot,
    "report_cell_phone": jobs.report_cell_phone,
    "report_geo_points": jobs.report_geo_points,
    "report_geo_weighted": jobs.report_geo_weighted,
    "top_locations": jobs.top_locations,
    "report_totals_check": jobs.report_totals_check,
    "age_quartiles_by_injury": jobs.age_quartiles_by_injury,
    "crashes_without_people": jobs.crashes_without_people,
    "people_without_crash": jobs.people_without_crash,
    "people_per_crash_histogram": jobs.people_per_crash_histogram,
    "crash_date_anomalies": jobs.crash_date_anomalies,
    "people_file_audit": jobs.people_file_audit,
    "profile_staging": jobs.profile_staging,
    "export_file_audit": jobs.export_file_audit,
    "entry_shape_violations": jobs.entry_shape_violations,
    "export_arrival_lag": jobs.export_arrival_lag,
    "crash_record_reissues": jobs.crash_record_reissues,
    "people_date_violations": jobs.people_date_violations,
    "ingest_crash_export": jobs.ingest_crash_export,
    "resume_crash_ingest": jobs.resume_crash_ingest,
    "crash_etl_full_run": etl.crash_etl_full_run,
    "refresh_fact_table_incremental": etl.refresh_fact_table_incremental,
    "crash_conflicting_versions": jobs.crash_conflicting_versions,
    "repeated_people_records": jobs.repeated_people_records,
    "validate_crash_contract": jobs.validate_crash_contract,
    "validate_people_contract": jobs.validate_people_contract,
    "profile_oldest_newest": jobs.profile_oldest_newest,
    "export_fact_table_to_database": jobs.export_fact_table_to_database,
}

# Streams end equal to their batch counterparts; they are run with landing folders elsewhere.
STREAMS = {"stream_fact_table", "stream_crash_ingest", "stream_people_ingest", "stream_hourly_counts"}


def test_every_statement_has_a_job():
    assert set(ORACLE_SQL) - STREAMS == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    actual = spark_rows(JOBS[name](spark, data_dir))
    expected = duckdb_rows(data_dir, ORACLE_SQL[name])
    assert_same_rows(actual, expected, name)

