"""The end-to-end crash ETL run and the incremental refresh of the stored fact table."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from crashlake.layout import JOIN_KEY, STAGED_PEOPLE_SCHEMA
from crashlake.operators import ingest, quality, reports
from crashlake.operators.cleaning import clean_crashes, clean_people
from crashlake.operators.relational import SplitFact
from crashlake.plans.fact_table import build_and_store, check_contracts
from crashlake.plans.growing_fact import GrowingFactTable
from crashlake.plans.jobs import STAGED_CRASH_SCHEMA, load_crash_export, load_people_rows
from crashlake.session import new_run_folder
from crashlake.sinks.fact_store import from_storage_types, read_fact_table
from crashlake.sinks.staging import StagingCollection
from crashlake.sources import tables

# The reports a full run writes, each computed from the stored fact table.
SEVEN_REPORTS = {
    "report_by_hour": reports.report_by_hour,
    "report_age_sex_injury": reports.report_age_sex_injury,
    "report_safety": reports.report_safety,
    "report_environment": reports.report_environment,
    "report_causes": reports.report_causes,
    "report_cell_phone": reports.report_cell_phone,
    "report_geo_points": reports.report_geo_points,
}


@dataclass
class RunResult:
    folder: str
    fact_path: str
    outputs: dict[str, str] = field(default_factory=dict)
    crash_load: dict[str, int] = field(default_factory=dict)
    fact_rows: int = 0


def run_crash_etl(
    spark: SparkSession,
    crash_export: DataFrame,
    crash_staging_base: DataFrame,
    person_export: DataFrame,
    folder: str,
    people_mode: str = "replace",
) -> RunResult:
    """Ingest both exports, rebuild the fact table from the updated staging, then run every report.

    Steps run in order and an exception stops the run, so no later step
    reads stale data. Crash staging grows insert-if-absent. People have no
    key: with ``people_mode='replace'`` (the default) people staging is
    replaced, which makes a rerun repeatable; with ``'append'`` each run
    appends the accepted rows again, so a rerun repeats every person. Reports
    and the staging profile are written beside the fact table, all read from
    what was written.
    """
    if people_mode not in ("replace", "append"):
        raise ValueError("people_mode is 'replace' or 'append'")
    result = RunResult(folder, os.path.join(folder, "traffic_incidents"))
    crash_staging = StagingCollection(
        spark, os.path.join(folder, "crash_staging"), STAGED_CRASH_SCHEMA, crash_staging_base
    )
    _, result.crash_load = load_crash_export(spark, crash_export, crash_staging)

    if people_mode == "replace":
        people_path = os.path.join(folder, "people_staging")
        ingest.stage_people_rows(person_export).write.mode("overwrite").parquet(people_path)
        people_staging = spark.read.schema(STAGED_PEOPLE_SCHEMA).parquet(people_path)
    else:
        appended = StagingCollection(spark, os.path.join(folder, "people_batches"), STAGED_PEOPLE_SCHEMA)
        load_people_rows(person_export, appended)
        people_staging = appended.read()

    split = SplitFact(clean_crashes(crash_staging.read()), clean_people(people_staging), JOIN_KEY)
    built = build_and_store(split, result.fact_path)
    result.fact_rows = built.load.rows_written

    stored = from_storage_types(read_fact_table(spark, result.fact_path))
    outputs = {name: report(stored) for name, report in SEVEN_REPORTS.items()}
    outputs["profile_staging"] = quality.profile_staging(crash_staging.read(), people_staging)
    result.outputs = write_all(outputs, os.path.join(folder, "reports"))
    return result


def write_all(frames: dict[str, DataFrame], folder: str, parallel: int = 4) -> dict[str, str]:
    """Write independent frames to ``folder/<name>`` as concurrent Spark jobs; returns their paths.

    The jobs share the cluster instead of queueing behind one another. Every
    write is awaited, and the first failure is raised.
    """
    paths = {name: os.path.join(folder, name) for name in frames}
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = [
            pool.submit(lambda df=df, path=paths[name]: df.write.mode("overwrite").parquet(path))
            for name, df in frames.items()
        ]
        for future in futures:
            future.result()
    return paths


def crash_etl_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole ETL on the tables of ``data_dir``; returns the stored fact table with doubles."""
    folder = new_run_folder(spark, "crash_etl_full_run")
    result = run_crash_etl(
        spark,
        tables.read_table(spark, data_dir, tables.CRASH_EXPORT),
        tables.read_table(spark, data_dir, tables.CRASH_STAGING),
        tables.read_table(spark, data_dir, tables.PERSON_EXPORT),
        folder,
    )
    return from_storage_types(read_fact_table(spark, result.fact_path))


# ---------------------------------------------------------------- incremental refresh

def refresh_fact_table_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, ingest the crash export, then add only the rows that the new documents bring.

    The rows equal a full rebuild from the updated staging; files written
    before the refresh stay as they are.
    """
    folder = new_run_folder(spark, "refresh_fact_table_incremental")
    base = tables.read_table(spark, data_dir, tables.CRASH_STAGING)
    crashes = StagingCollection(spark, os.path.join(folder, "crash_staging"), STAGED_CRASH_SCHEMA, base)
    people = StagingCollection(spark, os.path.join(folder, "people_staging"), STAGED_PEOPLE_SCHEMA)
    first, staged = people.write_batch(ingest.stage_people_rows(tables.read_table(spark, data_dir, tables.PERSON_EXPORT)))
    check_contracts(SplitFact(clean_crashes(base), clean_people(staged), JOIN_KEY))
    fact = GrowingFactTable(spark, os.path.join(folder, "traffic_incidents"), crashes, people)
    fact.add_batch(first)

    _, load = load_crash_export(spark, tables.read_table(spark, data_dir, tables.CRASH_EXPORT), crashes)
    fact.add_batch(load["batch"])
    return fact.read()
