"""Jobs that look for what makes crashes worse, over a folder of stored tables like :mod:`crashlake.plans.jobs`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.functions.parsing import iso_local_timestamp
from crashlake.layout import CRASH_FIELDS, JOIN_KEY
from crashlake.operators import condition_sets, harm, ingest, late_reports, nearby, recovery, versions
from crashlake.operators.cleaning import people_since
from crashlake.plans.deliveries import delivery_of
from crashlake.plans.fact_table import split_fact
from crashlake.session import workspace_root
from crashlake.sources import tables


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Crash staging and people staging."""
    workspace_root(spark)
    people = ingest.stage_people_rows(tables.read_table(spark, data_dir, tables.PERSON_EXPORT))
    return tables.read_table(spark, data_dir, tables.CRASH_STAGING), people


def severe_injury_condition_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of road, driver and safety conditions that hold for 1 % of people or more, with their severity."""
    return condition_sets.severe_injury_condition_sets(split_fact(*_tables(spark, data_dir)))


def secondary_crash_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes with the later ones within two hours and three kilometres, which they may have caused."""
    return nearby.later_crashes_nearby(nearby.located_crashes(tables.read_table(spark, data_dir, tables.CRASH_STAGING)))


def crash_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered version of each crash document and what changed in it."""
    return versions.crash_version_history(
        tables.read_table(spark, data_dir, tables.CRASH_STAGING), tables.read_table(spark, data_dir, tables.CRASH_EXPORT)
    )


def high_injury_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The few streets that hold half of all killed and incapacitated people."""
    workspace_root(spark)
    return harm.high_injury_streets(tables.read_table(spark, data_dir, tables.CRASH_STAGING))


def injury_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash documents whose injury counts disagree with the people delivered for them."""
    return harm.injury_count_reconciliation(*_tables(spark, data_dir))


def safety_equipment_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each safety equipment changes the risk of severe injury within the same crash."""
    return harm.safety_equipment_effect(people_since(_tables(spark, data_dir)[1]))


def passenger_harm_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers' injuries by what their own driver did."""
    return harm.passenger_harm_by_driver(people_since(_tables(spark, data_dir)[1]))


def _first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export entries that stage a new crash document, with the file that brought them."""
    first = ingest.first_entry_per_row_id(ingest.accepted_crash_entries(tables.read_table(spark, data_dir, tables.CRASH_EXPORT)))
    staged = tables.read_table(spark, data_dir, tables.CRASH_STAGING).select(F.col("doc_id").alias("row_id"))
    return first.join(staged, "row_id", "left_anti")


def recover_unmatched_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """People whose crash key fits no crash, with the crash that they probably belong to."""
    staging, people = _tables(spark, data_dir)
    new = _first_deliveries(spark, data_dir).select(F.get("cells", CRASH_FIELDS.index(JOIN_KEY)).alias(JOIN_KEY))
    return recovery.recover_unmatched_people(people, staging.select(JOIN_KEY).unionByName(new))


def restore_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely coordinates of crashes without any, from others on the same street."""
    return recovery.restore_missing_coordinates(tables.read_table(spark, data_dir, tables.CRASH_STAGING))


def expected_crashes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes per month so far and in the end, judged by how late earlier ones were reported."""
    workspace_root(spark)
    day = delivery_of()
    parts = [F.substring(day, start, length).try_cast("int") for start, length in ((1, 4), (5, 2), (7, 2))]
    midnight = [F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)")]
    return late_reports.expected_crashes_by_month(_first_deliveries(spark, data_dir).select(
        iso_local_timestamp(F.get("cells", CRASH_FIELDS.index("crash_date"))).alias("crashed"),
        F.try_make_timestamp_ntz(*parts, *midnight).alias("arrived"),
    ))
