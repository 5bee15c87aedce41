"""Stored fact table, catalog namespace, empty loads and the JDBC round trip."""

from __future__ import annotations

import decimal
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from crashlake.layout import FACT_SCHEMA
from crashlake.operators.relational import SplitFact
from crashlake.plans import jobs
from crashlake.plans.fact_table import build_and_store, fact_rows
from tests.support import assert_same_rows, spark_rows

# Made-up fact rows for the test.
ROWS = [
    ("K1", None, 7, "CLEAR", "DAYLIGHT", "CAUSE", "POINT A", 41.123456789, -87.5, 30.0, "M", "FATAL",
     "BELT", "No Data", "NONE", "NORMAL", "N"),
    ("K2", None, -1, "No Data", "No Data", "No Data", "No Data", -1.0, -1.0, None, None, None,
     None, None, None, None, None),
    ("K3", None, 0, "CLEAR ", "clear", "CAUSE", "POINT B", 41.0000000005, 0.0, 1.5, "F", "NO INJURY",
     "NONE", "DEPLOYED, FRONT", "TEXTING", "IMPAIRED", "Y"),
]


def _fact(spark):
    return spark.createDataFrame(ROWS, FACT_SCHEMA)


def test_build_keeps_crashes_without_a_key(spark):
    crashes = _fact(spark).select(*[f.name for f in FACT_SCHEMA.fields][:9]).withColumn(
        "crash_record_id", F.when(F.col("crash_record_id") == "K2", F.lit(None)).otherwise(F.col("crash_record_id"))
    )
    people = spark.createDataFrame([], "crash_record_id string, age double, sex string, "
                                   "injury_classification string, safety_equipment string, airbag_deployed string, "
                                   "driver_action string, physical_condition string, cell_phone_use string")
    built = build_and_store(SplitFact(crashes, people, "crash_record_id"), tempfile.mkdtemp(prefix="fact-") + "/t")
    assert (built.crash_null_keys, built.load.rows_written) == (1, 3)


def test_build_job_round_trips_the_fact_rows(spark, sf001):
    built = spark_rows(jobs.build_fact_table(spark, sf001))
    assert_same_rows(built, spark_rows(fact_rows(jobs._split(spark, sf001))), "build")
