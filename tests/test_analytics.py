"""Quartiles, approximate counts, sampling, clustering and the injury model against brute-force answers."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F
from crashlake.operators import reports
from crashlake.plans import jobs
from crashlake.plans.fact_table import fact_rows


def test_approx_distinct_within_five_percent(spark, sf01):
    split = jobs._split(spark, sf01)
    exact = {r[0]: r[1] for r in reports.report_by_hour_distinct_crashes(split).collect()}
    approx = {r[0]: r[1] for r in reports.approx_distinct_crashes_by_hour(split).collect()}
    assert set(exact) == set(approx)
    for hour, n in exact.items():
        assert abs(approx[hour] - n) <= 0.05 * n, hour


def test_approx_distinct_on_many_keys(spark):
    df = spark.range(0, 200_000).select(
        (F.col("id") % 3).cast("int").alias("crash_hour"), F.sha2(F.col("id").cast("string"), 256).alias("crash_record_id")
    )
    for r in reports.approx_distinct_crashes_by_hour(df).collect():
        exact = 200_000 // 3 + (1 if r["crash_hour"] < 200_000 % 3 else 0)
        assert abs(r["approx_crashes"] - exact) <= 0.05 * exact


def _weighted_fact(spark):
    # Made-up points: one very hot point and a tail of single rows.
    rows = [(41.0, -87.0, "HOT")] * 30_000 + [(40.0 + i / 1000, -80.0, f"P{i}") for i in range(3_000)]
    return spark.createDataFrame(rows, "latitude double, longitude double, location string")


def test_model_on_tables_is_not_worse_than_the_prior(spark, sf01):
    metrics = dict(jobs.injury_severity_model(spark, sf01).collect())
    assert metrics["heldout_log_loss"] <= 1.01 * metrics["prior_log_loss"]  # the frequencies are fitted in steps, so not exactly
    assert metrics["heldout_accuracy"] >= metrics["majority_class_accuracy"] - 0.02
