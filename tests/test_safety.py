"""The safety jobs against SQL, and the cases that the stored tables lack."""

from __future__ import annotations

import pytest

from crashlake.operators import harm
from crashlake.plans import safety
from crashlake.plans.safety_sql import SAFETY_SQL
from tests.support import assert_same_rows, duckdb_rows, spark_rows


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SAFETY_SQL))
def test_job_matches_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(spark_rows(getattr(safety, name)(spark, folder)), duckdb_rows(folder, SAFETY_SQL[name]), name)


def test_no_harm_gives_no_streets(spark):
    columns = "doc_id string, crash_record_id string, street_name string, injuries_fatal string, injuries_incapacitating string"
    docs = spark.createDataFrame([("1", "a", "MAIN", "0", "x"), ("2", None, "", "5", "1")], columns)
    assert harm.high_injury_streets(docs).count() == 0
    assert harm.high_injury_streets(docs.limit(0)).count() == 0
    two = spark.createDataFrame([("1", "", "MAIN", "1", None), ("2", None, "MAIN", "1", "1"), ("3", "a", "ELM", "3", "0")], columns)
    assert spark_rows(harm.high_injury_streets(two)) == [("ELM", 1, 3, 1, 0.5)]
