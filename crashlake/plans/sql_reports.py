"""The crash reports as SQL statements over the stored fact table.

The table is built and stored once; each statement then only scans the columns
it needs. :func:`query_stored_table` runs any other statement the same way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.layout import FACT_SCHEMA
from crashlake.sinks.fact_store import from_storage_types, read_fact_table
from crashlake.sources.sql import query_fact_table

REPORT_SQL = {
    "hour": """
        SELECT coalesce(crash_hour, -1) AS crash_hour, count(*) AS num_rows
        FROM traffic_incidents GROUP BY 1""",
    "age_sex_injury": """
        SELECT age, sex, injury_classification, count(*) AS num_rows
        FROM traffic_incidents
        WHERE injury_classification IS NOT NULL AND sex IN ('M', 'F') AND age <> -1
        GROUP BY age, sex, injury_classification""",
    "safety": """
        SELECT safety_equipment, airbag_deployed, injury_classification, count(*) AS num_rows
        FROM traffic_incidents WHERE injury_classification IS NOT NULL
        GROUP BY safety_equipment, airbag_deployed, injury_classification""",
    "environment": """
        SELECT weather_condition, lighting_condition, count(*) AS num_rows
        FROM traffic_incidents GROUP BY weather_condition, lighting_condition""",
    "causes": """
        SELECT prim_contributory_cause, driver_action, physical_condition, count(*) AS num_rows
        FROM traffic_incidents GROUP BY prim_contributory_cause, driver_action, physical_condition""",
    "cell_phone": """
        SELECT coalesce(phone.cell_phone_use, 'Unknown') AS cell_phone_use, phone.num_rows
        FROM (SELECT cell_phone_use, count(*) AS num_rows FROM traffic_incidents GROUP BY cell_phone_use) AS phone""",
    "geo": """
        SELECT latitude, longitude, location, count(*) AS num_rows
        FROM traffic_incidents GROUP BY latitude, longitude, location""",
}

# Group columns of all reports; a report leaves the others null.
GROUP_COLUMNS = (
    "crash_hour", "age", "sex", "injury_classification", "safety_equipment", "airbag_deployed", "weather_condition",
    "lighting_condition", "prim_contributory_cause", "driver_action", "physical_condition", "cell_phone_use",
    "latitude", "longitude", "location",
)
REPORTS_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()), *[FACT_SCHEMA[c] for c in GROUP_COLUMNS], T.StructField("num_rows", T.LongType()),
])


def run_reports(fact: DataFrame, statements: dict[str, str] = REPORT_SQL) -> DataFrame:
    """One row per report and group, from SQL statements over ``fact`` as the view ``traffic_incidents``.

    ``fact`` should be a stored table, since every statement reads it.
    """
    def result(name: str, sql: str) -> DataFrame:
        found = query_fact_table(fact.sparkSession, fact, sql)
        columns = [F.col(f.name) if f.name in found.columns else F.lit(None) for f in REPORTS_SCHEMA[1:]]
        typed = [c.cast(f.dataType).alias(f.name) for c, f in zip(columns, REPORTS_SCHEMA[1:])]
        return found.select(F.lit(name).alias("report"), *typed)

    return reduce(DataFrame.union, [result(name, sql) for name, sql in statements.items()])


def query_stored_table(spark: SparkSession, path: str, sql: str) -> DataFrame:
    """Run any SQL over the fact table stored under ``path``, named ``traffic_incidents`` in the statement."""
    return query_fact_table(spark, from_storage_types(read_fact_table(spark, path)), sql)
