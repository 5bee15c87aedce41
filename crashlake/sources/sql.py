"""SQL over the stored fact table, and reading tables of an external database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def query_fact_table(spark: SparkSession, fact: DataFrame, sql: str, view: str = "traffic_incidents") -> DataFrame:
    """Run ``sql`` with ``fact`` registered as the temporary view ``view``.

    Catalyst plans the statement like the DataFrame reports, so filters and
    column pruning still reach the fact table's scan.
    """
    fact.createOrReplaceTempView(view)
    return spark.sql(sql)


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table over JDBC, split into ``num_partitions`` ranges of ``partition_column`` when given.

    Timestamps without a time zone are read as TIMESTAMP_NTZ.
    """
    props = dict(properties or {}, preferTimestampNTZ="true")
    if partition_column:
        return spark.read.jdbc(
            url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
            numPartitions=num_partitions, properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)
