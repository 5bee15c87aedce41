"""Reading the stored tables a job works on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CRASH_EXPORT = "crash_export"
CRASH_STAGING = "crash_staging"
PERSON_EXPORT = "person_export"
EXPORT_TEXTS = "export_texts"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_staging(spark: SparkSession, paths: list[str], fmt: str = "parquet") -> DataFrame:
    """Read a staging collection spread over several folders (base plus appended batches)."""
    return spark.read.format(fmt).load(paths)
