"""Cleaning staged crashes and people into typed frames with sentinels.

Each side is filtered on its own date before anything else, which lets the
filter reach the Parquet scan. Cleaning is one projection, so the whole
step is a single code-generated stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.functions.parsing import (
    blank_to_null,
    iso_local_timestamp,
    label_or_sentinel,
    numeric_or_sentinel,
    truncated_int_or_sentinel,
)
from crashlake.layout import (
    CRASH_CUTOFF_TEXT,
    CRASH_LABEL_COLUMNS,
    MISSING_NUMBER,
    NO_DATA,
    PEOPLE_CUTOFF,
    PEOPLE_LABEL_COLUMNS,
)


def crash_since(staging: DataFrame, cutoff_text: str = CRASH_CUTOFF_TEXT) -> DataFrame:
    """Staged crashes whose date text is at least ``cutoff_text`` in binary order (NULL fails)."""
    return staging.where(F.col("crash_date") >= F.lit(cutoff_text))


def people_since(people: DataFrame, cutoff: dt.datetime = PEOPLE_CUTOFF) -> DataFrame:
    """Staged people whose parsed crash date is on or after ``cutoff``."""
    limit = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    return people.where(F.col("crash_date") >= limit)


def clean_crashes(staging: DataFrame, cutoff_text: str = CRASH_CUTOFF_TEXT) -> DataFrame:
    """Nine typed crash columns, from the cutoff on.

    The cutoff compares the raw date text before it is parsed, so a text
    such as 'UNKNOWN' passes and then carries a NULL date. The hour is
    truncated toward zero, coordinates are doubles; invalid numbers become
    -1, blank labels 'No Data'.
    """
    labels = {c: label_or_sentinel(c, NO_DATA).alias(c) for c in CRASH_LABEL_COLUMNS}
    return crash_since(staging, cutoff_text).select(
        F.col("crash_record_id"),
        iso_local_timestamp("crash_date").alias("crash_date"),
        truncated_int_or_sentinel("crash_hour", MISSING_NUMBER).alias("crash_hour"),
        labels["weather_condition"],
        labels["lighting_condition"],
        labels["prim_contributory_cause"],
        labels["location"],
        numeric_or_sentinel("latitude", MISSING_NUMBER).alias("latitude"),
        numeric_or_sentinel("longitude", MISSING_NUMBER).alias("longitude"),
    )


def clean_people(people_staging: DataFrame, cutoff: dt.datetime = PEOPLE_CUTOFF) -> DataFrame:
    """Nine person columns, from the cutoff on.

    A blank crash key becomes NULL, so it never joins. Age is a double with
    -1 for anything that is not a number; blank labels become 'No Data'.
    """
    return people_since(people_staging, cutoff).select(
        blank_to_null("crash_record_id").alias("crash_record_id"),
        numeric_or_sentinel("age", MISSING_NUMBER).alias("age"),
        *[label_or_sentinel(c, NO_DATA).alias(c) for c in PEOPLE_LABEL_COLUMNS],
    )
