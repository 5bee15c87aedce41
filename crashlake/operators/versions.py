"""Every delivered version of a crash document."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlake.layout import CRASH_FIELDS
from crashlake.operators.ingest import accepted_crash_entries
from crashlake.sources.positional import field_columns


def crash_version_history(staging: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per version of each document, with the fields that changed since the one before.

    The staged document comes first, then its entries in accepted export files by
    file name and position. An entry that equals its predecessor in all 56 fields
    is no new version; a return to an older state is one. ``source_file`` and
    ``entry_pos`` say where a version was first delivered and are null for the
    staged document.

    Occurrences are compared with their neighbours only, in one sort per document
    that spills to disk.
    """
    staged = staging.select(
        "doc_id", F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("long").alias("entry_pos"),
        F.array(*CRASH_FIELDS).alias("field_values"),
    )
    delivered = accepted_crash_entries(entries).select(
        F.get("cells", 0).alias("doc_id"), "source_file", "entry_pos", F.array(*field_columns()).alias("field_values")
    )
    in_order = Window.partitionBy("doc_id").orderBy(F.asc_nulls_first("source_file"), "entry_pos")
    seen = staged.unionByName(delivered).select(
        "*", F.row_number().over(in_order).alias("place"), F.lag("field_values").over(in_order).alias("before")
    )
    versions = seen.where((F.col("place") == 1) | ~F.col("field_values").eqNullSafe(F.col("before")))
    names = F.array(*map(F.lit, CRASH_FIELDS))
    changed = F.filter(names, lambda _, k: ~F.get("field_values", k).eqNullSafe(F.get("before", k)))
    return versions.select(
        "doc_id", F.row_number().over(in_order).cast("long").alias("version"), "source_file", "entry_pos",
        F.when(F.col("place") == 1, F.array().cast("array<string>")).otherwise(changed).alias("changed_fields"),
        "field_values", F.lead("place").over(in_order).isNull().alias("is_current"),
    )
