"""Staging rules for crash and people exports.

Crash exports: a file is judged whole (any unusable entry rejects it), the
first entry per row_id in file order wins, and row_ids already staged are
skipped, so a rerun stages nothing new. People exports: a file is accepted
only when every crash date parses strictly; people have no key, so every
accepted row is appended.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.functions.parsing import strict_us_timestamp
from crashlake.layout import PEOPLE_CUTOFF, PEOPLE_FIELDS
from crashlake.operators.relational import anti_join_checked
from crashlake.sources.positional import entries_to_documents, entry_is_unusable


def rejected_crash_files(entries: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Distinct files holding an entry that is NULL, empty or lacks a row_id."""
    return entries.where(entry_is_unusable("cells")).select(file_col).distinct()


def accepted_crash_entries(entries: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Entries of files with no unusable entry; a file is never split by this check."""
    return anti_join_checked(entries, rejected_crash_files(entries, file_col), file_col)


def first_entry_per_row_id(
    entries: DataFrame, file_col: str = "source_file", pos_col: str = "entry_pos"
) -> DataFrame:
    """The first entry per row_id in (file, position) order: ``row_id``, ``source_file``, ``entry_pos``, ``cells``.

    A min-by aggregation combines on the map side, so a row_id sent many
    times is reduced before the shuffle.
    """
    order = F.struct(F.col(file_col), F.col(pos_col))
    return (
        entries.select(F.get("cells", 0).alias("row_id"), file_col, pos_col, "cells")
        .groupBy("row_id")
        .agg(F.min_by(F.struct(file_col, pos_col, "cells"), order).alias("w"))
        .select("row_id", "w.*")
    )


def new_crash_documents(
    entries: DataFrame, staged_ids: DataFrame, id_col: str = "doc_id", accepted: bool = False
) -> DataFrame:
    """Documents a load adds to crash staging: ``doc_id`` and the 56 layout fields.

    ``entries`` are (source_file, entry_pos, cells), already filtered to
    accepted files when ``accepted`` is set; ``staged_ids`` holds the doc_ids
    already staged.
    """
    winners = first_entry_per_row_id(entries if accepted else accepted_crash_entries(entries))
    staged = staged_ids.select(F.col(id_col).alias("row_id"))
    fresh = winners.join(staged, "row_id", "left_anti")
    return entries_to_documents(fresh)


def crash_file_audit(entries: DataFrame, staged_ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per export file: entries, accepted, new_docs, repeats, already_staged.

    For an accepted file ``entries = new_docs + repeats + already_staged``;
    a rejected file has zeros in the three counts.
    """
    per_file = entries.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("entries"),
        F.max(entry_is_unusable("cells")).alias("_bad"),
    )
    accepted = accepted_crash_entries(entries).select(
        "source_file", "entry_pos", F.get("cells", 0).alias("row_id")
    )
    staged = staged_ids.select(F.col(id_col).alias("row_id"), F.lit(True).alias("_staged"))
    tagged = accepted.join(staged, "row_id", "left")
    already = (
        tagged.where(F.col("_staged").isNotNull())
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("already_staged"))
    )
    winners = (
        tagged.where(F.col("_staged").isNull())
        .groupBy("row_id")
        .agg(F.min(F.struct("source_file", "entry_pos")).alias("w"))
        .groupBy(F.col("w.source_file").alias("source_file"))
        .agg(F.count(F.lit(1)).alias("new_docs"))
    )
    out = per_file.join(winners, "source_file", "left").join(already, "source_file", "left")
    ok = ~F.coalesce(F.col("_bad"), F.lit(False))
    new_docs = F.when(ok, F.coalesce(F.col("new_docs"), F.lit(0))).otherwise(F.lit(0))
    already_staged = F.when(ok, F.coalesce(F.col("already_staged"), F.lit(0))).otherwise(F.lit(0))
    repeats = F.when(ok, F.col("entries") - new_docs - already_staged).otherwise(F.lit(0))
    return out.select(
        "source_file",
        F.col("entries").cast("bigint"),
        ok.alias("accepted"),
        new_docs.cast("bigint").alias("new_docs"),
        repeats.cast("bigint").alias("repeats"),
        already_staged.cast("bigint").alias("already_staged"),
    )


def rejected_people_files(rows: DataFrame, file_col: str = "source_file", date_col: str = "crash_date") -> DataFrame:
    """Distinct files holding a row whose crash date does not parse strictly."""
    return rows.where(strict_us_timestamp(date_col).isNull()).select(file_col).distinct()


def stage_people_rows(
    rows: DataFrame,
    file_col: str = "source_file",
    line_col: str = "line_no",
    date_col: str = "crash_date",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rows of accepted people files with the crash date parsed to TIMESTAMP_NTZ.

    A file with any unparseable date contributes no rows; repeated rows are kept.
    The columns to ``keep`` follow the people fields.
    """
    accepted = anti_join_checked(rows, rejected_people_files(rows, file_col, date_col), file_col)
    cols = [
        strict_us_timestamp(date_col).alias(c) if c == date_col else F.col(c)
        for c in PEOPLE_FIELDS
    ]
    return accepted.select(file_col, line_col, *cols, *keep)


def people_date_violations(
    rows: DataFrame, file_col: str = "source_file", line_col: str = "line_no", date_col: str = "crash_date"
) -> DataFrame:
    """Rows whose crash date is NULL, empty or not in the strict form; they block their whole file."""
    return rows.where(strict_us_timestamp(date_col).isNull()).select(
        file_col, line_col, "person_id", date_col
    )


def people_file_audit(rows: DataFrame, cutoff: Column | None = None) -> DataFrame:
    """Per people file: rows, bad_dates, accepted, staged_rows, since_cutoff."""
    limit = cutoff if cutoff is not None else F.lit(PEOPLE_CUTOFF.isoformat(sep=" ")).cast("timestamp_ntz")
    ts = strict_us_timestamp("crash_date")
    per_file = rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ts.isNull()).alias("bad_dates"),
        F.count_if(ts >= limit).alias("_since"),
    )
    ok = F.col("bad_dates") == 0
    return per_file.select(
        "source_file",
        F.col("rows").cast("bigint"),
        F.col("bad_dates").cast("bigint"),
        ok.alias("accepted"),
        F.when(ok, F.col("rows")).otherwise(F.lit(0)).cast("bigint").alias("staged_rows"),
        F.when(ok, F.col("_since")).otherwise(F.lit(0)).cast("bigint").alias("since_cutoff"),
    )

