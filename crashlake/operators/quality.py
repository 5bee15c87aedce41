"""Data-quality checks: declared contracts, staging profiles and the anomalies that bend reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.functions.parsing import iso_local_timestamp, strict_us_timestamp
from crashlake.layout import (
    CLEAN_CRASH_SCHEMA,
    CLEAN_PEOPLE_SCHEMA,
    CRASH_CUTOFF_TEXT,
    CRASH_FIELDS,
    JOIN_KEY,
    PEOPLE_CUTOFF,
    PEOPLE_FIELDS,
)
from crashlake.operators.cleaning import crash_since, people_since
from crashlake.sources.positional import field_columns


class ContractViolation(ValueError):
    """Raised when a frame breaks its declared contract and the step must not continue."""


def validate_contract(
    df: DataFrame, contract: T.StructType, not_null: tuple[str, ...] = (JOIN_KEY,)
) -> DataFrame:
    """Violations per (column, rule): 'type' for each declared column, 'not_null' for the key columns.

    Type checks read only the schema; NULL counts take one aggregation pass.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    type_rows = [
        (f.name, "type", 0 if types.get(f.name) == f.dataType else 1) for f in contract.fields
    ]
    spark = df.sparkSession
    schema = "column string, rule string, violations bigint"
    static = spark.createDataFrame(type_rows, schema)
    present = [c for c in not_null if c in types]
    if not present:
        missing = spark.createDataFrame([(c, "not_null", 0) for c in not_null], schema)
        return static.unionByName(missing)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in present])
    null_rows = counts.select(
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column"), F.lit("not_null").alias("rule"),
                     F.col(c).cast("bigint").alias("violations"))
            for c in present
        ]))
    )
    absent = [(c, "not_null", 0) for c in not_null if c not in types]
    out = static.unionByName(null_rows)
    if absent:
        out = out.unionByName(spark.createDataFrame(absent, schema))
    return out


def validate_crash_contract(clean: DataFrame) -> DataFrame:
    return validate_contract(clean, CLEAN_CRASH_SCHEMA)


def validate_people_contract(clean: DataFrame) -> DataFrame:
    return validate_contract(clean, CLEAN_PEOPLE_SCHEMA)


def total_violations(violations: DataFrame) -> int:
    return int(violations.agg(F.coalesce(F.sum("violations"), F.lit(0))).first()[0])


def profile_staging(
    crash_staging: DataFrame,
    people_staging: DataFrame,
    crash_cutoff_text: str = CRASH_CUTOFF_TEXT,
    people_cutoff: dt.datetime = PEOPLE_CUTOFF,
) -> DataFrame:
    """Two rows ('crashes', 'people'): total rows and rows since the cutoff, one pass per collection."""
    people_limit = F.lit(people_cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    crashes = crash_staging.agg(
        F.lit("crashes").alias("collection"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("crash_date") >= F.lit(crash_cutoff_text)).alias("rows_since_cutoff"),
    )
    people = people_staging.agg(
        F.lit("people").alias("collection"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("crash_date") >= people_limit).alias("rows_since_cutoff"),
    )
    return crashes.unionByName(people).select(
        "collection", F.col("total_rows").cast("bigint"), F.col("rows_since_cutoff").cast("bigint")
    )


def profile_oldest_newest(
    crash_staging: DataFrame,
    people_staging: DataFrame,
    crash_cutoff_text: str = CRASH_CUTOFF_TEXT,
    people_cutoff: dt.datetime = PEOPLE_CUTOFF,
) -> DataFrame:
    """Oldest and newest record since the cutoff in each collection (four rows at most).

    Crashes order by their date text, people by the parsed date. At either
    end ties go to the least doc_id, or to the least person_id (NULLs last),
    source_file and line_no. Each end is an aggregation with partial
    combining; the collection is never sorted.
    """
    crashes = crash_since(crash_staging, crash_cutoff_text).select(
        F.col("crash_date").alias("_d"), "doc_id", "crash_record_id"
    )
    c_row = F.struct(F.col("doc_id").alias("record_id"), "crash_record_id", F.col("_d").alias("crash_date"))
    c_tiebreak = [F.col("doc_id")]

    people = people_since(people_staging, people_cutoff).select(
        F.col("crash_date").alias("_d"), "person_id", "source_file", "line_no", "crash_record_id"
    )
    p_row = F.struct(
        F.col("person_id").alias("record_id"),
        "crash_record_id",
        F.col("_d").cast("string").alias("crash_date"),
    )
    p_tiebreak = [F.col("person_id").isNull(), F.col("person_id"), F.col("source_file"), F.col("line_no")]

    def ends(df: DataFrame, row, tiebreak, name: str) -> DataFrame:
        oldest = df.agg(
            F.min_by(row, F.struct(F.col("_d"), *tiebreak)).alias("r"), F.count(F.lit(1)).alias("_n")
        ).where(F.col("_n") > 0).select(F.lit(name).alias("collection"), F.lit("oldest").alias("end"), "r.*")
        newest = _newest_with_least_tiebreak(df, "_d", tiebreak, row).select(
            F.lit(name).alias("collection"), F.lit("newest").alias("end"), "r.*"
        )
        return oldest.unionByName(newest)

    return ends(crashes, c_row, c_tiebreak, "crashes").unionByName(ends(people, p_row, p_tiebreak, "people"))


def _newest_with_least_tiebreak(df: DataFrame, date_col: str, tiebreak, row) -> DataFrame:
    """The row with the greatest date, ties broken by the least tie-break values.

    Found as the minimum of rows at the greatest date: a max aggregation, a
    filter on that value, then a min-by aggregation.
    """
    top = df.agg(F.max(date_col).alias("_top"))
    at_top = df.join(F.broadcast(top), F.col(date_col) == F.col("_top"))
    tb = [F.col(c) if isinstance(c, str) else c for c in tiebreak]
    return at_top.agg(F.min_by(row, F.struct(*tb)).alias("r"), F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") > 0
    ).select("r")


def crash_date_anomalies(crash_staging: DataFrame, cutoff_text: str = CRASH_CUTOFF_TEXT) -> DataFrame:
    """Staged crashes that pass the text cutoff but whose date does not parse."""
    return crash_since(crash_staging, cutoff_text).where(
        iso_local_timestamp("crash_date").isNull()
    ).select("doc_id", "crash_record_id", "crash_date")


def crash_conflicting_versions(crash_staging: DataFrame, entries: DataFrame) -> DataFrame:
    """Row_ids occurring at least twice across staging and every export entry, with their distinct versions.

    A version is the 56-field value list (NULL equals NULL). Versions are
    counted by a two-level aggregation: distinct (row_id, version) first,
    which combines copies on the map side, then per row_id.
    """
    staged = crash_staging.select(
        F.array(*[F.col(c) for c in CRASH_FIELDS]).alias("version"), F.lit(True).alias("_staged")
    )
    exported = entries.where(F.get("cells", 0).isNotNull()).select(
        F.array(*field_columns("cells")).alias("version"), F.lit(False).alias("_staged")
    )
    occurrences = staged.unionByName(exported).select(
        F.get("version", 0).alias("row_id"), "version", "_staged"
    )
    per_version = occurrences.groupBy("row_id", "version").agg(
        F.count(F.lit(1)).alias("_n"), F.max("_staged").alias("_staged")
    )
    per_row = per_version.groupBy("row_id").agg(
        F.sum("_n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.max("_staged").alias("staged"),
    )
    return per_row.where(F.col("copies") >= 2)


def crash_record_reissues(crash_staging: DataFrame) -> DataFrame:
    """crash_record_ids held by two or more staged documents, with their sorted doc_ids.

    Documents are counted first, so that lists are built for reissued crashes only. The counts join by
    sorting and merging: a broadcast would collect one side on Spark's driver, and both grow with the staging.
    """
    docs = crash_staging.where(F.col("crash_record_id").isNotNull()).select("crash_record_id", "doc_id")
    counts = docs.groupBy("crash_record_id").agg(F.count(F.lit(1)).cast("bigint").alias("docs"))
    return (
        docs.join(counts.where(F.col("docs") >= 2).hint("merge"), "crash_record_id")
        .groupBy("crash_record_id", "docs")
        .agg(F.array_sort(F.collect_list("doc_id")).alias("row_ids"))
    )


def repeated_people_records(person_rows: DataFrame) -> DataFrame:
    """Person records occurring more than once across all 26 columns, with copies, files and lines.

    Grouping first by (record, file, line) combines copies on the map side;
    the second level counts files and lines per record.
    """
    rec = F.struct(*[F.col(c) for c in PEOPLE_FIELDS]).alias("rec")
    per_line = person_rows.groupBy(rec, "source_file", "line_no").agg(F.count(F.lit(1)).alias("_n"))
    per_file = per_line.groupBy("rec", "source_file").agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_lines")
    )
    per_rec = per_file.groupBy("rec").agg(
        F.sum("_n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.sum("_lines").cast("bigint").alias("lines"),
    )
    return per_rec.where(F.col("copies") >= 2).select(
        F.col("rec.person_id").alias("person_id"),
        F.col("rec.crash_record_id").alias("crash_record_id"),
        "copies", "files", "lines",
    )


def entry_shape_violations(entries: DataFrame, width: int = len(CRASH_FIELDS)) -> DataFrame:
    """Export entries whose cell list is NULL or not exactly ``width`` long."""
    n = F.when(F.col("cells").isNull(), F.lit(None)).otherwise(F.size("cells")).cast("int")
    return entries.where(F.col("cells").isNull() | (F.size("cells") != width)).select(
        "source_file", "entry_pos", n.alias("cells_count"), F.get("cells", 0).alias("row_id")
    )


def crashes_without_people(clean_crash: DataFrame, clean_person: DataFrame, key: str = JOIN_KEY) -> DataFrame:
    """Distinct crash keys that no person row carries, with the crash rows per key."""
    people_keys = clean_person.select(key).where(F.col(key).isNotNull()).distinct()
    return (
        clean_crash.where(F.col(key).isNotNull())
        .join(people_keys, key, "left_anti")
        .groupBy(key)
        .agg(F.count(F.lit(1)).cast("bigint").alias("docs"))
    )


def people_without_crash(clean_crash: DataFrame, clean_person: DataFrame, key: str = JOIN_KEY) -> DataFrame:
    """Person rows the left join drops (NULL key or no crash with that key), per key."""
    crash_keys = clean_crash.select(key).where(F.col(key).isNotNull()).distinct()
    counts = clean_person.groupBy(key).agg(F.count(F.lit(1)).alias("num_people"))
    return counts.join(crash_keys, key, "left_anti").select(key, F.col("num_people").cast("bigint"))


def people_per_crash_histogram(clean_crash: DataFrame, clean_person: DataFrame, key: str = JOIN_KEY) -> DataFrame:
    """How many crash rows match 0, 1, 2, ... person rows."""
    per_key = (
        clean_person.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    )
    crash_counts = clean_crash.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    joined = crash_counts.join(per_key, key, "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return (
        joined.groupBy(n.alias("people_count"))
        .agg(F.sum("_c").cast("bigint").alias("num_crash_rows"))
        .repartition(1)
        .sortWithinPartitions("people_count")
    )


# Export file names carry their delivery date: crashes_YYYYMMDD_<tag>.json, people_YYYYMMDD_<tag>.csv.
FILE_DATE_PATTERN = r"_(\d{8})_"


def _file_date(name_col: str = "source_file"):
    digits = F.regexp_extract(F.col(name_col), FILE_DATE_PATTERN, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def export_arrival_lag(entries: DataFrame, person_rows: DataFrame) -> DataFrame:
    """Rows per export kind and lag: days from the crash date to the date of the file that delivered it.

    Rows without a parseable crash date or file date have a NULL lag. The
    distribution shows how late rows arrive, which is why the streams keep
    state for every key instead of dropping late rows at a watermark.
    """
    crash_lag = entries.select(
        F.lit("crashes").alias("kind"),
        F.datediff(_file_date(), F.to_date(iso_local_timestamp(F.get("cells", 10)))).alias("lag_days"),
    )
    people_lag = person_rows.select(
        F.lit("people").alias("kind"),
        F.datediff(_file_date(), F.to_date(strict_us_timestamp("crash_date"))).alias("lag_days"),
    )
    lags = crash_lag.unionByName(people_lag)
    counts = lags.groupBy("kind", "lag_days").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return counts.repartition(1).sortWithinPartitions("kind", "lag_days")
