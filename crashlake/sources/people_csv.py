"""People exports as CSV text with a header row.

Records and fields are split with Java regular expressions inside Spark
(``regexp_extract_all``), so parsing stays in the JVM. Quoted fields may hold
commas, line breaks and doubled quotes. Records end at LF or CRLF outside
quotes. Columns are matched by header name, case-insensitively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.layout import PEOPLE_FIELDS
from crashlake.sources.export_json import read_text_files

# One record, preceded by the line feed that ends the record before it (the
# body is given a leading line feed). Possessive quantifiers keep matching
# linear and the recursion depth small.
_QUOTED = r'(?:"(?:[^"]++|"")*+")?+'  # a quote opens a field only at its start
RECORD_PATTERN = rf"\n({_QUOTED}(?:[^,\r\n]++|\r(?!\n)|,{_QUOTED})*+)"

# One field, preceded by its separating comma (the record is given a leading comma).
FIELD_PATTERN = rf",({_QUOTED}[^,]*+)"


def _records(body: Column) -> Column:
    recs = F.regexp_extract_all(F.concat(F.lit("\n"), body), F.lit(RECORD_PATTERN), 1)
    return F.filter(recs, lambda r: r != F.lit(""))


def _fields(record: Column) -> Column:
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"'))
        # Empty fields (quoted or not) become NULL.
        return F.nullif(F.when(quoted, inner).otherwise(f), F.lit(""))

    return F.transform(raw, unquote)


def parse_people_csv_text(
    texts: DataFrame, name_col: str = "file_name", body_col: str = "body"
) -> DataFrame:
    """One row per data record: ``source_file``, ``record_no`` (1-based) and the 26 people columns.

    Missing trailing fields give NULL and fields beyond the header are dropped.
    Values are kept as text, including spaces and case; blank lines are skipped.
    """
    with_records = texts.select(
        F.col(name_col).alias("source_file"), _records(F.col(body_col)).alias("records")
    )
    with_header = with_records.select(
        "source_file",
        F.transform(_fields(F.get(F.col("records"), 0)), lambda h: F.lower(h)).alias("header"),
        F.slice("records", 2, F.greatest(F.size("records") - 1, F.lit(0))).alias("data"),
    )
    exploded = with_header.select(
        "source_file", "header", F.posexplode("data").alias("pos", "record")
    ).select(
        "source_file",
        "header",
        (F.col("pos") + 1).cast("bigint").alias("record_no"),
        _fields(F.col("record")).alias("fields"),
    )
    columns = []
    for name in PEOPLE_FIELDS:
        idx = F.array_position(F.col("header"), F.lit(name))
        columns.append(F.when(idx > 0, F.get(F.col("fields"), (idx - 1).cast("int"))).alias(name))
    return exploded.select("source_file", "record_no", *columns)


def scan_people_csv_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Records of people CSV files on storage, parsed as :func:`parse_people_csv_text`."""
    return parse_people_csv_text(read_text_files(spark, path))
