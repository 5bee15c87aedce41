"""Structured Streaming jobs over arriving export files.

Every job is a file-source stream processed with ``foreachBatch``. A file is
always read whole by one micro-batch, so per-file rules (reject the whole
file) hold. Each micro-batch writes its output to a folder named by its
batch id and reads state only from other batches; a batch replayed
after a failure therefore rewrites exactly its own output, and a restart
from the checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.layout import (
    JOIN_KEY,
    MISSING_NUMBER,
    PEOPLE_FIELDS,
    STAGED_PEOPLE_SCHEMA,
)
from crashlake.operators import ingest
from crashlake.operators.cleaning import clean_crashes, clean_people
from crashlake.operators.relational import BROADCAST_KEY_LIMIT
from crashlake.plans.growing_fact import GrowingFactTable
from crashlake.plans.jobs import STAGED_CRASH_SCHEMA
from crashlake.sinks.staging import StagingCollection
from crashlake.sources.positional import entries_to_documents
from crashlake.streaming.row_ids import ON_DISK, STATE_STORE, SeenRowIds

CRASH_EXPORT_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("entry_pos", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

PERSON_EXPORT_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in PEOPLE_FIELDS]
)


def _file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def _run(stream: DataFrame, process, checkpoint: str, name: str, mode: str = "append") -> None:
    query = (
        stream.writeStream.queryName(name)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- staging streams

def stream_crash_ingest(
    spark: SparkSession,
    source_path: str,
    staging: StagingCollection,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stage crash export files as they arrive: whole-file rejection, first row_id wins, staged ids skipped.

    The files that arrived are judged first. Then a second query stages the
    entries whose row_ids it hasn't seen; it keeps those ids as state, so no
    batch reads the staging (see :mod:`crashlake.streaming.row_ids`). Returns
    the staging after all available files are processed.
    """
    seen = SeenRowIds(spark, os.path.join(checkpoint, "seen_row_ids"), staging)

    def land(batch: DataFrame, epoch: int) -> None:
        seen.land(ingest.first_entry_per_row_id(ingest.accepted_crash_entries(batch)), epoch)

    def stage(batch: DataFrame, epoch: int) -> None:
        staging.write_batch(entries_to_documents(seen.unseen(batch, epoch)), epoch + 1)

    name = abs(hash(checkpoint))
    _run(_file_stream(spark, source_path, CRASH_EXPORT_SCHEMA, max_files_per_trigger), land, checkpoint, f"crash_files_{name}")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)  # the ids of a large staging don't fit in memory
    try:
        _run(seen.first_arrivals(), stage, seen.checkpoint, f"crash_ingest_{name}", "update")
    finally:
        spark.conf.set(STATE_STORE, before)
    return staging.read()


def stream_people_ingest(
    spark: SparkSession,
    source_path: str,
    staging: StagingCollection,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append people export files as they arrive; a file with a bad crash date is not staged."""

    def process(batch: DataFrame, epoch: int) -> None:
        staging.write_batch(ingest.stage_people_rows(batch), epoch + 1)

    stream = _file_stream(spark, source_path, PERSON_EXPORT_SCHEMA, max_files_per_trigger)
    _run(stream, process, checkpoint, f"people_ingest_{abs(hash(checkpoint))}")
    return staging.read()


# ---------------------------------------------------------------- hourly counts

HOUR_DELTA_SCHEMA = T.StructType([
    T.StructField("crash_hour", T.IntegerType()),
    T.StructField("num_crashes", T.LongType()),
])
KEY_SCHEMA = T.StructType([T.StructField(JOIN_KEY, T.StringType())])


def _checked_broadcast(df: DataFrame, limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    rows = df.limit(limit + 1).collect()
    if len(rows) <= limit:
        return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
    return df


def stream_hourly_counts(
    spark: SparkSession,
    crash_staging: DataFrame,
    people_source_path: str,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Fact rows per crash hour, kept current while people files arrive.

    A crash row counts once while it has no people and once per person
    afterwards. With c(k, h) crash rows of key k in hour h, a batch bringing
    p new people of key k adds c(k, h) * p, minus c(k, h) when k gets its
    first people (its no-person row disappears). Counts are kept per batch;
    the current report is the crash-row base plus all batch deltas.
    """
    per_key_path = os.path.join(folder, "crash_rows_per_key")
    crashes = clean_crashes(crash_staging).select(
        JOIN_KEY, F.coalesce("crash_hour", F.lit(MISSING_NUMBER)).alias("crash_hour")
    )
    crashes.groupBy(JOIN_KEY, "crash_hour").agg(F.count(F.lit(1)).alias("_c")).write.mode(
        "overwrite"
    ).parquet(per_key_path)
    per_key = spark.read.parquet(per_key_path)
    seen = StagingCollection(spark, os.path.join(folder, "keys_with_people"), KEY_SCHEMA)
    deltas = StagingCollection(spark, os.path.join(folder, "hour_deltas"), HOUR_DELTA_SCHEMA)

    def process(batch: DataFrame, epoch: int) -> None:
        batch_id = epoch + 1
        people = clean_people(ingest.stage_people_rows(batch)).where(F.col(JOIN_KEY).isNotNull())
        arrived = people.groupBy(JOIN_KEY).agg(F.count(F.lit(1)).alias("_p"))
        earlier = seen.read(without=batch_id).withColumn("_seen", F.lit(True))
        arrived = arrived.join(earlier, JOIN_KEY, "left")
        arrived = _checked_broadcast(arrived)
        change = F.col("_p") - F.when(F.col("_seen").isNull(), F.lit(1)).otherwise(F.lit(0))
        delta = (
            per_key.join(arrived, JOIN_KEY, "inner")
            .groupBy("crash_hour")
            .agg(F.sum(F.col("_c") * change).cast("bigint").alias("num_crashes"))
        )
        deltas.write_batch(delta, batch_id)
        first_seen = arrived.where(F.col("_seen").isNull()).select(JOIN_KEY)
        seen.write_batch(first_seen, batch_id)

    stream = _file_stream(spark, people_source_path, PERSON_EXPORT_SCHEMA, max_files_per_trigger)
    _run(stream, process, os.path.join(folder, "checkpoint"), f"hourly_counts_{abs(hash(folder))}")
    base = per_key.groupBy("crash_hour").agg(F.sum("_c").cast("bigint").alias("num_crashes"))
    return (
        base.unionByName(deltas.read())
        .groupBy("crash_hour")
        .agg(F.sum("num_crashes").cast("bigint").alias("num_crashes"))
        .orderBy("crash_hour")
    )


# ---------------------------------------------------------------- fact table

def streamed_fact_table(spark: SparkSession, crash_staging_base: DataFrame, folder: str) -> GrowingFactTable:
    """The fact table that :func:`stream_fact_table` keeps under ``folder``, to read it or merge its batches."""
    crashes = StagingCollection(spark, os.path.join(folder, "crash_staging"), STAGED_CRASH_SCHEMA, crash_staging_base)
    people = StagingCollection(spark, os.path.join(folder, "people_staging"), STAGED_PEOPLE_SCHEMA)
    return GrowingFactTable(spark, os.path.join(folder, "traffic_incidents"), crashes, people)


def stream_fact_table(
    spark: SparkSession,
    crash_source_path: str,
    people_source_path: str,
    crash_staging_base: DataFrame,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the stored fact table current while crash and people files arrive.

    Both file streams feed one query, so one checkpoint records the progress
    of both. Each batch stages its crash entries and people rows, then appends
    the matches they complete (see :class:`~crashlake.plans.growing_fact.GrowingFactTable`).
    A crash's row without people is replaced once people match, however late
    they come.
    """
    fact = streamed_fact_table(spark, crash_staging_base, folder)
    crash_staging, people_staging = fact.crashes, fact.people

    crash_stream = _file_stream(spark, crash_source_path, CRASH_EXPORT_SCHEMA, max_files_per_trigger)
    people_stream = _file_stream(spark, people_source_path, PERSON_EXPORT_SCHEMA, max_files_per_trigger)
    merged = crash_stream.withColumn("_kind", F.lit("crash")).unionByName(
        people_stream.withColumn("_kind", F.lit("people")), allowMissingColumns=True
    )

    def process(batch: DataFrame, epoch: int) -> None:
        batch_id = epoch + 1
        entries = batch.where(F.col("_kind") == "crash").select(*CRASH_EXPORT_SCHEMA.fieldNames())
        rows = batch.where(F.col("_kind") == "people").select(*PERSON_EXPORT_SCHEMA.fieldNames())
        staged = crash_staging.read(without=batch_id).select("doc_id")
        crash_staging.write_batch(ingest.new_crash_documents(entries, staged), batch_id)
        people_staging.write_batch(ingest.stage_people_rows(rows), batch_id)
        fact.add_batch(batch_id)

    _run(merged, process, os.path.join(folder, "checkpoint"), f"fact_table_{abs(hash(folder))}")
    return fact.read()
