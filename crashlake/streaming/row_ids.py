"""The row_ids that a crash stream has seen, kept as keyed state.

Accepted entries land as arrivals. A second query groups their row_ids and
keeps the first arrival of each in the state store, so a batch looks up only
the ids it brings, however many are staged. The state starts from the ids
staged so far and takes up those that other loads stage later. Only ids and
arrival numbers pass through it; the entries themselves are joined to the ids
found new.

A stopped run may land its last batch again, since that replaces the arrival.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.sinks.staging import BATCH_COLUMN, StagingCollection

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

STAGED = 1  # the arrival of ids that are staged already; entries arrive from 2 on

ROW_ID = T.StructField("row_id", T.StringType())
ARRIVAL_SCHEMA = T.StructType([ROW_ID, T.StructField("cells", T.ArrayType(T.StringType()))])
FIRST_SCHEMA = T.StructType([ROW_ID, T.StructField("arrival", T.LongType())])


class SeenRowIds:
    """Arrivals of one crash stream under ``folder`` and the state of their row_ids; one stream per ``staging``."""

    def __init__(self, spark: SparkSession, folder: str, staging: StagingCollection) -> None:
        self.spark = spark
        self.staging = staging
        self.arrivals = StagingCollection(spark, os.path.join(folder, "arrivals"), ARRIVAL_SCHEMA)
        self.firsts = StagingCollection(spark, os.path.join(folder, "firsts"), FIRST_SCHEMA)
        self.checkpoint = os.path.join(folder, "checkpoint")
        started = StagingCollection(spark, os.path.join(folder, "started"), spark.range(0).schema)
        if started.read().isEmpty():
            ids = staging.read(only=[]).select(F.col("doc_id").alias("row_id"))
            self.arrivals.write_batch(ids.withColumn("cells", F.lit(None).cast("array<string>")), STAGED)
            started.write_batch(spark.range(1), 1)

    def land(self, winners: DataFrame, arrival: int) -> None:
        """Keep the first entry per row_id of one batch of accepted files; arrivals count from 0."""
        self.arrivals.write_batch(winners, STAGED + 1 + arrival)

    def first_arrivals(self) -> DataFrame:
        """A stream, for output mode "update", of the row_ids that arrive or get staged, each with its first arrival."""
        schema = T.StructType([ROW_ID, T.StructField(BATCH_COLUMN, T.LongType())])
        landed = self.spark.readStream.schema(schema).parquet(self.arrivals.root)
        staged = self.spark.readStream.schema("doc_id string").parquet(os.path.join(self.staging.root, "*"))
        staged = staged.select(F.col("doc_id").alias("row_id"), F.lit(STAGED).cast("long").alias(BATCH_COLUMN))
        return landed.unionByName(staged).groupBy("row_id").agg(F.min(BATCH_COLUMN).alias("arrival"))

    def unseen(self, batch: DataFrame, epoch: int) -> DataFrame:
        """The ``cells`` of the row_ids that one batch of :meth:`first_arrivals` brings for the first time."""
        # An id that an earlier batch brought first arrived no later than the last id found new until then.
        earlier = self.firsts.batches().where(F.col(BATCH_COLUMN) <= epoch)
        known = earlier.agg(F.max("arrival")).first()[0] or STAGED
        # Stored before the join, so that the state is updated even where there is nothing to join.
        _, new = self.firsts.write_batch(batch.where(F.col("arrival") > known), epoch + 1)
        entries = self.arrivals.batches().where(F.col(BATCH_COLUMN) > known).withColumnRenamed(BATCH_COLUMN, "arrival")
        return entries.join(new.hint("merge"), ["row_id", "arrival"]).select("cells")
