"""Staging collections: an existing base table plus batches appended by loads.

Each load writes its rows to its own folder ``<root>/load_batch=<id>``, so a
collection is read as one partitioned Parquet table. Rewriting a batch
replaces only that batch's folder, which makes a retried load (or a replayed
streaming micro-batch) idempotent. Readers can leave out a batch, which is how
a replayed batch ignores its own earlier output.
"""

from __future__ import annotations

import os
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "load_batch"


class StagingCollection:
    """A staging collection rooted at ``root``, optionally on top of a read-only ``base`` frame."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, base: DataFrame | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.base = base
        self._batched_schema = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
        # An empty batch 0 marks the collection as existing, so reads never miss the folder.
        spark.createDataFrame([], schema).write.mode("ignore").parquet(self._batch_path(0))

    def _batch_path(self, batch_id: int) -> str:
        return os.path.join(self.root, f"{BATCH_COLUMN}={int(batch_id)}")

    def batches(self, only: Sequence[int] | None = None, without: int | None = None) -> DataFrame:
        """Rows of appended batches (with their ``load_batch`` id): all, ``only`` some, or all ``without`` one."""
        df = self.spark.read.schema(self._batched_schema).parquet(self.root)
        if only is not None:
            df = df.where(F.col(BATCH_COLUMN).isin(list(only)))
        if without is not None:
            df = df.where(F.col(BATCH_COLUMN) != without)
        return df

    def read(self, only: Sequence[int] | None = None, without: int | None = None) -> DataFrame:
        """Base rows, then appended batches, chosen as in :meth:`batches`."""
        appended = self.batches(only, without).select(*self.schema.fieldNames())
        if self.base is None:
            return appended
        return self.base.select(*self.schema.fieldNames()).unionByName(appended)

    def write_batch(self, df: DataFrame, batch_id: int | None = None) -> tuple[int, DataFrame]:
        """Write ``df`` as batch ``batch_id`` (a new id if None), replacing an earlier attempt of it.

        Returns the id and the written rows as read back.
        """
        if batch_id is None:
            batch_id = time.time_ns() // 1000
        if batch_id <= 0:
            raise ValueError("batch ids start at 1")
        path = self._batch_path(batch_id)
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(path)
        return batch_id, self.spark.read.schema(self.schema).parquet(path)
