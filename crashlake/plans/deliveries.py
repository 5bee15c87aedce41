"""Loading exports delivery by delivery into tables that persist between runs.

A delivery is all crash and people files whose names carry the same date, as in
``crashes_20240105_a.json``. One folder keeps the crash staging, the people
staging, the fact table and a ledger with one row per loaded delivery. Many
deliveries are loaded by one set of Spark jobs; each row keeps the delivery that
brought it, so the ledger still shows the tables after every single one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.functions.parsing import blank_to_null
from crashlake.layout import JOIN_KEY, STAGED_CRASH_COLUMNS, STAGED_PEOPLE_SCHEMA
from crashlake.operators import ingest
from crashlake.operators.cleaning import crash_since, people_since
from crashlake.plans.growing_fact import GrowingFactTable
from crashlake.session import new_run_folder
from crashlake.sinks.staging import StagingCollection
from crashlake.sources import tables
from crashlake.sources.positional import entries_to_documents

DELIVERY = T.StructField("delivery", T.StringType())
CRASH_SCHEMA = T.StructType([*[T.StructField(c, T.StringType()) for c in STAGED_CRASH_COLUMNS], DELIVERY])
PEOPLE_SCHEMA = T.StructType([*STAGED_PEOPLE_SCHEMA.fields, DELIVERY])
LEDGER_SCHEMA = T.StructType(
    [DELIVERY, *[T.StructField(c, T.LongType()) for c in ("crash_docs", "people_rows", "fact_rows")]]
)


def delivery_of(file_name: str = "source_file") -> Column:
    """The eight digits after a file name's first underscore, NULL where there are none."""
    return blank_to_null(F.regexp_extract(file_name, "^[^_]*_([0-9]{8})", 1))


class DeliveryStore:
    """Crash staging, people staging, fact table and ledger under one folder.

    Opening the same folder again continues with what it holds. A group of
    deliveries counts once the fact table has recorded its batch, the last step
    of its load. A load that stops earlier leaves nothing that readers see, and
    the next one loads the whole group again. One writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, earlier_crashes: DataFrame) -> None:
        self.spark = spark
        base = earlier_crashes.withColumn("delivery", F.lit(None).cast("string"))
        self.crashes = StagingCollection(spark, os.path.join(folder, "crash_staging"), CRASH_SCHEMA, base)
        self.people = StagingCollection(spark, os.path.join(folder, "people_staging"), PEOPLE_SCHEMA)
        self.fact = GrowingFactTable(spark, os.path.join(folder, "traffic_incidents"), self.crashes, self.people)
        self._ledger = StagingCollection(spark, os.path.join(folder, "ledger"), LEDGER_SCHEMA)

    def ledger(self) -> DataFrame:
        """Per loaded delivery: documents and people rows it staged, and the fact table's rows after it."""
        return self._ledger.read(self.fact.added_batches())

    def load(self, crash_export: DataFrame, person_export: DataFrame, group_size: int = 2000) -> int:
        """Load every delivery that the ledger lacks, by date, files without one last; returns their number.

        ``group_size`` deliveries are loaded at a time, so a stop costs at most
        one group. A delivery must be complete when it is loaded: files that
        come later under its date are taken as a repeated delivery and skipped.
        """
        files = crash_export.select("source_file").union(person_export.select("source_file")).distinct()
        found = files.select(delivery_of().alias("delivery")).distinct()
        # One row per date, so the list is small however large the exports are.
        pending = {row["delivery"] for row in found.collect()} - {row["delivery"] for row in self.ledger().collect()}
        ordered = sorted(pending, key=lambda delivery: (delivery is None, delivery))
        for start in range(0, len(ordered), group_size):
            self._load_group(crash_export, person_export, ordered[start : start + group_size])
        return len(ordered)

    def _load_group(self, crash_export: DataFrame, person_export: DataFrame, deliveries: list[str | None]) -> None:
        order = F.broadcast(self.spark.createDataFrame(list(enumerate(deliveries)), "place int, delivery string"))

        def placed(rows: DataFrame) -> DataFrame:
            """Rows of these deliveries, with each one's place in the order of loading."""
            return rows.withColumn("_of", delivery_of()).join(order, F.col("_of").eqNullSafe(F.col("delivery"))).drop("_of")

        earlier = self.fact.added_batches()
        entries = ingest.accepted_crash_entries(placed(crash_export)).select(
            F.struct("place", "source_file", "delivery").alias("file"), "entry_pos", "cells"
        )
        first = ingest.first_entry_per_row_id(entries, "file")
        staged = self.crashes.read(earlier).select(F.col("doc_id").alias("row_id"))
        fresh = first.join(staged, "row_id", "left_anti")
        docs = entries_to_documents(fresh.select("cells", "file.delivery"), keep=["delivery"])
        batch, docs = self.crashes.write_batch(docs)
        people = placed(person_export)
        _, people = self.people.write_batch(ingest.stage_people_rows(people, keep=["delivery"]), batch)

        staged = docs.select("delivery", F.lit(1).alias("crash_docs"), F.lit(0).alias("people_rows")).unionAll(
            people.select("delivery", F.lit(0), F.lit(1))
        ).groupBy("delivery").agg(F.sum("crash_docs").alias("crash_docs"), F.sum("people_rows").alias("people_rows"))
        growth = self._fact_growth(docs, people, order, earlier)
        # At most ``group_size`` rows, so a single task adds them up.
        total = F.sum(F.coalesce("growth", F.lit(0))).over(Window.orderBy("place")) + self._fact_rows(earlier)
        lines = order.join(staged, order.delivery.eqNullSafe(staged.delivery), "left").drop(staged.delivery)
        self._ledger.write_batch(lines.join(growth, "place", "left").select(
            "delivery", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("crash_docs", "people_rows")],
            total.cast("long").alias("fact_rows"),
        ), batch)
        self.fact.add_batch(batch)

    def _fact_rows(self, batches: list[int]) -> int:
        """The fact table's rows after these batches, from the ledger; at first, those of the earlier crashes."""
        known = self._ledger.read(batches).agg(F.max("fact_rows")).first()[0]
        return crash_since(self.crashes.base).count() if known is None else known

    def _fact_growth(self, docs: DataFrame, people: DataFrame, order: DataFrame, earlier: list[int]) -> DataFrame:
        """Fact rows that each delivery adds: ``place`` and ``growth``.

        A key with c crash documents and p people has c * max(p, 1) fact rows.
        Both are first counted per key and delivery, so a hot key has at most one
        row per delivery.
        """
        def counts(crash_rows: DataFrame, people_rows: DataFrame) -> DataFrame:
            ones = crash_since(crash_rows).select(JOIN_KEY, "delivery", F.lit(1).alias("c"), F.lit(0).alias("p")).unionAll(
                people_since(people_rows).where(blank_to_null(JOIN_KEY).isNotNull())
                .select(JOIN_KEY, "delivery", F.lit(0), F.lit(1))
            )
            return ones.groupBy(JOIN_KEY, "delivery").agg(F.sum("c").alias("c"), F.sum("p").alias("p"))

        new = counts(docs, people)
        new = new.join(order, new.delivery.eqNullSafe(order.delivery)).select(JOIN_KEY, "place", "c", "p")
        before = counts(self.crashes.read(earlier), self.people.read(earlier)).groupBy(JOIN_KEY).agg(
            F.lit(-1).alias("place"), F.sum("c").alias("c"), F.sum("p").alias("p")
        )
        history = before.join(new.select(JOIN_KEY).distinct(), JOIN_KEY, "left_semi").unionByName(new)
        by_key = Window.partitionBy(JOIN_KEY).orderBy("place")
        rows = F.sum("c").over(by_key) * F.greatest(F.sum("p").over(by_key), F.lit(1))
        after = history.select(JOIN_KEY, "place", rows.alias("rows"))
        grown = after.select("place", (F.col("rows") - F.lag("rows", 1, 0).over(by_key)).alias("growth"))
        return grown.where("place >= 0").groupBy("place").agg(F.sum("growth").alias("growth"))


def replay_export_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both export histories into fresh persistent tables; returns the ledger."""
    store = DeliveryStore(
        spark, new_run_folder(spark, "replay_export_deliveries"), tables.read_table(spark, data_dir, tables.CRASH_STAGING)
    )
    store.load(
        tables.read_table(spark, data_dir, tables.CRASH_EXPORT), tables.read_table(spark, data_dir, tables.PERSON_EXPORT)
    )
    return store.ledger()
