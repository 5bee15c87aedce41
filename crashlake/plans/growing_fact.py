"""A stored fact table that only gains files while crashes and people arrive.

Matched rows never change once both sides are staged, so each batch appends the
matches it completes. Crashes without people are not stored: the reader
derives them, and they disappear when their first people match.

Many small batches make reading slow, so they can be merged into parts. Readers
find the parts and the batches since the last merge through one short list,
which a merge replaces in a single step.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.layout import CLEAN_CRASH_SCHEMA, CLEAN_PEOPLE_SCHEMA, JOIN_KEY, STORED_FACT_SCHEMA
from crashlake.operators.cleaning import clean_crashes, clean_people
from crashlake.sinks.fact_store import from_storage_types, to_storage_types
from crashlake.sinks.staging import BATCH_COLUMN, StagingCollection

# One row per batch that the table holds, and the part that it was merged into, if any.
ADDED_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("part", T.StringType())])
MERGE_SCHEMA = T.StructType([T.StructField("folder", T.StringType())])
PART_TABLES = {"crashes": CLEAN_CRASH_SCHEMA, "people": CLEAN_PEOPLE_SCHEMA, "matches": STORED_FACT_SCHEMA}


@dataclass
class _Contents:
    """What the table holds: merged parts with their batches, and the batches since the last merge."""

    matches: StagingCollection
    added: StagingCollection
    parts: dict[str, list[int]]
    recent: list[int]


class GrowingFactTable:
    """The fact table over two staging collections that share their batch ids.

    A batch counts once its id is recorded, after its matches are written.
    Until then readers and other batches ignore it, and adding it again
    replaces what an interrupted attempt left. One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, crashes: StagingCollection, people: StagingCollection) -> None:
        self.spark = spark
        self.path = path
        self.crashes = crashes
        self.people = people
        self.merges = StagingCollection(spark, os.path.join(path, "merges"), MERGE_SCHEMA)

    def _since_merge(self, folder: str) -> tuple[StagingCollection, StagingCollection]:
        """Matches of the batches added after a merge, and the list of batches that it began."""
        root = os.path.join(self.path, folder)
        return (
            StagingCollection(self.spark, os.path.join(root, "matches"), STORED_FACT_SCHEMA),
            StagingCollection(self.spark, os.path.join(root, "added"), ADDED_SCHEMA),
        )

    def _contents(self) -> _Contents:
        last = self.merges.batches().orderBy(F.desc(BATCH_COLUMN)).first()
        matches, added = self._since_merge(last["folder"] if last else "")
        parts: dict[str, list[int]] = {}
        recent = []
        for row in added.read().collect():
            (parts.setdefault(row["part"], []) if row["part"] else recent).append(row["id"])
        return _Contents(matches, added, parts, recent)

    def _part_rows(self, table: str, parts: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(PART_TABLES[table])
        if not parts:
            return self.spark.createDataFrame([], PART_TABLES[table])
        return reader.parquet(*[os.path.join(self.path, "parts", part, table) for part in parts])

    def added_batches(self) -> list[int]:
        """Ids of the batches that the table holds."""
        held = self._contents()
        return sorted(held.recent + [batch for batches in held.parts.values() for batch in batches])

    def add_batch(self, batch_id: int) -> None:
        """Match a staged batch's crashes and people with each other and with all batches added before."""
        held = self._contents()
        if batch_id in held.recent or any(batch_id in batches for batches in held.parts.values()):
            return
        new_crashes = clean_crashes(self.crashes.batches([batch_id]))
        new_people = clean_people(self.people.batches([batch_id]))
        all_people = clean_people(self.people.read([*held.recent, batch_id])).unionByName(self._part_rows("people", list(held.parts)))
        matches = new_crashes.join(all_people, JOIN_KEY).unionByName(self._all_crashes(held).join(new_people, JOIN_KEY))
        held.matches.write_batch(to_storage_types(matches), batch_id)
        held.added.write_batch(self.spark.createDataFrame([(batch_id, None)], ADDED_SCHEMA), batch_id)

    def _all_crashes(self, held: _Contents) -> DataFrame:
        return clean_crashes(self.crashes.read(held.recent)).unionByName(self._part_rows("crashes", list(held.parts)))

    def read(self) -> DataFrame:
        """All fact rows as of the last batch added."""
        held = self._contents()
        matches = held.matches.read(held.recent).unionByName(self._part_rows("matches", list(held.parts)))
        alone = self._all_crashes(held).join(matches.select(JOIN_KEY).distinct(), JOIN_KEY, "left_anti")
        people = [F.lit(None).cast(f.dataType).alias(f.name) for f in CLEAN_PEOPLE_SCHEMA if f.name != JOIN_KEY]
        return from_storage_types(matches.unionByName(to_storage_types(alone.select("*", *people))))

    def merge_batches(self) -> None:
        """Merge the batches since the last merge into one part; no row changes.

        Parts of at most twice as many batches are merged with them. So the parts
        stay few, about the logarithm of the number of batches, and a row is
        rewritten about as often. Readers switch once everything is written. Files
        merged earlier stay for readers that still use them; a merge that stops
        leaves the table as it was.
        """
        held = self._contents()
        if len(held.recent) < 2:
            return
        batches, absorbed = list(held.recent), []
        for part, ids in sorted(held.parts.items(), key=lambda item: len(item[1])):
            if len(ids) > 2 * len(batches):
                break
            batches += ids
            absorbed.append(part)
        name = uuid.uuid4().hex
        small = {
            "crashes": clean_crashes(self.crashes.batches(held.recent)),
            "people": clean_people(self.people.batches(held.recent)),
            "matches": held.matches.read(held.recent),
        }
        for table, rows in small.items():
            merged = rows.unionByName(self._part_rows(table, absorbed))
            merged.hint("rebalance").write.parquet(os.path.join(self.path, "parts", name, table))

        listed = [(batch, name) for batch in batches]
        listed += [(batch, part) for part, ids in held.parts.items() if part not in absorbed for batch in ids]
        folder = f"since-{name}"
        _, added = self._since_merge(folder)
        added.write_batch(self.spark.createDataFrame(listed, ADDED_SCHEMA).coalesce(1), max(batches))
        self.merges.write_batch(self.spark.createDataFrame([(folder,)], MERGE_SCHEMA))
