"""Delete repeated runs of lines, keeping the first copy of each.

The lines of all documents form one long sequence of line ids. Prefix doubling
names the runs of 1, 2, 4, ... lines that begin at each line, by pairing the
names of two neighbouring runs of half the length. Only names that occur
again go on to the next round, so each round holds the suffixes whose common
prefix with another is at least that long. Lines whose run has an earlier
copy, one after the other, make up a maximal repeated run.
"""

from __future__ import annotations

import re
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from crashlake.llm.steps import Step, stored

_HAS_WORD = r"[^ \t\n\x0B\f\r]"
_WORD = re.compile(_HAS_WORD)


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _repeated(runs: DataFrame) -> Step:
    """Runs whose name occurs more than once, with ``later``: whether an earlier one exists."""
    place = F.struct("doc", "line")
    names = runs.groupBy("name").agg(F.count("*").alias("copies"), F.min(place).alias("first"))
    # Both sides of the join are stored tables, so that Spark can split a name with very many copies. The hints
    # keep Spark from collecting a side on the driver in each of the many joins.
    names = Step(names.where("copies > 1").select("name", "first"))
    found = runs.join(names.rows.hint("merge"), "name")
    found = Step(found.select("doc", "line", "words", "name", (place != F.col("first")).alias("later")))
    names.remove()
    return found


def _long_runs(runs: DataFrame, length: int, min_words: int) -> DataFrame:
    """First and last line of maximal repeated runs found at this length, if they have enough words."""
    runs = runs.where("later")
    if length == 1:  # single lines don't overlap, so each stands for itself
        return runs.where(F.col("words.last") - F.col("words.before") >= min_words).select(
            "doc", F.col("line").alias("first"), F.col("line").alias("last")
        )
    place = F.row_number().over(Window.partitionBy("doc").orderBy("line"))
    chains = runs.withColumn("chain", F.col("line") - place).groupBy("doc", "chain").agg(
        F.min("line").alias("first"), (F.max("line") + length - 1).alias("last"),
        (F.max("words.last") - F.min("words.before")).alias("words"),
    )
    return chains.where(F.col("words") >= min_words).select("doc", "first", "last")


def repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 1) -> DataFrame:
    """Runs of lines that an earlier line run equals: ``doc``, ``first`` and ``last`` line, counted from 0.

    Documents come in the order of their key; ``doc`` holds the key and a hash
    of the text. Only lines with a word count, both in the numbering and in
    comparison. Where a run's parts repeat different earlier places, overlapping
    parts count as one run.
    """
    lines = F.filter(_lines(F.col(text)), lambda line: line.rlike(_HAS_WORD))
    sizes = F.transform("lines", lambda line: F.size(F.array_remove(F.split(line, r"[ \t\x0B\f\r]+"), "")))
    rows = docs.where(F.col(text).isNotNull()).select(
        F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash")).alias("doc"), lines.alias("lines")
    )
    names = F.transform("lines", lambda line: F.xxhash64(line))
    items = F.arrays_zip(names.alias("name"), sizes.alias("size"))
    rows = rows.select("doc", F.posexplode(items).alias("line", "item"))
    before = F.sum("size").over(Window.partitionBy("doc").orderBy("line"))
    rows = rows.select("doc", "line", F.col("item.name").alias("name"), F.col("item.size").alias("size")).distinct()
    words = F.struct((before - F.col("size")).alias("before"), before.alias("last"))
    single = Step(rows.select("doc", "line", "name", words.alias("words")))
    repeated, length, found = _repeated(single.rows), 1, []
    single.remove()
    while not repeated.rows.isEmpty():
        runs = repeated.rows
        found.append(stored(_long_runs(runs, length, min_words)))
        after = runs.select(
            F.col("doc"), (F.col("line") - length).alias("line"), F.col("name").alias("next"), F.col("words.last").alias("last")
        )
        paired = Step(runs.join(after.hint("merge"), ["doc", "line"]).select(
            "doc", "line", F.xxhash64("name", "next").alias("name"),
            F.struct(F.col("words.before").alias("before"), F.col("last")).alias("words"),
        ))
        repeated.remove()
        repeated, length = _repeated(paired.rows), 2 * length
        paired.remove()
    none = rows.select("doc", F.col("line").alias("first"), F.col("line").alias("last")).limit(0)
    return reduce(DataFrame.union, found, none)


@F.arrow_udf(StructType().add("text", StringType()).add("removed", IntegerType()))
def _without(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """The texts without the lines in their runs, and how many lines with a word those were."""
    rows = []
    for text, found in zip(texts, runs):
        gone = {k for run in found.as_py() or () for k in range(run["first"], run["last"] + 1)}
        kept, number = [], 0
        for line in (text.as_py() or "").split("\n"):
            if number not in gone:
                kept.append(line)
            number += bool(_WORD.search(line))
        rows.append({"text": "\n".join(kept), "removed": len(gone)})
    return pa.array(rows, pa.struct([("text", pa.string()), ("removed", pa.int32())]))


def delete_repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 1, removed: str = "removed_lines"
) -> DataFrame:
    """Delete later copies of every repeated line run, down to a single line of one word.

    A larger ``min_words`` spares runs with fewer words. Adds the number of
    lines removed under the name ``removed``, which replaces a column of that
    name. Every row stays, if need be with an empty text; null texts stay
    null. Rows equal in key and text count as one and are changed alike. Lines
    without a word go with the run around them.
    """
    runs = repeated_runs(docs, key, text, min_words)
    per_doc = runs.groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("runs"))  # at most the document's lines
    doc = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash"))
    rows = docs.select(F.struct("*").alias("_row"), doc.alias("_doc"))
    rows = rows.join(per_doc.select(F.col("doc").alias("_doc"), "runs"), "_doc", "left")
    # Spark would repeat a deterministic function in each filter on its result, in one more Python worker for each task.
    left = _without.asNondeterministic()(F.col(f"_row.{text}"), F.col("runs"))
    rows = rows.select("_row", F.when(F.col("runs").isNotNull(), left).alias("_left"))
    values = {
        text: F.coalesce("_left.text", F.col(f"_row.{text}")),
        removed: F.coalesce("_left.removed", F.lit(0)),
    }
    others = {c: F.col("_row").getField(c) for c in docs.columns if c.lower() != removed.lower()}
    return rows.select(*[value.alias(name) for name, value in (others | values).items()])
