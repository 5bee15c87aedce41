"""Link documents whose sets of word n-grams are nearly equal, and group what is linked.

Two sets that reach the similarity differ in a bounded number of n-grams. Each
set is cut into more parts than that, by the n-grams' hashes, so that some
parts of both are equal. Equal parts are rare between texts that merely share
a passage, as all n-grams in the range of a part must agree. The number of
parts depends on a range of sizes; a set whose partners may be in the next
range is cut up for both. A set with too many empty parts also brings its
first n-grams, of which two such sets share some.

There are some parts to spare: each document leaves out those that most others
have, such as parts of a common notice. What still shares a part is a family.
All pairs in it are verified on their whole sets; families are dealt into
blocks, and a task compares two blocks at most.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlake.llm.components import connected_components
from crashlake.llm.shingles import mix, shingle_sets
from crashlake.llm.steps import Step, stored

BLOCK_DOCS = 1536  # documents of a family that meet as many others in one task
BLOCK_TOKENS = 1 << 20  # n-grams of these documents; either bound makes more blocks, never fewer comparisons
SPARE = 32  # a document leaves out one part for so many n-grams that a partner must share
RANGES = np.unique((1.6 ** np.arange(90)).astype(np.int64))  # the largest size of each range


def _parts(found: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of a set's parts; any two sets that reach the similarity share more than both may leave out."""
    size = len(found)
    largest = size * 100 // percent  # of a partner
    places = (found >> 32) + 2**31
    mixed = mix(found.view(np.uint64))
    hashes, first_ngrams = [], False
    for k in range(np.searchsorted(RANGES, size), np.searchsorted(RANGES, largest) + 1):
        top = int(RANGES[k])
        spare = 2 * (top * percent // (100 * SPARE)) + 1
        differ = (100 - percent) * 2 * top // (100 + percent)
        part = places * (differ + differ // 20 + spare) >> 32
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        hashes.append(mix(np.add.reduceat(mixed, starts) + np.uint64(k)))
        # Each n-gram that only one of the two sets has makes one part differ at most.
        first_ngrams |= len(starts) < (100 - percent) * (size + min(top, largest)) // (100 + percent) + spare
    if first_ngrams:
        spare = size * percent // (100 * SPARE) + largest * percent // (100 * SPARE) + 1
        hashes.append(mixed[: size - -(-size * percent // 100) + spare])
    return np.concatenate(hashes).view(np.int64)


def _shared(tokens: np.ndarray, owners: np.ndarray, count: int, width: int = 2048) -> np.ndarray:
    """How many tokens each two of ``count`` owners share."""
    names, places, uses = np.unique(tokens, return_inverse=True, return_counts=True)
    common = uses[places] > 1
    places = np.unique(places[common], return_inverse=True)[1]
    owners = owners[common]
    order = np.argsort(places, kind="stable")
    places, owners = places[order], owners[order]
    total = np.zeros((count, count), np.float32)
    for start in range(0, (places[-1] + 1) if len(places) else 0, width):
        a, b = np.searchsorted(places, [start, start + width])
        held = np.zeros((count, width), np.float32)
        held[owners[a:b], places[a:b] - start] = 1
        total += held @ held.T
    return total


def _slices(count: int, size: int = 256) -> list[slice]:
    """Rows of a matrix a few at a time, so that no step holds large numbers for all pairs."""
    return [slice(start, start + size) for start in range(0, count, size)]


def _least_reachable(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches over the links."""
    least, none = ids.copy(), np.iinfo(np.int64).max
    while True:
        reached = [np.where(linked[part], least, none).min(axis=1) for part in _slices(len(ids))]
        reached = np.minimum(np.concatenate(reached), least)
        if (reached == least).all():
            return least
        least = reached


def _verify(percent: int):
    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        sets = rows["shingles"].to_list()
        size = np.array([len(s) for s in sets], np.int64)
        shared = _shared(np.concatenate(sets), np.repeat(np.arange(len(sets)), size), len(sets))
        linked = np.zeros((len(sets), len(sets)), bool)
        for part in _slices(len(sets)):
            # both / (a + b - both) >= percent / 100, solved for the overlap
            linked[part] = shared[part] >= np.maximum(1, -(-percent * (size[part, None] + size) // (100 + percent)))
        del shared
        ids = rows["doc"].to_numpy()
        least = _least_reachable(linked, ids)
        return pd.DataFrame({"a": ids, "b": least})[ids != least]

    return verify


def _families(sets: DataFrame, percent: int) -> DataFrame:
    """Documents that can have a partner (``doc``, ``size``), each with the family where all of its partners are."""
    alike = Window.partitionBy("part")

    def shared(rows: DataFrame) -> Step:
        pivot, uses = F.min("doc").over(alike).alias("pivot"), F.count("*").over(alike).alias("uses")
        return Step(rows.select("doc", "size", "part", pivot, uses).where("uses > 1"))

    found = shared(sets.select("doc", "size", F.explode("parts").alias("part")))
    by_use = F.row_number().over(Window.partitionBy("doc").orderBy(F.desc("uses"), "part"))
    spare = F.floor(F.col("size") * percent / (100 * SPARE))
    left = shared(found.rows.withColumn("by_use", by_use).where(F.col("by_use") > spare))
    found.remove()
    families = connected_components(left.rows.select("doc", "pivot"))
    docs = left.rows.groupBy("doc").agg(F.max("size").alias("size")).join(families, F.col("doc") == F.col("node"), "left")
    docs = stored(docs.select("doc", "size", F.coalesce("component", "doc").alias("family")))
    left.remove()
    return docs


def link_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose n-gram sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns ``doc`` (the key), ``n_shingles`` and ``component``, the smallest
    key reachable over links, for every row. Texts without a word, and null
    ones, link with nothing; equal sets always link. Rows with the same key
    are one document with the links of each; rows with a null key link with
    nothing and have no component.
    """
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))

    @F.arrow_udf("size long, signature long, parts array<long>")
    def measure(texts: pa.Array) -> pa.Array:
        sizes, signatures, parts = [], [], []
        for found in shingle_sets(texts, words):
            sizes.append(len(found))
            signatures.append(xxhash.xxh3_64_intdigest(found.tobytes()) - 2**63)
            parts.append(_parts(found, percent) if len(found) else found)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(signatures, pa.int64()), pa.array(parts, pa.list_(pa.int64()))],
            names=["size", "signature", "parts"],
        )

    @F.arrow_udf("array<long>")
    def whole_sets(texts: pa.Array) -> pa.Array:
        return pa.array(list(shingle_sets(texts, words)), pa.list_(pa.int64()))

    cut_up = Step(texts.select("doc", measure("text").alias("m")).select("doc", "m.*"))
    measured = stored(cut_up.rows.drop("parts"))
    # Equal sets count once: their smallest document stands for all.
    firsts = stored(measured.where("size > 0 AND doc IS NOT NULL").groupBy("size", "signature").agg(F.min("doc").alias("doc")))
    able = _families(cut_up.rows.join(firsts, ["size", "signature", "doc"], "left_semi"), percent)
    cut_up.remove()
    parts = F.greatest(F.count("*") / BLOCK_DOCS, F.sum("size") / BLOCK_TOKENS)
    blocks = able.groupBy("family").agg(F.ceil(parts).alias("blocks"), F.count("*").alias("docs")).where("docs > 1").drop("docs")
    # Stored, so that Spark knows its size before it would move all texts to join them.
    dealt = stored(able.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks"))).drop("size"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    rows = texts.join(dealt, "doc").withColumn("shingles", whole_sets("text")).drop("text")
    tiles = rows.withColumn("other", others).groupBy("family", F.least("block", "other"), F.greatest("block", "other"))
    links = tiles.applyInPandas(_verify(percent), "a long, b long")
    copies = measured.where("size > 0").select("size", "signature", F.col("doc").alias("copy"))
    copies = copies.join(firsts, ["size", "signature"]).select("copy", "doc")
    components = connected_components(links.union(copies.where("copy IS NOT NULL")))
    found = measured.select("doc", F.col("size").alias("n_shingles")).join(components, F.col("doc") == F.col("node"), "left")
    return found.select("doc", "n_shingles", F.coalesce("component", "doc").alias("component"))
