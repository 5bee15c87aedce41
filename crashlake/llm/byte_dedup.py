"""Remove every byte that lies in a 50-byte string which an earlier document also has.

Equal strings have the same rarest-looking 16 bytes, by hash, at the same
place within them. These anchors are few; those found in more than one
document are cut out with the text around them, so that all strings that can
be equal meet in one group, aligned at their anchor.

A group is sorted as a collection of small documents: each round puts one more
symbol in front of every suffix. The symbols before the sorted suffixes, the
collection's Burrows-Wheeler column, give the next order by a stable sort.
Neighbours whose common prefix reaches 50 bytes hold the same string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.llm.steps import Step, stored
from crashlake.llm.word_arrays import slices

MATCH = 50  # bytes
ANCHOR = 16
REACH = MATCH - ANCHOR  # how far a string can go beyond its anchor to either side
WIDTH = 2 * REACH + ANCHOR
ANCHOR_COLUMNS = ["doc", "version", "hash", "place"]
GROUP_ROWS = 50_000  # pieces of text sorted together, on average
PART_BYTES = 256 << 10  # searched for anchors at a time
BATCH_BYTES = 16 << 20  # whose anchors leave a worker together
SHARE_BYTES = 8 << 20  # whose anchors are compared together, on average
HELD_ANCHORS = 1 << 20  # compared at once where a share has more, as with very frequent text


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``size`` neighbours."""
    reach = 1
    while 2 * reach <= size:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - (size - reach)], values[size - reach :]) if size > reach else values


def anchors(text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of anchors in joined texts; every 50-byte string of a text has at least one.

    ``bounds`` has the place where each text begins, and the end of the last.
    """
    found, values = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for start in range(0, max(0, len(text) - MATCH + 1), PART_BYTES):
        part = text[start : start + PART_BYTES + MATCH - 1]
        words = np.ndarray(len(part) - 7, np.dtype("<u8"), part, strides=(1,))
        count = len(part) - ANCHOR + 1
        hashes = (words[:count] ^ (words[:count] >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        hashes = (hashes ^ (hashes >> np.uint64(29)) ^ words[8 : 8 + count]) * np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(32)
        least = _sliding(hashes, REACH + 1, np.minimum)
        first, last = np.searchsorted(bounds[1:-1], [start, start + len(part) + MATCH])
        crossing = (bounds[1:-1][first:last, None] - np.arange(1, MATCH)).ravel() - start  # strings that run into the next text
        least[crossing[(crossing >= 0) & (crossing < len(least))]] = 0
        edge = np.zeros(REACH, np.uint64)
        places = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), REACH + 1, np.maximum) == hashes)
        found.append(places + start)
        values.append(hashes[places].view(np.int64))
    places, once = np.unique(np.concatenate(found), return_index=True)  # neighbouring parts can share some
    return places, np.concatenate(values)[once]


def _anchors_by_share(batches: Iterator[pa.RecordBatch], shares: int) -> Iterator[pa.RecordBatch]:
    """The anchors of many texts (``doc``, ``version``, ``data``) as one row of arrays for each share of the hashes."""
    for batch in batches:
        docs, versions = (batch.column(c).to_numpy() for c in ("doc", "version"))
        for first, data in slices(batch.column("data"), BATCH_BYTES):
            data = data.cast(pa.large_binary())
            _, offsets, content = data.buffers()
            bounds = np.frombuffer(offsets, np.int64)[data.offset : data.offset + len(data) + 1]
            places, hashes = anchors(np.frombuffer(content, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0])
            text = np.searchsorted(bounds - bounds[0], places, "right") - 1
            share = (hashes.view(np.uint64) % np.uint64(shares)).astype(np.int64)
            order = np.argsort(share, kind="stable")
            counts = np.bincount(share, minlength=shares)
            ends = pa.array(np.concatenate([[0], np.cumsum(counts[counts > 0])]), pa.int32())
            columns = (docs[text + first], versions[text + first], hashes, places - (bounds - bounds[0])[text])
            lists = [pa.ListArray.from_arrays(ends, pa.array(c[order])) for c in columns]
            yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(counts)), *lists], ["share", *ANCHOR_COLUMNS])


def _shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors whose hash is found in several documents, from rows of arrays in the order of their share.

    Of a hash already known to be shared nothing is held back, so a very
    frequent one takes no more memory than others.
    """
    held: list[tuple[np.ndarray, ...]] = []
    known, size, limit, current = np.empty(0, np.int64), 0, HELD_ANCHORS, None

    def compare() -> pa.RecordBatch:
        nonlocal held, known, size, limit
        columns = [np.concatenate(c) for c in zip(*held)]
        order = np.argsort(columns[2])
        docs, hashes = columns[0][order], columns[2][order]
        starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        several = np.minimum.reduceat(docs, starts) != np.maximum.reduceat(docs, starts)
        several |= np.isin(hashes[starts], known)
        known = np.union1d(known, hashes[starts][several])
        chosen = np.repeat(several, np.diff(starts, append=len(order)))
        held = [tuple(c[order[~chosen]] for c in columns)]
        size = len(held[0][0])
        limit = max(HELD_ANCHORS, 2 * size)
        return pa.RecordBatch.from_arrays([pa.array(c[order[chosen]]) for c in columns], ANCHOR_COLUMNS)

    for batch in batches:
        for k, share in enumerate(batch.column("share").to_pylist()):
            if share != current:
                if size:
                    yield compare()
                held, known, size, limit, current = [], known[:0], 0, HELD_ANCHORS, share
            held.append(tuple(batch.column(c)[k].values.to_numpy() for c in ANCHOR_COLUMNS))
            size += len(held[-1][0])
            if size >= limit:
                yield compare()
    if size:
        yield compare()


def repeated_starts(pieces: np.ndarray, docs: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """For each piece and column, whether the string there also begins in a piece of a smaller document.

    ``pieces`` has a row of bytes for each piece, of which ``first`` to
    ``last`` are text.
    """
    count, width = pieces.shape
    found = np.zeros((count, width - MATCH + 1), bool)
    order = np.arange(count)
    for column in range(width - 1, -1, -1):
        before = pieces[order, column]  # the symbols in front of the sorted suffixes
        order = order[np.argsort(before, kind="stable")]
        if column > width - MATCH:
            continue
        able = order[(first[order] <= column) & (column + MATCH <= last[order])]
        if len(able) < 2:
            continue
        strings = pieces[able, column : column + MATCH]
        starts = np.concatenate([[True], (strings[1:] != strings[:-1]).any(axis=1)])
        least = np.minimum.reduceat(docs[able], np.flatnonzero(starts))
        found[able, column] = least[np.cumsum(starts) - 1] < docs[able]
    return found


def _spans_of_group(rows: pd.DataFrame) -> pd.DataFrame:
    """Repeated stretches among pieces with the columns ``doc``, ``version``, ``place``, ``low`` and ``piece``."""
    size = np.fromiter(map(len, rows["piece"]), np.int64, len(rows))
    low = rows["low"].to_numpy().astype(np.int64)  # columns before the text begins
    joined = b"".join([b"\0" * a + p + b"\0" * (WIDTH - a - n) for a, p, n in zip(low.tolist(), rows["piece"], size.tolist())])
    pieces = np.frombuffer(joined, np.uint8).reshape(-1, WIDTH)
    docs = rows["doc"].to_numpy()
    found = repeated_starts(pieces, docs, low, low + size)
    edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, begins = np.nonzero(edges == 1)
    ends = np.nonzero(edges == -1)[1]
    place = rows["place"].to_numpy()[row] - REACH
    version = rows["version"].to_numpy()[row]
    return pd.DataFrame({"doc": docs[row], "version": version, "start": place + begins, "end": place + ends + MATCH - 1})


def repeated_spans(texts: DataFrame, size: int) -> DataFrame:
    """Repeated stretches of bytes (``doc``, ``version``, ``start``, ``end``); they may overlap.

    ``texts`` has ``doc``, ``version``, which tells apart texts with the same
    ``doc``, and ``data``, of about ``size`` bytes in all.
    """
    shares = 1 + size // SHARE_BYTES

    def cut_out(data: pa.Array, places: pa.Array) -> Iterator[list[bytes]]:
        for value, found in zip(data, places):
            text = value.as_py()
            yield [text[max(0, p - REACH) : p + ANCHOR + REACH] for p in found.as_py()]

    @F.arrow_udf("array<struct<context:long,size:int>>")
    def describe(data: pa.Array, places: pa.Array) -> pa.Array:
        counts, contexts, sizes = [0], [], []
        for found in cut_out(data, places):
            contexts += map(xxhash.xxh3_64_intdigest, found)
            sizes += map(len, found)
            counts.append(len(sizes))
        columns = [pa.array(np.array(contexts, np.uint64).view(np.int64)), pa.array(sizes, pa.int32())]
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.StructArray.from_arrays(columns, ["context", "size"]))

    @F.arrow_udf("array<binary>")
    def cut(data: pa.Array, places: pa.Array) -> pa.Array:
        return pa.array(list(cut_out(data, places)), pa.list_(pa.binary()))

    row = ["doc", "version"]
    low = F.greatest(F.lit(0), REACH - F.col("place")).cast("int")
    dealt = texts.select(*row, "data").mapInArrow(
        lambda batches: _anchors_by_share(batches, shares),
        "share long, doc array<long>, version array<long>, hash array<long>, place array<long>",
    )
    shared = dealt.repartition("share").sortWithinPartitions("share")
    shared = shared.mapInArrow(_shared_anchors, "doc long, version long, hash long, place long")
    # A document's anchors are at most a few for each 50 bytes of it.
    per_doc = shared.groupBy(row).agg(F.collect_set(F.struct("hash", "place")).alias("anchors"))
    per_doc = Step(per_doc)
    pieces = texts.join(per_doc.rows, row).select(*row, "anchors", describe("data", F.col("anchors.place")).alias("pieces"))
    pieces = pieces.select(*row, F.explode(F.arrays_zip("anchors", "pieces")).alias("x"))
    described = Step(pieces.select(*row, "x.anchors.*", "x.pieces.*").withColumn("context", F.xxhash64("context", low)))
    per_doc.remove()
    pieces = described.rows
    groups = 1 + pieces.count() // GROUP_ROWS
    # Of equal pieces only the smallest document's is sorted: all strings of the others are in it.
    firsts = stored(pieces.groupBy("hash", "context").agg(F.min("doc").alias("first")))
    places = pieces.join(firsts, ["hash", "context"])
    start = F.col("place") - REACH + low
    copies = places.where((F.col("doc") > F.col("first")) & (F.col("size") >= MATCH))
    copies = stored(copies.select(*row, start.alias("start"), (start + F.col("size")).alias("end")))
    several = firsts.groupBy("hash").agg(F.count("*").alias("contexts")).where("contexts > 1")
    sorted_once = firsts.join(several, "hash").withColumnRenamed("first", "doc")
    # Only these pieces are cut out of the texts and moved.
    needed = pieces.join(sorted_once, ["hash", "context", "doc"]).groupBy(row)
    needed = Step(needed.agg(F.collect_set(F.struct("hash", "place", "contexts")).alias("anchors")))
    described.remove()
    dealt = texts.join(needed.rows, row).select(*row, "anchors", cut("data", F.col("anchors.place")).alias("piece"))
    dealt = dealt.select(*row, F.explode(F.arrays_zip("anchors", "piece")).alias("x")).select(*row, "x.anchors.*", "x.piece")
    dealt = dealt.withColumn("low", low).withColumn("key", F.explode(_group_keys()))
    groups = Step(dealt.select(*row, "place", "low", "piece", F.pmod("key", F.lit(groups)).alias("group")))
    needed.remove()
    found = groups.rows.groupBy("group").applyInPandas(_spans_of_group, "doc long, version long, start long, end long")
    found = stored(found)
    groups.remove()
    return found.union(copies)


def _group_keys() -> Column:
    """Keys such that pieces with an equal string share one: their anchor, or more text where that is too frequent.

    A string has at least half of ``REACH`` on one side of its anchor, so
    pieces with a frequent anchor go to two groups, one for the text on each side.
    """
    half, anchor = REACH // 2, REACH - F.col("low")  # where the anchor starts in the piece
    begin = F.greatest(anchor - half, F.lit(0))
    left = F.substring("piece", begin + 1, anchor - begin + ANCHOR)
    right = F.substring("piece", anchor + 1, F.lit(ANCHOR + half))
    sides = F.array(F.xxhash64("hash", left, F.lit(0)), F.xxhash64("hash", right, F.lit(1)))
    return F.when(F.col("contexts") > GROUP_ROWS, sides).otherwise(F.array("hash"))


def remove_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove what smaller keys' texts already have, in strings of 50 bytes.

    Returns ``doc`` (the key), ``n_bytes`` of the whole text, ``n_removed``,
    ``n_spans`` (removed stretches) and ``kept``: the other bytes, joined.
    Strings are judged on the texts as given. Null texts are empty. Rows with
    the same key don't affect each other, nor do rows with a null key, which
    lose nothing.
    """

    @F.arrow_udf("n_removed long, n_spans long, kept binary")
    def remove(data: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for value, found in zip(data, spans):
            whole, kept, end, stretches = value.as_py(), [], 0, 0
            for start, stop in sorted((s["start"], s["end"]) for s in found.as_py() or ()):
                if start > end or not stretches:  # one that begins where the last ended continues it
                    kept.append(whole[end:start])
                    stretches += 1
                end = max(end, stop)
            kept = b"".join([*kept, whole[end:]])
            rows.append({"n_removed": len(whole) - len(kept), "n_spans": stretches, "kept": kept})
        return pa.array(rows, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.xxhash64(data).alias("version"), data.alias("data"))
    # Of equal texts only the smallest document's is searched: each string of the others is in it.
    long = (F.octet_length("data") >= MATCH) & F.col("doc").isNotNull()
    keys = stored(texts.where(long).select("doc", "version", F.octet_length("data").cast("long").alias("size")))
    firsts = keys.groupBy("size", "version").agg(F.min("doc").alias("first"))
    copies = stored(keys.join(firsts, ["size", "version"]).where("doc != first").select("doc", "version", "size"))
    searched = texts.join(copies, ["doc", "version"], "left_anti").where(long)
    size = keys.agg(F.sum("size")).first()[0] or 0
    spans = repeated_spans(searched, size).union(copies.select("doc", "version", F.lit(0).cast("long"), "size"))
    spans = spans.groupBy("doc", "version").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    spans = stored(spans)
    size = F.octet_length("data").cast("long").alias("n_bytes")
    found = texts.join(spans, ["doc", "version"], "left").select("doc", size, remove("data", "spans").alias("found"))
    return found.select("doc", "n_bytes", "found.*")
