"""Find and remove documents that contain passages of a benchmark, by suffix arrays over the documents' words.

The benchmark's suffixes are searched in every slice of the documents. A slice
first drops the places whose opening words begin no benchmark suffix; the suffix
array over the others is sorted by up to ``words`` words. A binary search finds
the stretch of the array that begins with a benchmark suffix, and so every place
of it. Matches that overlap or touch add up to the longest verbatim ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.llm.steps import stored
from crashlake.llm.word_arrays import GAP, WORD, find_words, lower_case, run_hashes, slices

FOUND = "struct<n_words: bigint, runs: array<struct<first: bigint, last: bigint>>, items: array<string>>"
BLOCK_CHARS = 4 << 20  # benchmark text held by each task at once
OPENING = 4  # words by which places are picked for the suffix array
TABLE_BITS = 22


def _kinds() -> np.ndarray:
    """Words are made of digits, letters and everything beyond ASCII."""
    kinds = np.full(256, GAP, np.uint8)
    for first, last in ((48, 57), (65, 90), (97, 122), (128, 255)):
        kinds[first : last + 1] = WORD
    return kinds


KINDS, LETTERS = _kinds(), lower_case()


def _suffixes(hashes: np.ndarray, ends: np.ndarray, places: np.ndarray, words: int) -> np.ndarray:
    """The next ``words`` words from each place as comparable strings, filled with zeros from the text's end on."""
    at = places[:, None] + np.arange(words)
    rows = np.where(at < ends[places][:, None], hashes[np.minimum(at, len(hashes) - 1)], np.uint64(0))
    return np.ascontiguousarray(rows.astype(">u8")).view(f"S{8 * words}").ravel()


def _text_ends(rows: np.ndarray) -> np.ndarray:
    """For each word, the number of the first word after its text."""
    return np.searchsorted(rows, rows, "right")


class Benchmark:
    """The distinct passages of ``words`` words of some items; an item with fewer words is one passage."""

    def __init__(self, items: list[tuple[str | None, str]], words: int) -> None:
        self.words = words
        found = find_words(pa.array([text for _, text in items], pa.string()), KINDS, LETTERS)
        ends = _text_ends(found.rows)
        sizes = np.minimum(ends - np.arange(len(ends)), words)
        begins = np.searchsorted(found.rows, found.rows, "left")
        places = np.flatnonzero((sizes == words) | (np.arange(len(ends)) == begins))
        keys, group = np.unique(_suffixes(found.hashes, ends, places, words), return_inverse=True)
        owners: list[set[str]] = [set() for _ in keys]
        for passage, row in zip(group.tolist(), found.rows[places].tolist()):
            owners[passage].update([items[row][0]] if items[row][0] is not None else [])
        self.owners = [sorted(names) for names in owners]
        lengths = np.zeros(len(keys), np.int64)
        lengths[group] = sizes[places]
        # Passages by the number of opening words that they are looked up with.
        self.groups = []
        for opening in np.unique(np.minimum(lengths, OPENING)).tolist():
            chosen = np.flatnonzero(np.minimum(lengths, OPENING) == opening)
            table = np.zeros(1 << TABLE_BITS, bool)
            firsts = places[np.isin(group, chosen)]
            table[run_hashes(np.append(found.hashes, np.zeros(opening, np.uint64)), opening)[firsts] >> np.uint64(64 - TABLE_BITS)] = True
            last = keys[chosen].view(np.uint8).reshape(-1, 8 * words).copy()
            last[np.arange(8 * words) >= 8 * lengths[chosen][:, None]] = 255  # after every suffix with this beginning
            self.groups.append((opening, chosen, lengths[chosen], table, keys[chosen], last.view(keys.dtype).ravel()))

    def find(self, hashes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every place where a passage occurs: its first word, the passage, and the passage's length."""
        places, passages, sizes = [], [], []
        for opening, numbers, lengths, table, first, last in self.groups:
            likely = np.flatnonzero(table[run_hashes(hashes, opening) >> np.uint64(64 - TABLE_BITS)])
            if not len(likely):
                continue
            suffixes = _suffixes(hashes, ends, likely, self.words)
            order = np.argsort(suffixes, kind="stable")
            array = suffixes[order]
            low, high = np.searchsorted(array, first, "left"), np.searchsorted(array, last, "right")
            for k in np.flatnonzero(high > low).tolist():
                places.append(likely[order[low[k] : high[k]]])
                passages.append(np.full(high[k] - low[k], numbers[k]))
                sizes.append(np.full(high[k] - low[k], lengths[k]))
        if not places:
            return (np.empty(0, np.int64),) * 3
        return np.concatenate(places), np.concatenate(passages), np.concatenate(sizes)


def _runs_and_items(texts: pa.Array, earlier: list, benchmark: Benchmark) -> list[dict]:
    """What the benchmark has of each text, together with what was found ``earlier``."""
    words = find_words(texts, KINDS, LETTERS)
    counts = np.bincount(words.rows, minlength=len(texts))
    begins = np.concatenate(([0], np.cumsum(counts)))
    places, passages, sizes = benchmark.find(words.hashes, _text_ends(words.rows))
    cover = np.zeros(len(words.rows) + 1, np.int64)
    items: dict[int, set[str]] = {}
    pairs = np.unique(np.stack([words.rows[places], passages]), axis=1) if len(places) else np.empty((2, 0), int)
    for row, passage in pairs.T.tolist():
        items.setdefault(row, set()).update(benchmark.owners[passage])
    np.add.at(cover, places, 1)
    np.add.at(cover, places + sizes, -1)
    for row, found in enumerate(earlier):
        for run in found["runs"] if found else ():
            cover[begins[row] + run["first"]] += 1
            cover[begins[row] + run["last"] + 1] -= 1
        if found and found["items"]:
            items.setdefault(row, set()).update(found["items"])
    hit = np.cumsum(cover)[:-1] > 0
    starts, ends = hit.copy(), hit.copy()
    inner = begins[1:-1][(begins[1:-1] > 0) & (begins[1:-1] < len(hit))]
    starts[1:] &= ~hit[:-1]
    ends[:-1] &= ~hit[1:]
    starts[inner], ends[inner - 1] = hit[inner], hit[inner - 1]
    rows = [{"n_words": n, "runs": [], "items": sorted(items.get(k, ()))} for k, n in enumerate(counts.tolist())]
    for first, last in zip(np.flatnonzero(starts).tolist(), np.flatnonzero(ends).tolist()):
        row = int(words.rows[first])
        rows[row]["runs"].append({"first": first - int(begins[row]), "last": last - int(begins[row])})
    return rows


_ARROW = pa.struct([
    ("n_words", pa.int64()), ("runs", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
    ("items", pa.list_(pa.string())),
])


def _search(items: list[tuple[str | None, str]], words: int):
    benchmark = Benchmark(items, words)

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        parts = [
            pa.array(_runs_and_items(part, earlier.slice(first, len(part)).to_pylist(), benchmark), _ARROW)
            for first, part in slices(texts)
        ]
        return pa.concat_arrays(parts) if parts else pa.array([], _ARROW)

    return search


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", words: int = 10, found: str = "found",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add what each document has of the benchmark, as a column named ``found``.

    It holds ``n_words``, the document's words; ``runs``, the first and last
    word, counted from 0, of each stretch covered by benchmark passages; and
    ``items``, the ids of the items they come from. A passage is ``words`` words
    in a row of an item, or the whole item if it has fewer. Words are digits,
    letters and characters beyond ASCII, compared in lower case by 64-bit hashes.

    Null and empty texts have no words. The passages of an item without an id
    count, but it isn't among the items found. Rows with the same id are searched
    alike. A column already named ``found`` is replaced. A benchmark with more than
    ``block_chars`` characters is searched a block at a time, so that tasks
    hold only one block.
    """
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col("text")).where("text IS NOT NULL")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    rows = docs.select(F.struct("*").alias("_row"), F.lit(None).cast(FOUND).alias("_found"))
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number).collect()
        search = _search([tuple(row) for row in block], words)
        rows = rows.select("_row", search(F.col(f"_row.{text}"), "_found").alias("_found"))
        if blocks > 1:
            rows = stored(rows)
    others = [F.col("_row").getField(c).alias(c) for c in docs.columns if c.lower() != found.lower()]
    return rows.select(*others, F.col("_found").alias(found))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that share no passage with the benchmark; options as in :func:`find_benchmark_text`."""
    searched = find_benchmark_text(docs, benchmark, found="_benchmark", **options)
    return searched.where(F.size("_benchmark.runs") == 0).select(docs.columns)
