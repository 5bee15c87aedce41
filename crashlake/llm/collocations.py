"""Phrases whose words occur together far more often than chance would have it, per language.

Each task counts phrases in a :class:`~crashlake.llm.phrase_trie.PhraseTrie` and
writes full ones as sorted runs; Spark adds up the runs. A phrase can only be
frequent if its parts are, so words are counted first, then pairs of frequent
words, then longer phrases made of frequent pairs. Tasks recognise the frequent
ones by a bit table of fixed size, which can let a rare phrase through to be
counted in vain, but never misses a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlake.llm.phrase_trie import PhraseTrie
from crashlake.llm.steps import stored
from crashlake.llm.word_arrays import BREAK, GAP, Words, find_words, lower_case, mixed, run_hashes, slices

TABLE_BITS = 26
COUNTS = "lang string, phrase binary, count bigint"
_COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.binary()), ("count", pa.int64())])


def _tables() -> tuple[np.ndarray, np.ndarray]:
    kinds, letters = np.zeros(256, np.uint8), lower_case()
    kinds[[0x20, 0x09]] = GAP
    kinds[[*b".,;:!?", *range(0x0A, 0x0E)]] = BREAK
    letters[0x09] = 0x20  # so that a phrase can be cut out of the text
    return kinds, letters


KINDS, LETTERS = _tables()


def _slots(lang: str, hashes: np.ndarray) -> np.ndarray:
    """The bits that stand for phrases of a language."""
    salt = find_words(pa.array([lang or " "]), np.zeros(256, np.uint8), LETTERS).hashes[0]
    return mixed(hashes ^ salt) >> np.uint64(64 - TABLE_BITS)


def _is_set(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (table[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1


def _bit_table(phrases: DataFrame, words: int) -> np.ndarray:
    """A table with the bits of all ``phrases`` of ``words`` words set; its size doesn't depend on them."""
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                found = find_words(batch["phrase"].filter(pc.equal(batch["lang"], lang)).cast(pa.string()), KINDS, LETTERS)
                yield pa.record_batch([_slots(lang, run_hashes(found.hashes, words)[::words]).astype(np.int64)], ["slot"])

    chosen = phrases.where(F.size(F.split(F.col("phrase").cast("string"), " ")) == words).select("lang", "phrase")
    bit = F.expr("shiftleft(1L, cast(slot & 63 AS int))")
    cells = chosen.mapInArrow(slots, "slot bigint").groupBy(F.expr("shiftright(slot, 6)").alias("cell")).agg(F.bit_or(bit).alias("bits"))
    found, table = cells.toArrow(), np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    table[found["cell"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def _phrases(words: Words, places: np.ndarray, length: int) -> Iterator[bytes]:
    """The texts of ``length`` words from each place on, with one space between words."""
    text, last = words.text.tobytes(), places + length - 1
    sizes = np.concatenate(([0], np.cumsum(words.ends - words.starts)))
    plain = words.ends[last] - words.starts[places] == sizes[last + 1] - sizes[places] + length - 1
    for first, end, whole in zip(words.starts[places].tolist(), words.ends[last].tolist(), plain.tolist()):
        yield text[first:end] if whole else b" ".join(word for word in text[first:end].split(b" ") if word)


def _count(lang: str, texts: pa.Array, lengths: Sequence[int], known: np.ndarray | None, trie: PhraseTrie) -> int:
    """Count the phrases of some texts in ``trie``; returns their number of words."""
    words = find_words(texts, KINDS, LETTERS)
    n = len(words.starts)
    piece = np.searchsorted(np.flatnonzero(KINDS[words.text] == BREAK), words.starts)
    together = (piece[1:] == piece[:-1]) & (words.rows[1:] == words.rows[:-1])
    if known is not None:
        part = 1 if min(lengths) == 2 else 2
        frequent = _is_set(known, _slots(lang, run_hashes(words.hashes, part)))
        together &= frequent[1:] & frequent[:-1] if part == 1 else frequent
    for length in lengths:
        allowed = np.ones(max(n - length + 1, 0), bool)
        for step in range(length - 1):
            allowed &= together[step : step + len(allowed)]
        places = np.flatnonzero(allowed)
        _, first, counts = np.unique(run_hashes(words.hashes, length)[places], return_index=True, return_counts=True)
        for phrase, count in zip(_phrases(words, places[first], length), counts.tolist()):
            trie.add(lang, phrase, count)
    return n


def _frequent(docs: DataFrame, lengths: Sequence[int], known: np.ndarray | None, least: int) -> DataFrame:
    """Phrases of these lengths that occur ``least`` times, and each language's number of words as the phrase ''."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie()

        def spilled() -> pa.RecordBatch:
            rows = list(zip(*trie.spill())) or [(), (), ()]
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(rows, _COUNTS)], schema=_COUNTS)

        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for _, part in slices(texts):
                    trie.add(lang, b"", _count(lang, part, lengths, known, trie))
                    if trie.full:
                        yield spilled()
        yield spilled()

    runs = docs.mapInArrow(count, COUNTS)
    totals = runs.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return stored(totals.where((F.col("count") >= least) | (F.length("phrase") == 0)))


def _exact(column: str) -> F.Column:
    return F.col(column).cast("decimal(38,0)")


def mine_collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, longest: int = 5, most: int = 2000
) -> DataFrame:
    """The ``most`` strongest phrases of 2 to ``longest`` words per language that occur at least ``least`` times.

    Texts count in lower case (A to Z). Phrases don't cross ``.,;:!?`` or line
    ends. With ``n`` words in the language, a phrase that occurs ``a`` times and
    is cut into parts that occur ``l`` and ``r`` times scores 1000 * a * n / (l *
    r), rounded down; its weakest cut counts. A phrase that never occurs outside a
    longer one is left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and
    ``score``. Ties go to the more frequent phrase, then to the one first in byte
    order. A null language is ``und``; null and empty texts have no words. Repeated
    rows count each time. Other columns don't matter.
    """
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    words = _frequent(rows, [1], None, least)
    pairs = _frequent(rows, [2], _bit_table(words.where(F.length("phrase") > 0), 1), least)
    counts = words.union(pairs)
    if longest > 2:
        counts = counts.union(_frequent(rows, range(3, longest + 1), _bit_table(pairs.where(F.length("phrase") > 0), 2), least))
    counts = counts.select("lang", F.col("phrase").cast("string").alias("phrase"), F.col("count").alias("a"))
    sizes = words.where(F.length("phrase") == 0).select("lang", F.col("count").alias("n"))
    counts = counts.where("phrase != ''").withColumn("words", F.size(F.split("phrase", " ")))
    phrases = counts.where("words > 1")

    # A phrase inside a longer one with the same count is also inside one that is longer by a single word.
    inner = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))
    covered = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a").distinct()
    phrases = phrases.join(covered, ["lang", "phrase", "a"], "left_anti")

    cuts = phrases.select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("cut"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
    cuts = cuts.withColumn("right", F.expr("substring_index(phrase, ' ', cut - words)"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    cuts = cuts.join(sizes, "lang")
    cuts = cuts.withColumn("above", 1000 * _exact("a") * _exact("n")).withColumn("below", _exact("l") * _exact("r"))
    weakest = F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r")).alias("weakest")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(weakest)
    best = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
