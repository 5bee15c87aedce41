"""Quality rules for texts, checked cheapest rejection first.

:func:`text_measures` counts words, symbols and repeats of whole texts with
DataFrame expressions alone. :func:`order_rules` times each rule on a sample,
counts what it rejects, and puts the rules in order of rejections per cost;
:func:`keep_by_rules` then stops at the first rule that rejects a row.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[ \t\n\x0B\f\r]+"
WINDOW_WORDS = 8


@dataclass(frozen=True)
class Rule:
    """A named condition that rejects a row."""

    name: str
    rejects: Column


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once for all its uses inside ``use``."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _covered_words(starts: Column) -> Column:
    """Words covered by windows that begin at these ascending places."""
    steps = F.transform(
        starts, lambda at, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW_WORDS)))
    )
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)


def _repeated_words(hashes: Column) -> Column:
    """Words in windows whose hash occurs at least twice, from the hashes in text order."""
    placed = F.sort_array(F.transform(hashes, lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))

    def starts(ordered: Column) -> Column:
        def repeated(x: Column, k: Column) -> Column:
            before = F.when(k > 0, F.get(ordered, k - 1)["hash"])
            return before.eqNullSafe(x["hash"]) | F.get(ordered, k + 1)["hash"].eqNullSafe(x["hash"])

        return F.sort_array(F.transform(F.filter(ordered, repeated), lambda x: x["at"]))

    return _let(_let(placed, starts), _covered_words)


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts over each whole text; null texts count as empty.

    ``n_words``: words, separated by ASCII white space. ``word_chars``:
    characters in words. ``n_symbols``: characters of ``#*$%&|<>``.
    ``n_lines``: lines with a word. ``n_dup_lines``: those equal to an earlier
    one. ``n_repeat_words``: words within 8-word windows that occur at least
    twice in the text. Columns that already have these names are replaced.
    """
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE), "")
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    windows = F.transform(
        F.sequence(F.lit(1), F.size("_words") - (WINDOW_WORDS - 1)),
        lambda at: F.xxhash64(F.slice("_words", at, F.lit(WINDOW_WORDS))),
    )
    rows = docs.select(F.struct("*").alias("_row"), words.alias("_words"), lines.alias("_lines"))
    rows = rows.select(
        "_row",
        F.size("_words").cast("long").alias("n_words"),
        F.array_join("_words", "").alias("_joined"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("_words") >= WINDOW_WORDS, windows).alias("_hashes"),
    )
    repeated = F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), _repeated_words(F.col("_hashes")))
    measures = {
        "n_words": F.col("n_words"),
        "word_chars": F.length("_joined").cast("long"),
        "n_symbols": F.regexp_count("_joined", F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_lines": F.col("n_lines"),
        "n_dup_lines": F.col("n_dup_lines"),
        "n_repeat_words": F.coalesce(repeated, F.lit(0)).cast("long"),
    }
    kept = [F.col("_row").getField(c).alias(c) for c in docs.columns if c.lower() not in measures]
    return rows.select(*kept, *[value.alias(name) for name, value in measures.items()])


def default_rules(text: str = "text") -> list[Rule]:
    """Rules over :func:`text_measures` and the text: none rejects ordinary prose of any language."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    letters = F.length(F.regexp_replace(F.col(text), r"[^\p{L}]+", ""))
    capitals = F.length(F.regexp_replace(F.col(text), r"[^\p{Lu}]+", ""))
    return [
        Rule("symbols", F.col("n_symbols") > 0.1 * words),
        Rule("repeated_lines", F.col("n_dup_lines") > 0.3 * F.col("n_lines")),
        Rule("word_length", ~(F.col("word_chars") / words).between(2, 20)),
        Rule("capitals", capitals > 0.5 * letters),
        Rule("letters", letters < 0.5 * F.col("word_chars")),
    ]


def sample_rows(docs: DataFrame, rows: int = 2000, seed: int = 5) -> DataFrame:
    """About so many rows, stored in the checkpoint folder so that timing them reads nothing else."""
    total = docs.count()
    return docs.sample(fraction=min(1.0, rows / max(total, 1)), seed=seed).checkpoint()


def order_rules(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """The rules by rejections per second on a sample, most first.

    The order changes how much work is done, never which rows are kept.
    """

    def measured(condition: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - began, rejected

    idle = min(measured(F.lit(False))[0] for _ in range(2))
    worth = {}
    for rule in rules:
        seconds, rejected = measured(rule.rejects)
        worth[rule.name] = rejected / max(seconds - idle, 1e-4)
    return sorted(rules, key=lambda rule: worth[rule.name], reverse=True)


def keep_by_rules(rows: DataFrame, rules: list[Rule], kept: str = "kept") -> DataFrame:
    """Add whether a row passes every rule; rules after the first that rejects it aren't computed.

    A rule whose condition is null doesn't reject. No rules keep every row.
    """
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, False).otherwise(verdict)
    return rows.withColumn(kept, verdict)
