"""Filter URLs by rules, and by how their characters read where no rule fits.

Two character models are counted, one from accepted and one from rejected
URLs: Markov models of up to three characters of context, each order smoothed
by the next shorter one. A URL's score is the difference of its
log-likelihoods under both, per character; URLs below a threshold are
blocked. The threshold is set on URLs that the models haven't counted, where
as large a share of accepted URLs would be blocked as of rejected ones
allowed. Everything is a DataFrame expression.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4  # characters in a gram: the character itself and its context
START, END = "\x02", "\x03"
UNSEEN = 1 / 128  # the chance of a character before any is counted
TRUST = 2.0  # the weight of the shorter context, in observations


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host with its subdomains, below a path: ``example.net/en/``."""

    verdict: str
    prefix: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, below = self.prefix.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + below)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path; both empty where the URL is null or lacks ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def match_rules(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest fitting rule, as a struct of ``rule`` and ``verdict``; null where none fits."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda rule: len(rule.prefix)):
        value = F.struct(F.lit(rule.prefix).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(rule.fits(host, path), value).otherwise(found)
    return found


def _grams(text: Column) -> Column:
    """Every run of ``ORDER`` characters; the text is split once, so the time grows with its length."""
    characters = F.split(F.concat(F.lit(START * (ORDER - 1)), text, F.lit(END)), "")
    shifted = [F.slice(characters, 1 + k, F.length(text) + 1) for k in range(ORDER)]
    return reduce(lambda left, right: F.zip_with(left, right, lambda a, b: F.concat(a, b)), shifted)


def gram_ratios(grams: DataFrame) -> DataFrame:
    """Log of each gram's chance under the accepted model over that under the rejected one.

    ``grams`` has each ``gram`` once, with its count among ``accepted`` and
    ``rejected`` URLs. Returns ``gram`` and ``ratio``.
    """
    classes = ("accepted", "rejected")
    sums = [F.sum(c).alias(c) for c in classes]
    shorter = None
    for size in range(1, ORDER + 1):
        counts = grams.groupBy(F.right("gram", F.lit(size)).alias("gram")).agg(*sums)
        context = F.left("gram", F.lit(size - 1))
        totals = counts.groupBy(context.alias("context")).agg(*[F.sum(c).alias(f"{c}_total") for c in classes])
        joined = counts.withColumn("context", context).join(totals, "context")
        before = {c: F.lit(UNSEEN) for c in classes}
        if shorter is not None:
            joined = joined.withColumn("shorter", F.right("gram", F.lit(size - 1))).join(shorter, "shorter")
            before = {c: F.col(f"{c}_before") for c in classes}
        chances = {c: (F.col(c) + TRUST * before[c]) / (F.col(f"{c}_total") + TRUST) for c in classes}
        if size == ORDER:
            return joined.select("gram", (F.log(chances["accepted"]) - F.log(chances["rejected"])).alias("ratio"))
        shorter = joined.select(F.col("gram").alias("shorter"), *[chances[c].alias(f"{c}_before") for c in classes])


def score_urls(urls: DataFrame) -> tuple[DataFrame, float | None]:
    """Score distinct URL texts, some of them labelled.

    ``urls`` has ``text`` (once each) and ``accepted`` (true, false or null).
    Half of the labelled texts, dealt by hash, is counted in the models, the
    other half sets the threshold. Returns ``text`` with its ``score``, and
    the threshold: None if either side has no labelled text to set it on.
    """
    counted = F.xxhash64("text") % 2 == 0
    rows = urls.select("text", "accepted", F.explode(_grams(F.col("text"))).alias("gram"))
    grams = rows.groupBy("gram").agg(
        F.count_if(F.col("accepted") & counted).alias("accepted"), F.count_if(~F.col("accepted") & counted).alias("rejected")
    )
    ratios = gram_ratios(grams.checkpoint())
    scores = (
        rows.select("text", "accepted", "gram").join(ratios, "gram")
        .groupBy("text").agg(F.avg("ratio").alias("score"), F.first("accepted").alias("accepted")).checkpoint()
    )
    # Scores in hundredths between -10 and 10: 2,001 rows at most.
    bins = scores.where(F.col("accepted").isNotNull() & ~counted).groupBy(
        F.round(F.greatest(F.lit(-10.0), F.least(F.lit(10.0), "score")) * 100).alias("bin")
    ).agg(F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"))
    return scores.select("text", "score"), _threshold([tuple(r) for r in bins.collect()])


def _threshold(bins: list[tuple[float, int, int]]) -> float | None:
    """The score at which the shares of wrongly blocked and wrongly allowed URLs are closest."""
    accepted, rejected = (sum(b[k] for b in bins) for k in (1, 2))
    if not accepted or not rejected:
        return None
    blocked, allowed = 0.0, 1.0
    best = (1.0, -10.0)
    places = sorted(bins)
    for k, (place, good, bad) in enumerate(places):
        blocked, allowed = blocked + good / accepted, allowed - bad / rejected
        after = places[k + 1][0] if k + 1 < len(places) else place + 1
        best = min(best, (abs(blocked - allowed), (place + after) / 200))
    return best[1]


def filter_urls(pages: DataFrame, rules: list[UrlRule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` to pages.

    A page takes the verdict of the longest rule that fits. The others are
    judged by character models of what the rules accept and reject on all
    pages, over the whole URL with its query and fragment; where that teaches nothing, or the URL is empty, they are allowed.
    Columns that already have these names are replaced; all rows are kept.
    """
    host, path = split_url(F.col(url))
    added = ("host", "path", "rule", "score", "verdict")
    rows = pages.select(F.struct("*").alias("_row"), host.alias("host"), path.alias("path"), F.col(url).alias("_text"))
    rows = rows.withColumn("_found", match_rules(F.col("host"), F.col("path"), rules))
    texts = rows.where("_text != ''").groupBy(F.col("_text").alias("text")).agg(F.first("_found.verdict").alias("verdict"))
    scores, threshold = score_urls(texts.select("text", (F.col("verdict") == "allow").alias("accepted")))
    blocked = F.lit(False) if threshold is None else F.coalesce(F.col("score") < threshold, F.lit(False))
    verdict = F.coalesce("_found.verdict", F.when(blocked, "block").otherwise("allow"))
    kept = [F.col("_row").getField(c).alias(c) for c in pages.columns if c.lower() not in added]
    return rows.join(scores, F.col("_text") == F.col("text"), "left").select(
        *kept, "host", "path", F.col("_found.rule").alias("rule"), "score", verdict.alias("verdict")
    )
