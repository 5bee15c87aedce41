"""Mix sources to target weights by repeating documents.

Every source has a target share of the output. A document's expected number of
copies is its source's target rows divided by its source's rows; the number
itself is drawn from a Poisson distribution by inverting it at a uniform number
that a hash of the document gives. The copies are then shuffled globally.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNIT = 2.0**-53
BROADCAST_SOURCES = 10_000  # up to so many sources their table goes to every executor; beyond, the join shuffles


def _uniform(*key: Column) -> Column:
    """A number in (0, 1) that depends on the key alone."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 11).cast("double") + 0.5) * _UNIT


def _poisson_table(mean: Column) -> Column:
    """The distribution around its mean: ``first``, and the chance of at most ``first + i`` at place i.

    It spans twelve standard deviations and more to either side, beyond which
    less than 1e-15 of the chance lies. Logarithms keep large means exact.
    """
    reach = 12 * F.sqrt(mean) + 20
    first = F.floor(F.greatest(mean - reach, F.lit(0.0)))
    last = F.ceil(mean + reach)
    log_factorial = F.aggregate(
        F.sequence(F.lit(0).cast("long"), first), F.lit(0.0), lambda total, k: total + F.log(F.greatest(k, F.lit(1)).cast("double"))
    )
    log_first = first * F.log(F.greatest(mean, F.lit(1e-300))) - mean - log_factorial
    steps = F.aggregate(
        F.sequence(first + 1, last),
        F.struct(
            log_first.alias("log_chance"), F.exp(log_first).alias("total"), F.array(F.exp(log_first)).alias("up_to")
        ),
        lambda state, k: F.struct(
            (state["log_chance"] + F.log(F.greatest(mean, F.lit(1e-300)) / k)).alias("log_chance"),
            (state["total"] + F.exp(state["log_chance"] + F.log(F.greatest(mean, F.lit(1e-300)) / k))).alias("total"),
            F.concat(state["up_to"], F.array(state["total"] + F.exp(state["log_chance"] + F.log(F.greatest(mean, F.lit(1e-300)) / k)))).alias("up_to"),
        ),
        lambda state: state["up_to"],
    )
    return F.struct(first.alias("first"), steps.alias("up_to"))


def source_rates(
    docs: DataFrame, source: str = "source", weights: dict[str | None, float] | None = None,
    flatten: float = 0.5, total_rows: int | None = None,
) -> DataFrame:
    """Per source its rows and the mean number of copies of each (``_source``, ``rows``, ``mean``).

    ``weights`` gives target shares, which are scaled to add up to one;
    sources without one get none. Without ``weights``, a source's share is its
    own share raised to the power ``flatten``: 1 keeps the mix, 0 makes all
    sources equal. ``total_rows`` is the output's expected size, by default
    the input's. Null is a source of its own.
    """
    counts = docs.groupBy(F.col(source).alias("_source")).agg(F.count("*").alias("rows"))
    if weights is None:
        weighed = counts.withColumn("weight", F.pow(F.col("rows").cast("double"), F.lit(float(flatten))))
    else:
        given = F.lit(0.0)
        for name, weight in weights.items():
            given = F.when(F.col("_source").eqNullSafe(F.lit(name)), float(weight)).otherwise(given)
        weighed = counts.withColumn("weight", given)
    sums = weighed.agg(F.sum("weight").alias("all_weight"), F.sum("rows").alias("all_rows"))
    total = F.col("all_rows") if total_rows is None else F.lit(total_rows)
    mean = F.when(F.col("all_weight") > 0, F.col("weight") / F.col("all_weight") * total / F.col("rows")).otherwise(0.0)
    return weighed.crossJoin(sums).select("_source", "rows", mean.alias("mean"))  # the sums are one row


def mix_sources(
    docs: DataFrame, key: str = "doc_id", source: str = "source", weights: dict[str | None, float] | None = None,
    flatten: float = 0.5, total_rows: int | None = None, seed: int = 11,
) -> DataFrame:
    """Repeat documents so that sources reach their target weights, in a global random order.

    The columns are those of ``docs``; copies are equal rows. See
    :func:`source_rates` for the weights. A document's number of copies
    depends on its key, its source and ``seed`` alone, so a task run again
    gives the same copies, and rows equal in both get the same number.
    """
    tables = source_rates(docs, source, weights, flatten, total_rows).select(
        "_source", _poisson_table(F.col("mean")).alias("_poisson")
    )
    if tables.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        tables = F.broadcast(tables)
    rows = docs.select(
        F.struct("*").alias("_row"), F.col(key).alias("_key"), F.col(source).alias("_of"),
        _uniform(F.lit(seed), F.col(key), F.col(source)).alias("_chance"),
    )
    copies = F.col("_poisson.first") + F.size(F.filter("_poisson.up_to", lambda up_to: up_to < F.col("_chance")))
    repeated = (
        rows.join(tables, F.col("_of").eqNullSafe(F.col("_source")))
        .select("_row", "_key", "_of", copies.cast("int").alias("_copies"))
        .where("_copies > 0")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    )
    place = F.xxhash64(F.lit(seed + 1), F.col("_key"), F.col("_of"), F.col("_copy"))
    return repeated.select("_row", place.alias("_place")).orderBy("_place").select("_row.*")
