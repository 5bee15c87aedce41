"""Joins and grouped counts that stay correct and balanced under skewed keys.

Two ideas recur:

* A left join whose right side may hold one very hot key is split into an
  inner join (adaptive execution can split a skewed partition of either side
  of an inner join) and an anti join against the right side's distinct keys
  (the distinct pre-aggregation collapses the hot key before the shuffle).
  Adaptive execution cannot split the non-preserved side of an outer join,
  so the plain left join would leave the hot key in one task.
* Counting the rows of a join grouped by columns of both sides does not need
  the join's rows: each side is first counted per (key, its group columns),
  and the join multiplies the counts (eager aggregation). The hot key then
  carries one row per distinct group value instead of one row per record.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bound on the rows of a key list that may be collected and broadcast.
BROADCAST_KEY_LIMIT = 100_000


def anti_join_checked(
    df: DataFrame, keys: DataFrame, key: str, limit: int = BROADCAST_KEY_LIMIT
) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not among ``keys``.

    The distinct keys are computed first. When there are at most ``limit`` of
    them they are broadcast, so ``df`` is filtered where it is read without a
    shuffle; beyond that the anti join shuffles both sides on the key.
    """
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    rows = distinct.limit(limit + 1).collect()
    if len(rows) <= limit:
        small = df.sparkSession.createDataFrame(rows, distinct.schema)
        return df.join(F.broadcast(small), key, "left_anti")
    return df.join(distinct, key, "left_anti")


def left_join_split(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left`` LEFT JOIN ``right`` USING (``key``), as an inner join plus unmatched left rows.

    A NULL key never matches. Unmatched rows carry NULL in every right column.
    """
    right_cols = [c for c in right.columns if c != key]
    matched = left.join(right.where(F.col(key).isNotNull()), key, "inner").select(
        *left.columns, *right_cols
    )
    right_keys = right.select(key).where(F.col(key).isNotNull()).distinct()
    types = {f.name: f.dataType for f in right.schema.fields}
    unmatched = left.join(right_keys, key, "left_anti").select(
        *left.columns, *[F.lit(None).cast(types[c]).alias(c) for c in right_cols]
    )
    return matched.unionByName(unmatched)


@dataclass(frozen=True)
class SplitFact:
    """A fact table kept as its two join inputs: left rows ``crashes`` and right rows ``people``.

    Its rows are ``crashes LEFT JOIN people USING (key)``. Grouped counts over
    those rows are computed without forming them.
    """

    crashes: DataFrame
    people: DataFrame
    key: str

    def rows(self) -> DataFrame:
        return left_join_split(self.crashes, self.people, self.key)

    @property
    def person_columns(self) -> list[str]:
        return [c for c in self.people.columns if c != self.key]

    @property
    def crash_columns(self) -> list[str]:
        return list(self.crashes.columns)


Derive = dict[str, Callable[[Column], Column]]
FactLike = DataFrame | SplitFact


def _apply(df: DataFrame, derive: Derive | None) -> DataFrame:
    for name, fn in (derive or {}).items():
        if name in df.columns:
            df = df.withColumn(name, fn(F.col(name)))
    return df


def grouped_counts(
    fact: FactLike,
    keys: Sequence[str],
    count_name: str,
    where: Column | None = None,
    derive: Derive | None = None,
    matched_only: bool = False,
) -> DataFrame:
    """Count fact rows per ``keys``, after ``derive`` (column rewrites) and ``where``.

    ``where`` may refer to person columns only when ``matched_only`` is set:
    such a filter must reject the NULLs of unmatched crash rows (for example
    ``injury_classification IS NOT NULL``), so only matched rows are counted.
    """
    keys = list(keys)
    if isinstance(fact, DataFrame):
        df = _apply(fact, derive)
        if where is not None:
            df = df.where(where)
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))

    k = fact.key
    person_cols = set(fact.person_columns)
    crash_keys = [c for c in keys if c not in person_cols]
    person_keys = [c for c in keys if c in person_cols]
    crash_side = _apply(fact.crashes, derive)
    people_side = _apply(fact.people, derive)
    if where is not None:
        if matched_only:
            people_side = people_side.where(where)
        else:
            crash_side = crash_side.where(where)

    crash_counts = crash_side.groupBy(k, *crash_keys).agg(F.count(F.lit(1)).alias("_c"))
    people_counts = (
        people_side.where(F.col(k).isNotNull())
        .groupBy(k, *person_keys)
        .agg(F.count(F.lit(1)).alias("_p"))
    )
    how = "inner" if matched_only else "left"
    joined = crash_counts.join(people_counts, k, how)
    weight = F.col("_c") * F.coalesce(F.col("_p"), F.lit(1))
    return joined.groupBy(*keys).agg(F.sum(weight).cast("bigint").alias(count_name))


# Rows that one step of an expansion makes from one counted row.
REPEAT_CHUNK = 4096


def numbered_repeats(counted: DataFrame, count: str, number: str) -> DataFrame:
    """Each row of ``counted`` as often as its ``count`` says, numbered from 0 in the column ``number``.

    Rows are expanded in chunks that are spread over the cluster, so one row
    that stands for a third of all rows does not land in one task.
    """
    chunk = F.lit(REPEAT_CHUNK).cast("bigint")
    chunks = F.sequence(F.lit(0).cast("bigint"), F.floor((F.col(count) - 1) / chunk).cast("bigint"))
    others = [c for c in counted.columns if c != count]
    spread = counted.where(F.col(count) > 0).select("*", F.explode(chunks).alias("_chunk")).repartition(*others, "_chunk")
    start = F.col("_chunk") * chunk
    size = F.least(chunk, F.col(count) - start)
    return spread.select(*others, F.explode(F.sequence(start, start + size - 1)).alias(number))


def fact_rows(fact: FactLike) -> DataFrame:
    return fact if isinstance(fact, DataFrame) else fact.rows()


def crash_rows(fact: FactLike) -> DataFrame:
    """Rows that carry every crash row at least once (the crash side, or the fact itself)."""
    return fact if isinstance(fact, DataFrame) else fact.crashes
