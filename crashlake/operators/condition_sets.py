"""Combinations of conditions under which people are hurt more, or less, than usual."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.layout import NO_DATA
from crashlake.operators.relational import FactLike, grouped_counts
from crashlake.operators.reports import SEVERE_INJURIES

CONDITIONS = (
    "weather_condition", "lighting_condition", "prim_contributory_cause", "safety_equipment", "airbag_deployed",
    "driver_action", "physical_condition", "cell_phone_use",
)


def severe_injury_condition_sets(
    fact: FactLike, conditions: Sequence[str] = CONDITIONS, least_percent: int = 1, severe: Sequence[str] = SEVERE_INJURIES
) -> DataFrame:
    """Every set of conditions that holds for at least ``least_percent`` of people with a known injury class.

    A set fixes one value in some of the columns and leaves the others null.
    ``lift`` compares the share of severely injured people under the set with that
    among all people; it is null if nobody is severely injured.

    People are counted once per combination of all columns. A value that is too
    rare by itself can't be part of a frequent set, so it is dropped first (at most
    100 / ``least_percent`` values per column remain). The sets are then counted
    from the few combinations that are left.
    """
    known = F.col("injury_classification").isNotNull() & (F.col("injury_classification") != NO_DATA)
    keys = [*conditions, "injury_classification"]
    counts = grouped_counts(fact, keys, "people", where=known, matched_only=True)
    is_severe = F.col("injury_classification").isin(*severe)
    totals = [
        F.sum("people").alias("num_people"),
        F.sum(F.when(is_severe, F.col("people")).otherwise(0)).alias("num_severe"),
    ]
    combinations = counts.groupBy(*[F.nullif(c, F.lit(NO_DATA)).alias(c) for c in conditions]).agg(*totals).checkpoint()
    n_people, n_severe = combinations.agg(F.sum("num_people"), F.sum("num_severe")).first()
    least = F.lit(n_people or 0) * least_percent

    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in conditions]))
    frequent = combinations.select(values.alias("v"), "num_people").groupBy("v.column", "v.value").agg(
        F.sum("num_people").alias("n")
    ).where((100 * F.col("n") >= least) & F.col("value").isNotNull()).collect()
    kept = {c: [row["value"] for row in frequent if row["column"] == c] for c in conditions}

    def sums(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*conditions).agg(F.sum("num_people").alias("num_people"), F.sum("num_severe").alias("num_severe"))

    known_values = [F.when(F.col(c).isin(kept[c]), F.col(c)).alias(c) for c in conditions]
    combinations = sums(combinations.select(*known_values, "num_people", "num_severe"))
    # A subset is a number whose bits say which of the non-null columns it fixes.
    filled = sum((F.when(F.col(c).isNotNull(), 1 << k).otherwise(0) for k, c in enumerate(conditions)), F.lit(0))
    subsets = F.filter(F.sequence(F.lit(1), F.lit((1 << len(conditions)) - 1)), lambda s: s.bitwiseAND(F.col("filled")) == s)
    chosen = combinations.withColumn("filled", filled).withColumn("subset", F.explode(subsets))
    fixed = [F.when(F.col("subset").bitwiseAND(1 << k) != 0, F.col(c)).alias(c) for k, c in enumerate(conditions)]
    sets = sums(chosen.select(*fixed, "num_people", "num_severe")).where(100 * F.col("num_people") >= least)
    usual = F.lit(n_severe / n_people if n_severe else None).cast("double")
    return sets.withColumn("lift", F.col("num_severe") / F.col("num_people") / usual)
