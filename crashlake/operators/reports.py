"""Reports over the incident fact table.

Every report takes the fact table either as a DataFrame (for example the
stored table) or as a :class:`~crashlake.operators.relational.SplitFact`,
in which case counts are computed by eager aggregation without forming the
join's rows. Count reports count fact rows: a crash with three people counts
three times, a crash without people once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlake.layout import MISSING_NUMBER, UNKNOWN_LABEL
from crashlake.operators.relational import FactLike, crash_rows, grouped_counts, numbered_repeats

# Columns by which the count reports group the fact rows.
COUNTED_COLUMNS = (
    "crash_hour", "weather_condition", "lighting_condition", "prim_contributory_cause", "driver_action",
    "physical_condition", "cell_phone_use", "latitude", "longitude", "location",
)


def sorted_small(df: DataFrame, *order) -> DataFrame:
    """Order a report whose rows are bounded by category or hour cardinality.

    The aggregation before it stays parallel; only its small result moves to
    one partition to be sorted, which avoids the sampling pass of a
    range-partitioned sort. Reports whose size grows with the data (one row
    per distinct point) use a global ``orderBy`` instead.
    """
    return df.repartition(1).sortWithinPartitions(*order)


def _hour_as_key(c):
    return F.coalesce(c, F.lit(MISSING_NUMBER))


def report_by_hour(fact: FactLike) -> DataFrame:
    """Fact rows per crash hour; a NULL hour is grouped as -1."""
    counts = grouped_counts(fact, ["crash_hour"], "num_crashes", derive={"crash_hour": _hour_as_key})
    return sorted_small(counts, "crash_hour")


def report_by_hour_distinct_crashes(fact: FactLike) -> DataFrame:
    """Per crash hour: distinct non-null crash_record_id values and fact rows.

    Every crash row appears in the fact table at least once, so distinct
    crashes are counted on the crash side alone.
    """
    rows = grouped_counts(fact, ["crash_hour"], "num_rows", derive={"crash_hour": _hour_as_key})
    crashes = crash_rows(fact).groupBy(_hour_as_key(F.col("crash_hour")).alias("crash_hour")).agg(
        F.count_distinct("crash_record_id").alias("num_crashes")
    )
    return crashes.join(rows, "crash_hour").select(
        "crash_hour", F.col("num_crashes").cast("bigint"), F.col("num_rows").cast("bigint")
    ).transform(lambda df: sorted_small(df, "crash_hour"))


def report_by_weekday_hour(fact: FactLike) -> DataFrame:
    """Fact rows per day of week (1 = Sunday to 7 = Saturday, from the parsed crash date) and hour.

    A NULL crash date forms its own day group; a NULL hour is grouped as -1.
    """
    derive = {"crash_hour": _hour_as_key}
    if isinstance(fact, DataFrame):
        fact = fact.withColumn("day_of_week", F.dayofweek("crash_date"))
    else:
        fact = type(fact)(fact.crashes.withColumn("day_of_week", F.dayofweek("crash_date")), fact.people, fact.key)
    counts = grouped_counts(fact, ["day_of_week", "crash_hour"], "num_rows", derive=derive)
    return sorted_small(counts, F.asc_nulls_last("day_of_week"), "crash_hour")


def approx_distinct_crashes_by_hour(fact: FactLike, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct crashes per hour (HyperLogLog++, relative standard deviation ``rsd``)."""
    return (
        crash_rows(fact)
        .groupBy(_hour_as_key(F.col("crash_hour")).alias("crash_hour"))
        .agg(F.approx_count_distinct("crash_record_id", rsd).cast("bigint").alias("approx_crashes"))
        .transform(lambda df: sorted_small(df, "crash_hour"))
    )


def _injured_people(age_known: bool = False):
    cond = F.col("injury_classification").isNotNull()
    if age_known:
        cond = cond & F.col("sex").isin("M", "F") & F.col("age").isNotNull() & (
            F.col("age") != F.lit(float(MISSING_NUMBER))
        )
    return cond


def report_age_sex_injury(fact: FactLike) -> DataFrame:
    """Cases per (age, sex, injury class) for people with sex 'M' or 'F' and a known age."""
    counts = grouped_counts(
        fact,
        ["age", "sex", "injury_classification"],
        "cases",
        where=_injured_people(age_known=True),
        matched_only=True,
    )
    return sorted_small(counts, "age", "sex", "injury_classification")


def age_values_by_sex(fact: FactLike) -> DataFrame:
    """Distinct ages present per sex in the age, sex and injury report."""
    return sorted_small(report_age_sex_injury(fact).select("sex", "age").distinct(), "sex", "age")


def report_safety(fact: FactLike) -> DataFrame:
    """Cases per (safety equipment, airbag state, injury class) over matched people."""
    counts = grouped_counts(
        fact,
        ["safety_equipment", "airbag_deployed", "injury_classification"],
        "cases",
        where=_injured_people(),
        matched_only=True,
    )
    return sorted_small(counts, "safety_equipment", "airbag_deployed", "injury_classification")


def report_safety_stacked(fact: FactLike) -> DataFrame:
    """Bar heights of the safety chart: cases per (safety equipment, airbag state) over all injury classes."""
    counts = grouped_counts(
        fact,
        ["safety_equipment", "airbag_deployed"],
        "cases",
        where=_injured_people(),
        matched_only=True,
    )
    return sorted_small(counts, "safety_equipment", "airbag_deployed")


def report_environment(fact: FactLike) -> DataFrame:
    """Fact rows per (weather, lighting) exactly as stored."""
    counts = grouped_counts(fact, ["weather_condition", "lighting_condition"], "num_crashes")
    return sorted_small(counts, "weather_condition", "lighting_condition")


CAUSE_KEYS = ("prim_contributory_cause", "driver_action", "physical_condition")


def cause_counts(fact: FactLike) -> DataFrame:
    """Unordered rows of :func:`report_causes`, for reports built on top of it."""
    return grouped_counts(fact, list(CAUSE_KEYS), "num_cases")


def report_causes(fact: FactLike) -> DataFrame:
    """Fact rows per (primary cause, driver action, physical condition); NULL person columns form their own group."""
    return sorted_small(cause_counts(fact), *[F.asc_nulls_last(k) for k in CAUSE_KEYS])


def report_cause_frequency(causes: DataFrame) -> DataFrame:
    """Per non-null cause: action-condition combinations it appears with, and their summed cases."""
    return (
        causes.where(F.col("prim_contributory_cause").isNotNull())
        .groupBy("prim_contributory_cause")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("num_combinations"),
            F.sum("num_cases").cast("bigint").alias("num_cases"),
        )
        .transform(lambda df: sorted_small(df, F.desc("num_combinations"), F.asc("prim_contributory_cause")))
    )


def report_action_condition_pivot(causes: DataFrame) -> DataFrame:
    """Driver action by physical condition matrix of summed cases, in long form, empty cells 0.

    The result is the whole matrix: every action that occurs with every
    condition that occurs, however many there are.
    """
    known = causes.where(F.col("driver_action").isNotNull() & F.col("physical_condition").isNotNull())
    cells = known.groupBy("driver_action", "physical_condition").agg(F.sum("num_cases").alias("_cases"))
    actions, conditions = (known.select(c).distinct() for c in ("driver_action", "physical_condition"))
    matrix = actions.crossJoin(conditions).join(cells, ["driver_action", "physical_condition"], "left").select(
        "driver_action", "physical_condition", F.coalesce("_cases", F.lit(0)).cast("bigint").alias("num_cases")
    )
    return matrix.orderBy("driver_action", "physical_condition")


def report_cell_phone(fact: FactLike) -> DataFrame:
    """Fact rows per cell phone use; the NULL group (crashes without people) is renamed 'Unknown' last."""
    counts = grouped_counts(fact, ["cell_phone_use"], "num_cases")
    renamed = counts.select(
        F.coalesce(F.col("cell_phone_use"), F.lit(UNKNOWN_LABEL)).alias("cell_phone_use"),
        "num_cases",
        F.col("cell_phone_use").isNull().alias("_renamed"),
    )
    return sorted_small(renamed, "_renamed", "cell_phone_use").drop("_renamed")


def report_geo_points(fact: FactLike) -> DataFrame:
    """Coordinates and location of every fact row, repeats and sentinel points included.

    Rows of one point are alike, so they are counted first and repeated at the
    end; no person row takes part in a join.
    """
    point = ["latitude", "longitude", "location"]
    if isinstance(fact, DataFrame):
        return fact.select(*point)
    return numbered_repeats(grouped_counts(fact, point, "_rows"), "_rows", "_number").select(*point)


def report_geo_weighted(fact: FactLike) -> DataFrame:
    """One row per distinct (latitude, longitude, location) with its fact rows."""
    keys = ["latitude", "longitude", "location"]
    return grouped_counts(fact, keys, "num_rows").orderBy(*keys)


def top_locations(geo_weighted: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` points with the most fact rows, ranked; ties by latitude, longitude, location."""
    order = [F.desc("num_rows"), F.asc("latitude"), F.asc("longitude"), F.asc("location")]
    top = geo_weighted.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "latitude", "longitude", "location", "num_rows").sortWithinPartitions("rank")


def report_totals_check(fact: FactLike) -> DataFrame:
    """One row: the fact row count beside the total of each count report; all six agree on correct output."""
    parts = [
        ("fact_rows", grouped_counts(fact, [], "n").select(F.col("n").alias("v"))),
        ("by_hour", report_by_hour(fact).select(F.col("num_crashes").alias("v"))),
        ("environment", report_environment(fact).select(F.col("num_crashes").alias("v"))),
        ("causes", cause_counts(fact).select(F.col("num_cases").alias("v"))),
        ("cell_phone", report_cell_phone(fact).select(F.col("num_cases").alias("v"))),
        ("geo", report_geo_weighted(fact).select(F.col("num_rows").alias("v"))),
    ]
    tagged = None
    for name, df in parts:
        piece = df.select(F.lit(name).alias("name"), F.col("v").cast("bigint").alias("v"))
        tagged = piece if tagged is None else tagged.unionByName(piece)
    return tagged.agg(*[
        F.coalesce(F.sum(F.when(F.col("name") == name, F.col("v"))), F.lit(0)).cast("bigint").alias(name)
        for name, _ in parts
    ])


def split_by_value(report: DataFrame, column: str, values) -> dict:
    """One frame per value of ``column``, for example the age report per sex."""
    return {v: report.where(F.col(column) == F.lit(v)) for v in values}


def stacked_totals(report: DataFrame, x: str, y: str) -> DataFrame:
    """Heights of stacked bars: ``y`` summed over the stacked series for each ``x``."""
    return report.groupBy(x).agg(F.sum(y).cast("bigint").alias(y)).transform(lambda df: sorted_small(df, x))


# Injury classes counted as severe: killed or seriously injured.
SEVERE_INJURIES = ("FATAL", "INCAPACITATING INJURY")


def injury_severity_by_cause(fact: FactLike, severe=SEVERE_INJURIES) -> DataFrame:
    """Per primary cause: matched people, those severely injured, and their share.

    Causes are ranked by harm rather than by volume: highest severe share
    first, then most people, then cause.
    """
    counts = grouped_counts(
        fact,
        ["prim_contributory_cause", "injury_classification"],
        "_n",
        where=F.col("injury_classification").isNotNull(),
        matched_only=True,
    )
    is_severe = F.col("injury_classification").isin(*severe)
    per_cause = counts.groupBy("prim_contributory_cause").agg(
        F.sum("_n").cast("bigint").alias("people"),
        F.sum(F.when(is_severe, F.col("_n")).otherwise(F.lit(0))).cast("bigint").alias("severe"),
    )
    return sorted_small(
        per_cause.withColumn("severe_share", F.col("severe") / F.col("people")),
        F.desc("severe_share"), F.desc("people"), "prim_contributory_cause",
    )


def report_person_type_injury(fact: FactLike) -> DataFrame:
    """Person cases per person type (driver, passenger, pedestrian, ...) and injury class.

    The fact table must carry ``person_type`` beside the person columns.
    """
    counts = grouped_counts(
        fact,
        ["person_type", "injury_classification"],
        "cases",
        where=F.col("injury_classification").isNotNull(),
        matched_only=True,
    )
    return sorted_small(counts, "person_type", "injury_classification")
