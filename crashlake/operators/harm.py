"""Where people are killed or seriously injured, and whether the reported numbers hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlake.functions.parsing import blank_to_null, label_or_sentinel
from crashlake.layout import JOIN_KEY, NO_DATA

# Injury classes of people, and the field of a crash that reports how many there are.
REPORTED_FIELDS = {
    "FATAL": "injuries_fatal",
    "INCAPACITATING INJURY": "injuries_incapacitating",
    "NONINCAPACITATING INJURY": "injuries_non_incapacitating",
    "REPORTED, NOT EVIDENT": "injuries_reported_not_evident",
    "NO INDICATION OF INJURY": "injuries_no_indication",
}


def reported_count(field: str) -> Column:
    """A reported number of people: one to nine digits, anything else is NULL."""
    return F.when(F.col(field).rlike(r"^[0-9]{1,9}\z"), F.col(field).try_cast("long"))


def high_injury_streets(staging: DataFrame) -> DataFrame:
    """The fewest streets that together hold half of all killed and incapacitated people, worst first.

    Documents of one crash on one street count once, with the largest number
    among them; a document without a crash key is a crash of its own. The ranking
    is dealt over the cluster by ranges; each range adds the sums of those before it.
    """
    harm = sum((F.coalesce(reported_count(REPORTED_FIELDS[c]), F.lit(0)) for c in ("FATAL", "INCAPACITATING INJURY")), F.lit(0))
    own = F.when(blank_to_null(JOIN_KEY).isNull(), F.col("doc_id"))
    crashes = staging.where(blank_to_null("street_name").isNotNull()).select(
        "street_name", blank_to_null(JOIN_KEY).alias("crash"), own.alias("own"), harm.alias("harm")
    ).where("harm > 0").groupBy("street_name", "crash", "own").agg(F.max("harm").alias("harm"))
    streets = crashes.groupBy("street_name").agg(F.sum("harm").alias("severe_injuries"), F.count("*").alias("severe_crashes"))

    order = [F.desc("severe_injuries"), F.asc("street_name")]
    ranked = streets.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()
    ranges = ranked.groupBy("range").agg(F.count("*").alias("n"), F.sum("severe_injuries").alias("harm")).orderBy("range").collect()
    before, rank, total = [], 0, 0
    for row in ranges:  # one per partition
        before.append((row["range"], rank, total))
        rank, total = rank + row["n"], total + row["harm"]
    offsets = staging.sparkSession.createDataFrame(before, "range int, ranks_before long, harm_before long")
    inside = Window.partitionBy("range").orderBy(*order)
    running = F.col("harm_before") + F.sum("severe_injuries").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    placed = ranked.join(F.broadcast(offsets), "range").select(
        "street_name", (F.col("ranks_before") + F.row_number().over(inside)).alias("street_rank"),
        "severe_injuries", "severe_crashes", running.alias("running"),
    )
    head = placed.where(2 * (F.col("running") - F.col("severe_injuries")) < total)
    return head.select(
        "street_name", "street_rank", "severe_injuries", "severe_crashes",
        (F.col("running") / F.lit(max(total, 1))).alias("cumulative_share"),
    )


def injury_count_reconciliation(staging: DataFrame, people: DataFrame) -> DataFrame:
    """Documents and injury classes whose reported number of people differs from the people delivered.

    People count once however often they are delivered, so rows are reduced to
    distinct people before they meet by crash, which also shrinks a crash with very
    many rows. Crashes without people are left out.
    """
    people = people.where(blank_to_null(JOIN_KEY).isNotNull())
    distinct = people.select(JOIN_KEY, "injury_classification", "person_id").distinct()
    counted = distinct.groupBy(JOIN_KEY).agg(*[
        F.count_if((F.col("injury_classification") == name) & F.col("person_id").isNotNull()).alias(field)
        for name, field in REPORTED_FIELDS.items()
    ])
    reports = staging.select("doc_id", JOIN_KEY, *[reported_count(f).alias(f"reported_{f}") for f in REPORTED_FIELDS.values()])
    classes = F.explode(F.array(*[
        F.struct(F.lit(name).alias("injury_class"), F.col(f"reported_{field}").alias("reported"), F.col(field).alias("counted"))
        for name, field in REPORTED_FIELDS.items()
    ]))
    compared = reports.join(counted, JOIN_KEY).select("doc_id", classes.alias("c"), JOIN_KEY)
    return compared.where(~F.col("c.reported").eqNullSafe(F.col("c.counted"))).select(
        "doc_id", "c.injury_class", JOIN_KEY, "c.reported", "c.counted"
    )


def is_severe(injury: str = "injury_classification") -> Column:
    """Whether a person was killed or incapacitated."""
    return F.coalesce(F.col(injury).isin("FATAL", "INCAPACITATING INJURY"), F.lit(False))


NO_EQUIPMENT = "NONE PRESENT"


def safety_equipment_effect(people: DataFrame) -> DataFrame:
    """How each safety equipment changes the risk of severe injury, against people without any in the same crash.

    Comparing within crashes keeps apart what the equipment does and how bad the
    crashes are in which it is worn. The risk ratio is that of Mantel and Haenszel,
    with the standard error of its logarithm by Greenland and Robins. People are
    counted per crash and equipment first, so a crash with very many people is small.
    """
    named = [blank_to_null(c).isNotNull() for c in (JOIN_KEY, "injury_classification", "safety_equipment")]
    riders = people.where(F.col("person_type").isin("DRIVER", "PASSENGER") & named[0] & named[1] & named[2])
    counts = riders.groupBy(JOIN_KEY, "safety_equipment").agg(
        F.count("*").alias("n1"), F.count_if(is_severe()).alias("a")
    )
    same_crash = Window.partitionBy(JOIN_KEY)
    bare = F.col("safety_equipment") == NO_EQUIPMENT
    strata = counts.select(
        "*", F.max(F.when(bare, F.col("n1"))).over(same_crash).alias("n0"), F.max(F.when(bare, F.col("a"))).over(same_crash).alias("b")
    ).where(~bare & F.col("n0").isNotNull()).withColumn("n", F.col("n0") + F.col("n1"))
    sums = strata.groupBy("safety_equipment").agg(
        F.count("*").alias("num_crashes"), F.sum("n1").alias("num_people"), F.sum("a").alias("num_severe"),
        F.sum(F.expr("a * n0 / n")).alias("r"), F.sum(F.expr("b * n1 / n")).alias("s"),
        F.sum(F.expr("(double(a) * n1 * (n0 - b) + double(b) * n0 * (n1 - a)) / (double(n) * n)")).alias("spread"),
    )
    return sums.select(
        "safety_equipment", "num_crashes", "num_people", "num_severe",
        F.expr("CASE WHEN s > 0 THEN r / s END").alias("risk_ratio"),
        F.expr("CASE WHEN r > 0 AND s > 0 THEN sqrt(spread / (r * s)) END").alias("log_error"),
    )


def passenger_harm_by_driver(people: DataFrame) -> DataFrame:
    """Passengers, and those severely injured, by what stands on their own driver's row.

    Passengers of vehicles without a driver's row have nulls there. A vehicle is
    reduced to two numbers and its distinct drivers' rows before both meet, and
    people delivered again don't count again.
    """
    vehicle = [JOIN_KEY, "vehicle_id"]
    fields = ["driver_action", "physical_condition", "cell_phone_use"]
    riding = people.where(blank_to_null(JOIN_KEY).isNotNull() & blank_to_null("vehicle_id").isNotNull())
    passengers = riding.where((F.col("person_type") == "PASSENGER") & F.col("person_id").isNotNull())
    harmed = passengers.groupBy(*vehicle, "person_id").agg(F.max(is_severe()).alias("severe")).groupBy(*vehicle).agg(
        F.count("*").alias("passengers"), F.count_if("severe").alias("severe")
    )
    drivers = riding.where(F.col("person_type") == "DRIVER").select(
        *vehicle, *[label_or_sentinel(c, NO_DATA).alias(c) for c in fields]
    ).distinct()
    return harmed.join(drivers, vehicle, "left").groupBy(*fields).agg(
        F.sum("passengers").alias("num_passengers"), F.sum("severe").alias("num_severe")
    )
