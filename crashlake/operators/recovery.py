"""Finding what exports got wrong or left out: the crash of a person, the place of a crash."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlake.functions.parsing import blank_to_null, numeric_or_sentinel
from crashlake.layout import JOIN_KEY, MISSING_NUMBER


def _loose_key(key: str = JOIN_KEY) -> Column:
    """A crash key without the spaces around it and with A-Z lower-cased; NULL if nothing is left."""
    return blank_to_null(F.translate(F.trim(F.col(key)), string.ascii_uppercase, string.ascii_lowercase))


def _only_crash(rows: DataFrame, *by: Column | str) -> DataFrame:
    """The crash key of each group that has exactly one distinct key, as ``found``."""
    ends = rows.groupBy(*by).agg(F.min(JOIN_KEY).alias("found"), F.max(JOIN_KEY).alias("_last"))
    return ends.where(F.col("found") == F.col("_last")).drop("_last")


def recover_unmatched_people(people: DataFrame, crashes: DataFrame) -> DataFrame:
    """People whose crash key fits no crash, with the crash that they probably belong to.

    First the only crash whose key differs just in case and outer spaces; else the
    only crash of people who match and share vehicle and time with them. Both are
    looked up in tables with one row per key. A row delivered again counts once.
    """
    keys = crashes.where(blank_to_null(JOIN_KEY).isNotNull()).select(JOIN_KEY).distinct()
    people = people.select("source_file", "line_no", "person_id", JOIN_KEY, "vehicle_id", "crash_date")
    by_key = _only_crash(keys, _loose_key().alias("_key")).withColumnRenamed("found", "_by_key")
    in_vehicle = people.where(blank_to_null("vehicle_id").isNotNull())
    by_vehicle = _only_crash(in_vehicle.join(keys, JOIN_KEY, "left_semi"), "vehicle_id", "crash_date")
    lost = people.join(keys, JOIN_KEY, "left_anti").dropDuplicates(["source_file", "line_no"]).withColumn("_key", _loose_key())
    found = lost.join(by_key, "_key", "left").join(by_vehicle, ["vehicle_id", "crash_date"], "left")
    evidence = F.when(F.col("_by_key").isNotNull(), "key").when(F.col("found").isNotNull(), "vehicle")
    return found.select(
        "source_file", "line_no", "person_id", F.coalesce("_by_key", "found").alias("found_crash"), evidence.alias("evidence")
    )


def restore_missing_coordinates(staging: DataFrame) -> DataFrame:
    """Likely coordinates of crashes that have none, from other crashes on the same street.

    A house is a street, its direction and a number. A crash gets the mean point of
    its own house, or one between the nearest houses with points on either side. Only
    houses are ordered along a street, not crashes, so a busy street stays small.
    """
    number = F.when(F.col("street_no").rlike(r"^[0-9]{1,9}\z") & blank_to_null("street_name").isNotNull(), F.col("street_no").try_cast("long"))
    docs = staging.select(
        "doc_id", "street_name", "street_direction", number.alias("number"),
        *[numeric_or_sentinel(c, MISSING_NUMBER).alias(c) for c in ("latitude", "longitude")],
    )
    placed = ~F.col("latitude").isin(0, -1) & ~F.col("longitude").isin(0, -1) & (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)

    mean = {c: F.avg(F.when(placed, F.col(c))).alias(c) for c in ("latitude", "longitude")}
    houses = docs.where("number IS NOT NULL").groupBy("street_name", "street_direction", "number").agg(
        *mean.values(), F.max(~placed).alias("asked")
    ).withColumn("point", F.when(F.col("latitude").isNotNull(), F.struct("number", "latitude", "longitude")))
    street = Window.partitionBy("street_name", "street_direction")
    near = houses.select(
        "street_name", "street_direction", "number", "asked",
        F.last("point", ignorenulls=True).over(street.orderBy("number")).alias("low"),
        F.last("point", ignorenulls=True).over(street.orderBy(F.desc("number"))).alias("high"),
    ).where("asked")

    share = F.expr("(number - low.number) / (high.number - low.number)")

    def between(c: str) -> Column:
        low, high = F.col(f"low.{c}"), F.col(f"high.{c}")
        return F.when(F.col("low.number") < F.col("high.number"), low + (high - low) * share).otherwise(F.coalesce(low, high))

    gap = F.least(F.col("number") - F.col("low.number"), F.col("high.number") - F.col("number"))  # leaves out nulls
    points = near.select(
        F.struct("street_name", "street_direction", "number").alias("house"),
        between("latitude").alias("latitude"), between("longitude").alias("longitude"), gap.alias("number_gap"),
    )
    unplaced = docs.where(~placed).select("doc_id", F.when(F.col("number").isNotNull(), F.struct("street_name", "street_direction", "number")).alias("house"))
    return unplaced.join(points, "house", "left").select("doc_id", "latitude", "longitude", "number_gap")
