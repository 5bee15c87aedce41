"""How many crashes of recent months are still to be reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_number(date: Column) -> Column:
    """Months since the start of year 0."""
    return F.year(date) * 12 + F.month(date) - 1


def expected_crashes_by_month(reports: DataFrame) -> DataFrame:
    """Crashes reported so far per crash month, and how many to expect in the end (the chain-ladder method).

    ``reports`` has one row per crash with the dates ``crashed`` and ``arrived``; rows
    that lack one, or arrive in a month before the crash, are left out. How much
    months grew from one month of delay to the next, where that is already known,
    tells how much the recent ones will grow. All but the first count works on months.
    """
    crashed, arrived = month_number(F.col("crashed")), month_number(F.col("arrived"))
    counts = reports.select(crashed.alias("month"), (arrived - crashed).alias("delay")).where("delay >= 0").groupBy("month", "delay").agg(
        F.count("*").alias("crashes")
    ).checkpoint()
    latest = counts.agg(F.max(F.col("month") + F.col("delay"))).first()[0] or 0

    known = counts.groupBy("month").agg(F.sum("crashes").alias("num_arrived")).withColumn("age", F.lit(latest) - F.col("month"))
    steps = known.select("month", F.explode(F.sequence(F.lit(0), "age")).alias("delay")).join(counts, ["month", "delay"], "left")
    so_far = F.sum(F.coalesce("crashes", F.lit(0))).over(Window.partitionBy("month").orderBy("delay"))
    grown = steps.select("delay", so_far.alias("after"), (so_far - F.coalesce("crashes", F.lit(0))).alias("before"))
    growth = grown.where("delay > 0").groupBy("delay").agg(F.sum("after").alias("after"), F.sum("before").alias("before"))

    # One row per month of delay. A month's factor is the growth over all delays beyond its age.
    factor, factors = 1.0, []
    for row in sorted(growth.collect(), key=lambda row: -row["delay"]):
        factors.append((row["delay"], factor))
        factor *= row["after"] / row["before"] if row["before"] else 1.0
    factors.append((0, factor))
    factors = reports.sparkSession.createDataFrame(factors, "age int, factor double")
    expected = F.col("num_arrived") * F.col("factor")
    return known.join(factors, "age").select(
        F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("crash_month"),
        "num_arrived", expected.alias("num_expected"), (F.col("num_arrived") / expected).alias("share_arrived"),
    )
