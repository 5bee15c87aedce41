"""Scalar parsing rules, checked value by value against a plain-Python statement of each rule."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from crashlake.functions import (
    iso_local_timestamp,
    label_or_sentinel,
    numeric_or_null,
    strict_us_timestamp,
    truncated_int_or_sentinel,
)

NUMERIC_TEXTS = [
    "34", " 34", "34 ", "34.0", "3e1", "-1", "+7", "7.9", "-7.9", ".5", "5.", "1E+2", "0",
    "", None, "NaN", "nan", "n/a", "1d", "1f", "0x1p3", "UNKNOWN", "inf", "Infinity", "1 2", "--1", "1e",
    " 34", "2147483648", "-2147483649", "2147483647.9",
]


def _python_number(s):
    if s is None or not re.fullmatch(r"[ \t\n\x0b\f\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n\x0b\f\r]*", s):
        return None
    return float(s)


def _python_hour(s):
    v = _python_number(s)
    if v is None or math.isinf(v):
        return -1
    t = int(v)
    return t if -(2**31) <= t < 2**31 else -1


@pytest.fixture(params=["true", "false"], ids=["ansi", "no-ansi"])
def ansi(spark, request):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", previous)


def test_numbers_and_hours(spark, ansi):
    df = spark.createDataFrame([(s,) for s in NUMERIC_TEXTS], "s string")
    got = df.select(
        "s", numeric_or_null("s").alias("n"), truncated_int_or_sentinel("s").alias("h")
    ).collect()
    for r in got:
        assert r["n"] == _python_number(r["s"]), r["s"]
        assert r["h"] == _python_hour(r["s"]), r["s"]


ISO_CASES = {
    "2024-01-01T00:00:00": dt.datetime(2024, 1, 1),
    "2024-01-01T10:15:30.000": dt.datetime(2024, 1, 1, 10, 15, 30),
    "2024-01-01 10:15:30": dt.datetime(2024, 1, 1, 10, 15, 30),
    "2024-01-01T10:15": dt.datetime(2024, 1, 1, 10, 15),
    "2024-01-01": dt.datetime(2024, 1, 1),
    "2024-03-10T02:30:00": dt.datetime(2024, 3, 10, 2, 30),
    "2024-01-01T10:15:30.1234567": dt.datetime(2024, 1, 1, 10, 15, 30, 123456),
    "2024-02-29T00:00:00": dt.datetime(2024, 2, 29),
    "2024-02-30T10:00:00.000": None,
    "2023-02-29": None,
    "2024-13-01": None,
    "2024-01-01T24:00:00": None,
    "2024-01-01T10:60:00": None,
    "2024-01-01T10:00:60": None,
    "2024-01-01  10:00:00": None,
    "2024-1-1": None,
    "2024-01-01T10:00:00Z": None,
    "2024-01-01T10:00:00.": None,
    "UNKNOWN": None,
    "": None,
    None: None,
}


def test_iso_local_timestamps(spark, ansi):
    df = spark.createDataFrame([(k,) for k in ISO_CASES], "s string")
    for r in df.select("s", iso_local_timestamp("s").alias("t")).collect():
        assert r["t"] == ISO_CASES[r["s"]], r["s"]


US_CASES = {
    "01/31/2024 05:30:00 PM": dt.datetime(2024, 1, 31, 17, 30),
    "2/5/2024 5:30:00 PM": dt.datetime(2024, 2, 5, 17, 30),
    "2/5/2024 5:3:7 AM": dt.datetime(2024, 2, 5, 5, 3, 7),
    "01/01/2024 12:00:00 AM": dt.datetime(2024, 1, 1, 0, 0),
    "01/01/2024 12:00:00 PM": dt.datetime(2024, 1, 1, 12, 0),
    "03/10/2024 02:30:00 AM": dt.datetime(2024, 3, 10, 2, 30),
    "02/29/2024 11:59:59 PM": dt.datetime(2024, 2, 29, 23, 59, 59),
    "01/02/2024 13:00:00 PM": None,
    "01/02/2024 00:30:00 AM": None,
    "02/30/2024 10:00:00 AM": None,
    "13/01/2024 10:00:00 AM": None,
    "01/01/2024 10:60:00 AM": None,
    "01/01/2024 10:00:60 AM": None,
    "01/01/2024 10:00:00 am": None,
    "01/01/24 10:00:00 AM": None,
    "001/01/2024 10:00:00 AM": None,
    "01/01/2024 10:00 AM": None,
    "01/01/2024 10:00:00 AM ": None,
    "2024-01-01 10:00:00": None,
    "": None,
    None: None,
}


def test_strict_us_timestamps(spark, ansi):
    df = spark.createDataFrame([(k,) for k in US_CASES], "s string")
    for r in df.select("s", strict_us_timestamp("s").alias("t")).collect():
        assert r["t"] == US_CASES[r["s"]], r["s"]


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago"])
def test_timestamps_do_not_depend_on_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("03/10/2024 02:30:00 AM", "2024-03-10T02:30:00")], "u string, i string")
        r = df.select(strict_us_timestamp("u").alias("u"), iso_local_timestamp("i").alias("i")).first()
        assert r["u"] == dt.datetime(2024, 3, 10, 2, 30) == r["i"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_labels_keep_text_and_fill_blanks(spark):
    df = spark.createDataFrame([("CLEAR",), ("clear ",), ("",), (None,), ("CLEAR ",), (" ",)], "s string")
    got = [r[0] for r in df.select(label_or_sentinel("s", "No Data")).collect()]
    assert got == ["CLEAR", "clear ", "No Data", "No Data", "CLEAR ", " "]


def test_parsers_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("1",)], "s string").select(
        numeric_or_null("s"), iso_local_timestamp("s"), strict_us_timestamp("s"), F.col("s")
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
