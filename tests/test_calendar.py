"""Billing calendar on worked dates, independent of the session time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from simwatch.functions import calendar as cal

D = dt.date
# day, file day, previous close, month-to-date days, oldest cycle file day, cycle file days,
# cycle start UTC text, cycle end UTC text
CASES = [
    (D(2018, 2, 1), D(2018, 2, 2), D(2018, 1, 26), 1, D(2018, 1, 27), 7, "20180126160000", "20180201160000"),
    (D(2018, 3, 5), D(2018, 3, 6), D(2018, 2, 26), 5, D(2018, 2, 27), 8, "20180226160000", "20180305160000"),
    (D(2018, 3, 26), D(2018, 3, 27), D(2018, 2, 26), 26, D(2018, 2, 27), 29, "20180226160000", "20180326160000"),
    (D(2018, 3, 27), D(2018, 3, 28), D(2018, 3, 26), 27, D(2018, 3, 27), 2, "20180326160000", "20180327160000"),
    (D(2018, 3, 30), D(2018, 3, 31), D(2018, 3, 26), 30, D(2018, 3, 27), 5, "20180326160000", "20180330160000"),
    (D(2018, 3, 31), D(2018, 4, 1), D(2018, 3, 26), 31, D(2018, 3, 27), 6, "20180326160000", "20180331160000"),
    (D(2018, 1, 1), D(2018, 1, 2), D(2017, 12, 26), 1, D(2017, 12, 27), 7, "20171226160000", "20180101160000"),
    (D(2024, 2, 29), D(2024, 3, 1), D(2024, 2, 26), 29, D(2024, 2, 27), 4, "20240226160000", "20240229160000"),
]


@pytest.mark.parametrize("tz", ["UTC", "America/New_York"])
def test_worked_dates(spark, tz):
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame([(c[0],) for c in CASES], "day date")
        start, end = cal.cycle_utc_bounds("day")
        rows = df.select(
            "day", cal.file_day("day").alias("fd"), cal.previous_cycle_close("day").alias("pc"),
            F.size(cal.month_to_date_days("day")).alias("mtd"),
            F.array_min(cal.cycle_file_days("day")).alias("oldest"), F.size(cal.cycle_file_days("day")).alias("n"),
            F.date_format(start, cal.UTC_TEXT_PATTERN).alias("s"), F.date_format(end, cal.UTC_TEXT_PATTERN).alias("e"),
        ).collect()
        got = {r["day"]: tuple(r)[1:] for r in rows}
        for c in CASES:
            assert got[c[0]] == c[1:]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_legacy_day31_rule(spark):
    df = spark.createDataFrame([(D(2018, 3, 31),)], "day date")
    r = df.select(cal.previous_cycle_close("day", legacy_day31=True).alias("pc"),
                  F.size(cal.cycle_file_days("day", legacy_day31=True)).alias("n")).first()
    assert (r["pc"], r["n"]) == (D(2018, 2, 26), 34)


def test_strict_day_and_timestamp_parsing(spark):
    df = spark.createDataFrame([("20180230", "20240310023000"), ("20240229", "2024031002300x")], "d string, t string")
    rows = df.select(cal.parse_day("d").alias("d"), cal.parse_utc("t").alias("t")).collect()
    assert rows[0]["d"] is None and rows[1]["d"] == D(2024, 2, 29)
    assert rows[0]["t"] == dt.datetime(2024, 3, 10, 2, 30) and rows[1]["t"] is None
