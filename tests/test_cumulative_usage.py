"""Cycle-to-date totals by hand, across the change of billing cycle, and how often the feeds are read."""

import datetime as dt

from local_spark import data_dir
from simwatch.plans import reports
from simwatch.sources.layouts import MEASURES


def test_totals_hold_until_the_cycle_ends(spark):
    # Records made up for the test: (logical day, received, amount); local time is eight hours ahead.
    records = [(24, dt.datetime(2024, 3, 24, 1), 5), (26, dt.datetime(2024, 3, 26, 1), 7), (27, dt.datetime(2024, 3, 27, 1), 11)]
    rows = [("A1", "C1", dt.date(2024, 3, day), at, *[amount] * len(MEASURES)) for day, at, amount in records]
    usage = spark.createDataFrame(rows, "account_id string, iccid string, day date, received_at timestamp_ntz, "
                                  + ", ".join(f"{m} bigint" for m in MEASURES))
    days = spark.createDataFrame([(dt.date(2024, 3, d),) for d in range(22, 30) if d != 25], "day date")
    found = {r.as_of_day.day: r.data_total for r in reports.cumulative_totals(usage, days).collect()}
    assert found == {24: 5, 26: 12, 27: 11, 28: 11, 29: 11}


def test_each_feed_is_parsed_once(spark):
    plan = reports.cumulative_usage(spark, data_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation [file_name" in line for line in plan.splitlines()) == 4
