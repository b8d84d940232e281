"""Panels of chosen windows agree with the single-week and sliding-window builders."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from local_spark import data_dir
from simwatch.operators.panel import panel_columns, sliding_panels, weekly_panel, window_panels
from simwatch.plans.feeds import read_typed_feeds
from simwatch.plans.profiles import both_profiles

W1, W2 = dt.date(2024, 3, 22), dt.date(2024, 3, 29)


def _bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_window_panels_match_weekly_and_sliding(spark):
    profiles = both_profiles(read_typed_feeds(spark, data_dir("sf0.01"))).checkpoint()
    cols = ["window_start", "cohort", *panel_columns()]
    chosen = window_panels(profiles, [W1, W2])
    single = weekly_panel(profiles, W1).withColumn("window_start", F.lit(W1).cast("date"))
    assert _bag(chosen.where(F.col("window_start") == F.lit(W1)), cols) == _bag(single, cols)
    sliding = sliding_panels(profiles, W1, W2).where(F.col("window_start").isin(W1, W2))
    assert _bag(chosen, cols) == _bag(sliding, cols)
    assert {r["window_start"] for r in chosen.select("window_start").distinct().collect()} <= {W1, W2}


def test_overlapping_windows_see_shared_days(spark):
    # Made-up profile rows: card c1 on 8 consecutive days, so both overlapping windows hold it.
    rows = [("normal", W1 + dt.timedelta(days=i), "c1", 1, 1, "x", i, i, 0, i, 0, 0, 0) for i in range(8)]
    profiles = spark.createDataFrame(
        rows, "cohort string, day date, iccid string, data_plan_id int, data_zone_id int, customer_name string, "
              "data_total bigint, data_up bigint, data_down bigint, data_rounded bigint, sms_count bigint, "
              "voice_raw bigint, voice_rounded bigint")
    got = window_panels(profiles, [W1, W1 + dt.timedelta(days=1)]).collect()
    assert sorted((r["window_start"], r["d1_data_total"], r["d7_data_total"]) for r in got) == [
        (W1, 0, 6), (W1 + dt.timedelta(days=1), 1, 7)]
