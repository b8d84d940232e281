"""Daily profile and weekly panel jobs, with their file outputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simwatch.operators import cohorts as co
from simwatch.operators import monitoring as mon
from simwatch.operators.panel import (feature_drift, feature_moments, panel_columns, sliding_panels, weekly_panel,
                                     window_panels)
from simwatch.operators.profile import PROFILE_COLUMNS, daily_profiles
from simwatch.operators.sampling import cap_rows
from simwatch.plans.feeds import TypedFeeds, read_typed_feeds
from simwatch.plans.reports import logical_days
from simwatch.session import run_dir, shared_dir
from simwatch.sinks import files as sink
from simwatch.sources import saved

TRAINING_WEEK = dt.date(2024, 3, 22)
SCORING_WEEK = dt.date(2024, 3, 29)
LAST_WINDOW_START = dt.date(2024, 3, 29)
NORMAL_PANEL_CAP = 200_000
CAP_SEED = 0


def both_profiles(feeds: TypedFeeds) -> DataFrame:
    return daily_profiles(feeds.data, feeds.sms, feeds.voice, feeds.snapshot,
                          feeds.directory, feeds.watchlist)


def write_profiles(spark: SparkSession, profiles: DataFrame, table: str,
                   rerun_days: list[dt.date] | None = None) -> DataFrame:
    """Write profiles into a cohort/day partitioned table and read the table back.

    With ``rerun_days`` every (cohort, day) of those days is replaced, even
    when it now has no rows.
    """
    keys = None
    if rerun_days is not None:
        keys = [(c, d) for c in co.COHORTS for d in rerun_days]
    sink.write_cohort_days(profiles, table, "parquet", keys)
    return spark.read.schema(saved.cohort_day_schema(profiles.schema)).parquet(table)


def _profile_job(spark: SparkSession, root: str, cohort: str) -> DataFrame:
    table = run_dir(spark, "profiles")
    profiles = both_profiles(read_typed_feeds(spark, root)).where(F.col("cohort") == cohort)
    back = write_profiles(spark, profiles, table)
    return back.select(*PROFILE_COLUMNS)


def flagged_daily_profile(spark: SparkSession, root: str) -> DataFrame:
    """Flagged cohort's daily profiles for every day, written per cohort and day."""
    return _profile_job(spark, root, co.FLAGGED)


def normal_daily_profile(spark: SparkSession, root: str) -> DataFrame:
    """Normal cohort's daily profiles for every day, written per cohort and day."""
    return _profile_job(spark, root, co.NORMAL)


def replace_day_output(spark: SparkSession, root: str) -> DataFrame:
    """Write both cohorts for all days, rerun the second half of the days, read back."""
    feeds = read_typed_feeds(spark, root)
    profiles = both_profiles(feeds)
    table = run_dir(spark, "profile-table")
    days = sorted(r["day"] for r in logical_days(spark, root).collect())
    write_profiles(spark, profiles, table, days)
    rerun = days[len(days) // 2:]
    again = profiles.where(F.col("day").isin(rerun))
    back = write_profiles(spark, again, table, rerun)
    return back.select("cohort", *PROFILE_COLUMNS)


def write_daily_profile_text(spark: SparkSession, root: str) -> DataFrame:
    """Write both cohorts' profiles as bracketed text, one folder per cohort and day."""
    path = run_dir(spark, "profile-text")
    profiles = both_profiles(read_typed_feeds(spark, root))
    sink.write_profile_text(profiles, path)
    return (spark.read.text(path).select("cohort", F.col("day").cast("date").alias("day"),
                                         F.col("value").alias("line")))


def reload_daily_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Write profile text for all days, then reload it as the panel job consumes it."""
    path = run_dir(spark, "profile-text")
    sink.write_profile_text(both_profiles(read_typed_feeds(spark, root)), path)
    return saved.read_profile_text(spark, path)


def cohort_panel(profiles: DataFrame, cohort: str, start: dt.date = TRAINING_WEEK,
                 capped: bool = True) -> DataFrame:
    """Seven-day panel of one cohort; the normal panel is capped unless ``capped=False``.

    The cap reads the uncapped panel twice (a hash histogram, then the cut), so
    the panel is first written to the shared checkpoint folder and the profile
    plan runs once.
    """
    panel = weekly_panel(profiles.where(F.col("cohort") == cohort), start).drop("cohort")
    if cohort == co.NORMAL and capped:
        shared_dir(profiles.sparkSession)
        panel = cap_normal(panel.checkpoint())
    return panel


def cap_normal(panel: DataFrame) -> DataFrame:
    return cap_rows(panel, NORMAL_PANEL_CAP, CAP_SEED, salt="normal-panel")


def cohort_panels(profiles: DataFrame, start: dt.date = TRAINING_WEEK) -> dict[str, DataFrame]:
    """Both cohorts' panels of one week (normal capped) from one aggregation, written
    once to the shared checkpoint folder."""
    shared_dir(profiles.sparkSession)
    panels = weekly_panel(profiles, start).checkpoint()
    out = {c: panels.where(F.col("cohort") == c).drop("cohort") for c in co.COHORTS}
    out[co.NORMAL] = cap_normal(out[co.NORMAL])
    return out


def _panel_job(spark: SparkSession, root: str, cohort: str) -> DataFrame:
    panel = cohort_panel(both_profiles(read_typed_feeds(spark, root)), cohort)
    path = run_dir(spark, f"panel-{cohort}")
    sink.write_panel_csv(panel, path, single_file=True)
    return saved.read_panel_csv(spark, path, panel.schema).select(*panel_columns())


def flagged_weekly_panel(spark: SparkSession, root: str) -> DataFrame:
    """Flagged panel of the training week, written as one CSV with a header."""
    return _panel_job(spark, root, co.FLAGGED)


def normal_weekly_panel(spark: SparkSession, root: str) -> DataFrame:
    """Normal panel of the training week, capped, written as one CSV with a header."""
    return _panel_job(spark, root, co.NORMAL)


def write_panel_csv(spark: SparkSession, root: str) -> DataFrame:
    """Both cohorts' panels as one CSV file each, read back with a cohort column."""
    panels = cohort_panels(both_profiles(read_typed_feeds(spark, root)))
    base = run_dir(spark, "panel-csv")
    out = None
    for cohort in co.COHORTS:
        panel = panels[cohort]
        sink.write_panel_csv(panel, f"{base}/{cohort}", single_file=True)
        back = saved.read_panel_csv(spark, f"{base}/{cohort}", panel.schema).select(
            F.lit(cohort).alias("cohort"), *panel_columns())
        out = back if out is None else out.unionByName(back)
    return out


def sliding_weekly_panels(spark: SparkSession, root: str) -> DataFrame:
    profiles = both_profiles(read_typed_feeds(spark, root))
    return sliding_panels(profiles, TRAINING_WEEK, LAST_WINDOW_START)


def cohort_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return mon.cohort_daily_summary(both_profiles(read_typed_feeds(spark, root)))


def card_active_days(spark: SparkSession, root: str) -> DataFrame:
    return mon.card_active_days(both_profiles(read_typed_feeds(spark, root)), TRAINING_WEEK)


def panel_feature_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population deviation of every panel feature, per cohort (normal uncapped)."""
    profiles = both_profiles(read_typed_feeds(spark, root))
    panels = weekly_panel(profiles, TRAINING_WEEK)
    return feature_moments(panels, "cohort").select(
        "cohort", "feature", F.col("n").alias("rows"), F.col("m").alias("mean"), F.col("sd").alias("stddev"))


def panel_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each panel feature moved from the training week to the scoring week,
    per cohort (both panels uncapped): the drift the saved models meet when scoring."""
    profiles = both_profiles(read_typed_feeds(spark, root))
    panels = window_panels(profiles, [TRAINING_WEEK, SCORING_WEEK])
    return feature_drift(panels, TRAINING_WEEK, SCORING_WEEK)
