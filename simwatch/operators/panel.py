"""Seven-day card panels.

A panel lines up seven consecutive days of daily profiles for cards present on
every one of them.  For day k let S_k be the card's set of distinct measure
tuples; day 1's tuples also carry the data plan, zone and customer name (a
missing name becomes ``'0'``).  The card gets one panel row per element of
S_1 x ... x S_7, so several profile rows on one day multiply its panel rows,
and one missing day removes it.

Plan: one aggregation per (cohort, card) gathers the seven per-day sets, which
replaces a seven-way self-join; the sets hold distinct profile tuples of one
card-day, so their size does not grow with the data volume.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simwatch.sources.layouts import MEASURES

PANEL_DAYS = 7
DESCRIPTORS = ("iccid", "data_plan_id", "data_zone_id", "customer_name")


#: Panel rows that one task fits or judges.
ROWS_PER_TASK = 10_000


def row_tasks(rows: DataFrame) -> int:
    """How many tasks share the work on these panel rows."""
    return max(1, math.ceil(rows.count() / ROWS_PER_TASK))


def stored_panel(panel: DataFrame) -> DataFrame:
    """The panel, checkpointed with its rows spread evenly.

    A card with several profile rows on each day has the product of their numbers as panel rows.
    They arise in one task, which would leave most of the models' work to a single one later.
    """
    stored = panel.checkpoint()
    tasks = row_tasks(stored)
    return stored if tasks == 1 else stored.repartition(tasks, *stored.columns).checkpoint()


def panel_columns(days: int = PANEL_DAYS) -> tuple[str, ...]:
    return DESCRIPTORS + tuple(f"d{k}_{m}" for k in range(1, days + 1) for m in MEASURES)


def feature_columns(days: int = PANEL_DAYS) -> tuple[str, ...]:
    return panel_columns(days)[len(DESCRIPTORS):]


def weekly_panel(profiles: DataFrame, start: dt.date, days: int = PANEL_DAYS,
                 group_cols: tuple[str, ...] = ("cohort",)) -> DataFrame:
    """Wide panel of ``days`` days starting at ``start``.

    ``profiles`` are daily profile rows with a ``day`` column; ``group_cols``
    (normally ``cohort``) keep separate panels apart and lead the output.
    """
    start_lit = F.lit(start).cast("date")
    tup = F.struct(*MEASURES)
    first = F.struct(F.col("data_plan_id"), F.col("data_zone_id"),
                     F.coalesce(F.col("customer_name"), F.lit("0")).alias("customer_name"), *MEASURES)
    window = (profiles
              .where((F.col("day") >= start_lit) & (F.col("day") < F.date_add(start_lit, days)))
              .select(*group_cols, "iccid",
                      (F.datediff(F.col("day"), start_lit) + 1).alias("k"),
                      F.when(F.datediff(F.col("day"), start_lit) == 0, first).alias("first"),
                      tup.alias("tup")))
    sets = window.groupBy(*group_cols, "iccid").agg(
        F.collect_set("first").alias("s1"),
        *[F.collect_set(F.when(F.col("k") == k, F.col("tup"))).alias(f"s{k}") for k in range(2, days + 1)])
    full = sets.where(reduce(lambda a, b: a & b, [F.size(f"s{k}") > 0 for k in range(1, days + 1)]))
    for k in range(1, days + 1):
        full = full.withColumn(f"e{k}", F.explode(f"s{k}")).drop(f"s{k}")
    cols = [*group_cols, "iccid",
            F.col("e1.data_plan_id").alias("data_plan_id"),
            F.col("e1.data_zone_id").alias("data_zone_id"),
            F.col("e1.customer_name").alias("customer_name")]
    for k in range(1, days + 1):
        cols += [F.col(f"e{k}.{m}").alias(f"d{k}_{m}") for m in MEASURES]
    return full.select(*cols)


def sliding_panels(profiles: DataFrame, first_start: dt.date, last_start: dt.date,
                   days: int = PANEL_DAYS, group_cols: tuple[str, ...] = ("cohort",)) -> DataFrame:
    """Panels for every window start from ``first_start`` to ``last_start``.

    Each profile row is replicated to the (at most ``days``) windows that
    contain its day, so all windows are built by one aggregation keyed by
    ``window_start``.
    """
    n = (last_start - first_start).days
    f0 = F.lit(first_start).cast("date")
    offset = F.datediff(F.col("day"), f0)
    lo = F.greatest(offset - (days - 1), F.lit(0))
    hi = F.least(offset, F.lit(n))
    tagged = (profiles.where((offset >= 0) & (offset <= n + days - 1))
              .withColumn("_w", F.explode(F.sequence(lo, hi)))
              .withColumn("window_start", F.date_add(f0, F.col("_w"))).drop("_w"))
    rel = tagged.withColumn("day", F.date_add(F.lit(dt.date(2000, 1, 1)),
                                              F.datediff(F.col("day"), F.col("window_start"))))
    return weekly_panel(rel, dt.date(2000, 1, 1), days, ("window_start",) + tuple(group_cols))


ANCHOR_DAY = dt.date(2000, 1, 1)


def window_panels(profiles: DataFrame, starts: list[dt.date], days: int = PANEL_DAYS,
                  group_cols: tuple[str, ...] = ("cohort",)) -> DataFrame:
    """Panels of the windows starting at each of ``starts``, from one aggregation keyed
    by ``window_start``.

    Each profile row goes to every listed window containing its day, so disjoint
    windows (such as a training and a scoring week) read each row once.
    """
    arr = F.array(*[F.lit(s).cast("date") for s in starts])
    inside = F.filter(arr, lambda s: (F.col("day") >= s) & (F.col("day") < F.date_add(s, days)))
    tagged = profiles.withColumn("window_start", F.explode(inside))
    rel = tagged.withColumn("day", F.date_add(F.lit(ANCHOR_DAY), F.datediff(F.col("day"), F.col("window_start"))))
    return weekly_panel(rel, ANCHOR_DAY, days, ("window_start",) + tuple(group_cols))


def feature_moments(panels: DataFrame, *keys: str) -> DataFrame:
    """Per group and panel feature: rows ``n``, mean ``m`` and population deviation ``sd``."""
    moments = [F.struct(F.lit(c).alias("feature"), F.avg(F.col(c).cast("double")).alias("m"),
                        F.stddev_pop(F.col(c).cast("double")).alias("sd")) for c in feature_columns()]
    stats = panels.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.array(*moments).alias("moments"))
    return stats.select(*keys, "n", F.inline("moments"))


def feature_drift(panels: DataFrame, base_start: dt.date, new_start: dt.date) -> DataFrame:
    """Per (cohort, feature): rows, mean and population deviation of the panel of
    ``base_start`` and of ``new_start``, and the new mean's shift in base deviations
    (null where the base deviation is 0).  A cohort missing from one week gets 0
    rows and null moments there.

    ``panels`` come from :func:`window_panels`; the 49 features are
    reduced per (window, cohort) before they become rows.
    """
    stats = feature_moments(panels, "window_start", "cohort")

    def week(start: dt.date, prefix: str) -> DataFrame:
        return stats.where(F.col("window_start") == F.lit(start).cast("date")).select(
            "cohort", "feature", F.col("n").alias(f"{prefix}_rows"), F.col("m").alias(f"{prefix}_mean"),
            F.col("sd").alias(f"{prefix}_stddev"))

    both = week(base_start, "training").join(week(new_start, "scoring"), ["cohort", "feature"], "full")
    shift = F.when(F.col("training_stddev") > 0,
                   (F.col("scoring_mean") - F.col("training_mean")) / F.col("training_stddev"))
    return both.select(
        "cohort", "feature", F.coalesce("training_rows", F.lit(0)).alias("training_rows"),
        "training_mean", "training_stddev", F.coalesce("scoring_rows", F.lit(0)).alias("scoring_rows"),
        "scoring_mean", "scoring_stddev", shift.alias("mean_shift"))
