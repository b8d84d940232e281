"""What becomes of every delivered usage line on its way to a daily profile."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simwatch.functions.parsing import field, to_long
from simwatch.operators.cohorts import QUALIFYING_SIM_STATE, ROUNDED_MEASURE, with_cohort
from simwatch.sources.layouts import DATA_USAGE, Layout
from simwatch.sources.records import parse_lines

PROFILED = "profiled"


def _judged_alone(lines: DataFrame, layout: Layout) -> DataFrame:
    """Lines of one feed with the fate that each has by itself, and its usage."""
    at = {name: field(F.col("fields"), position) for position, name, _ in layout.fields}
    rounded = ROUNDED_MEASURE[layout.service]
    usage = F.lit(1).cast("long") if rounded is None else to_long(at[rounded])
    fate = (F.when(F.col("reason").isNotNull(), F.col("reason"))
            .when(at["sim_state"] != QUALIFYING_SIM_STATE, "other_state")
            .when(usage == 0, "zero_rounded").otherwise(PROFILED))
    well_formed = F.col("reason").isNull()
    return parse_lines(lines, layout).select(
        F.lit(layout.feed).alias("feed"), "day", fate.alias("fate"), F.when(well_formed, usage).alias("usage"),
        F.when(well_formed, at["iccid"]).alias("iccid"), F.when(well_formed, at["account_id"]).alias("account_id"))


def usage_line_fates(lines_by_layout: dict[Layout, DataFrame], watchlist: DataFrame) -> DataFrame:
    """Lines and usage per ``feed, day, fate``; every line has exactly one fate.

    The first that applies counts: ``short`` and ``bad_integer`` lines are rejected,
    ``other_state`` and ``zero_rounded`` ones do not qualify, ``no_data_usage`` marks SMS and
    voice of cards without profiled data on that day in the same cohort, and ``profiled`` lines
    reach the daily profile.

    Lines are summed per card and day first, so the last question is put to a few rows per card.
    """
    judged = reduce(DataFrame.unionByName, [_judged_alone(lines, layout) for layout, lines in lines_by_layout.items()])
    per_card = (with_cohort(judged, watchlist, "account", "account_id").groupBy("feed", "day", "fate", "cohort", "iccid")
                .agg(F.count(F.lit(1)).alias("lines"), F.sum("usage").alias("usage")))
    profiled_data = (F.col("feed") == DATA_USAGE.feed) & (F.col("fate") == PROFILED)
    has_data = F.max(profiled_data).over(Window.partitionBy("day", "cohort", "iccid"))
    fate = F.when((F.col("fate") == PROFILED) & ~F.col("has_data"), "no_data_usage").otherwise(F.col("fate"))
    return (per_card.withColumn("has_data", has_data).groupBy("feed", "day", fate.alias("fate"))
            .agg(F.sum("lines").alias("lines"), F.sum("usage").alias("usage")))
