"""Cohort and eligibility filters.

The *flagged* cohort is the usage of accounts on the analysts' watchlist and
the directory customers named there; the *normal* cohort is everything else.
Matching is exact and case-sensitive; null watchlist values are ignored, so
the two cohorts always partition the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simwatch.sources.records import watchlist_values

FLAGGED = "flagged"
NORMAL = "normal"
COHORTS = (FLAGGED, NORMAL)

QUALIFYING_SIM_STATE = "6"
ROUNDED_MEASURE = {"data": "data_rounded", "voice": "voice_rounded", "sms": None}


def qualifying_usage(usage: DataFrame, service: str, sim_state: str = QUALIFYING_SIM_STATE,
                     require_rounded: bool = True) -> DataFrame:
    """Records in the given SIM state; data and voice also need a rounded measure above 0."""
    cond = F.col("sim_state") == sim_state
    rounded = ROUNDED_MEASURE[service]
    if require_rounded and rounded is not None:
        cond = cond & (F.col(rounded) > 0)
    return usage.where(cond)


def positive_rounded(usage: DataFrame, service: str) -> DataFrame:
    """Records whose rounded measure is above 0; SMS has no such measure, so every SMS record passes."""
    rounded = ROUNDED_MEASURE[service]
    return usage if rounded is None else usage.where(F.col(rounded) > 0)


def with_cohort(df: DataFrame, watchlist: DataFrame, kind: str, key: str) -> DataFrame:
    """Add a ``cohort`` column: flagged when ``key`` equals a watchlist value of ``kind``.

    The watchlist side is de-duplicated, so this left join never multiplies rows;
    being tiny it is normally broadcast.
    """
    marks = watchlist_values(watchlist, kind).select(
        F.col("value").alias("_watch_value"), F.lit(True).alias("_watched"))
    joined = df.join(marks, df[key] == marks["_watch_value"], "left")
    return joined.withColumn(
        "cohort", F.when(F.col("_watched"), F.lit(FLAGGED)).otherwise(F.lit(NORMAL))
    ).drop("_watch_value", "_watched")


def cohort_usage(usage: DataFrame, watchlist: DataFrame, cohort: str) -> DataFrame:
    """Usage of watchlisted accounts (flagged) or of all other accounts (normal)."""
    accounts = watchlist_values(watchlist, "account")
    how = "left_semi" if cohort == FLAGGED else "left_anti"
    return usage.join(accounts, usage["account_id"] == accounts["value"], how)


def cohort_customers(directory: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Directory rows tagged flagged (name on the watchlist) or normal."""
    return with_cohort(directory, watchlist, "customer", "customer_name").select(
        "cohort", "customer_name", "operator_id")


def is_eligible(status: str = "A", billable: str = "Y", name_prefix: str = "Company") -> Column:
    """Active, billable and named as a company; exact, case-sensitive, untrimmed."""
    return ((F.col("status") == status) & (F.col("billable") == billable)
            & F.col("account_name").startswith(name_prefix))


def eligible_accounts(snapshot: DataFrame, **kw) -> DataFrame:
    """Snapshot rows of eligible accounts: ``day, account_id, account_name, operator_id``."""
    return snapshot.where(is_eligible(**kw)).select("day", "account_id", "account_name", "operator_id")


def count_eligible_accounts(snapshot: DataFrame, **kw) -> DataFrame:
    """Distinct eligible accounts per snapshot day; days without any count 0."""
    return (snapshot.groupBy("day")
            .agg(F.count_distinct(F.when(is_eligible(**kw), F.col("account_id"))).alias("eligible_accounts")))
