"""Daily card profiles.

A profile row describes one card under one account on one logical day: the
card's data totals under that account, crossed with every distinct
(plan, zone) of its data records that day, with each of its distinct SMS
totals and SMS (plan, zone) combinations, and likewise for voice.  A card
with several plans therefore gets several rows, each carrying the full
totals, so summing profile rows double-counts.  Only cards with qualifying
data appear.  The account adds the snapshot day when it is eligible and,
through its operator id, the cohort's directory customer.

Plan: each feed is aggregated once per (cohort, day, card, account) with
map-side partial aggregation, so a card holding a large share of the records
costs one row per map task; the per-card tables are then co-partitioned on
(cohort, day, card) and joined without a further exchange.  Dimensions are
de-duplicated before they are joined, so the result needs no final distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simwatch.operators.cohorts import (COHORTS, cohort_customers, is_eligible,
                                        qualifying_usage, with_cohort)
from simwatch.sources.layouts import MEASURES

CARD_KEYS = ("cohort", "day", "iccid")

PROFILE_COLUMNS = ("day", "iccid", "snapshot_day", "account_id") + MEASURES + (
    "sms_plan_id", "sms_zone_id", "voice_plan_id", "voice_zone_id",
    "data_plan_id", "data_zone_id", "customer_name")

SERVICE_MEASURES = {
    "data": ("data_total", "data_up", "data_down", "data_rounded"),
    "sms": ("sms_count",),
    "voice": ("voice_raw", "voice_rounded"),
}


def account_card_totals(usage: DataFrame, service: str) -> DataFrame:
    """Per (cohort, day, account, card): measure sums and the set of (plan, zone) used."""
    measures = SERVICE_MEASURES[service]
    return usage.groupBy("cohort", "day", "account_id", "iccid").agg(
        *[F.sum(m).alias(m) for m in measures],
        F.collect_set(F.struct("plan_id", "zone_id")).alias("combos"))


def _card_side(totals: DataFrame, service: str) -> DataFrame:
    measures = SERVICE_MEASURES[service]
    if service == "data":
        values = F.collect_list(F.struct("account_id", *measures)).alias("data_values")
    else:
        values = F.collect_set(F.struct(*measures)).alias(f"{service}_values")
    return totals.groupBy(*CARD_KEYS).agg(
        values, F.array_distinct(F.flatten(F.collect_list("combos"))).alias(f"{service}_combos"))


def _explode_side(df: DataFrame, service: str, outer: bool) -> DataFrame:
    explode = F.explode_outer if outer else F.explode
    df = df.withColumn(f"_{service}_v", explode(f"{service}_values")).drop(f"{service}_values")
    df = df.withColumn(f"_{service}_c", explode(f"{service}_combos")).drop(f"{service}_combos")
    return df


def account_customers(snapshot: DataFrame, directory: DataFrame, watchlist: DataFrame,
                      **eligibility) -> DataFrame:
    """Eligible (day, account) pairs with each cohort's customer reached by operator id.

    One row per distinct (cohort, day, account_id, customer_name); the name is
    null when the operator id matches no customer of that cohort.
    """
    eligible = (snapshot.where(is_eligible(**eligibility))
                .select("day", "account_id", "operator_id").distinct())
    customers = cohort_customers(directory, watchlist).distinct()
    per_cohort = eligible.withColumn("cohort", F.lit(COHORTS[0]))
    for other in COHORTS[1:]:
        per_cohort = per_cohort.unionByName(eligible.withColumn("cohort", F.lit(other)))
    return (per_cohort.join(customers, ["cohort", "operator_id"], "left")
            .select("cohort", "day", "account_id", "customer_name").distinct())


def daily_profiles(data: DataFrame, sms: DataFrame, voice: DataFrame, snapshot: DataFrame,
                   directory: DataFrame, watchlist: DataFrame, **eligibility) -> DataFrame:
    """Daily profiles of both cohorts, with a leading ``cohort`` column.

    ``data``, ``sms`` and ``voice`` are typed usage records (all states);
    ``snapshot`` the typed account snapshot, ``directory`` the typed customer
    directory and ``watchlist`` the raw ``(entry_id, kind, value)`` table.
    """
    sides = {}
    for service, usage in (("data", data), ("sms", sms), ("voice", voice)):
        q = with_cohort(qualifying_usage(usage, service), watchlist, "account", "account_id")
        sides[service] = _card_side(account_card_totals(q, service), service)

    cards = (sides["data"].join(sides["sms"], list(CARD_KEYS), "left")
             .join(sides["voice"], list(CARD_KEYS), "left"))
    cards = _explode_side(cards, "data", outer=False)
    cards = _explode_side(cards, "sms", outer=True)
    cards = _explode_side(cards, "voice", outer=True)

    rows = cards.select(
        "cohort", "day", "iccid",
        F.col("_data_v.account_id").alias("account_id"),
        *[F.col(f"_data_v.{m}").alias(m) for m in SERVICE_MEASURES["data"]],
        F.coalesce(F.col("_sms_v.sms_count"), F.lit(0).cast("bigint")).alias("sms_count"),
        *[F.coalesce(F.col(f"_voice_v.{m}"), F.lit(0).cast("bigint")).alias(m)
          for m in SERVICE_MEASURES["voice"]],
        F.col("_sms_c.plan_id").alias("sms_plan_id"), F.col("_sms_c.zone_id").alias("sms_zone_id"),
        F.col("_voice_c.plan_id").alias("voice_plan_id"), F.col("_voice_c.zone_id").alias("voice_zone_id"),
        F.col("_data_c.plan_id").alias("data_plan_id"), F.col("_data_c.zone_id").alias("data_zone_id"),
    )
    accounts = account_customers(snapshot, directory, watchlist, **eligibility).withColumn(
        "_eligible", F.lit(True))
    profile = rows.join(accounts, ["cohort", "day", "account_id"], "left")
    return profile.select(
        "cohort", "day", "iccid",
        F.when(F.col("_eligible"), F.col("day")).alias("snapshot_day"),
        *PROFILE_COLUMNS[3:])
