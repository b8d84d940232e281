"""Record-level usage operators shared by totals, monitoring and cohort jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simwatch.functions.calendar import CYCLE_START_DAY, cycle_start, local_day_of
from simwatch.operators.cohorts import qualifying_usage
from simwatch.sources.layouts import MEASURES

SERVICES = ("data", "sms", "voice")


def as_measure_rows(usage: DataFrame, service: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records of one service in a common shape: ``feed``, descriptors and all
    seven measures, with 0 for the measures the service does not have."""
    present = set(usage.columns)
    measures = [(F.col(m) if m in present else F.lit(0).cast("bigint")).alias(m) for m in MEASURES]
    return usage.select(F.lit(service).alias("feed"), "day", "record_id", "iccid", "account_id",
                        "sim_state", "plan_id", "zone_id", *keep, *measures)


def all_usage(data: DataFrame, sms: DataFrame, voice: DataFrame, qualifying: bool = True,
              require_rounded: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Union of the three feeds as measure rows, optionally only qualifying records."""
    parts = []
    for service, usage in zip(SERVICES, (data, sms, voice)):
        if qualifying:
            usage = qualifying_usage(usage, service, require_rounded=require_rounded)
        parts.append(as_measure_rows(usage, service, keep))
    return reduce(DataFrame.unionByName, parts)


def totals(usage: DataFrame, keys: tuple[str, ...], measures: tuple[str, ...]) -> DataFrame:
    """Sums of ``measures`` per ``keys`` (partial aggregation before the shuffle)."""
    return usage.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def data_totals(data: DataFrame) -> DataFrame:
    """Per (day, account, card): sums of the four data volumes over qualifying records."""
    return totals(qualifying_usage(data, "data"), ("day", "account_id", "iccid"),
                  ("data_total", "data_up", "data_down", "data_rounded"))


def sms_totals(sms: DataFrame) -> DataFrame:
    """Per (day, account, card): number of qualifying messages."""
    return (qualifying_usage(sms, "sms").groupBy("day", "account_id", "iccid")
            .agg(F.count(F.lit(1)).alias("sms_count")))


def voice_totals(voice: DataFrame) -> DataFrame:
    """Per (day, account, card): sums of raw and rounded call duration over qualifying records."""
    return totals(qualifying_usage(voice, "voice"), ("day", "account_id", "iccid"),
                  ("voice_raw", "voice_rounded"))


def card_rate_attributes(data: DataFrame, sms: DataFrame, voice: DataFrame) -> DataFrame:
    """Distinct (feed, day, card, plan, zone) over qualifying records of all accounts."""
    return (all_usage(data, sms, voice)
            .select("feed", "day", "iccid", "plan_id", "zone_id").distinct())


def cycle_statement(usage: DataFrame) -> DataFrame:
    """Usage per billing cycle and account, as known when the cycle closed and as delivered too late for it.

    ``usage`` are qualifying measure rows with ``received_at``.  A record belongs to the cycle of
    the local day on which it was received, and is late when its file's logical day lies after
    that cycle.  Records without a real time are left out.
    """
    start = cycle_start(local_day_of("received_at"))
    end = F.date_add(F.trunc(F.add_months("cycle_start", 1), "month"), CYCLE_START_DAY - 2)
    late = F.coalesce(F.col("day") > F.col("cycle_end"), F.lit(False))
    billed = {"data": "data_rounded", "sms": "sms_count", "voice": "voice_rounded"}
    sums = [F.sum(F.when(when, F.col(measure)).otherwise(0)).alias(f"{service}_{name}")
            for service, measure in billed.items() for name, when in (("at_close", ~late), ("late", late))]
    return (usage.where(F.col("received_at").isNotNull()).withColumn("cycle_start", start).withColumn("cycle_end", end)
            .groupBy("cycle_start", "cycle_end", "account_id").agg(*sums))
