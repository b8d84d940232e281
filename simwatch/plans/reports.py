"""Loader, totals, calendar and monitoring jobs over the line tables in ``root``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simwatch.functions import calendar as cal
from simwatch.operators import cohorts as co
from simwatch.operators import monitoring as mon
from simwatch.operators import usage as us
from simwatch.plans.feeds import read_typed_feeds
from simwatch.sources import records as rec
from simwatch.functions.parsing import split_fields
from simwatch.sources.layouts import (ACCOUNT_SNAPSHOT, CUSTOMER_DIRECTORY, DATA_USAGE, MEASURES, SMS_USAGE,
                                      VOICE_USAGE)
from simwatch.sources.lines import file_date
from simwatch.sources.tables import FeedTables
from simwatch.session import run_dir

USAGE_RECORD_COLUMNS = ("feed", "day", "record_id", "iccid", "account_id", "plan_id", "zone_id")


# -- loaders ---------------------------------------------------------------

def load_with_quarantine(spark: SparkSession, lines: DataFrame, layout, loader) -> DataFrame:
    """Write the feed's rejected lines to a quarantine table, then return its typed records."""
    path = run_dir(spark, f"quarantine-{layout.service}")
    rec.rejected_lines(lines, layout).write.mode("overwrite").partitionBy("day").parquet(path)
    return loader(lines)


def load_data_usage(spark: SparkSession, root: str) -> DataFrame:
    """Typed data records; rejected lines go to a quarantine table."""
    return load_with_quarantine(spark, FeedTables.read(spark, root).data_lines, DATA_USAGE, rec.load_data_usage)


def load_sms_usage(spark: SparkSession, root: str) -> DataFrame:
    """Typed SMS records; rejected lines go to a quarantine table."""
    return load_with_quarantine(spark, FeedTables.read(spark, root).sms_lines, SMS_USAGE, rec.load_sms_usage)


def load_voice_usage(spark: SparkSession, root: str) -> DataFrame:
    """Typed voice records; rejected lines go to a quarantine table."""
    return load_with_quarantine(spark, FeedTables.read(spark, root).voice_lines, VOICE_USAGE,
                                rec.load_voice_usage)


def load_account_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return rec.load_account_snapshot(FeedTables.read(spark, root).snapshot_lines)


def load_customer_directory(spark: SparkSession, root: str) -> DataFrame:
    return rec.load_customer_directory(FeedTables.read(spark, root).directory_lines)


def rejected_feed_lines(tables: FeedTables) -> DataFrame:
    """Rejected lines of the four dated feeds."""
    parts = [rec.rejected_lines(tables.data_lines, DATA_USAGE),
             rec.rejected_lines(tables.sms_lines, SMS_USAGE),
             rec.rejected_lines(tables.voice_lines, VOICE_USAGE),
             rec.rejected_lines(tables.snapshot_lines, ACCOUNT_SNAPSHOT)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def record_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write every rejected line to a quarantine table (by feed and day) and read it back."""
    path = run_dir(spark, "quarantine")
    rejected = rejected_feed_lines(FeedTables.read(spark, root))
    rejected.write.mode("overwrite").partitionBy("feed", "day").parquet(path)
    back = spark.read.schema(rejected.schema).parquet(path)
    return back.select("feed", "day", "file_name", "line", "reason")


def usage_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    t = FeedTables.read(spark, root)
    return mon.usage_file_inventory({"data": t.data_lines, "sms": t.sms_lines,
                                     "voice": t.voice_lines, "account": t.snapshot_lines})


# -- cohorts and eligibility ------------------------------------------------

def eligible_accounts(spark: SparkSession, root: str) -> DataFrame:
    return co.eligible_accounts(read_typed_feeds(spark, root).snapshot)


def count_eligible_accounts(spark: SparkSession, root: str) -> DataFrame:
    return co.count_eligible_accounts(read_typed_feeds(spark, root).snapshot)


def cohort_customers(spark: SparkSession, root: str) -> DataFrame:
    f = read_typed_feeds(spark, root)
    return co.cohort_customers(f.directory, f.watchlist)


def _cohort_records(spark: SparkSession, root: str, cohort: str) -> DataFrame:
    f = read_typed_feeds(spark, root)
    recs = us.all_usage(f.data, f.sms, f.voice, require_rounded=False)
    return co.cohort_usage(recs, f.watchlist, cohort).select(*USAGE_RECORD_COLUMNS)


def flagged_usage(spark: SparkSession, root: str) -> DataFrame:
    return _cohort_records(spark, root, co.FLAGGED)


def normal_usage(spark: SparkSession, root: str) -> DataFrame:
    return _cohort_records(spark, root, co.NORMAL)


# -- record filters --------------------------------------------------------

FILTERED_RECORD_COLUMNS = USAGE_RECORD_COLUMNS + ("sim_state",) + MEASURES


def usage_in_sim_state(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed records of the three usage feeds whose SIM state is exactly the text '6',
    whatever their volume, as measure rows (0 for a service's absent measures)."""
    f = read_typed_feeds(spark, root)
    recs = us.all_usage(f.data, f.sms, f.voice, require_rounded=False)
    return recs.select(*FILTERED_RECORD_COLUMNS)


def positive_rounded_usage(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed records of any SIM state that carry billable volume: data and voice
    records with a rounded measure above 0, and every SMS record."""
    f = read_typed_feeds(spark, root)
    parts = [us.as_measure_rows(co.positive_rounded(u, s), s)
             for s, u in (("data", f.data), ("sms", f.sms), ("voice", f.voice))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select(*FILTERED_RECORD_COLUMNS)


WIDTH_LAYOUTS = (DATA_USAGE, SMS_USAGE, VOICE_USAGE, ACCOUNT_SNAPSHOT, CUSTOMER_DIRECTORY)


def drop_short_records(spark: SparkSession, root: str) -> DataFrame:
    """Delivered lines of every feed that have at least the feed's minimum number of fields
    (data 21, SMS and voice 19, account snapshot 7, customer directory 8); shorter lines
    are dropped.  Lines keep their file name and exact text."""
    t = FeedTables.read(spark, root)
    tables = dict(zip(WIDTH_LAYOUTS, (t.data_lines, t.sms_lines, t.voice_lines, t.snapshot_lines,
                                      t.directory_lines)))
    out = None
    for layout, lines in tables.items():
        kept = lines.where(F.size(split_fields("line")) >= layout.min_fields).select(
            F.lit(layout.service).alias("feed"), "file_name", "line")
        out = kept if out is None else out.unionByName(kept)
    return out


def watchlist_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per watchlist entry: directory matches, case-only name variants, and the accounts,
    cards and qualifying records it reaches."""
    f = read_typed_feeds(spark, root)
    return mon.watchlist_coverage(f.watchlist, us.all_usage(f.data, f.sms, f.voice), f.snapshot, f.directory)


def card_usage_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Card-days with rounded data volume at least three standard deviations above the
    card's active days of the previous week (three or more of them)."""
    return mon.card_usage_spikes(read_typed_feeds(spark, root).data)


def account_card_churn(spark: SparkSession, root: str) -> DataFrame:
    """Per account and day: cards with qualifying usage, cards that were not active the
    previous day and cards that stopped being active, over all three feeds."""
    f = read_typed_feeds(spark, root)
    return mon.account_card_churn(us.all_usage(f.data, f.sms, f.voice), logical_days(spark, root))


def card_plan_changes(spark: SparkSession, root: str) -> DataFrame:
    """Cards whose data plans on an active day differ from those of their previous active day."""
    return mon.card_plan_changes(read_typed_feeds(spark, root).data)


# -- totals ----------------------------------------------------------------

def data_totals(spark: SparkSession, root: str) -> DataFrame:
    return us.data_totals(read_typed_feeds(spark, root).data)


def sms_totals(spark: SparkSession, root: str) -> DataFrame:
    return us.sms_totals(read_typed_feeds(spark, root).sms)


def voice_totals(spark: SparkSession, root: str) -> DataFrame:
    return us.voice_totals(read_typed_feeds(spark, root).voice)


def card_rate_attributes(spark: SparkSession, root: str) -> DataFrame:
    f = read_typed_feeds(spark, root)
    return us.card_rate_attributes(f.data, f.sms, f.voice)


def account_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    f = read_typed_feeds(spark, root)
    return mon.account_daily_usage(us.all_usage(f.data, f.sms, f.voice))


def customer_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    f = read_typed_feeds(spark, root)
    return mon.customer_daily_usage(us.all_usage(f.data, f.sms, f.voice), f.snapshot, f.directory)


def multi_plan_cards(spark: SparkSession, root: str) -> DataFrame:
    return mon.multi_plan_cards(read_typed_feeds(spark, root).data)


def multi_account_cards(spark: SparkSession, root: str) -> DataFrame:
    f = read_typed_feeds(spark, root)
    return mon.multi_account_cards(f.data, f.sms, f.voice)


def data_less_cards(spark: SparkSession, root: str) -> DataFrame:
    f = read_typed_feeds(spark, root)
    return mon.data_less_cards(f.data, f.sms, f.voice)


def orphan_usage_accounts(spark: SparkSession, root: str) -> DataFrame:
    f = read_typed_feeds(spark, root)
    return mon.orphan_accounts(us.all_usage(f.data, f.sms, f.voice, qualifying=False), f.snapshot)


def service_mix_per_card(spark: SparkSession, root: str) -> DataFrame:
    f = read_typed_feeds(spark, root)
    return mon.service_mix_per_card(us.all_usage(f.data, f.sms, f.voice))


def top_data_cards_daily(spark: SparkSession, root: str) -> DataFrame:
    return mon.top_data_cards(read_typed_feeds(spark, root).data)


def heavy_card_share(spark: SparkSession, root: str) -> DataFrame:
    return mon.heavy_card_share(read_typed_feeds(spark, root).data)


def approx_daily_distinct_cards(spark: SparkSession, root: str) -> DataFrame:
    f = read_typed_feeds(spark, root)
    return mon.approx_distinct_cards(us.all_usage(f.data, f.sms, f.voice, require_rounded=False))


def approx_usage_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return mon.approx_usage_quantiles(read_typed_feeds(spark, root).data)


def sim_state_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    f = read_typed_feeds(spark, root)
    return mon.sim_state_counts(us.all_usage(f.data, f.sms, f.voice, qualifying=False))


def duplicate_usage_lines(spark: SparkSession, root: str) -> DataFrame:
    t = FeedTables.read(spark, root)
    return mon.duplicate_lines({"data": t.data_lines, "sms": t.sms_lines, "voice": t.voice_lines})


def late_usage_records(spark: SparkSession, root: str) -> DataFrame:
    f = read_typed_feeds(spark, root, with_received_at=True)
    recs = us.all_usage(f.data, f.sms, f.voice, qualifying=False, keep=("received_at",))
    return mon.late_records(recs)


# -- calendar ---------------------------------------------------------------

def logical_days(spark: SparkSession, root: str) -> DataFrame:
    """Distinct logical days named by the data feed's file names."""
    lines = FeedTables.read(spark, root).data_lines
    return (lines.select(cal.logical_day_of_file(file_date("file_name")).alias("day"))
            .where(F.col("day").isNotNull()).distinct())


def with_logical_day(spark: SparkSession, root: str) -> DataFrame:
    lines = FeedTables.read(spark, root).data_lines
    names = lines.select("file_name").distinct()
    fd = file_date("file_name")
    return names.select("file_name", fd.alias("file_date"),
                        cal.logical_day_of_file(fd).alias("logical_day"))


def with_file_day(spark: SparkSession, root: str) -> DataFrame:
    d = logical_days(spark, root)
    return d.select("day", cal.file_day("day").alias("file_day"),
                    cal.format_day(cal.file_day("day")).alias("file_day_text"))


def with_previous_cycle_close(spark: SparkSession, root: str) -> DataFrame:
    return logical_days(spark, root).select("day", cal.previous_cycle_close("day").alias("previous_close"))


def expand_month_to_date(spark: SparkSession, root: str) -> DataFrame:
    d = logical_days(spark, root)
    return d.select("day", F.posexplode(cal.month_to_date_days("day")).alias("pos", "covered_day"))


def expand_cycle_file_days(spark: SparkSession, root: str) -> DataFrame:
    d = logical_days(spark, root)
    return d.select("day", F.posexplode(cal.cycle_file_days("day")).alias("pos", "file_day"))


def with_cycle_utc_bounds(spark: SparkSession, root: str) -> DataFrame:
    d = logical_days(spark, root)
    start, end = cal.cycle_utc_bounds("day")
    return d.select("day", start.alias("cycle_start_utc"), end.alias("cycle_end_utc")).select(
        "day", "cycle_start_utc", "cycle_end_utc",
        F.date_format("cycle_start_utc", cal.UTC_TEXT_PATTERN).alias("cycle_start_text"),
        F.date_format("cycle_end_utc", cal.UTC_TEXT_PATTERN).alias("cycle_end_text"))


def usage_in_local_day(spark: SparkSession, root: str) -> DataFrame:
    f = read_typed_feeds(spark, root, with_received_at=True)
    return mon.records_in_local_day(f.data)


def received_in_cycle(data: DataFrame, as_of: dt.date) -> DataFrame:
    """Data records of any file received within the billing cycle to date of ``as_of``."""
    start, end = cal.cycle_utc_bounds(F.lit(as_of).cast("date"))
    return (data.where((F.col("received_at") >= start) & (F.col("received_at") < end))
            .select("day", "record_id", "iccid", "account_id", "received_at"))


USAGE_RECEIVED_AS_OF = dt.date(2024, 4, 4)


def usage_received_in_cycle(spark: SparkSession, root: str) -> DataFrame:
    f = read_typed_feeds(spark, root, with_received_at=True)
    return received_in_cycle(f.data, USAGE_RECEIVED_AS_OF)


def cumulative_totals(usage: DataFrame, as_of_days: DataFrame) -> DataFrame:
    """Billing-cycle-to-date totals per (as-of day, account, card).

    A record of file day ``fd`` received on local day ``ld`` counts for every
    as-of day D with start(D) <= fd <= D + 1 and start(D) <= ld <= D, that is
    for D from ``lo`` = max(fd - 1, ld) to the end of ``lo``'s cycle (when
    both days fall in that cycle).  Records are summed per (account, card, fd,
    ld), re-keyed by (account, card, cycle, lo), and a running sum over each
    (account, card, cycle) gives the totals from each ``lo`` on.  They hold
    until the day before the next ``lo``, or to the end of the cycle or of the
    span, and become one row per day at the very end.
    """
    ld = cal.local_day_of("received_at")
    fd = cal.file_day("day")
    partial = (usage.where(F.col("received_at").isNotNull())
               .select("account_id", "iccid", fd.alias("fd"), ld.alias("ld"), *us.MEASURES)
               .groupBy("account_id", "iccid", "fd", "ld").agg(*[F.sum(m).alias(m) for m in us.MEASURES]))
    nxt_fd = F.add_months(cal.cycle_start("fd"), 1)
    nxt_ld = F.add_months(cal.cycle_start("ld"), 1)
    lo = F.greatest(F.date_sub("fd", 1), F.col("ld"))
    hi = F.date_sub(F.least(nxt_fd, nxt_ld), 1)
    keys = ["account_id", "iccid", "cycle"]
    valid = (partial.where(lo <= hi)
             .select("account_id", "iccid", cal.cycle_start(lo).alias("cycle"), lo.alias("as_of_day"),
                     *us.MEASURES))
    by_day = Window.partitionBy(*keys).orderBy("as_of_day")
    last_day = F.lit(as_of_days.agg(F.max("day")).first()[0]).cast("date")
    cycle_end = F.date_sub(F.add_months(F.col("cycle"), 1), 1)
    until = F.least(F.coalesce(F.date_sub(F.lead("as_of_day").over(by_day), 1), cycle_end), last_day)
    running = (valid.groupBy(*keys, "as_of_day").agg(*[F.sum(m).alias(m) for m in us.MEASURES])
               .select("account_id", "iccid", "as_of_day", until.alias("until"), *[
                   F.sum(m).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(m)
                   for m in us.MEASURES])
               .where(F.col("as_of_day") <= F.col("until")))
    daily = running.select(F.explode(F.sequence("as_of_day", "until")).alias("as_of_day"), "account_id", "iccid", *us.MEASURES)
    return daily.join(as_of_days.select(F.col("day").alias("as_of_day")), "as_of_day", "left_semi")


def cumulative_usage(spark: SparkSession, root: str) -> DataFrame:
    f = read_typed_feeds(spark, root, with_received_at=True)
    recs = us.all_usage(f.data, f.sms, f.voice, keep=("received_at",))
    return cumulative_totals(recs, logical_days(spark, root))
