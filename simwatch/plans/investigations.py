"""Jobs that follow single lines, cards and accounts through the usage feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simwatch.operators import usage as us
from simwatch.operators.account_links import accounts_near
from simwatch.operators.line_fates import usage_line_fates as line_fates
from simwatch.operators.open_sessions import country_conflicts, data_sessions
from simwatch.plans.feeds import read_typed_feeds
from simwatch.sources.layouts import DATA_USAGE, SMS_USAGE, VOICE_USAGE
from simwatch.sources.records import watchlist_values
from simwatch.sources.tables import FeedTables


def usage_line_fates(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, day and fate: how many delivered lines reach a daily profile, and which rule removed the others."""
    t = FeedTables.read(spark, root)
    return line_fates({DATA_USAGE: t.data_lines, SMS_USAGE: t.sms_lines, VOICE_USAGE: t.voice_lines}, t.watchlist)


def cycle_close_statement(spark: SparkSession, root: str) -> DataFrame:
    """Usage of each account per billing cycle, known at its close and delivered too late for it."""
    f = read_typed_feeds(spark, root, with_received_at=True)
    return us.cycle_statement(us.all_usage(f.data, f.sms, f.voice, keep=("received_at",)))


def accounts_near_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """How many shared-card links separate each account from a watchlisted one."""
    f = read_typed_feeds(spark, root)
    pairs = us.all_usage(f.data, f.sms, f.voice, qualifying=False).where("account_id != '' AND iccid != ''").select("account_id", "iccid").distinct()
    return accounts_near(pairs, watchlist_values(f.watchlist, "account").select(F.col("value").alias("account_id")))


def card_country_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Cards with data sessions open in two countries at once."""
    return country_conflicts(data_sessions(FeedTables.read(spark, root).data_lines))
