"""Streaming jobs replayed over the line tables.

The delivered files are rendered into a watched folder in three waves of file
dates; after each wave the stream is started from its checkpoint, runs until
it has consumed what is there, and stops, which exercises restart from saved
progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from simwatch.operators.profile import PROFILE_COLUMNS
from simwatch.sinks.files import write_delivered_files
from simwatch.sources import saved
from simwatch.sources.lines import file_date
from simwatch.sources.tables import FeedTables
from simwatch.session import run_dir
from simwatch.streaming.profile_upsert import start_profile_upsert
from simwatch.streaming.usage_totals import read_usage_totals, start_usage_totals
from simwatch.operators.profile import daily_profiles
from simwatch.plans.feeds import typed_feeds

WAVES = 3


def _waves(lines: DataFrame) -> list[list]:
    days = lines.select(file_date("file_name").alias("d")).where("d IS NOT NULL").distinct()
    dates = sorted(r["d"] for r in days.collect())
    size = max(1, -(-len(dates) // WAVES))
    return [dates[i:i + size] for i in range(0, len(dates), size)]


def streaming_usage_totals(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "stream-totals")
    lines = FeedTables.read(spark, root).data_lines
    for wave in _waves(lines):
        write_delivered_files(lines.where(file_date("file_name").isin(wave)), f"{base}/incoming")
        q = start_usage_totals(spark, f"{base}/incoming", f"{base}/totals", f"{base}/checkpoint")
        q.awaitTermination()
    return read_usage_totals(spark, f"{base}/totals").select(
        "day", "account_id", "iccid", "records", "data_total", "data_up", "data_down", "data_rounded")


def streaming_profile_upsert(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "stream-profiles")
    t = FeedTables.read(spark, root)
    usage = t.data_lines.unionByName(t.sms_lines).unionByName(t.voice_lines)
    for wave in _waves(usage):
        write_delivered_files(usage.where(file_date("file_name").isin(wave)), f"{base}/incoming")
        q = start_profile_upsert(spark, f"{base}/incoming", f"{base}/profiles", f"{base}/checkpoint",
                                 t.snapshot_lines, t.directory_lines, t.watchlist)
        q.awaitTermination()
    f = typed_feeds(t)
    schema = daily_profiles(f.data, f.sms, f.voice, f.snapshot, f.directory, f.watchlist).schema
    back = spark.read.schema(saved.cohort_day_schema(schema)).parquet(f"{base}/profiles")
    return back.select("cohort", *PROFILE_COLUMNS)
