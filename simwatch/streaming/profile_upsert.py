"""Daily profiles upserted as usage files arrive.

Each micro-batch of newly delivered usage files names the file dates it
brought; for every such date F the logical day F - 1 is recomputed from all of
that day's files delivered so far (all three feeds) plus the snapshot,
directory and watchlist, and both cohorts' rows of that day replace the
table's (cohort, day) folders.  Recomputing whole days makes each batch
idempotent, so replays after a restart and any arrival order or batching end
in the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simwatch.functions.calendar import logical_day_of_file
from simwatch.operators.cohorts import COHORTS
from simwatch.operators.profile import daily_profiles
from simwatch.sinks.files import write_cohort_days
from simwatch.sources.lines import file_date
from simwatch.sources.records import (load_account_snapshot, load_customer_directory, load_data_usage,
                                      load_sms_usage, load_voice_usage)
from simwatch.streaming.usage_totals import DELIVERED_NAME, stream_delivered_lines

FEEDS = {"data": "DataUsage", "sms": "SMSUsage", "voice": "VoiceUsage"}


def _delivered(spark: SparkSession, folder: str, file_days: list[dt.date]) -> DataFrame:
    """Delivered files of the given file dates only (flat files or one folder per file)."""
    globs = [f"{folder.rstrip('/')}/*_{d:%Y%m%d}_*" for d in file_days]
    raw = spark.read.text(globs)
    name = F.regexp_extract(F.col("_metadata.file_path"), DELIVERED_NAME, 1)
    return raw.select(F.when(name != "", name).otherwise(F.col("_metadata.file_name")).alias("file_name"),
                      F.col("value").alias("line"))


def recompute_days(spark: SparkSession, source: str, days: list[dt.date], snapshot_lines: DataFrame,
                   directory_lines: DataFrame, watchlist: DataFrame, table: str) -> None:
    """Rebuild both cohorts' profiles of ``days`` from every delivered file and replace them."""
    file_days = [d + dt.timedelta(days=1) for d in days]
    lines = _delivered(spark, source, file_days).withColumn(
        "_day", logical_day_of_file(file_date("file_name"))).where(F.col("_day").isin(days)).drop("_day")
    feed = F.get(F.split(F.col("file_name"), "_"), 2)
    data = load_data_usage(lines.where(feed == FEEDS["data"]))
    sms = load_sms_usage(lines.where(feed == FEEDS["sms"]))
    voice = load_voice_usage(lines.where(feed == FEEDS["voice"]))
    snapshot = load_account_snapshot(snapshot_lines).where(F.col("day").isin(days))
    profiles = daily_profiles(data, sms, voice, snapshot, load_customer_directory(directory_lines), watchlist)
    write_cohort_days(profiles, table, "parquet", [(c, d) for c in COHORTS for d in days])


def start_profile_upsert(spark: SparkSession, source: str, table: str, checkpoint: str,
                         snapshot_lines: DataFrame, directory_lines: DataFrame, watchlist: DataFrame,
                         available_now: bool = True):
    """Start (or resume) the upsert stream over usage files arriving under ``source``."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        dates = batch.select(logical_day_of_file(file_date("file_name")).alias("d")).distinct()
        days = sorted(r["d"] for r in dates.collect() if r["d"] is not None)
        if days:
            recompute_days(spark, source, days, snapshot_lines, directory_lines, watchlist, table)

    writer = (stream_delivered_lines(spark, source).writeStream.foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
