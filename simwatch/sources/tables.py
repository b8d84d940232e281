"""The line tables a deployment provides, read from one root folder.

Each feed is stored as a Parquet table of ``(file_name, line)`` rows named
after the feed; the watchlist is a small ``(entry_id, kind, value)`` table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

DATA_LINES = "data_usage_lines"
SMS_LINES = "sms_usage_lines"
VOICE_LINES = "voice_usage_lines"
SNAPSHOT_LINES = "account_snapshot_lines"
DIRECTORY_LINES = "customer_directory_lines"
WATCHLIST = "watchlist"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class FeedTables:
    """Raw inputs of the profile jobs, as DataFrames."""

    data_lines: DataFrame
    sms_lines: DataFrame
    voice_lines: DataFrame
    snapshot_lines: DataFrame
    directory_lines: DataFrame
    watchlist: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "FeedTables":
        return cls(*(read_table(spark, root, n) for n in (
            DATA_LINES, SMS_LINES, VOICE_LINES, SNAPSHOT_LINES, DIRECTORY_LINES, WATCHLIST)))
