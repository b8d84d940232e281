"""Typed feeds read from a folder of line tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from simwatch.sources.records import (load_account_snapshot, load_customer_directory,
                                      load_data_usage, load_sms_usage, load_voice_usage)
from simwatch.sources.tables import FeedTables


@dataclass(frozen=True)
class TypedFeeds:
    data: DataFrame
    sms: DataFrame
    voice: DataFrame
    snapshot: DataFrame
    directory: DataFrame
    watchlist: DataFrame


def typed_feeds(tables: FeedTables, with_received_at: bool = False) -> TypedFeeds:
    return TypedFeeds(
        data=load_data_usage(tables.data_lines, with_received_at),
        sms=load_sms_usage(tables.sms_lines, with_received_at),
        voice=load_voice_usage(tables.voice_lines, with_received_at),
        snapshot=load_account_snapshot(tables.snapshot_lines),
        directory=load_customer_directory(tables.directory_lines),
        watchlist=tables.watchlist,
    )


def read_typed_feeds(spark: SparkSession, root: str, with_received_at: bool = False) -> TypedFeeds:
    return typed_feeds(FeedTables.read(spark, root), with_received_at)
