"""Typed records from raw feed lines, with width and integer validation.

A line is *well-formed* when it has at least its layout's minimum number of
fields and every integer field is plain unsigned base-10 text fitting 64 bits.
Well-formed lines become typed rows; the others are kept, with a reason, by
:func:`rejected_lines` so that loaded rows plus rejected rows always account
for every delivered line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simwatch.functions.calendar import logical_day_of_file, parse_utc
from simwatch.functions.parsing import field, is_plain_integer, split_fields, to_int, to_long
from simwatch.sources.layouts import (ACCOUNT_SNAPSHOT, CUSTOMER_DIRECTORY, DATA_USAGE,
                                      SMS_USAGE, VOICE_USAGE, Layout)
from simwatch.sources.lines import file_date

REASON_SHORT = "short"
REASON_BAD_INTEGER = "bad_integer"


def _reason(fields: Column, layout: Layout) -> Column:
    short = F.size(fields) < layout.min_fields
    checks = [~is_plain_integer(field(fields, p)) for p in layout.integer_positions]
    reason = F.when(short, F.lit(REASON_SHORT))
    if checks:
        reason = reason.when(reduce(lambda a, b: a | b, checks), F.lit(REASON_BAD_INTEGER))
    return reason


def _day(layout: Layout) -> Column:
    fd = file_date("file_name")
    return logical_day_of_file(fd) if layout.dated_by_file_lag else fd


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Split lines once and tag each with its logical day and rejection reason.

    Returns ``file_name, line, day, fields, reason``; ``reason`` is null for
    well-formed lines.
    """
    # The split array comes out of a generator so that filters on the fields
    # cannot be pushed below it: every line is split exactly once, instead of
    # once per predicate that reads a field.
    split = lines.select("file_name", "line", F.explode(F.array(split_fields("line"))).alias("fields"))
    return split.select("file_name", "line", _day(layout).alias("day"), "fields",
                        _reason(F.col("fields"), layout).alias("reason"))


def _typed(parsed: DataFrame, layout: Layout, extra: tuple[Column, ...] = ()) -> DataFrame:
    cols = [F.col("day")]
    fields = F.col("fields")
    for pos, name, kind in layout.fields:
        value = field(fields, pos)
        if kind == "int":
            value = to_int(value)
        elif kind == "long":
            value = to_long(value)
        cols.append(value.alias(name))
    return parsed.where(F.col("reason").isNull()).select(*cols, *extra)


def _finish_usage(typed: DataFrame, with_received_at: bool) -> DataFrame:
    if with_received_at:
        typed = typed.withColumn("received_at", parse_utc("received_at_text"))
    return typed.drop("received_at_text")


def load_data_usage(lines: DataFrame, with_received_at: bool = False) -> DataFrame:
    """Typed data-session records: ``day, record_id, iccid, account_id, sim_state,
    plan_id, zone_id, data_total, data_up, data_down, data_rounded``."""
    return _finish_usage(_typed(parse_lines(lines, DATA_USAGE), DATA_USAGE), with_received_at)


def load_sms_usage(lines: DataFrame, with_received_at: bool = False) -> DataFrame:
    """Typed SMS records; each well-formed line counts one message (``sms_count``)."""
    typed = _typed(parse_lines(lines, SMS_USAGE), SMS_USAGE,
                   (F.lit(1).cast("bigint").alias("sms_count"),))
    return _finish_usage(typed, with_received_at)


def load_voice_usage(lines: DataFrame, with_received_at: bool = False) -> DataFrame:
    """Typed voice records with raw and rounded durations."""
    return _finish_usage(_typed(parse_lines(lines, VOICE_USAGE), VOICE_USAGE), with_received_at)


def load_account_snapshot(lines: DataFrame) -> DataFrame:
    """Account snapshot rows stamped with the file's (logical) day.

    Lines with fewer than 7 fields are dropped; strings are kept exactly.
    """
    return _typed(parse_lines(lines, ACCOUNT_SNAPSHOT), ACCOUNT_SNAPSHOT)


def load_customer_directory(lines: DataFrame) -> DataFrame:
    """``customer_name, operator_id`` from directory lines with 8 or more fields."""
    fields = F.explode(F.array(split_fields("line")))
    return (lines.select(fields.alias("fields"))
            .where(F.size("fields") >= CUSTOMER_DIRECTORY.min_fields)
            .select(*[field(F.col("fields"), p).alias(n) for p, n, _ in CUSTOMER_DIRECTORY.fields]))


def rejected_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Lines of one dated feed that fail validation: ``feed, day, file_name, line, reason``."""
    return (parse_lines(lines, layout).where(F.col("reason").isNotNull())
            .select(F.lit(layout.feed).alias("feed"), "day", "file_name", "line", "reason"))


def watchlist_values(watchlist: DataFrame, kind: str) -> DataFrame:
    """Distinct non-null watchlist values of one kind (``account`` or ``customer``)."""
    return (watchlist.where((F.col("kind") == kind) & F.col("value").isNotNull())
            .select("value").distinct())
