"""Raw feed lines: reading delivered files and deriving file metadata.

Every feed is handled as a DataFrame of ``(file_name, line)``: either read
straight from delivered text files with :func:`read_dated_files`, or taken from
a table already holding one row per line.  File dates come from the name
``<PREFIX>_<yyyyMMdd>_<Feed>_<n>.txt``.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simwatch.functions.calendar import FILE_LAG_DAYS, parse_day
from simwatch.sources.layouts import DATED_LAYOUTS

FILE_DATE_PATTERN = r"^[^_]*_([0-9]{8})_"


def file_date(file_name: Column | str = "file_name") -> Column:
    """Date token of a delivered file name, strictly parsed (null if impossible)."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return parse_day(F.regexp_extract(c, FILE_DATE_PATTERN, 1))


def file_feed(file_name: Column | str = "file_name") -> Column:
    """Feed token of a delivered file name (its third ``_`` field)."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.get(F.split(c, "_"), 2)


def read_delivered_files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """``(file_name, line)`` rows of the delivered text files whose names match.

    Only line feeds end a line, so every line comes back exactly as delivered.  No matching
    file gives no rows.
    """
    reader = spark.read.option("pathGlobFilter", glob).option("lineSep", "\n")
    return reader.text(folder).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def read_dated_files(spark: SparkSession, folder: str, days: Iterable[date]) -> DataFrame:
    """Lines of the four dated feeds that belong to the chosen logical days: ``feed, day, file_name, line``.

    A snapshot file carries its logical day, a usage file the day after.  Files are chosen by name
    when the folder is listed; others are never opened.  A feed without a file for a day has no
    rows for it.
    """
    days = sorted(set(days))
    parts = []
    for layout in DATED_LAYOUTS:
        lag = FILE_LAG_DAYS if layout.dated_by_file_lag else 0
        dates = [day + timedelta(days=lag) for day in days]
        glob = f"*_{{{','.join(f'{d:%Y%m%d}' for d in dates)}}}_{layout.feed}_*"
        lines = read_delivered_files(spark, folder, glob).where(
            file_date("file_name").isin(dates) & (file_feed("file_name") == layout.feed))
        parts.append(lines.select(F.lit(layout.feed).alias("feed"), F.date_sub(file_date("file_name"), lag).alias("day"), "file_name", "line"))
    return reduce(DataFrame.unionByName, parts)
