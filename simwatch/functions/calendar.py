"""Billing-calendar column functions.

The platform delivers the usage of logical day D in files dated D + 1.  A
billing cycle runs from the 27th of a month to the 26th of the next.  The
platform clock is UTC while accounts live on local time, eight hours ahead, so
the local day D is the UTC interval [D - 8 h, D + 16 h).

All functions take and return ``Column`` objects and work on ``DateType`` and
``TimestampNTZType`` values, so they are independent of the session time zone
and run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_PATTERN = "yyyyMMdd"
UTC_TEXT_PATTERN = "yyyyMMddHHmmss"
FILE_LAG_DAYS = 1
CYCLE_START_DAY = 27
LOCAL_UTC_OFFSET_HOURS = 8


def _c(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def parse_day(text: Column | str, pattern: str = DAY_PATTERN) -> Column:
    """Strictly parse day text; an impossible date such as 20180230 gives null."""
    return F.try_to_date(_c(text), pattern)


def format_day(day: Column | str, pattern: str = DAY_PATTERN) -> Column:
    return F.date_format(_c(day), pattern)


def parse_utc(text: Column | str) -> Column:
    """Parse platform timestamps (UTC, ``yyyyMMddHHmmss``) as timezone-free values.

    The fields are assembled directly, never through the session time zone,
    so a wall-clock time inside a daylight-saving gap is kept as written.
    Malformed or impossible values give null.
    """
    t = _c(text)

    def part(pos: int, n: int) -> Column:
        return F.substring(t, pos, n).try_cast("int")

    ts = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), part(13, 2))
    return F.when(t.rlike(r"^[0-9]{12}[0-5][0-9]$"), ts)


def file_day(day: Column | str, lag_days: int = FILE_LAG_DAYS) -> Column:
    """Date of the file that delivers the usage of logical day ``day``."""
    return F.date_add(_c(day), lag_days)


def logical_day_of_file(file_date: Column | str, lag_days: int = FILE_LAG_DAYS) -> Column:
    """Logical day whose usage a file dated ``file_date`` holds."""
    return F.date_sub(_c(file_date), lag_days)


def cycle_start(day: Column | str, start_day: int = CYCLE_START_DAY,
                legacy_day31: bool = False) -> Column:
    """First day of the billing cycle holding ``day``.

    The cycle starts on the ``start_day`` of the day's own month when the day
    of month is at least ``start_day``, else on that day of the previous
    month.  ``legacy_day31=True`` reproduces the historic rule that put the
    31st in the previous cycle.
    """
    d = _c(day)
    this_month = F.date_add(F.trunc(d, "month"), start_day - 1)
    prev_month = F.date_add(F.add_months(F.trunc(d, "month"), -1), start_day - 1)
    in_this = F.dayofmonth(d) >= start_day
    if legacy_day31:
        in_this = in_this & (F.dayofmonth(d) < 31)
    return F.when(in_this, this_month).otherwise(prev_month)


def previous_cycle_close(day: Column | str, **kw) -> Column:
    """The day that closed the previous billing cycle (normally the 26th)."""
    return F.date_sub(cycle_start(day, **kw), 1)


def local_midnight_utc(day: Column | str, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """UTC instant of local midnight starting ``day``, as ``timestamp_ntz``."""
    return F.make_timestamp_ntz(F.year(_c(day)), F.month(_c(day)), F.dayofmonth(_c(day)),
                                F.lit(0), F.lit(0), F.lit(0)) - F.expr(
        f"INTERVAL {offset_hours} HOURS")


def cycle_utc_bounds(day: Column | str, offset_hours: int = LOCAL_UTC_OFFSET_HOURS,
                     **kw) -> tuple[Column, Column]:
    """Half-open UTC interval of the billing cycle to date of ``day``.

    Start is local midnight of the cycle start, end is local midnight after
    ``day``; both are ``timestamp_ntz`` values holding UTC.
    """
    start = local_midnight_utc(cycle_start(day, **kw), offset_hours)
    end = local_midnight_utc(F.date_add(_c(day), 1), offset_hours)
    return start, end


def local_day_bounds(day: Column | str, offset_hours: int = LOCAL_UTC_OFFSET_HOURS
                     ) -> tuple[Column, Column]:
    """Half-open UTC interval [D - offset, D + 1 day - offset) of local day D."""
    return (local_midnight_utc(day, offset_hours),
            local_midnight_utc(F.date_add(_c(day), 1), offset_hours))


def local_day_of(ts_utc: Column | str, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """Local calendar day of a UTC ``timestamp_ntz``."""
    return F.to_date(_c(ts_utc) + F.expr(f"INTERVAL {offset_hours} HOURS"))


def month_to_date_days(day: Column | str) -> Column:
    """Array of days from ``day`` back to the first of its month."""
    d = _c(day)
    return F.sequence(d, F.trunc(d, "month"), F.expr("INTERVAL -1 DAY"))


def cycle_file_days(day: Column | str, lag_days: int = FILE_LAG_DAYS, **kw) -> Column:
    """Array of file days from ``day + lag`` back to the cycle start, inclusive.

    These are the files whose records can fall in the cycle to date; filter
    them by received time for exact cycle totals.
    """
    d = _c(day)
    return F.sequence(F.date_add(d, lag_days), cycle_start(d, **kw), F.expr("INTERVAL -1 DAY"))
