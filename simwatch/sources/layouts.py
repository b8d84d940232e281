"""Positional layouts of the delivered feeds, declared as data.

Each layout names the feed as it appears in file names, the minimum number
of ``|``-separated fields a line must have, and the (position, column, kind)
of every field the jobs use.  ``kind`` is ``str`` (kept exactly, untrimmed),
``int`` (32-bit) or ``long`` (64-bit); integer fields must be plain unsigned
base-10 text or the line is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    feed: str               # file-name feed token
    service: str            # short service name used in results
    min_fields: int
    fields: tuple[tuple[int, str, str], ...]
    dated_by_file_lag: bool  # True: logical day = file date - 1

    @property
    def integer_positions(self) -> tuple[int, ...]:
        return tuple(p for p, _, k in self.fields if k in ("int", "long"))


# Usage descriptor fields shared by the three usage feeds.
_USAGE_DESCRIPTORS = (
    (0, "record_id", "str"),
    (1, "iccid", "str"),
    (3, "received_at_text", "str"),
    (4, "account_id", "str"),
    (7, "sim_state", "str"),
    (9, "plan_id", "int"),
    (10, "zone_id", "int"),
)

DATA_USAGE = Layout(
    feed="DataUsage", service="data", min_fields=21, dated_by_file_lag=True,
    fields=_USAGE_DESCRIPTORS + (
        (13, "data_total", "long"),
        (14, "data_up", "long"),
        (15, "data_down", "long"),
        (16, "data_rounded", "long"),
    ),
)

SMS_USAGE = Layout(
    feed="SMSUsage", service="sms", min_fields=19, dated_by_file_lag=True,
    fields=_USAGE_DESCRIPTORS,
)

VOICE_USAGE = Layout(
    feed="VoiceUsage", service="voice", min_fields=19, dated_by_file_lag=True,
    fields=_USAGE_DESCRIPTORS + (
        (15, "voice_raw", "long"),
        (16, "voice_rounded", "long"),
    ),
)

ACCOUNT_SNAPSHOT = Layout(
    feed="AcctSnapshot", service="account", min_fields=7, dated_by_file_lag=False,
    fields=(
        (0, "account_id", "str"),
        (1, "account_name", "str"),
        (2, "status", "str"),
        (5, "billable", "str"),
        (6, "operator_id", "str"),
    ),
)

CUSTOMER_DIRECTORY = Layout(
    feed="CustomerDirectory", service="customer", min_fields=8, dated_by_file_lag=False,
    fields=(
        (0, "customer_name", "str"),
        (7, "operator_id", "str"),
    ),
)

USAGE_LAYOUTS = (DATA_USAGE, SMS_USAGE, VOICE_USAGE)
DATED_LAYOUTS = USAGE_LAYOUTS + (ACCOUNT_SNAPSHOT,)

# The seven measures of a daily profile, in profile order.
MEASURES = ("data_total", "data_up", "data_down", "data_rounded",
            "sms_count", "voice_raw", "voice_rounded")

#: How a panel's CSV files tell a null from an empty name, and keep names as they are.
PANEL_CSV = {"header": True, "escape": '"', "nullValue": "\\N",
             "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
