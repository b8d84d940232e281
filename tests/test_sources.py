"""Raw delivered files, profile text and panel CSV round trips."""

import datetime as dt
from simwatch.sources.lines import read_dated_files


def test_read_dated_files(spark, tmp_path):
    """Delivered files made up for the test: two share a date, one day has none, and lines hold spaces and nothing."""
    files = {"P_20240302_DataUsage_0.txt": " a|b| |\n\nc\r|\u7a9c\u5361||\n", "P_20240302_DataUsage_1.txt": "c\nc\n", "P_20240304_DataUsage_0.txt": "late\n",
             "P_20240305_DataUsage_0.txt": "other day\n", "P_20240301_AcctSnapshot_0.txt": "account", "P_20240302_AcctSnapshot_0.txt": "",
             "P_20240302_SMSUsage_0.txt": "sms\n", "P_20240302_Notes_0.txt": "note\n", "customer_directory.txt": "customer\n"}
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    days = [dt.date(2024, 3, d) for d in (1, 2, 3)]
    found = sorted(map(tuple, read_dated_files(spark, str(tmp_path), days).collect()))
    assert found == sorted(
        [("DataUsage", days[0], "P_20240302_DataUsage_0.txt", line) for line in (" a|b| |", "", "c\r|\u7a9c\u5361||")]
        + [("DataUsage", days[0], "P_20240302_DataUsage_1.txt", "c")] * 2 + [("DataUsage", days[2], "P_20240304_DataUsage_0.txt", "late")]
        + [("AcctSnapshot", days[0], "P_20240301_AcctSnapshot_0.txt", "account"), ("SMSUsage", days[0], "P_20240302_SMSUsage_0.txt", "sms")])
    assert read_dated_files(spark, str(tmp_path), [dt.date(2020, 1, 1)]).count() == 0


PROFILE_SCHEMA = ("cohort string, day date, iccid string, snapshot_day date, account_id string, "
                  "data_total bigint, data_up bigint, data_down bigint, data_rounded bigint, sms_count bigint, "
                  "voice_raw bigint, voice_rounded bigint, sms_plan_id int, sms_zone_id int, voice_plan_id int, "
                  "voice_zone_id int, data_plan_id int, data_zone_id int, customer_name string")


def _profile(spark):
    d = dt.date(2024, 3, 22)
    # customer names invented for the test, with commas, brackets and the word null
    names = ["Annulled [HK], Ltd", None, "null", "Plain, Co"]
    rows = [("flagged", d + dt.timedelta(days=k), f"C{i}", d + dt.timedelta(days=k), "A1",
             10 * i + k, 1, 2, 1024, k, 0, 0, None if i else 30, 1, None, None, 10 + i, 1, names[i])
            for i in range(4) for k in range(7)]
    return spark.createDataFrame(rows, PROFILE_SCHEMA)
