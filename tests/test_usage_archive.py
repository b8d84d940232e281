"""The usage archive is the same for every order and batching of the files, restarts and replays."""

import datetime as dt

from simwatch.streaming.usage_archive import archive_batch, read_usage_archive, start_usage_archive

# Lines invented for the test, in the delivered layouts.
DATA = "r1|C1|||A1|||6||10|1|||100|40|60|1024||||"
OTHER = "r1|C1|||A1|||6||10|1|||100|40|60|1024|cell|||"
SMS = "s1|C1||soon|A1||| 6||30|1||||||||"
FILES = {
    "P_20240303_DataUsage_0.txt": [DATA, DATA, OTHER, "short|line"],
    "P_20240302_DataUsage_0.txt": [DATA],
    "P_20240304_DataUsage_0.txt": [DATA, OTHER, ""],
    "P_20240303_SMSUsage_0.txt": [SMS],
    "P_20240303_SMSUsage_1.txt": [SMS, SMS],
    "P_20240303_VoiceUsage_0.txt": ["v1|C1|||A1|||6||3000000000|1|||||7|60||"],
}
FIRST, SECOND = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
WHOLE = sorted([
    ("DataUsage", FIRST, "r1", "C1", "A1", "6", "", 10, 1, 100, 40, 60, 1024, None, None, 4),
    ("DataUsage", SECOND, "r1", "C1", "A1", "6", "", 10, 1, 100, 40, 60, 1024, None, None, 2),
    ("SMSUsage", SECOND, "s1", "C1", "A1", " 6", "soon", 30, 1, None, None, None, None, None, None, 3),
    ("VoiceUsage", SECOND, "v1", "C1", "A1", "6", "", None, 1, None, None, None, None, 7, 60, 1)], key=str)


def rows(spark, archive):
    return sorted(map(tuple, read_usage_archive(spark, archive).collect()), key=str)


def test_any_order_batching_and_restart(spark, tmp_path):
    for number, names in enumerate((sorted(FILES), sorted(FILES, reverse=True))):
        source, archive, checkpoint = (str(tmp_path / f"{kind}{number}") for kind in ("in", "archive", "progress"))
        (tmp_path / f"in{number}").mkdir()
        for start in (0, 3):
            for name in names[start:start + 3]:
                (tmp_path / f"in{number}" / name).write_text("".join(line + "\n" for line in FILES[name]))
            start_usage_archive(spark, source, archive, checkpoint, max_files=1 + number).awaitTermination()
        start_usage_archive(spark, source, archive, checkpoint).awaitTermination()
        assert rows(spark, archive) == WHOLE
        assert sorted(r.reason for r in spark.read.parquet(f"{archive}/rejected").collect()) == ["short", "short"]


def test_replayed_batches_change_nothing(spark, tmp_path):
    archive = str(tmp_path / "archive")
    start_usage_archive(spark, str(tmp_path), archive, str(tmp_path / "progress")).stop()
    batches = [spark.createDataFrame([(name, line) for name in sorted(FILES)[k::2] for line in FILES[name]], "file_name string, line string") for k in (0, 1)]
    for number in (0, 0, 1, 1):
        archive_batch(batches[number], archive, number)
    assert rows(spark, archive) == WHOLE


def test_a_batch_reads_its_lines_once_per_feed(spark, tmp_path):
    archive, read = str(tmp_path / "archive"), spark.sparkContext.accumulator(0)
    start_usage_archive(spark, str(tmp_path), archive, str(tmp_path / "progress")).stop()

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    names = [(name, line) for name, lines in FILES.items() for line in lines]
    archive_batch(spark.createDataFrame(names, "file_name string, line string").mapInPandas(counted, "file_name string, line string"), archive, 0)
    assert read.value == 3 * len(names)
    assert rows(spark, archive) == WHOLE
    rejected = spark.read.parquet(f"{archive}/rejected").select("feed", "day", "file_name", "line", "reason").collect()
    assert sorted(map(tuple, rejected)) == [("DataUsage", SECOND, "P_20240303_DataUsage_0.txt", "short|line", "short"),
                                            ("DataUsage", dt.date(2024, 3, 3), "P_20240304_DataUsage_0.txt", "", "short")]
