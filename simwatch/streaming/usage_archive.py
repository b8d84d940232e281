"""One typed archive of all usage lines, filled as files arrive.

A line that is delivered again stands once in the archive, with its number of copies and the
earliest day that delivered it.  Each micro-batch appends the lines it is the first to bring
and notes further copies of known ones in a small table beside them; reading adds the two up.
Nothing written before is touched.

A batch looks for known lines in the batches before it only, and overwrites what it wrote itself,
so a batch that is replayed after a failure leaves the same tables.  Lines are compared by their
SHA-256 digest, of which alone earlier batches are read.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simwatch.functions.parsing import field, to_int, to_long
from simwatch.sources.layouts import USAGE_LAYOUTS, Layout
from simwatch.sources.lines import file_feed
from simwatch.sources.records import parse_lines
from simwatch.streaming.usage_totals import stream_delivered_lines

FIELDS = {"record_id": "string", "iccid": "string", "account_id": "string", "sim_state": "string", "received_at": "string",
          "plan_id": "int", "zone_id": "int", "data_total": "bigint", "data_up": "bigint", "data_down": "bigint",
          "data_rounded": "bigint", "voice_raw": "bigint", "voice_rounded": "bigint"}
REPEATS = "feed string, digest binary, day date, copies bigint"
LINES = f"{REPEATS}, {', '.join(f'{name} {kind}' for name, kind in FIELDS.items())}"
NUMBERS = {"int": to_int, "bigint": to_long}


def _arrived_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Lines of one feed in the archive's columns, parsed once: well-formed ones each once, with ``rejected`` null, all others as delivered."""
    places = {name.removesuffix("_text"): position for position, name, _ in layout.fields}
    typed = [(NUMBERS.get(kind, lambda text: text)(field(F.col("fields"), places[name])) if name in places else F.lit(None).cast(kind)).alias(name)
             for name, kind in FIELDS.items()]
    # The number keeps equal rejected lines apart.
    rejected = F.when(F.col("reason").isNotNull(), F.struct("file_name", "line", "reason", F.monotonically_increasing_id().alias("number")))
    records = parse_lines(lines, layout).select(
        F.lit(layout.feed).alias("feed"), F.unhex(F.sha2("line", 256)).alias("digest"), "day", *typed, rejected.alias("rejected"))
    return (records.groupBy("feed", "digest", *FIELDS, "rejected").agg(F.min("day").alias("day"), F.count(F.lit(1)).alias("copies"))
            .select("feed", "digest", "day", "copies", *FIELDS, "rejected"))


def archive_batch(lines: DataFrame, archive: str, batch: int) -> None:
    """Add one batch of delivered lines to the archive; a second call with the same lines and number changes nothing."""
    spark = lines.sparkSession
    feeds = [_arrived_lines(lines.where(file_feed("file_name") == layout.feed), layout) for layout in USAGE_LAYOUTS]
    arrived = reduce(DataFrame.unionByName, feeds).persist(StorageLevel.MEMORY_AND_DISK)
    records = arrived.where("rejected IS NULL").drop("rejected")
    known = (spark.read.schema(f"{LINES}, batch long").parquet(f"{archive}/lines").where(F.col("batch") < batch)
             .select("feed", "digest"))
    records.join(known, ["feed", "digest"], "left_anti").write.mode("overwrite").parquet(f"{archive}/lines/batch={batch}")
    (records.join(known, ["feed", "digest"], "left_semi").select("feed", "digest", "day", "copies")
     .write.mode("overwrite").parquet(f"{archive}/repeats/batch={batch}"))
    (arrived.where("rejected IS NOT NULL").select("feed", "day", "rejected.file_name", "rejected.line", "rejected.reason")
     .write.mode("overwrite").parquet(f"{archive}/rejected/batch={batch}"))
    arrived.unpersist()


def start_usage_archive(spark: SparkSession, source: str, archive: str, checkpoint: str, available_now: bool = True,
                        max_files: int | None = None):
    """Start (or resume) the archive over usage files arriving under ``source``; returns the ``StreamingQuery``."""
    for table, schema in (("lines", LINES), ("repeats", REPEATS)):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{archive}/{table}/batch=-1")
    writer = (stream_delivered_lines(spark, source, max_files).writeStream
              .foreachBatch(lambda lines, batch: archive_batch(lines, archive, batch)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_usage_archive(spark: SparkSession, archive: str) -> DataFrame:
    """One row per feed and distinct line, with its earliest ``day`` and its ``copies`` in all files so far."""
    lines = spark.read.schema(LINES).parquet(f"{archive}/lines")
    repeats = (spark.read.schema(REPEATS).parquet(f"{archive}/repeats").groupBy("feed", "digest")
               .agg(F.min("day").alias("other_day"), F.sum("copies").alias("more")))
    return lines.join(repeats, ["feed", "digest"], "left").select(
        "feed", F.least("day", "other_day").alias("day"), *FIELDS, (F.col("copies") + F.coalesce("more", F.lit(0))).alias("copies"))
