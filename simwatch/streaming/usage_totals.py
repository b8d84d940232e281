"""Per-day card data totals maintained from delivered data files read as a stream.

Each micro-batch sums its new files' qualifying records per (logical day,
account, card) and writes those partial sums under its own batch id, with
overwrite.  A batch replayed after a failure therefore rewrites the same
partial instead of adding it twice, and the stream's checkpoint records which
files were consumed, so a restart neither skips nor recounts a file.  The
totals are the sum of all partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simwatch.operators.cohorts import qualifying_usage
from simwatch.sources.records import load_data_usage

TOTAL_KEYS = ("day", "account_id", "iccid")
DATA_MEASURES = ("data_total", "data_up", "data_down", "data_rounded")
DELIVERED_NAME = r"file_name=([^/]+)/"


def stream_delivered_lines(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Stream ``(file_name, line)`` rows from files arriving under ``folder``, oldest first."""
    reader = spark.readStream.format("text").option("latestFirst", "false").option("lineSep", "\n")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    raw = reader.option("recursiveFileLookup", "true").load(folder)
    path = F.col("_metadata.file_path")
    name = F.regexp_extract(path, DELIVERED_NAME, 1)
    return raw.select(F.when(name != "", name).otherwise(F.col("_metadata.file_name")).alias("file_name"),
                      F.col("value").alias("line"))


def batch_totals(lines: DataFrame) -> DataFrame:
    data = qualifying_usage(load_data_usage(lines), "data")
    return data.groupBy(*TOTAL_KEYS).agg(F.count(F.lit(1)).alias("records"),
                                         *[F.sum(m).alias(m) for m in DATA_MEASURES])


def start_usage_totals(spark: SparkSession, source: str, table: str, checkpoint: str,
                       available_now: bool = True, max_files: int | None = None):
    """Start (or resume) the stream; returns the ``StreamingQuery``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch_totals(batch).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    writer = (stream_delivered_lines(spark, source, max_files).writeStream
              .foreachBatch(write_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_usage_totals(spark: SparkSession, table: str) -> DataFrame:
    """Current totals: the sum of every batch's partial totals."""
    parts = spark.read.parquet(table)
    return parts.groupBy(*TOTAL_KEYS).agg(F.sum("records").alias("records"),
                                          *[F.sum(m).alias(m) for m in DATA_MEASURES])
