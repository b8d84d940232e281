"""Reading corpus tables, writing intermediate tables, and running totals over all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simwatch.session import run_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to the shared working folder and read from there.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_totals_before(rows: DataFrame, order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """Add, for each named value, its sum over all rows that come earlier in the order.

    Rows are dealt by ranges of the order, summed within each range, and shifted by
    the total of the ranges before it, so that no task sees more than its own range.
    """
    ranged = stored(rows.repartitionByRange(*order).withColumn("range_no", F.spark_partition_id()), "ranges")
    earlier_ranges = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    earlier_rows = Window.partitionBy("range_no").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("range_no").agg(*(F.sum(v).alias(f"{n}_in_range") for n, v in totals.items()))
    shifts = sums.select("range_no", *(
        F.coalesce(F.sum(f"{n}_in_range").over(earlier_ranges), F.lit(0)).alias(f"{n}_shift") for n in totals))
    counted = ranged.select("*", *(F.coalesce(F.sum(v).over(earlier_rows), F.lit(0)).alias(n) for n, v in totals.items()))
    return (counted.join(shifts, "range_no")
            .withColumns({n: F.col(n) + F.col(f"{n}_shift") for n in totals})
            .drop("range_no", *(f"{n}_shift" for n in totals)))
