"""Deterministic sampling: caps, hold-out splits and shuffles.

Every random choice is a seeded hash of the row's content (``xxhash64``), so
results do not depend on input order, partitioning or task retries.  Each
operator hashes with its own name as salt, so that a cap and a split made on
the same rows are independent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TWO_53 = float(2 ** 53)
CAP_BUCKET_BITS = 16


def unit_hash(salt: str, seed: int, *cols: Column | str) -> Column:
    """Pseudo-random double in [0, 1) from a seeded 64-bit hash of the columns."""
    h = F.xxhash64(F.lit(salt), F.lit(seed), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(TWO_53)


def _row_hash(salt: str, seed: int, cols: list[str]) -> Column:
    return F.xxhash64(F.lit(salt), F.lit(seed), *cols)


def cap_rows(df: DataFrame, n: int, seed: int = 0, by: tuple[str, ...] = (),
             salt: str = "cap") -> DataFrame:
    """At most ``n`` rows per group of ``by`` (the whole table when empty).

    The kept rows are those of smallest seeded row hash, so the choice is
    stable across runs.  The cut is exact without sorting a whole group in one
    task: a histogram of the hash's top bits (at most 2**16 counts per group)
    finds the bucket where each group crosses ``n``; buckets below it are kept
    whole and only that one bucket is ranked.
    """
    cols = df.columns
    by = tuple(by)
    hashed = df.withColumn("_h", _row_hash(salt, seed, cols)).withColumn(
        "_b", F.shiftrightunsigned(F.col("_h"), 64 - CAP_BUCKET_BITS) .cast("int"))
    hist = hashed.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("_cum", F.sum("_n").over(w)).withColumn("_before", F.col("_cum") - F.col("_n"))
    # keep: buckets wholly inside the cap, plus a partial cut of the crossing bucket
    plan = cum.where(F.col("_before") < n).select(
        *by, "_b", F.least(F.col("_n"), F.lit(n) - F.col("_before")).alias("_take"), "_n")
    # The plan has at most 2**CAP_BUCKET_BITS rows per group of ``by``, whatever the
    # table's size, so broadcasting it is bounded.
    kept = hashed.join(F.broadcast(plan), [*by, "_b"], "inner")
    whole = kept.where(F.col("_take") == F.col("_n"))
    partial = kept.where(F.col("_take") < F.col("_n"))
    rank_w = Window.partitionBy(*by, "_b").orderBy("_h", *cols)
    cut = partial.withColumn("_r", F.row_number().over(rank_w)).where(F.col("_r") <= F.col("_take"))
    return whole.select(*cols).unionByName(cut.select(*cols))


def holdout_side(key: Column | str, fraction: float = 0.4, seed: int = 4,
                 salt: str = "holdout") -> Column:
    """``'test'`` for about ``fraction`` of keys, else ``'train'``; depends only on key and seed."""
    return F.when(unit_hash(salt, seed, key) < fraction, F.lit("test")).otherwise(F.lit("train"))


def shuffle_rows(df: DataFrame, seed: int = 0, salt: str = "shuffle",
                 order_col: str = "order_key") -> DataFrame:
    """The same rows with a seeded pseudo-random ``order_key``, sorted by it."""
    cols = df.columns
    return df.withColumn(order_col, unit_hash(salt, seed, *cols)).orderBy(order_col, *cols)
