"""Cutting a corpus into shards of bounded size by extendible hashing.

A directory maps the leading bits of a document's hash to a shard.  All documents start
in one shard; only a shard over its byte limit splits, on the next bit, until each fits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simwatch.llm.tables import read_table, stored

SHARD_BYTES = 64 << 20
#: Bits of the hash in use, and how many of them are looked at in one pass over the sizes.
BITS, STEP = 63, 12


def _prefix(key: Column, depth: Column | int) -> Column:
    """The leading ``depth`` bits of a key, as a number."""
    return F.call_function("shiftright", key, (F.lit(BITS) - depth).cast("int"))


def shard_directory(sizes: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """The shards as ``start, depth, bytes``, from rows of ``key, bytes``.

    A shard holds the keys that share the leading ``depth`` bits of ``start``.  One that
    holds a single key cannot split and may exceed the limit.
    """
    shards, open_rows, depth = [], sizes, 0
    while open_rows is not None:
        deepest = min(depth + STEP, BITS)
        cells = stored(
            open_rows.groupBy(_prefix(F.col("key"), deepest).alias("cell")).agg(
                F.sum("bytes").alias("bytes"), F.min("key").alias("low"), F.max("key").alias("high")), "cells")
        levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(deepest))))
        levels = levels.withColumn("node", F.call_function("shiftright", "cell", (F.lit(deepest) - F.col("depth")).cast("int")))
        nodes = levels.groupBy("depth", "node").agg(
            F.sum("bytes").alias("bytes"), F.min("low").alias("low"), F.max("high").alias("high"))
        whole = nodes.where((F.col("bytes") <= limit) | (F.col("low") == F.col("high")))
        # The shallowest whole node on a cell's path is its shard.
        found = (levels.select("cell", "depth", "node").join(whole, ["depth", "node"])
                 .groupBy("cell").agg(F.min(F.struct("depth", "node", "bytes")).alias("shard")))
        found = stored(found, "found_shards")
        shards.append(found.select("shard.*").distinct().select(
            F.call_function("shiftleft", "node", (F.lit(BITS) - F.col("depth")).cast("int")).alias("start"), "depth", "bytes"))
        oversized = cells.join(found, "cell", "left_anti").select("cell")
        if deepest == BITS or oversized.isEmpty():
            open_rows = None
        else:
            open_rows = open_rows.join(oversized, _prefix(F.col("key"), deepest) == F.col("cell"), "left_semi")
        depth = deepest
    return reduce(DataFrame.unionByName, shards)


def with_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Add ``shard``, the hash bits that name a document's shard after a ``b``, and ``shard_bytes``.

    Columns of these names are replaced.  Sizes are those of the texts in UTF-8; a null text
    has none.  Rows that agree in doc_id and text stay together, and one of their own, like a
    text longer than the limit, may exceed it alone.
    """
    key = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns if c not in ("shard", "shard_bytes"))).alias("row"), key.alias("key"))
    sizes = stored(docs.select(key.alias("key"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes")), "sizes")
    shards = stored(shard_directory(sizes, limit), "shards")
    # A directory entry for each value of the first bits holds the shards that begin or reach there.
    spread = F.greatest(F.lit(STEP) - F.col("depth"), F.lit(0)).cast("int")
    first = _prefix(F.col("start"), STEP)
    entries = shards.select(F.explode(F.sequence(first, first + F.call_function("shiftleft", F.lit(1).cast("long"), spread) - 1)).alias("entry"),
                            F.struct("start", "depth", "bytes").alias("shard"))
    directory = entries.groupBy("entry").agg(F.collect_list("shard").alias("shards"))
    found = F.array_max(F.filter("shards", lambda s: s["start"] <= F.col("key")))
    bits = F.lpad(F.bin(F.col("found.start")), BITS, "0")
    return (rows.join(directory, _prefix(F.col("key"), STEP) == F.col("entry"))
            .select("row", found.alias("found"))
            .select("row.*", F.concat(F.lit("b"), F.substring(bits, F.lit(1), F.col("found.depth"))).alias("shard"),
                    F.col("found.bytes").alias("shard_bytes")))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as one file in a folder of its name."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every row of ``documents`` and that shard's bytes."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return with_shards(docs).select("doc_id", F.octet_length("text").alias("n_bytes"), "shard", "shard_bytes")
