"""Groups of records that are joined by links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simwatch.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: ``id, component`` for all but the smallest.

    ``links`` has two columns of ids.  Each pass ties the larger neighbours of an id to its
    smallest one, then the smaller ones likewise, until every group is a star around its
    smallest id.  Passes grow with the logarithm of the longest chain.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges, before = stored(edges.distinct(), "links"), None
    while True:
        ends = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if ends == before:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component"))
        before = ends
        both = edges.select(F.col("high").alias("id"), F.col("low").alias("other")).union(edges.select("low", "high"))
        smallest = stored(both.groupBy("id").agg(F.min("other").alias("root")), "smallest")
        larger = (both.where("other > id").join(smallest, "id")
                  .select(F.col("other").alias("high"), F.least("id", "root").alias("low")).distinct())
        larger = stored(larger, "larger")
        roots = stored(larger.groupBy("high").agg(F.min("low").alias("root")), "roots")
        smaller = larger.join(roots, "high").where("low != root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        edges = stored(smaller.union(roots.select("high", "root")).distinct(), "links")
