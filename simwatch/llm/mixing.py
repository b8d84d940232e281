"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words.  Within a source each document is expected
the same number of times; the expectations are added up in order of size, one random
offset is added, and a document is taken once per whole number that its step crosses.
Neighbours in that order are alike in size, so the words taken stay near the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simwatch.llm.tables import read_table, stored, with_totals_before

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: The mix's words as a multiple of the corpus, and the most that a source may be repeated.
SHARE, MOST = 1.5, 2.0
#: Offsets tried for each source.
OFFSETS = 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """Words that each source should give: ``source, source_size, documents_before, target``.

    Sources stand in code-point order, null last, and take the weights in turn.  No target
    exceeds ``most`` times the source's size; what is cut off goes to the others by weight.
    """
    order = F.col("source").asc_nulls_last()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    ranked = with_totals_before(sources, [order], {"rank": F.lit(1), "documents_before": F.col("documents")})
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    weighted = ranked.withColumns({"weight": weight.cast("double"), "limit": most * F.col("source_size")})
    # Sources reach their limits in order of limit / weight. The level at which the rest share what
    # remains rises with each source that is filled up, and is highest where the first one is not.
    filling = with_totals_before(weighted, [F.col("limit") / F.col("weight"), order],
                                 {"limits_before": F.col("limit"), "weights_before": F.col("weight")})
    filling = stored(filling, "filling")
    total = filling.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    level = (share * (total["size"] or 0) - F.col("limits_before")) / (F.lit(total["weight"]) - F.col("weights_before"))
    highest = filling.agg(F.max(level)).first()[0] or 0.0
    return filling.select("source", "source_size", "documents_before",
                          F.least(F.col("limit"), F.col("weight") * highest).alias("target"))


def sampled_copies(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows of ``doc_id, source, size``.

    A source's random offset fixes its whole sample.  Of a few offsets at even distances from
    one random start, each source uses the one whose words come nearest to its target.
    """
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.col("doc_id")]
    placed = stored(with_totals_before(sizes, order, {"place": F.lit(1)}), "placed").alias("d")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)

    def copies(offset: Column) -> Column:
        place = F.col("place") - F.col("documents_before")
        return F.floor((place + 1) * F.col("expected") + offset) - F.floor(place * F.col("expected") + offset)

    start = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 32)) / F.lit(float(1 << 32))
    offsets = [(F.col("start") + k / OFFSETS) % 1 for k in range(OFFSETS)]
    targets = targets.withColumns({"expected": expected, "start": start})
    same = F.col("d.source").eqNullSafe(F.col("t.source"))
    trials = placed.join(targets.alias("t"), same).groupBy("t.source").agg(*(
        F.sum(F.col("size") * copies(u)).alias(f"words_{k}") for k, u in enumerate(offsets)))
    misses = F.array(*(F.struct(F.abs(F.col(f"words_{k}") - F.col("target")).alias("miss"), u.alias("offset"))
                       for k, u in enumerate(offsets)))
    chosen = targets.alias("t").join(trials.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source"))).select(
        "t.*", F.array_min(misses)["offset"].alias("offset"))
    return (placed.join(chosen.alias("t"), same)
            .select("d.*", "source_size", "target", copies(F.col("offset")).alias("copies")).drop("place"))


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: each document as often as it is taken, with its columns unchanged.

    Rows that agree in doc_id, source and text are one document and share its fate.
    Null and empty texts have no words; they are taken at their source's rate.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("key"))
    sizes = keyed.select(F.col("row.doc_id").alias("doc_id"), F.col("row.source").alias("source"), "key",
                         word_count(F.col("row.text")).alias("size")).distinct()
    sizes = stored(sizes, "sizes")
    taken = sampled_copies(sizes, source_targets(sizes), seed).where("copies > 0").alias("m")
    same = (F.col("row.doc_id").eqNullSafe(F.col("m.doc_id")) & F.col("row.source").eqNullSafe(F.col("m.source"))
            & (keyed["key"] == F.col("m.key")))
    return (keyed.join(taken, same)
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """What the mix takes of each row of ``documents``, in words, beside its source's target."""
    docs = read_table(spark, root, "documents")
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return sampled_copies(sizes, source_targets(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
