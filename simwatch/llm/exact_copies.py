"""Exact copies of documents, told by a 128-bit hash and confirmed byte by byte.

Two texts are copies when they are the same after every stretch of white space has become
one space.  Texts are grouped by hash and bytes together, and each map task first counts its
own copies, so a text that a third of all rows share costs one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simwatch.llm.tables import read_table, stored

BLANKS = r"[\x20\x09-\x0D]+"
#: Groups that hold more than one row in so many are sent to every task, so there are fewer than this.
LARGE_GROUPS = 1000


def one_spaced(text: Column) -> Column:
    """The text with one space for each stretch of ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def content_hash(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _groups(texts: DataFrame) -> DataFrame:
    """One row for each distinct text.  Texts of one hash are compared byte by byte."""
    return texts.groupBy("hash", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def exact_copies(docs: DataFrame, hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the smallest doc_id with the same text, and ``kept`` tells its row; rows that
    repeat that doc_id with that text are kept alike.  A row without doc_id is kept only if no
    row of its text has one.  Null and empty texts are copies of each other.
    """
    text = one_spaced(F.col("text"))
    texts = docs.select("doc_id", hashed(text).alias("hash"), text.alias("text"))
    rows = stored(texts.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256")), "hashed_documents")
    groups = stored(_groups(texts).drop("text"), "groups_of_copies")

    answers = groups.groupBy("hash").agg(F.count("*").alias("texts"), F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    settled, collided = answers.where("texts = 1").drop("texts"), answers.where("texts > 1").select("hash")
    large = F.col("group_size") * LARGE_GROUPS > (groups.agg(F.sum("group_size")).first()[0] or 0)
    hot = F.broadcast(settled.where(large))
    found = rows.join(hot, "hash").unionByName(rows.join(hot, "hash", "left_anti").join(settled.where(~large), "hash"))
    if not collided.isEmpty():
        several = texts.join(collided, "hash", "left_semi")
        found = found.unionByName(several.join(_groups(several), ["hash", "text"]).select(
            "hash", "doc_id", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """One row for each distinct text, that of the smallest doc_id, with its columns unchanged."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    first = F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "text"))
    text = one_spaced(F.col("text"))
    return rows.groupBy(content_hash(text), text).agg(first.alias("row")).select("row.*")


def copied_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every row of ``documents``, which row of the same text stays."""
    return exact_copies(read_table(spark, root, "documents"))
