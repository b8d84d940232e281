"""How many tokens a corpus holds, in full and for every context limit.

Each text is encoded once.  Only the exact histogram of encoded lengths leaves the
tasks; its suffix sums answer totals, quantiles and truncated totals for any limit.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simwatch.llm.tables import read_table, stored

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's tokenizer cuts a text into pieces before merging bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: What the pattern takes for white space.  The tokenizer's search fails on stretches of about a
#: million such characters, so it is spared those of more than ``LONG``.
BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
LONG = 100_000
#: Lengths are summed in blocks of so many, and the blocks' totals are then added up.
BLOCK = 64


def token_count(encoding: tiktoken.Encoding, text: str) -> int:
    """Tokens of the text.  White space is one piece, but for the last sign before other text, which starts the next one."""
    count = start = 0
    if len(text) > LONG:
        for blanks in BLANKS.finditer(text):
            if blanks.end() - blanks.start() > LONG:
                end = blanks.end() - (blanks.end() < len(text))
                count += len(encoding.encode_ordinary(text[start:blanks.start()]))
                count += len(encoding._encode_single_piece(text[blanks.start():end]))
                start = end
    return count + len(encoding.encode_ordinary(text[start:]))


def length_histogram(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Number of documents of each encoded length.  A null or empty text has length 0.

    ``vocabulary`` is a rank file (one base64 token and its rank per line), read where
    the job is started and sent to the tasks.
    """
    with open(vocabulary, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.value.splitlines())}
        encoding = tiktoken.Encoding("corpus", pat_str=PIECES, mergeable_ranks=table, special_tokens={})
        found: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found[token_count(encoding, (text.as_py() or b"").decode("utf-8", "replace"))] += 1
        yield pa.RecordBatch.from_pydict({"length": pa.array(found.keys(), pa.int64()),
                                          "documents": pa.array(found.values(), pa.int64())})

    partial = docs.select(F.col("text").cast("binary")).mapInArrow(count, "length long, documents long")
    return stored(partial.groupBy("length").agg(F.sum("documents").alias("documents")), "lengths")


def context_totals(histogram: DataFrame) -> DataFrame:
    """One row per encoded length, read as a context limit.

    * ``documents``: documents of exactly this length;
    * ``documents_longer``: documents that a context of this length would cut;
    * ``tokens_within``: tokens of the documents that fit;
    * ``tokens_truncated``: tokens left when every longer document is cut to this length;
    * ``share_within``: share of the documents that fit, so the quantile ``q`` is the
      smallest length with ``share_within >= q``;
    * ``total_tokens``: tokens of the whole corpus.
    """
    rows = histogram.withColumns({"block": F.floor(F.col("length") / BLOCK), "tokens": F.col("length") * F.col("documents")})
    blocks = rows.groupBy("block").agg(F.sum("documents").alias("block_documents"), F.sum("tokens").alias("block_tokens"))
    longer, every = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("block_documents").over(longer), F.lit(0)).alias("documents_above"),
        F.coalesce(F.sum("block_tokens").over(longer), F.lit(0)).alias("tokens_above"),
        F.sum("block_documents").over(every).alias("total_documents"),
        F.sum("block_tokens").over(every).alias("total_tokens"))
    suffix = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.join(blocks, "block").withColumns({
        "documents_longer": F.col("documents_above") + F.coalesce(F.sum("documents").over(suffix), F.lit(0)),
        "tokens_longer": F.col("tokens_above") + F.coalesce(F.sum("tokens").over(suffix), F.lit(0))})
    within = F.col("total_tokens") - F.col("tokens_longer")
    return summed.select(
        "length", "documents", "documents_longer", within.alias("tokens_within"),
        (within + F.col("length") * F.col("documents_longer")).alias("tokens_truncated"),
        (1 - F.col("documents_longer") / F.col("total_documents")).alias("share_within"), "total_tokens")


def tokens_at(totals: DataFrame, limit: int) -> int:
    """Tokens of the corpus when every document is cut to ``limit`` tokens."""
    below = totals.where(F.col("length") <= limit).orderBy(F.desc("length")).first()
    if below is None:
        first = totals.orderBy("length").first()
        return limit * (first.documents + first.documents_longer) if first else 0
    return below.tokens_within + limit * below.documents_longer


def length_quantile(totals: DataFrame, share: float) -> int | None:
    """Smallest length that at least this share of the documents does not exceed."""
    return totals.where(F.col("share_within") >= share).agg(F.min("length")).first()[0]


def corpus_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token totals of ``documents`` for every context limit that occurs as a length."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return context_totals(length_histogram(read_table(spark, root, "documents"), vocabulary))
