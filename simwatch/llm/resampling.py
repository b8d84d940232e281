"""Drawing documents that resemble a target corpus, by importance resampling.

The features of a text are its words and pairs of neighbouring words, hashed by CRC-32 into
buckets.  A bucket's gain is the log ratio of its shares in the target and in the whole corpus,
and a document's weight is the mean gain of its features.  Random noise on top of the weights
makes the highest scores a sample without replacement.

The distinct words of a batch of texts form an Aho-Corasick dictionary.  Each word stands between
delimiters there and carries its checksum and length, so that one scan of a text yields the
checksums of its words, and those of neighbours compose into the checksum of the pair.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simwatch.llm.tables import read_table, stored, with_totals_before

BUCKETS = 10000
#: Documents of fewer words are not drawn; of the others, this share in per cent is.
LEAST_WORDS, PERCENT = 20, 25
SEED = 7
#: Bytes of text that share one dictionary.  A longer text has one of its own.
SHARED = 1 << 23

#: ASCII letters become lower case; other ASCII signs than letters and digits become a space.
AS_WORDS = bytes(v + 32 if 65 <= v <= 90 else v if v >= 128 or chr(v).isalnum() else 32 for v in range(256))


def _extension_tables() -> np.ndarray:
    """Table ``k`` tells how ``2**k`` more bytes change each byte of a CRC-32.

    A checksum is linear: the one of two strings in a row is the first one's, extended by the
    second's length, XOR the second one's.
    """
    one_more = [[zlib.crc32(b"\0", value << 8 * byte) ^ zlib.crc32(b"\0") for value in range(256)] for byte in range(4)]
    tables = [np.array(one_more, np.uint32)]
    for _ in range(31):
        tables.append(_looked_up(tables[-1], tables[-1]))
    return np.stack(tables)


def _looked_up(table: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return table[0][sums & 255] ^ table[1][sums >> 8 & 255] ^ table[2][sums >> 16 & 255] ^ table[3][sums >> 24]


EXTENSION = _extension_tables()


def composed(first: np.ndarray, second: np.ndarray, second_bytes: np.ndarray) -> np.ndarray:
    """CRC-32 of each first string followed by the second one, from their checksums and the second's length."""
    longest = int(second_bytes.max(initial=0))
    for k in range(longest.bit_length()):
        longer = (second_bytes >> k & 1).astype(bool)
        first = np.where(longer, _looked_up(EXTENSION[k], first), first)
    return first ^ second


class WordScanner:
    """Aho-Corasick dictionary over the words of some texts."""

    def __init__(self, texts: list[bytes]):
        words = sorted(set().union(*map(bytes.split, texts)))
        self.finder = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, word in enumerate(words):
            self.finder.add_word(f" {word.decode(errors='surrogateescape')} ", number)
        self.finder.make_automaton()
        self.alone = np.array([zlib.crc32(w) for w in words], np.uint32)
        self.after_space = np.array([zlib.crc32(b" " + w) for w in words], np.uint32)
        self.bytes = np.array([len(w) + 1 for w in words], np.int64)

    def words(self, text: bytes) -> np.ndarray:
        """The number of each word of the text, in order."""
        if not self.finder:
            return np.zeros(0, np.int64)
        found = self.finder.iter(f" {text.decode(errors='surrogateescape')} ")
        return np.fromiter(map(itemgetter(1), found), np.int64)

    def buckets(self, text: bytes) -> tuple[int, np.ndarray]:
        """How many words the text has, and the buckets of its words and of its pairs."""
        words = self.words(text)
        before, after = words[:-1], words[1:]
        pairs = composed(self.alone[before], self.after_space[after], self.bytes[after])
        return len(words), np.concatenate([self.alone[words], pairs]) % BUCKETS


def scanned(texts: list[bytes | None]) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's number of words and the buckets of its features; null counts as empty."""
    cleaned, size = [], 0
    for text in texts:
        cleaned.append((text or b"").translate(AS_WORDS))
        size += len(cleaned[-1])
        if size >= SHARED:
            yield from map(WordScanner(cleaned).buckets, cleaned)
            cleaned, size = [], 0
    yield from map(WordScanner(cleaned).buckets, cleaned)


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, buckets in scanned(batch.column(0).to_pylist()):
                total += np.bincount(buckets, minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found], pa.int64())], ["bucket", "features"])

    partial = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, features long")
    counts = np.zeros(BUCKETS, np.int64)
    for row in partial.groupBy("bucket").agg(F.sum("features").alias("features")).collect():
        counts[row.bucket] = row.features
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus, with one added to each count."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def with_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of each row; the weight is the mean gain, rounded down, and 0 without features."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(words, len(buckets), int(gains[buckets].sum()) // max(len(buckets), 1))
                     for words, buckets in scanned(batch.column("text").to_pylist())]
            columns = (pa.array([f[k] for f in found], pa.int64()) for k in range(3))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *columns], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Thousandths of a draw from the Gumbel distribution that depends on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(even)))


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id, n_features, weight, score, rank``.

    Of the rows with at least ``least_words`` words, ``percent`` per cent are drawn, those of the
    highest scores; ``rank`` counts them from 1 and is null for all others.  Equal scores go by
    doc_id, nulls last; rows that repeat a doc_id with the same text follow each other in any order.
    Null and empty texts have no features and are never drawn.
    """
    gains = bucket_gains(feature_counts(docs), feature_counts(target))
    scored = stored(with_weights(docs, gains).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "scored_documents")
    long_enough = scored.where(F.col("n_words") >= least_words)
    drawn = percent * long_enough.count() // 100
    ranked = with_totals_before(long_enough, [F.desc("score"), F.asc_nulls_last("doc_id")], {"before": F.lit(1)})
    rank = F.when(F.col("before") < drawn, F.col("before") + 1)
    columns = ("doc_id", "n_features", "weight", "score")
    return (ranked.select(*columns, rank.alias("rank"))
            .unionByName(scored.where(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("long").alias("rank"))))


def drawn_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which rows of ``documents`` are drawn as resembling the texts of ``benchmark``."""
    return resampled(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
