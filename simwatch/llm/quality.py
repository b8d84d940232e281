"""Scoring the quality of texts with a byte-level convolutional network in NumPy.

A text is cut into overlapping chunks of 16 bytes, one every 8 bytes, so that all of it is
covered.  Learned filters read each chunk; the highest response of each filter anywhere in
the text goes into one probability.  Training and scoring see nothing but the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simwatch.llm.tables import read_table

BLOCK = 8
DIMENSIONS, FILTERS = 8, 16
#: Bytes of text worked on at a time.
SLICE = 1 << 20
#: The network learns from at most so many labelled rows, none longer than so many bytes.
SAMPLE, SAMPLE_BYTES = 5000, 32768
STEPS, BATCH, RATE = 1200, 32, 0.01
#: Texts with at least this probability of being good are kept.
KEEP = 0.3


@dataclass
class ByteConvolution:
    """Weights: a vector per byte value, filters over the two halves of a chunk, and the output."""

    bytes: np.ndarray
    left: np.ndarray
    right: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray

    @classmethod
    def start(cls, random: np.random.Generator) -> ByteConvolution:
        """Random filters over byte vectors that first tell kinds of characters apart."""
        kinds = np.zeros((256, DIMENSIONS))
        for value in range(256):
            char = chr(value)
            kind = (6 if value >= 128 else 0 if value == 0 else 1 if char.islower() else 2 if char.isupper()
                    else 3 if char.isdigit() else 4 if char.isspace() else 5)
            kinds[value, kind] = 1
        width = BLOCK * DIMENSIONS
        parts = (kinds + random.normal(0, 0.1, kinds.shape), random.normal(0, width ** -0.5, (width, FILTERS)),
                 random.normal(0, width ** -0.5, (width, FILTERS)), np.zeros(FILTERS),
                 random.normal(0, FILTERS ** -0.5, FILTERS), np.zeros(1))
        return cls(*(p.astype(np.float32) for p in parts))

    def responses(self, blocks: np.ndarray) -> np.ndarray:
        """Each filter's response to the chunk that starts at each block but the last."""
        vectors = self.bytes[blocks].reshape(len(blocks), -1)
        return (vectors @ self.left)[:-1] + (vectors @ self.right)[1:]

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """The highest response of each filter in each text."""
        highest = np.full((len(texts), FILTERS), -np.inf, np.float32)
        for owners, blocks, starts in _slices(texts):
            ends = np.append(starts[1:], len(blocks)) - 1
            bounds = np.stack([starts, ends], 1).ravel()[:-1]
            np.maximum.at(highest, owners, np.maximum.reduceat(self.responses(blocks), bounds)[::2])
        return highest

    def scores(self, texts: list[bytes]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        hidden = np.maximum(self.pooled(texts) + self.bias, 0)
        return 1 / (1 + np.exp(-(hidden @ self.output + self.offset).astype(np.float64)))


def _slices(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts as rows of ``BLOCK`` bytes: each row's text, the rows, and where each piece starts.

    A text ends in a block of zeros.  Long texts come in pieces that share a block, so that
    every chunk lies whole in one piece.
    """
    owners, pieces, size = [], [], 0
    for owner, text in enumerate(texts):
        for at in range(0, max(len(text), 1), SLICE):
            last = at + SLICE >= len(text)
            piece = text[at:] if last else text[at:at + SLICE + BLOCK]
            blocks = max(1, -(-len(piece) // BLOCK)) + last
            owners.append(owner)
            pieces.append(piece.ljust(blocks * BLOCK, b"\0"))
            size += len(pieces[-1])
            if size >= SLICE:
                yield _as_blocks(owners, pieces)
                owners, pieces, size = [], [], 0
    if pieces:
        yield _as_blocks(owners, pieces)


def _as_blocks(owners: list[int], pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts = np.cumsum([0, *(len(p) // BLOCK for p in pieces[:-1])])
    return np.array(owners), np.frombuffer(b"".join(pieces), np.uint8).reshape(-1, BLOCK), starts


def train(texts: list[bytes], labels: np.ndarray, seed: int = 0) -> ByteConvolution:
    """Fit the network by Adam on mini-batches; labels are 1 for good texts, 0 for bad ones."""
    random = np.random.default_rng(seed)
    net = ByteConvolution.start(random)
    if not texts:
        return net
    names = list(vars(net))
    mean, square = ({n: np.zeros_like(getattr(net, n)) for n in names} for _ in range(2))
    for step in range(1, STEPS + 1):
        chosen = random.integers(0, len(texts), BATCH)
        gradients = _gradients(net, [texts[i] for i in chosen], labels[chosen])
        rate = RATE * min(1, 2 * (1 - step / (STEPS + 1)))
        for n in names:
            mean[n] = 0.9 * mean[n] + 0.1 * gradients[n]
            square[n] = 0.99 * square[n] + 0.01 * gradients[n] ** 2
            change = mean[n] / (1 - 0.9 ** step) / (np.sqrt(square[n] / (1 - 0.99 ** step)) + 1e-6)
            setattr(net, n, (getattr(net, n) - rate * change).astype(np.float32))
    return net


def _gradients(net: ByteConvolution, texts: list[bytes], labels: np.ndarray) -> dict[str, np.ndarray]:
    """Only the chunk with a filter's highest response takes part in that filter's gradient."""
    blocks, starts = _as_blocks([], [t.ljust((max(1, -(-len(t) // BLOCK)) + 1) * BLOCK, b"\0") for t in texts])[1:]
    responses = net.responses(blocks)
    ends = np.append(starts[1:], len(blocks)) - 1
    best = np.stack([s + responses[s:e].argmax(0) for s, e in zip(starts, ends)])
    raw = np.take_along_axis(responses, best, 0) + net.bias
    hidden = np.maximum(raw, 0)
    error = (1 / (1 + np.exp(-(hidden @ net.output + net.offset))) - labels) / len(texts)
    back = error[:, None] * net.output * (raw > 0)
    found = {"output": hidden.T @ error, "offset": error.sum(keepdims=True), "bias": back.sum(0)}
    by_byte = np.zeros_like(net.bytes)
    for name, rows in (("left", blocks[best]), ("right", blocks[best + 1])):
        weights = getattr(net, name)
        found[name] = np.einsum("tf,tfw->wf", back, net.bytes[rows].reshape(*best.shape, -1))
        np.add.at(by_byte, rows, (back[..., None] * weights.T).reshape(*rows.shape, DIMENSIONS))
    return found | {"bytes": by_byte}


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame) -> ByteConvolution:
    """Learn ``labels.quality`` from a bounded sample of the labelled documents not held out."""
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(SAMPLE))
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    rows = (texts.where(F.length("text") <= SAMPLE_BYTES).join(F.broadcast(chosen), "doc_id")
            .orderBy("doc_id", "quality", "text").limit(2 * SAMPLE).toPandas())
    return train([bytes(t) for t in rows["text"]], rows["quality"].to_numpy(np.float32))


def with_quality(docs: DataFrame, net: ByteConvolution, name: str = "score") -> DataFrame:
    """Add each text's probability of being good.  Null texts score as empty ones."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(net.scores([bytes(t or b"") for t in texts]))

    return docs.withColumn(name, score(F.col("text").cast("binary")))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier does not reject, with their columns unchanged."""
    net = fit_quality(docs, labels)
    rows = docs.select(F.struct("*").alias("row"), "text")
    return with_quality(rows, net).where(F.col("score") >= KEEP).select("row.*")


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every row of ``documents``, and whether it is good enough to keep."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    net = fit_quality(docs, read_table(spark, root, "labels"))
    return with_quality(docs, net).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= KEEP).cast("int").alias("predicted"))
