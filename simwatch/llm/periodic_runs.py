"""Stretches of a text that repeat the same few words over and over.

A run is a stretch of words with a smallest period, at least ``REPEATS`` periods and
``SHORTEST`` words long, that neither neighbouring word continues.  Word ``i`` lies on the
diagonal of lag ``i - j`` when it equals the earlier word ``j``; a run is a diagonal that stays
matched for long enough.

A frequent word has very many earlier occurrences, and nearly all of their diagonals end at
once.  Words are therefore looked up together with those that follow them, in windows of 4, 8,
16 and more words.  Inside a run whose period is no longer than the window, the latest earlier
occurrence of every window lies exactly one period back, so that each window lengthens one
diagonal only, and no run is missed.  The work grows as words times the logarithm of their number.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simwatch.llm.tables import stored

SHORTEST, REPEATS = 6, 4
#: Every run of at least six words and four periods holds several windows of this many words.
WINDOW = 4
SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Longer texts are cut into words piece by piece.
PIECE = 1 << 20

FOUND = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def words_in_pieces(text: bytes) -> Iterator[list[bytes]]:
    start = 0
    while start < len(text):
        cut = SPACE.search(text, start + PIECE)
        end = cut.end() if cut else len(text)
        yield text[start:end].split()
        start = end


def numbered_words(text: bytes) -> np.ndarray:
    """The text's words as numbers; equal words have equal numbers."""
    known: defaultdict[bytes, int] = defaultdict()
    known.default_factory = known.__len__  # a new word takes the next number
    pieces = [np.fromiter(map(known.__getitem__, piece), np.int64, len(piece)) for piece in words_in_pieces(text)]
    return np.concatenate(pieces) if pieces else np.zeros(0, np.int64)


def _joined(names: np.ndarray, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers for each name followed by the one ``shift`` later, and the lag to the latest earlier equal pair, or 0."""
    pairs = names[:-shift] * (len(names) + 1) + names[shift:]
    order = np.argsort(pairs, kind="stable")
    new = np.diff(pairs[order], prepend=-1) != 0
    joined, lags = np.empty_like(order), np.zeros_like(order)
    joined[order] = np.cumsum(new)
    lags[order[1:]] = np.where(new[1:], 0, np.diff(order))
    return joined, lags


def _ended_diagonals(places: list[int], lags: list[int], window: int) -> Iterator[tuple[int, int, int]]:
    """Runs ``(start, length, period)``, each given out as soon as its diagonal ends."""
    first = last = active = 0
    for place, lag in zip(places + [-1], lags + [0]):
        if place == last + 1 and lag == active:
            last = place
            continue
        length = last + window - first + active
        if active and length >= max(SHORTEST, REPEATS * active):
            yield first - active, length, active
        first, last, active = place, place, lag


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of numbered words, by start and then period."""
    if len(words) < SHORTEST:
        return []
    runs, window, shortest = [], WINDOW, 1
    names, lags = _joined(_joined(words, 1)[0], 2)
    while True:
        places = np.flatnonzero((lags >= shortest) & (lags <= window))
        runs += _ended_diagonals(places.tolist(), lags[places].tolist(), window)
        shortest, window = window + 1, 2 * window
        if len(words) < REPEATS * shortest or not lags.any():
            return sorted(runs, key=lambda run: (run[0], run[2]))
        names, lags = _joined(names, window // 2)


def collapsed_words(text: bytes, runs: list[tuple[int, int, int]], words: int) -> bytes:
    """The text's words joined by one space, without those that any run repeats after its first period."""
    depth = np.zeros(words + 1, np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    kept, at, parts = (np.cumsum(depth) == 0).tolist(), 0, []
    for piece in words_in_pieces(text):
        parts.append(b" ".join(compress(piece, kept[at:at + len(piece)])))
        at += len(piece)
    return b" ".join(filter(None, parts))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, its ``runs``, and its ``collapsed`` text.

    ``runs`` holds ``start`` (the number of the first word, from 0), ``length`` and ``period``, by
    start and then period.  ``collapsed`` keeps the first period of each run and joins all words
    that are left by one space.  Words end at ASCII white space.  Null and empty texts have no runs
    and an empty collapsed text; repeated rows are answered alike.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for value in batch.column("text"):
                text = value.as_py() or b""
                words = numbered_words(text)
                found = find_runs(words)
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                texts.append(collapsed_words(text, found, len(words)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(runs, RUNS), pa.array(texts, pa.binary())],
                                             ["doc_id", "runs", "collapsed"])

    found = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(find, FOUND)
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, compared exactly; of equal ones the first to start, then the shortest period."""
    def order(a: Column, b: Column) -> Column:
        more, less = a["length"] * b["period"], b["length"] * a["period"]
        earlier = F.struct(a["start"], a["period"]) < F.struct(b["start"], b["period"])
        return F.when((more > less) | ((more == less) & earlier), -1).otherwise(1)

    return F.get(F.array_sort(runs, order), F.lit(0))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document how many runs it has, the strongest of them, and digests of all runs and of the collapsed text.

    ``runs_sha256`` covers one line ``start,length,period`` for each run.
    """
    runs = stored(periodic_runs(docs).select("doc_id", "runs", F.sha2("collapsed", 256).alias("collapsed_sha256")), "periodic_runs")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = runs.withColumn("best", strongest_run(F.col("runs")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), "collapsed_sha256")
