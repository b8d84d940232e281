"""Passages of at least 100 bytes that stand earlier in the corpus, found by sorting suffixes.

Every window of 100 bytes is named by the smallest hash of the 32-byte strings in it, and
neighbours of one name form a run.  Equal windows have equal names.  Inside a repeated
passage whole runs are equal, so only the first of equal runs matters further.  Runs that
share their name but differ meet, and their suffixes are sorted the deep-shallow way:
multikey quicksort orders them by their first 24 bytes, and blind tries, which look only at
the places where suffixes part, order those that still agree.  Suffixes that agree in 100
bytes stand together, the earliest first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simwatch.llm.tables import read_table, stored

LENGTH, NAME = 100, 32
SHALLOW = 24
#: Bytes of text around the names that one task sorts at a time.
SORTED_BYTES = 4 << 20
#: Where more different runs than this share a name, their windows are told apart one by one on all machines.
SHARED = 20000
#: A run's first window and its number of windows, which is below 128, make one number.
PLACE = 128
#: Texts are named in pieces of this size.
PIECE = 1 << 20
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(3).integers(0, 1 << 64, 256, np.uint64)


def _powers(base: int) -> np.ndarray:
    factors = np.full(PIECE + LENGTH, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


POWERS, INVERSES = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))


def named_windows(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share a name: the names' hashes, hashes of the runs' bytes, their first windows and lengths."""
    found = [_named_piece(text[at:at + PIECE + LENGTH - 1], at) for at in range(0, max(len(text) - LENGTH + 1, 0), PIECE)]
    if not found:
        return (np.zeros(0, np.int64),) * 4
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _named_piece(text: bytes, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    letters = BYTE_VALUES[np.frombuffer(text, np.uint8)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * POWERS[:len(letters)])])
    hashes = (sums[NAME:] - sums[:-NAME]) * INVERSES[:len(letters) - NAME + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    # The place in the low bits makes the first of equal strings the smallest.
    low = (hashes & ~np.uint64((1 << 24) - 1)) | np.arange(len(hashes), dtype=np.uint64)
    span, width = 1, LENGTH - NAME + 1
    while 2 * span <= width:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    if width > span:
        low = np.minimum(low[:span - width], low[width - span:])
    places = (low & np.uint64((1 << 24) - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(places, prepend=-1))
    count = np.diff(first, append=len(places))
    whole = (sums[first + count - 1 + LENGTH] - sums[first]) * INVERSES[first]
    return hashes[places[first]].view(np.int64), whole.view(np.int64), first + at, count


def _groups(labels: list[np.ndarray]) -> np.ndarray:
    """Number the runs of equal labels in sorted rows."""
    new = np.zeros(len(labels[0]), bool)
    for label in labels:
        new[1:] |= label[1:] != label[:-1]
    return np.cumsum(new)


def equal_suffixes(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes by their first 100 bytes, and a number for each run that agrees in them.

    Suffixes that agree keep the order in which they were given.
    """
    words = np.ndarray(len(text) - 7, ">u8", text.tobytes(), strides=(1,))
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    several = np.arange(len(starts))
    # Shallow: multikey quicksort on eight bytes at a time; suffixes that stand alone drop out.
    for depth in range(0, SHALLOW, 8):
        order, group, several = _split(words, starts, order, group, several, np.full(len(several), depth))
    # Deep: a blind trie's node skips to the first place where any suffix parts from the group's first.
    while len(several):
        own = group[several]
        heads = np.flatnonzero(np.diff(own, prepend=-1))
        sizes = np.diff(heads, append=len(own))
        leader = np.repeat(starts[order[several[heads]]], sizes)
        here, part = starts[order[several]], np.full(len(several), LENGTH)
        for depth in [LENGTH - 8, *range((LENGTH - 8) // 8 * 8, SHALLOW - 1, -8)]:
            part[words[here + depth] != words[leader + depth]] = depth
        node = np.repeat(np.minimum.reduceat(part, heads), sizes)
        parts = node < LENGTH
        several = several[parts]
        if len(several):
            order, group, several = _split(words, starts, order, group, several, node[parts])
    return order, group


def _split(words, starts, order, group, several, depths):
    """Sort the rows of groups with several suffixes by the word at each group's depth."""
    keys = words[starts[order[several]] + depths].astype(np.uint64)
    place = np.lexsort((keys, group[several]))
    order, group = order.copy(), group.copy()
    order[several] = order[several][place]
    word = np.zeros(len(order), np.uint64)
    word[several] = keys[place]
    group = _groups([group, word])
    sizes = np.bincount(group)
    return order, group, several[sizes[group[several]] > 1]


def repeated_windows(contexts: list[bytes]) -> list[np.ndarray]:
    """For each context, which of its windows stand in an earlier context or earlier in it."""
    counts = np.array([len(c) - LENGTH + 1 for c in contexts])
    begins = np.cumsum([0, *(len(c) for c in contexts[:-1])])
    text = np.frombuffer(b"".join(contexts), np.uint8)
    ends = np.cumsum(counts)
    starts = np.arange(ends[-1]) + np.repeat(begins - (ends - counts), counts)
    order, group = equal_suffixes(text, starts)
    again = np.zeros(len(starts), bool)
    again[order[1:]] = group[1:] == group[:-1]
    return np.split(again, ends[:-1])


RUN = "id long, mark long, place long, name long"


def _first_of_equal_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From runs sorted by name, bytes and place: those that repeat an earlier one, without name, and those to be compared.

    The latter are the first of equal runs where other runs share their name.  A name at either
    end of the sorted part may go on in the next part, so its runs are always compared.
    """
    def told(repeated: np.ndarray, compared: np.ndarray) -> pa.RecordBatch:
        rows = np.concatenate([repeated, compared])
        named = np.arange(len(rows)) < len(repeated)
        return pa.RecordBatch.from_arrays([*(pa.array(rows[:, k]) for k in (2, 3, 4)), pa.array(rows[:, 0], mask=named)], ["id", "mark", "place", "name"])

    last, held, shares = np.zeros((0, 5), np.int64), np.zeros((0, 5), np.int64), True
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.concatenate([last, np.column_stack([batch.column(c).to_numpy() for c in ("name", "bytes", "id", "mark", "place")])])
        agree = rows[1:] == rows[:-1]
        again, same_row = agree[:, :2].all(1), agree.all(1)
        if not len(last):
            again, same_row = np.append(False, again), np.append(False, same_row)
        own = rows[len(last):]
        firsts = np.concatenate([held, own[~again]])
        neighbours = firsts[1:, 0] == firsts[:-1, 0]
        compared = np.append(shares, neighbours) | np.append(neighbours, False)
        last, held, shares = own[-1:], firsts[-1:], compared[-1]
        yield told(own[again & ~same_row], firsts[:-1][compared[:-1]])
    if len(held):
        yield told(held[:0], held)


def _sorted_by_name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches that repeat earlier ones among the runs of each name, which come one name after the other."""
    def settled(portion: list[tuple[int, int, int, int, bytes]]) -> pa.RecordBatch:
        portion = sorted({r[:3]: r for r in portion}.values(), key=lambda r: r[:3])
        out = []
        for (identity, mark, start, *_), again in zip(portion, repeated_windows([r[4] for r in portion])):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], again, [0]])))
            out += [(identity, mark, start + int(a), start + int(b) - 1 + LENGTH) for a, b in edges.reshape(-1, 2)]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], pa.int64()) for k in range(4)], ["id", "mark", "start", "stop"])

    portion, size = [], 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("id", "mark", "start", "name", "context"))):
            if size >= SORTED_BYTES and row[3] != portion[-1][3]:
                yield settled(portion)
                portion, size = [], 0
            portion.append(row)
            size += len(row[4])
    if portion:
        yield settled(portion)


def _identified(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.select("doc_id", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"), F.xxhash64(text).alias("mark"), text.alias("text"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Stretches ``id, mark, start, stop`` of bytes that a string of 100 bytes repeats from earlier."""
    texts = _identified(docs)

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [named_windows(text.as_py()) for text in batch.column("text")]
                hashes, whole, first, count = (np.concatenate(parts) for parts in zip(*found))
                identity, mark = (np.repeat(batch.column(c).to_numpy(), [len(f[0]) for f in found]) for c in ("id", "mark"))
                yield pa.RecordBatch.from_pydict({"name": hashes, "bytes": whole, "id": identity, "mark": mark, "place": first * PLACE + count})

    def cut_out(batches: Iterator[pa.RecordBatch], single: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for identity, mark, text, runs in zip(*(batch.column(c) for c in ("id", "mark", "text", "runs"))):
                text, rows = text.as_py(), []
                for run in runs.as_py():
                    start, count = divmod(run["place"], PLACE)
                    if single and run["hot"]:
                        rows += [(k, None, hashlib.blake2b(text[k:k + LENGTH], digest_size=16).digest()) for k in range(start, start + count)]
                    elif not single and not run["hot"]:
                        rows.append((start, run["name"], text[start:start + count - 1 + LENGTH]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([identity.as_py()] * len(rows), pa.int64()), pa.array([mark.as_py()] * len(rows), pa.int64()),
                     *(pa.array([r[k] for r in rows], t) for k, t in enumerate([pa.int64(), pa.int64(), pa.binary()]))],
                    ["id", "mark", "start", "name", "context"])

    order = ["name", "bytes", "id", "mark", "place"]
    named = texts.select("id", "mark", "text").mapInArrow(names, "name long, bytes long, id long, mark long, place long")
    runs = stored(named.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_first_of_equal_runs, RUN), "runs")
    start = F.shiftright("place", 7)
    equal = runs.where("name IS NULL").select("id", "mark", start.alias("start"), (start + F.col("place") % PLACE + LENGTH - 1).alias("stop"))

    compared = runs.where("name IS NOT NULL")
    hot = compared.groupBy("name").count().where(F.col("count") > SHARED).select("name", F.lit(True).alias("hot"))
    wanted = stored(compared.join(hot, "name", "left").groupBy("id", "mark").agg(
        F.collect_list(F.struct("place", "name", F.coalesce("hot", F.lit(False)).alias("hot"))).alias("runs")), "compared_runs")
    context = "id long, mark long, start long, name long, context binary"
    several = texts.join(wanted, ["id", "mark"]).select("id", "mark", "text", "runs").mapInArrow(lambda batches: cut_out(batches, False), context)
    parts = several.repartition("name").sortWithinPartitions("name").mapInArrow(_sorted_by_name, "id long, mark long, start long, stop long")
    found = equal.union(parts)

    crowded = wanted.where(F.exists("runs", lambda run: run["hot"]))
    if crowded.isEmpty():
        return found
    single = texts.join(crowded, ["id", "mark"]).select("id", "mark", "text", "runs").mapInArrow(lambda batches: cut_out(batches, True), context)
    windows = stored(single.select("id", "mark", "start", "context").distinct(), "crowded_windows")
    earliest = windows.groupBy("context").agg(F.min(F.struct("id", "mark", "start")).alias("first"), F.count("*").alias("count")).where("count > 1")
    later = windows.join(earliest, "context").where(F.struct("id", "mark", "start") != F.col("first"))
    return found.union(later.select("id", "mark", "start", F.col("start") + LENGTH))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """What is left of each document: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    A byte goes when a string of 100 bytes that covers it also starts earlier: in a document
    of smaller doc_id, or earlier in the same one.  Strings are judged on the texts as given.
    ``kept`` is binary, as a cut may fall inside a letter.  Null and short texts stay whole;
    rows without doc_id come last, and rows that agree in doc_id and text share one fate.
    """
    spans = repeated_stretches(docs).groupBy("id", "mark").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    texts = _identified(docs).join(stored(spans, "repeated_spans"), ["id", "mark"], "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                text, kept, end, runs = text.as_py(), [], 0, 0
                for start, stop in sorted((s["start"], s["stop"]) for s in spans.as_py() or ()):
                    if start > end or not runs:
                        kept.append(text[end:start])
                        runs += 1
                    end = max(end, stop)
                left = b"".join([*kept, text[end:]])
                rows.append((len(text), len(text) - len(left), runs, left))
            columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate([pa.int64()] * 3 + [pa.binary()])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.select("doc_id", "text", "spans").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each row of ``documents``, with a checksum in place of the text."""
    rows = without_repeated_passages(read_table(spark, root, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
