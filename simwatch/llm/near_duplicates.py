"""Near-duplicate documents by HyperMinHash over word shingles.

A document is the set of its shingles.  Its signature keeps, for each of 128 buckets of the
shingles' hashes, the smallest hash as a count of leading zeros and ten bits of mantissa.
Bands of registers propose pairs, the Jaccard similarity estimated from the registers and
corrected for chance collisions thins them out, and the full sets decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simwatch.llm.links import components
from simwatch.llm.tables import read_table, stored

#: Words in a shingle, and the similarity in per cent from which documents are linked.
WORDS, PERCENT = 5, 80
REGISTERS, MANTISSA, BAND = 128, 10, 5
#: Pairs whose estimate is less than this below the wanted similarity are compared in full.
#: It is five standard errors of an estimate from 128 registers.
MARGIN = 0.2
#: Words of longer texts are hashed piece by piece.
PIECE = 1 << 20
SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Where an empty bucket looks for a value to borrow: every other bucket, in an order of its own.
BORROW = np.argsort(np.random.default_rng(7).random((REGISTERS, REGISTERS)), axis=0)


def _scrambled(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over all 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles.

    Letters A to Z count as lower case, and words end at ASCII white space.  A text of fewer
    words than a shingle has one shingle, all of it; a text without words has none.
    """
    parts, start = [], 0
    while start < len(text):
        cut = SPACE.search(text, start + PIECE)
        end = cut.end() if cut else len(text)
        parts.append(np.array([xxhash.xxh64_intdigest(w) for w in text[start:end].lower().split()], np.uint64))
        start = end
    hashes = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        total = _scrambled(total * np.uint64(0x9E3779B97F4A7C15) + hashes[k:len(hashes) - size + 1 + k])
    return np.unique(total)


def registers(hashes: np.ndarray) -> np.ndarray:
    """The signature of a non-empty sorted set of hashes, as 16-bit numbers.

    The bucket is a hash's first seven bits, so its smallest hash comes first in the order.
    """
    buckets = (hashes >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.diff(buckets, prepend=-1))
    fraction, exponent = np.frexp((hashes[first] << np.uint64(7)).astype(np.float64))
    found = np.zeros(REGISTERS, np.uint16)
    found[buckets[first]] = ((64 - exponent) << MANTISSA) | ((2 * fraction - 1) * (1 << MANTISSA)).astype(np.int64).clip(0)
    if len(first) < REGISTERS:
        full = np.zeros(REGISTERS, bool)
        full[buckets[first]] = True
        lender = BORROW[full[BORROW].argmax(0), np.arange(REGISTERS)]
        found = np.where(full, found, found[lender])
    return found


def estimated_similarity(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity told by rows of registers, less the share that agrees by chance."""
    ratio = sizes_a / sizes_b
    chance = 0.1699 * 2.0 ** (1 - MANTISSA) * 4 * ratio / (1 + ratio) ** 2
    return ((a == b).mean(1) - chance) / (1 - chance)


def signatures(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id, n_shingles``, two numbers that tell the set, and its registers, for each row."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, marks, signs = [], [], [], []
            for text in batch.column("text"):
                hashes = shingle_hashes(text.as_py() or b"", words)
                sizes.append(len(hashes))
                sums.append(int(hashes.sum(dtype=np.uint64).astype(np.int64)))
                marks.append(int(np.bitwise_xor.reduce(_scrambled(hashes + np.uint64(1))).astype(np.int64)) if len(hashes) else 0)
                signs.append(registers(hashes).tobytes() if len(hashes) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(marks, pa.int64()),
                 pa.array(signs, pa.binary())], ["doc_id", "n_shingles", "sum", "mark", "registers"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        sign, "doc_id long, n_shingles long, sum long, mark long, registers binary")


def _likely(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Pairs of set ids whose sizes and registers allow the least wanted similarity."""
    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("signs_a", "signs_b"))
                sizes = (batch.column(c).to_numpy() for c in ("size_a", "size_b"))
                close = estimated_similarity(a, b, *sizes) >= least - MARGIN
                yield batch.select(["a", "b"]).filter(pa.array(close))

    def side(name: str) -> DataFrame:
        return sets.select(F.col("id").alias(name), F.col("n_shingles").alias(f"size_{name}"), F.col("registers").alias(f"signs_{name}"))

    near = pairs.distinct().join(side("a"), "a").join(side("b"), "b").where(F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * (least - 1e-9))
    return near.mapInArrow(estimate, "a long, b long")


COMPARED = "a long, b long, mark long, linked boolean, size_a long, size_b long, added long, apart array<long>"


def _compared(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Each pair with whether the full shingle sets are similar, and the shingles that only one has.

    In ``apart`` the ``added`` shingles that only ``b`` has come first, then those that only ``a``
    has, each in order.  ``mark`` tells the text of ``a``, should several share its id.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, first = None, np.zeros(0, np.uint64)
        for batch in batches:
            rows = []
            for text_a, text_b in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()):
                if text_a != known:
                    known, first = text_a, shingle_hashes(text_a or b"", words)
                second = shingle_hashes(text_b or b"", words)
                added, gone = np.setdiff1d(second, first, True), np.setdiff1d(first, second, True)
                linked = 100 * (len(second) - len(added)) >= percent * (len(first) + len(added))
                rows.append((int(first.sum(dtype=np.uint64).view(np.int64)), linked, len(first), len(second), len(added),
                             np.concatenate([added, gone]).view(np.int64)))
            types = [pa.int64(), pa.bool_(), *[pa.int64()] * 3, pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), *(pa.array([r[k] for r in rows], t) for k, t in enumerate(types))],
                ["a", "b", "mark", "linked", "size_a", "size_b", "added", "apart"])

    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = stored(docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(ends, "doc_id", "left_semi"), "compared_texts")
    both = (pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"))
    return stored(both.mapInArrow(compare, COMPARED), "compared_pairs")


def _hubs(members: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """``id, hub``: for each set the most central of the sets that it may be near to.

    A set is the more central the more sets share its bands, so changed copies of a text
    gather around the copy with the fewest changes.
    """
    weights = members.join(members.groupBy("band").agg(F.count("*").alias("crowd")), "band").groupBy("id").agg(F.sum("crowd").alias("weight"))
    weighed = stored(members.join(weights, "id").select("band", "id", F.struct("weight", -F.col("id")).alias("rank")), "ranked_members")
    tops = weighed.groupBy("band").agg(F.max("rank").alias("top"))
    pairs = weighed.join(tops, "band").where("rank < top").select((-F.col("top.col2")).alias("a"), F.col("id").alias("b"))
    near = _likely(pairs, sets, least).join(weights.select(F.col("id").alias("a"), "weight"), "a")
    hubs = stored(near.groupBy(F.col("b").alias("id")).agg(F.max(F.struct("weight", -F.col("a"))).alias("top"))
                  .select("id", (-F.col("top.col2")).alias("hub")), "nearest_hubs")
    onward = hubs.join(hubs.select(F.col("id").alias("hub"), F.col("hub").alias("a")), "hub").select("a", F.col("id").alias("b"))
    onward = stored(_likely(onward, sets, least).select(F.col("b").alias("id"), F.col("a").alias("hub")).distinct(), "onward_hubs")
    return stored(onward.union(hubs.join(onward, "id", "left_anti")), "hubs")


def _links_around_hubs(compared: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between sets of the same hub that are still in different groups.

    Call what tells a set from its hub its difference.  Two sets are similar when their
    differences are nearly the same.  If one of them is not similar to the hub, the differences must
    share at least ``(1 - slack) / 2`` of the other's, so it is enough to look for pairs
    that share a shingle in the first part of both differences.
    """
    slack = (100 - percent) / (100 + percent)
    known = compared.select(F.col("a").alias("hub"), "mark", F.col("b").alias("id"), "linked", "size_a", F.col("size_b").alias("size"), "added",
                            F.size("apart").alias("parts"), "apart").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = known.groupBy("hub", "mark").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("hub", "mark")
    known = stored(known.join(mixed, ["hub", "mark"]), "differences")

    def heads(rows: DataFrame, shared: Column) -> DataFrame:
        head = F.slice("apart", 1, (F.col("parts") + 1 - F.greatest(F.ceil(shared - 1e-6), F.lit(1))).cast("int"))
        rows = rows.select("hub", "mark", "id", "component", "size", "parts", "added", F.posexplode(head).alias("place", "shingle"))
        return rows.withColumns({"added_left": F.greatest(F.col("added") - F.col("place"), F.lit(0)),
                                 "gone_left": F.col("parts") - F.greatest("added", "place")}).drop("added", "place")

    x = heads(known.where("NOT linked"), (F.col("parts") - slack * (F.col("size") + F.col("size_a"))) / 2).alias("x")
    y = heads(known, (1 - slack) * F.col("parts") / 2).alias("y")
    most = F.least("x.added_left", "y.added_left") + F.least("x.gone_left", "y.gone_left")

    def enough(shared: Column) -> Column:
        return 2 * shared >= F.col("x.parts") + F.col("y.parts") - slack * (F.col("x.size") + F.col("y.size")) - 1e-6

    same = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("hub", "mark", "shingle")]
    pairs = x.join(y, [*same, F.col("x.component") != F.col("y.component"), enough(most)])
    pairs = stored(pairs.select("x.hub", "x.mark", F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct(), "pairs_around_hubs")
    both = (pairs.alias("p").join(known.alias("x"), [F.col("p.hub") == F.col("x.hub"), F.col("p.mark") == F.col("x.mark"), F.col("p.a") == F.col("x.id")])
            .join(known.alias("y"), [F.col("p.hub") == F.col("y.hub"), F.col("p.mark") == F.col("y.mark"), F.col("p.b") == F.col("y.id")]))
    return stored(both.where(enough(F.size(F.array_intersect("x.apart", "y.apart")))).select("p.a", "p.b"), "links_around_hubs")


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their shingle sets have a Jaccard similarity of at least
    ``percent``.  ``component_id`` is the smallest doc_id that links lead to, and ``kept``
    tells the document that has it.  Null and empty texts have no shingles and no links.
    A row without doc_id belongs to no group and is kept.

    Documents with the same set count as one.  Sets that share a band gather around hubs and
    are compared with their hub.  Sets of one hub that this leaves in different groups are
    matched by their differences from it; sets that share a band but no hub are compared directly.
    """
    signed = stored(signatures(docs, words), "signatures")
    named = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = stored(named.groupBy("sum", "mark").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")), "sets")
    band = F.explode(F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda k: F.xxhash64(
        k, F.substring("registers", k * 2 * BAND + 1, F.lit(2 * BAND)))))
    banded = sets.select("id", "n_shingles", band.alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("band")
    members = stored(banded.join(shared, "band"), "band_members")
    # Sets that are similar to a third one are at least this similar to each other.
    hubs = _hubs(members, sets, 2 * percent / 100 - 1)
    compared = _compared(hubs.select(F.col("hub").alias("a"), F.col("id").alias("b")), docs, words, percent)
    links = compared.where("linked").select("a", "b")
    groups = components(links)
    links = links.union(_links_around_hubs(compared, groups, percent))

    placed = members.join(hubs, "id", "left").join(groups, "id", "left").select(
        "band", "id", "n_shingles", F.coalesce("hub", "id").alias("hub"), F.coalesce("component", "id").alias("component"))
    several = placed.groupBy("band").agg(F.min("hub").alias("low"), F.max("hub").alias("high")).where("low < high").select("band")
    placed = stored(placed.join(several, "band"), "members_of_several_hubs")
    across = placed.alias("x").join(placed.alias("y"), [
        F.col("x.band") == F.col("y.band"), F.col("x.id") < F.col("y.id"), F.col("x.hub") != F.col("y.hub"), F.col("x.component") != F.col("y.component"),
        F.least("x.n_shingles", "y.n_shingles") * 100 >= F.greatest("x.n_shingles", "y.n_shingles") * percent])
    across = stored(_likely(across.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")), sets, percent / 100), "pairs_across_hubs")
    links = links.union(_compared(across, docs, words, percent).where("linked").select("a", "b"))
    groups = components(links)

    settled = stored(sets.select("sum", "mark", "id").join(groups, "id", "left").select(
        "sum", "mark", F.coalesce("component", "id").alias("set_component")), "settled_sets")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("set_component")).otherwise(F.col("doc_id"))
    return (signed.select("doc_id", "n_shingles", "sum", "mark").join(settled, ["sum", "mark"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One document of each group, with its columns unchanged; of repeated rows, one."""
    groups = near_duplicate_groups(docs, words, percent).where("doc_id IS NOT NULL")
    by_id = groups.groupBy(F.col("doc_id").alias("id")).agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
    # Most ids keep their only row, so the full rows meet just the few others.
    others = stored(by_id.where("NOT kept OR rows > 1"), "dropped_or_repeated")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"))
    found, repeated = rows.join(others, "id", "left_anti").select("row"), others.where("kept")
    if not repeated.isEmpty():
        several = rows.join(repeated, "id", "left_semi").withColumn("text", F.col("row.text"))
        found = found.union(several.dropDuplicates(["id", "text"]).select("row"))
    return found.select("row.*")


def grouped_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` by three-word shingles at a similarity of 0.85."""
    return near_duplicate_groups(read_table(spark, root, "documents"), words=3, percent=85)
