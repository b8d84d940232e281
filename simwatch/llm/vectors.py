"""Near-duplicate embeddings by an inverted file with product quantisation.

Each vector belongs to the list of its nearest centre and is coded by what it differs from
that centre, subspace by subspace.  A vector is compared with the members of the lists near
it: distances read from small tables rule out what cannot be close enough, whatever the
codes lose, and exact cosines decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simwatch.llm.links import components
from simwatch.llm.tables import read_table, stored

COSINE = 0.93
#: Dimensions of a subspace, and codes for each.
WIDTH, CODES = 8, 64
#: Lists that each vector is compared with, and the most lists there are.
PROBES, MOST_LISTS = 12, 4096
#: Centres and codes are learned from so many vectors; all vectors are indexed.
SAMPLE = 20000
#: Members of a list that are compared with as many others in one go.
BLOCK = 1024


def _nearest(points: np.ndarray, centres: np.ndarray, count: int = 1) -> np.ndarray:
    """The nearest centres of each point, nearest first."""
    distances = (centres ** 2).sum(1) - 2 * points @ centres.T
    count = min(count, len(centres))
    near = np.argpartition(distances, count - 1, 1)[:, :count]
    return np.take_along_axis(near, np.take_along_axis(distances, near, 1).argsort(1, kind="stable"), 1)


def _centres(points: np.ndarray, count: int, random: np.random.Generator, passes: int = 8) -> np.ndarray:
    centres = points[random.choice(len(points), min(count, len(points)), replace=False)]
    for _ in range(passes):
        owner = _nearest(points, centres)[:, 0]
        sums, sizes = np.zeros_like(centres), np.bincount(owner, minlength=len(centres))
        np.add.at(sums, owner, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def _apart(centres: np.ndarray, distance: float) -> np.ndarray:
    """The centres without those that lie closer than this to an earlier one that stays."""
    kept = np.ones(len(centres), bool)
    for k in range(len(centres)):
        if kept[k]:
            kept[k + 1:] &= ((centres[k + 1:] - centres[k]) ** 2).sum(1) >= distance ** 2
    return centres[kept]


@dataclass
class Quantiser:
    """Centres of the lists, and for each subspace the codes' vectors."""

    centres: np.ndarray
    codes: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, lists: int, reach: float, seed: int = 0) -> Quantiser:
        """Centres stand at least ``reach`` apart, so that a dense group is not cut into many lists."""
        random = np.random.default_rng(seed)
        centres = _apart(_centres(sample, lists, random), reach)
        rest = cls._split(sample - centres[_nearest(sample, centres)[:, 0]])
        codes = [_centres(rest[:, k], CODES, random) for k in range(rest.shape[1])]
        return cls(centres, np.stack(codes))

    @staticmethod
    def _split(vectors: np.ndarray) -> np.ndarray:
        """Vectors by subspace, the last one filled up with zeros."""
        return np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % WIDTH))).reshape(len(vectors), -1, WIDTH)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's nearest lists, its codes in the first, and the distance that they lose."""
        near = _nearest(vectors, self.centres, PROBES)
        rest = self._split(vectors - self.centres[near[:, 0]])
        codes = np.stack([_nearest(rest[:, k], self.codes[k])[:, 0] for k in range(len(self.codes))], 1)
        lost = rest - self.codes[np.arange(len(self.codes)), codes]
        return near, codes.astype(np.uint8), np.sqrt((lost ** 2).sum((1, 2)))

    def distances(self, vectors: np.ndarray, list_no: int, codes: np.ndarray) -> np.ndarray:
        """From each vector to each coded member of a list, summed from tables by subspace."""
        rest = self._split(vectors - self.centres[list_no])
        total = np.zeros((len(vectors), len(codes)))
        for k, known in enumerate(self.codes):
            table = ((rest[:, k, None] - known) ** 2).sum(2)
            total += table[:, codes[:, k]]
        return np.sqrt(total)


def _units(rows: list[bytes]) -> np.ndarray:
    vectors = np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _usable(vectors: DataFrame) -> DataFrame:
    """``id, label, copies, vector`` of each different vector that can have a cosine.

    Equal vectors of a label count as one, named by the smallest vec_id.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite
                         & F.exists("embedding", lambda x: x != 0))
    same = rows.select("vec_id", "label", F.transform("embedding", lambda x: x.cast("double") + 0.0).alias("embedding"))
    return same.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies"))


def _linked_in_block(left: pa.Table, right: pa.Table, quantiser: Quantiser, cosine: float) -> pa.Table:
    """Links between the vectors that look into a list and a block of its members.

    Of each vector: how many others it is linked to, counting a link once where both find
    it, and the smallest id that it reaches within the block.
    """
    if not left.num_rows or not right.num_rows:
        return pa.table({"id": pa.array([], pa.int64()), "n_links": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
    queries, members = (_units(t.column("vector").to_pylist()) for t in (left, right))
    codes = np.frombuffer(b"".join(right.column("codes").to_pylist()), np.uint8).reshape(len(members), -1)
    ids, others = left.column("id").to_numpy(), right.column("id").to_numpy()
    reach = math.sqrt(2 - 2 * cosine) + 1e-9
    near = quantiser.distances(queries, right.column("list")[0].as_py(), codes) - right.column("lost").to_numpy() <= reach
    q, m = np.nonzero(near & (ids[:, None] != others))
    rows, row = np.unique(q, return_inverse=True)
    columns, column = np.unique(m, return_inverse=True)
    close = (queries[rows] @ members[columns].T)[row, column] >= cosine
    q, m = q[close], m[close]
    # Where a member looks into the other's list too, that search counts the link for the member.
    probes = np.array(right.column("probes").to_pylist()).reshape(len(members), -1)
    once = ~(probes[m] == left.column("home").to_numpy()[q][:, None]).any(1)
    nodes, place = np.unique(np.concatenate([ids[q], others[m]]), return_inverse=True)
    a, b = place[:len(q)], place[len(q):]
    counts = np.zeros(len(nodes), np.int64)
    np.add.at(counts, a, right.column("copies").to_numpy()[m])
    np.add.at(counts, b[once], left.column("copies").to_numpy()[q[once]])
    root, before = np.arange(len(nodes)), None
    while before is None or (root != before).any():
        before = root.copy()
        lowest = np.minimum(root[a], root[b])
        np.minimum.at(root, a, lowest)
        np.minimum.at(root, b, lowest)
        root = root[root]
    return pa.table({"id": nodes, "n_links": counts, "root": nodes[root]})


def linked_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Vectors of equal, known labels are linked from this cosine on.  ``component_id`` is the
    smallest vec_id that links lead to.  Vectors that are null, empty or zero, hold null or
    infinite values, or have no label are linked with nothing.
    """
    different = stored(_usable(vectors).withColumn("dimensions", F.size("embedding")), "vectors")
    found, counted = [], []
    for row in different.groupBy("dimensions").agg(F.count("*").alias("rows")).collect():
        same = different.where(F.col("dimensions") == row.dimensions)
        links = stored(_links(same, row.rows, cosine), "vector_links")
        found.append(links.where("id != root").select("id", "root"))
        counted.append(links.groupBy("id").agg(F.sum("n_links").alias("others")))
    if not found:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    edges, counts = found[0], counted[0]
    for more_edges, more_counts in zip(found[1:], counted[1:]):
        edges, counts = edges.union(more_edges), counts.union(more_counts)
    settled = stored(different.select("label", "embedding", "id", "copies").join(counts, "id", "left").join(components(edges), "id", "left").select(
        "label", F.xxhash64("embedding").alias("key"), F.col("embedding").alias("known"), "copies",
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component")), "settled_vectors")
    exact = F.transform("embedding", lambda x: x.cast("double") + 0.0)
    rows = vectors.select("vec_id", "label", exact.alias("embedding")).withColumn("key", F.xxhash64("embedding")).alias("v")
    joined = rows.join(settled.alias("s"), (F.col("v.label") == F.col("s.label")) & (F.col("v.key") == F.col("s.key"))
                       & (F.col("v.embedding") == F.col("s.known")) & F.col("vec_id").isNotNull(), "left")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
                         ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _links(vectors: DataFrame, rows: int, cosine: float) -> DataFrame:
    """``id, n_links, root`` from each block in which a vector has links."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("embedding").toPandas()["embedding"]
    units = _units([np.array(v, np.float64).tobytes() for v in sample])
    quantiser = Quantiser.learn(units, min(MOST_LISTS, max(1, round(math.sqrt(rows)))), math.sqrt(2 - 2 * cosine))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                raw = batch.column("embedding").flatten().to_numpy().reshape(batch.num_rows, -1)
                near, codes, lost = quantiser.encode(raw / np.linalg.norm(raw, axis=1, keepdims=True))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("id", "label", "copies")), pa.array([v.tobytes() for v in raw], pa.binary()),
                     pa.array(list(near), pa.list_(pa.int64())), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(lost)],
                    ["id", "label", "copies", "vector", "probes", "codes", "lost"])

    indexed = stored(vectors.select("id", F.col("label").cast("long").alias("label"), "copies", "embedding").mapInArrow(
        encode, "id long, label long, copies long, vector binary, probes array<long>, codes binary, lost double")
        .withColumn("home", F.col("probes")[0]), "indexed_vectors")
    looking = indexed.select("id", "label", "copies", "vector", "home", F.explode("probes").alias("list"))

    def blocks(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("label", "list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    # Both sides of a long list are cut into blocks, and every block of one meets every block of the other.
    members = indexed.select(*(F.col(c).alias(c) for c in indexed.columns), F.col("home").alias("list"))
    cells = stored(blocks(members, "member_blocks").join(blocks(looking, "looking_blocks"), ["label", "list"]), "cells")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return (side.join(cells, ["label", "list"]).withColumn(own, F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))))

    key = ["label", "list", "member_blocks", "looking_blocks"]
    return (dealt(looking, "looking_blocks", "member_blocks").groupBy(*key)
            .cogroup(dealt(members, "member_blocks", "looking_blocks").groupBy(*key))
            .applyInArrow(lambda left, right: _linked_in_block(left, right, quantiser, cosine), "id long, n_links long, root long"))


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of ``embeddings``."""
    return linked_vectors(read_table(spark, root, "embeddings"))
