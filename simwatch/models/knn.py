"""Exact k-nearest-neighbour classification.

Training rows are sent to every executor, a bounded part at a time, and the query vectors stream
past each part where they lie, keeping the nearest rows found so far.  Within a part the rows are
in many small groups around pivots.  A group is skipped when, by the triangle inequality, none of
its rows can be among the k nearest.  For the other groups one matrix product bounds all distances
from below, and only rows whose bound is small enough are measured exactly.  A task holds query
vectors that lie close together, which need much the same groups.

Identical query vectors are answered once.  Equal distances are ordered by a hash of the training
row.  A tied vote goes to the flagged class (label 1).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simwatch.session import shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Training rows in one part; 49 features make 40 MB of them.
SHARED_ROWS = 100_000
#: Groups around pivots in a part, as a multiple of the square root of its rows.
PIVOT_SHARE = 4
#: Query vectors in one task.
QUERIES_PER_TASK = 1_000
#: Numbers that one comparison of queries with training rows may hold.
COMPARED = 1 << 22

NEAREST = "qfeatures array<double>, distances array<double>, keys array<long>, labels array<double>"


#: Rounding of a squared distance taken from a matrix product, per feature and as a share of the squared norms.
ROUNDING = 4 * np.finfo(float).eps


def least_squares(a: np.ndarray, b: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Lower bounds of the squared distances between all rows of ``a`` and ``b``, below them by rounding only.

    ``norms`` are the squared lengths of the rows of ``b``.
    """
    share = 1 - ROUNDING * (a.shape[1] + 4)
    bounds = a @ (-2 * b.T)
    bounds += share * norms
    bounds += share * (a ** 2).sum(1)[:, None]
    return bounds


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row of ``a`` from the row of ``b`` beside it."""
    step = max(1, COMPARED // a.shape[1])
    return np.concatenate([((a[at:at + step] - b[at:at + step]) ** 2).sum(1) for at in range(0, max(len(a), 1), step)])


class TrainingPart:
    """Training rows in order of their nearest pivot, so that each group around a pivot is one stretch."""

    def __init__(self, features: np.ndarray, keys: np.ndarray, labels: np.ndarray):
        # Rows are compared relative to their mean, which keeps the products small.
        self.centre = features.mean(0)
        self.pivots = features[np.argsort(keys)[:math.ceil(PIVOT_SHARE * math.sqrt(len(features)))]]
        step = max(1, COMPARED // len(self.pivots))
        groups = np.concatenate([self._from_pivots(features[at:at + step]).argmin(1) for at in range(0, len(features), step)])
        order = np.argsort(groups, kind="stable")
        self.features, self.keys, self.labels = features[order], keys[order], labels[order]
        self.centred = self.features - self.centre
        self.norms = (self.centred ** 2).sum(1)
        self.sizes = np.bincount(groups, minlength=len(self.pivots))
        self.starts = self.sizes.cumsum() - self.sizes
        self.radii = np.zeros(len(self.pivots))
        np.maximum.at(self.radii, groups[order], np.sqrt(squared_distances(self.features, self.pivots[groups[order]])))

    def _from_pivots(self, rows: np.ndarray) -> np.ndarray:
        pivots = self.pivots - self.centre
        return least_squares(rows - self.centre, pivots, (pivots ** 2).sum(1))

    def _rows_of(self, groups: np.ndarray) -> np.ndarray:
        """Places of all rows of these groups."""
        sizes = self.sizes[groups]
        return np.repeat(self.starts[groups] - sizes.cumsum() + sizes, sizes) + np.arange(sizes.sum())

    def improve(self, queries: np.ndarray, distances: np.ndarray, keys: np.ndarray, labels: np.ndarray) -> int:
        """Put nearer rows into each query's nearest ones, in place; returns how many rows that looked at."""
        compared, step = 0, max(1, COMPARED // len(self.pivots))
        for at in range(0, len(queries), step):
            to_pivot = np.sqrt(np.maximum(self._from_pivots(queries[at:at + step]), 0))
            own = to_pivot.argmin(1)
            order = np.argsort(own, kind="stable")
            # Queries around one pivot need much the same groups, so they are compared together.
            for together in np.split(order, np.flatnonzero(np.diff(own[order])) + 1):
                compared += self._improve_near(at + together, to_pivot[together], queries, (distances, keys, labels))
        return compared

    def _improve_near(self, rows: np.ndarray, to_pivot: np.ndarray, queries: np.ndarray, nearest: tuple[np.ndarray, ...]) -> int:
        """``improve`` for queries that lie around one pivot."""
        k = nearest[0].shape[1]
        by_distance = to_pivot.mean(0).argsort()
        first = self._rows_of(by_distance[:np.searchsorted(self.sizes[by_distance].cumsum(), k) + 1])
        limits, compared = nearest[0][rows, -1], len(rows) * len(first)
        if len(first) >= k:
            for some in _steps(len(rows), len(first)):
                limits[some] = np.minimum(limits[some], self._bounds(queries[rows[some]], first, k)[1])
        # Room for rounding: measures reach 10 digits, and a group must never be skipped wrongly.
        least = to_pivot - self.radii - 1e-9 * (to_pivot + self.radii)
        places = self._rows_of(np.flatnonzero((least <= np.sqrt(limits)[:, None]).any(0)))
        for some in _steps(len(rows), len(places)):
            own = rows[some]
            bounds, within = self._bounds(queries[own], places, k)
            row, column = np.nonzero(bounds <= np.minimum(limits[some], within)[:, None])
            found = places[column]
            _merge(nearest, own[row], (squared_distances(queries[own[row]], self.features[found]), self.keys[found], self.labels[found]))
        return compared + len(rows) * len(places)

    def _bounds(self, queries: np.ndarray, places: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Lower bounds of the squared distances to the rows at these places, and what the ``k``-th smallest distance cannot exceed."""
        queries, norms = queries - self.centre, self.norms[places]
        bounds = least_squares(queries, self.centred[places], norms)
        if len(places) < k:
            return bounds, np.full(len(queries), np.inf)
        # The k-th bound and its rounding are above the k-th distance.
        rounding = 2 * ROUNDING * (queries.shape[1] + 4) * ((queries ** 2).sum(1) + norms.max())
        return bounds, np.maximum(np.partition(bounds, k - 1, axis=1)[:, k - 1] + rounding, 0)


def _steps(queries: int, rows: int) -> list[slice]:
    """The queries in parts small enough to compare each with so many rows at once."""
    step = max(1, COMPARED // max(rows, 1))
    return [slice(at, at + step) for at in range(0, queries if rows else 0, step)]


def _merge(nearest: tuple[np.ndarray, ...], rows: np.ndarray, found: tuple[np.ndarray, ...]) -> None:
    """Put found ``distances, keys, labels`` of these (ascending) rows among the nearest ones, which stay ordered by distance and key."""
    changed = np.unique(rows)
    k = nearest[0].shape[1]
    every = np.concatenate([np.repeat(changed, k), rows])
    values = [np.concatenate([old[changed].ravel(), new]) for old, new in zip(nearest, found)]
    order = np.lexsort((values[1], values[0], every))
    best = order[np.searchsorted(every[order], changed)[:, None] + np.arange(k)]
    for target, value in zip(nearest, values):
        target[changed] = value[best]


def _past_part(queries: DataFrame, rows: DataFrame) -> DataFrame:
    """Each query with its nearest rows, after looking at these training rows too."""
    local = rows.select("tfeatures", "tkey", "label").toArrow().combine_chunks()
    features = local["tfeatures"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(local.num_rows, -1)
    # The groups are made once, not by every task.  Plain arrays need no module of this library to be read.
    grouped = vars(TrainingPart(features, local["tkey"].to_numpy(), local["label"].to_numpy()))
    shared = queries.sparkSession.sparkContext.broadcast(grouped)

    def improve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TrainingPart.__new__(TrainingPart)
        vars(part).update(shared.value)
        for batch in batches:
            if len(batch):
                found = [np.vstack(batch[c].to_numpy()).copy() for c in ("qfeatures", "distances", "keys", "labels")]
                part.improve(*found)
                yield pd.DataFrame({"qfeatures": batch["qfeatures"], **dict(zip(("distances", "keys", "labels"), map(list, found[1:])))})

    return queries.mapInPandas(improve, NEAREST)


def knn_vote(training: DataFrame, queries: DataFrame, k: int = 50, shared_rows: int = SHARED_ROWS) -> DataFrame:
    """Flagged vote share among each distinct query vector's ``k`` nearest training rows.

    ``training`` has ``features`` and ``label``; ``queries`` has ``features``.  Returns
    ``features, vote_share``; the share is null without training rows.
    """
    # Fresh column names on each side: both inputs may descend from one table.  Of equal rows no more than k can count.
    train = (training.groupBy(F.col("features").alias("tfeatures"), F.col("label").cast("double").alias("label"))
             .agg(F.count(F.lit(1)).cast("int").alias("copies"))
             .select("tfeatures", "label", F.explode(F.array_repeat(F.xxhash64(F.lit("knn-train"), "tfeatures", "label"), F.least("copies", F.lit(k)))).alias("tkey")))
    distinct = queries.select(F.col("features").alias("qfeatures")).distinct()
    size = train.count()
    if not size:
        return distinct.select(F.col("qfeatures").alias("features"), F.lit(None).cast("double").alias("vote_share"))
    places, parts = F.lit(min(k, size)), math.ceil(size / shared_rows)
    tasks = math.ceil(distinct.count() / QUERIES_PER_TASK)
    found = distinct.repartitionByRange(max(tasks, 1), "qfeatures").sortWithinPartitions("qfeatures").select(
        "qfeatures", F.array_repeat(F.lit(math.inf), places).alias("distances"),
        F.array_repeat(F.lit(2 ** 63 - 1), places).alias("keys"), F.array_repeat(F.lit(0.0), places).alias("labels"))
    if parts == 1:
        found = _past_part(found, train)
    else:
        shared_dir(train.sparkSession)
        dealt = train.repartition(parts).withColumn("part", F.spark_partition_id()).checkpoint()
        for part in range(parts):
            found = _past_part(found, dealt.where(F.col("part") == part)).checkpoint()
    share = F.aggregate("labels", F.lit(0.0), lambda total, label: total + label) / F.size("labels")
    return found.select(F.col("qfeatures").alias("features"), share.alias("vote_share"))


class KNNClassifier(Estimator, MLWritable):
    """Exact kNN vote classifier; the fitted model keeps its training rows."""

    k = Param(Params._dummy(), "k", "number of neighbours", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, k: int = 50):
        super().__init__()
        self._setDefault(k=50)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "KNNModel":
        return KNNModel(dataset.select("features", "label"), self.getOrDefault(self.k))


class KNNModel(Model, MLWritable, MLReadable):
    k = Param(Params._dummy(), "k", "number of neighbours", TypeConverters.toInt)

    def __init__(self, training: DataFrame | None = None, k: int = 50):
        super().__init__()
        self._set(k=k)
        self.training = training

    def _transform(self, dataset: DataFrame) -> DataFrame:
        votes = knn_vote(self.training, dataset, self.getOrDefault(self.k)).select(
            F.col("features").alias("_knn_features"), "vote_share").alias("_knn_votes")
        rows = dataset.alias("_knn_rows")
        out = rows.join(votes, F.col("_knn_rows.features") == F.col("_knn_votes._knn_features"), "left").select(
            "_knn_rows.*", "_knn_votes.vote_share")
        return out.withColumn("prediction", F.when(F.col("vote_share") >= 0.5, 1.0).otherwise(0.0))

    def write(self) -> MLWriter:
        return _KNNWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _KNNReader(cls)


class _KNNWriter(MLWriter):
    def __init__(self, instance: KNNModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession.sparkContext)
        self.instance.training.write.mode("overwrite").parquet(f"{path}/training")


class _KNNReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> KNNModel:
        spark = SparkSession.getActiveSession()
        meta = DefaultParamsReader.loadMetadata(path, spark.sparkContext)
        training = spark.read.parquet(f"{path}/training")
        return KNNModel(training, int(meta["paramMap"]["k"]))
