"""L1-regularised logistic regression on raw features, by proximal Newton steps.

The objective is the summed log-loss plus ``|weights| / C``; the intercept is free.  Raw usage
measures differ by nine orders of magnitude and move together, so first-order optimisers need
thousands of passes over the rows.  A Newton step looks at the curvature as well: one aggregation
adds up loss, gradient and the small matrix of second derivatives, and the penalised quadratic
that they describe is minimised exactly.  About a dozen passes reach the tolerance.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simwatch.models.kernel_svm import _dot
from simwatch.models.scaling import feature_moments

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_STEPS = 100
#: Within one step, weights may join or leave so many times per weight.
EXCHANGES = 10


def _derivatives(rows: DataFrame, scale: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Summed log-loss at the weights, with its gradient and second derivatives."""
    size = len(weights)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 + size + size * size)
        for batch in batches:
            if len(batch):
                x = np.column_stack([np.vstack(batch["features"].to_numpy()) / scale, np.ones(len(batch))])
                label = batch["label"].to_numpy()
                margin = x @ weights
                chance = np.exp(-np.logaddexp(0, -margin))
                total[0] += np.logaddexp(0, np.where(label == 1, -margin, margin)).sum()
                total[1:1 + size] += (chance - label) @ x
                total[1 + size:] += ((x * (chance * (1 - chance))[:, None]).T @ x).ravel()
        yield pd.DataFrame({"place": np.arange(len(total)), "part": total})

    parts = rows.select("features", "label").mapInPandas(add, "place int, part double")
    total = np.zeros(1 + size + size * size)
    for row in parts.groupBy("place").agg(F.sum("part").alias("part")).collect():
        total[row.place] = row.part
    return total[0], total[1:1 + size], total[1 + size:].reshape(size, size)


def newton_direction(weights: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """The change of the weights that minimises the penalised quadratic around them.

    While the signs of the weights in use are fixed, the minimum is the solution of a linear
    system.  A weight that would change its sign on the way there stops at 0 and leaves; then
    the unused weight with the steepest slope beyond its penalty joins, until there is none.
    """
    curvature = curvature + np.eye(len(weights)) * (1e-10 * np.trace(curvature) + 1e-12)
    linear, found = gradient - curvature @ weights, weights.copy()
    signs = np.where(penalty > 0, np.sign(found), 1.0)
    for _ in range(EXCHANGES * len(weights)):
        used = np.flatnonzero(signs)
        target = np.linalg.solve(curvature[np.ix_(used, used)], -linear[used] - (penalty * signs)[used])
        crossing = np.flatnonzero((penalty[used] > 0) & (target * signs[used] < 0))
        if len(crossing):
            parts = found[used[crossing]] / (found[used[crossing]] - target[crossing])
            found[used] += parts.min() * (target - found[used])
            stopped = used[crossing[parts.argmin()]]
            found[stopped] = signs[stopped] = 0.0
            continue
        found[used] = target
        slope = linear + curvature @ found
        excess = np.where(signs == 0, abs(slope) - penalty, -1.0)
        if excess.max() <= 1e-9 * abs(gradient).max():
            break
        joining = excess.argmax()
        signs[joining] = -np.sign(slope[joining])
    return found - weights


class _LogisticParams(Params):
    coefficients = Param(Params._dummy(), "coefficients", "weights of the raw features", TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "intercept", TypeConverters.toFloat)
    steps = Param(Params._dummy(), "steps", "Newton steps that the fit took", TypeConverters.toInt)


class L1Logistic(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Ends when a step promises to lower the objective by less than ``tol`` of its first value."""

    C = Param(Params._dummy(), "C", "inverse strength of the penalty", TypeConverters.toFloat)
    tol = Param(Params._dummy(), "tol", "convergence tolerance", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, C: float = 100.0, tol: float = 1e-4):
        super().__init__()
        self._setDefault(C=100.0, tol=1e-4)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "L1LogisticModel":
        rows = dataset.select("features", "label").persist()
        scale = np.array([s or 1.0 for s in feature_moments(rows)[1]])
        penalty = np.append(1 / (self.getOrDefault(self.C) * scale), 0.0)
        tol, weights = self.getOrDefault(self.tol), np.zeros(len(penalty))
        loss, gradient, curvature = _derivatives(rows, scale, weights)
        value = first = loss
        steps = 0
        while steps < MAX_STEPS:
            steps += 1
            change = newton_direction(weights, gradient, curvature, penalty)
            promised = -(gradient @ change + penalty @ (abs(weights + change) - abs(weights)))
            if promised <= tol * first:
                break
            length = 1.0
            while length > 1e-6:
                trial = weights + length * change
                loss, gradient, curvature = _derivatives(rows, scale, trial)
                if loss + penalty @ abs(trial) <= value - 1e-4 * length * promised:
                    break
                length /= 2
            weights, value = trial, loss + penalty @ abs(trial)
        rows.unpersist()
        return L1LogisticModel()._set(coefficients=(weights[:-1] / scale).tolist(), intercept=float(weights[-1]), steps=steps)


class L1LogisticModel(Model, _LogisticParams, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``score``, the probability of label 1, and ``prediction``, 1.0 where it exceeds a half."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margin = _dot(F.col("features"), self.getOrDefault(self.coefficients), self.getOrDefault(self.intercept))
        scored = dataset.withColumn("score", 1 / (1 + F.exp(-margin)))
        return scored.withColumn("prediction", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0))
