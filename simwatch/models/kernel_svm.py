"""RBF-kernel SVMs approximated with random Fourier features.

The RBF kernel exp(-gamma |x - y|^2) is approximated by the inner product of
z(x) = sqrt(2/D) cos(W x + b), with W ~ N(0, 2 gamma) and b ~ U(0, 2 pi)
(Rahimi and Recht, "Random Features for Large-Scale Kernel Machines", 2007).
The map is drawn from a seed, so a saved model keeps only its parameters.

* :class:`KernelSVC` - two-class SVM: scale, map, then MLlib ``LinearSVC``
  with regParam = 1 / (C n), the same objective as C-SVM on n rows.
* :class:`OneClassKernelSVM` - one-class SVM: separating the mapped rows from
  the origin (Schoelkopf et al., 2001) is a linear SVM without intercept on
  rows of one class.  Its penalty does not shrink with the number of rows, so
  cutting planes (Teo et al., "Bundle Methods for Regularized Risk
  Minimization", 2010) reach the minimum in a few passes over them.  The
  decision threshold is the nu-quantile of training scores, which makes a
  fraction of about 1 - nu of the training rows inliers.

Both are approximations of the exact kernel machines.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from simwatch.models.scaling import feature_moments, scale_column

#: Upper bound of an optimiser's steps; fits are meant to end earlier, at their tolerance.
MAX_ITERATIONS = 1000
#: The one-class fit ends when its objective, 1 at the start, is so near its minimum.
ONE_CLASS_GAP = 1e-9
#: Moves of share between planes in one step of that fit.
PLANE_MOVES = 20_000

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fourier_map(dim: int, components: int, gamma: float, seed: int):
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(dim, components))
    b = rng.uniform(0.0, 2.0 * np.pi, size=components)
    return w, b


def fourier_features(col, dim: int, components: int, gamma: float, seed: int):
    """Column of z(x) for an array column of length ``dim``, computed in Arrow batches."""
    w, b = fourier_map(dim, components, gamma, seed)
    scale = np.sqrt(2.0 / components)

    @pandas_udf("array<double>")
    def rff(x: pd.Series) -> pd.Series:
        if len(x) == 0:
            return pd.Series([], dtype=object)
        m = np.vstack(x.to_numpy())
        z = scale * np.cos(m @ w + b)
        return pd.Series(list(z))

    return rff(col)


def weighted_sum(col, weights: list[float]):
    """Sum of the mapped features times their weights, in Arrow batches; a row's sum does not depend on its batch."""
    w = np.array(weights)

    @pandas_udf("double")
    def add(z: pd.Series) -> pd.Series:
        return pd.Series((np.vstack(z.to_numpy()) * w).sum(1) if len(z) else np.zeros(0))

    return add(col)


def _dot(col, coefficients: list[float], intercept: float):
    coef = F.array(*[F.lit(float(v)) for v in coefficients])
    return F.aggregate(F.zip_with(col, coef, lambda a, c: a * c), F.lit(float(intercept)),
                       lambda acc, v: acc + v)


def _hinge(mapped: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean of max(0, 1 - w z) over the mapped rows, and its slope.  Each task returns its sums only."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(2 + len(weights))
        for batch in batches:
            if len(batch):
                z = np.vstack(batch["z"].to_numpy())
                missing = 1 - z @ weights
                total[0] += len(z)
                total[1] += missing[missing > 0].sum()
                total[2:] -= z[missing > 0].sum(0)
        yield pd.DataFrame({"sums": [total]})

    total = np.sum([row.sums for row in mapped.mapInPandas(add, "sums array<double>").collect()], axis=0)
    return total[1] / total[0], total[2:] / total[0]


def plane_shares(products: np.ndarray, heights: np.ndarray, shares: np.ndarray, penalty: float) -> np.ndarray:
    """Shares of the planes, adding up to 1, whose mix is highest at the penalised minimum below all planes.

    Share moves from the plane where it helps least to the one where it helps most, until no move helps.
    """
    shares = shares.copy()
    slope = products @ shares / penalty - heights
    for _ in range(PLANE_MOVES):
        to, out = slope.argmin(), np.where(shares > 0, slope, -np.inf).argmax()
        if slope[out] - slope[to] <= 1e-14:
            break
        bend = (products[to, to] + products[out, out] - 2 * products[to, out]) / penalty
        moved = min(shares[out], (slope[out] - slope[to]) / max(bend, 1e-18))
        shares[to] += moved
        shares[out] = 0.0 if moved == shares[out] else shares[out] - moved
        slope += moved * (products[:, to] - products[:, out]) / penalty
    return shares


def one_class_weights(mapped: DataFrame, size: int, nu: float) -> np.ndarray:
    """Weights that minimise the mean hinge loss of the mapped rows plus ``nu |mean z|^2 / 2 |w|^2``.

    Every pass adds the plane that touches the loss at the latest weights.  The minimum below all
    planes is a lower bound of the objective, so the fit ends when the best value is near it.
    """
    loss, slope = _hinge(mapped, np.zeros(size))
    penalty = nu * (float(slope @ slope) or 1.0)  # without weights the slope is the negative mean
    best, weights, lowest = loss, np.zeros(size), 0.0
    slopes, heights, shares = [slope], [loss], np.ones(1)
    for _ in range(MAX_ITERATIONS):
        planes = np.array(slopes)
        shares = plane_shares(planes @ planes.T, np.array(heights), shares, penalty)
        trial = -(shares @ planes) / penalty
        lowest = max(lowest, shares @ heights - penalty / 2 * trial @ trial)
        loss, slope = _hinge(mapped, trial)
        value = loss + penalty / 2 * trial @ trial
        if value < best:
            best, weights = value, trial
        if best - lowest <= ONE_CLASS_GAP:
            break
        slopes.append(slope)
        heights.append(loss - slope @ trial)
        shares = np.append(shares, 0.0)
    return weights


class _KernelParams(Params):
    gamma = Param(Params._dummy(), "gamma", "RBF kernel width", TypeConverters.toFloat)
    components = Param(Params._dummy(), "components", "number of Fourier features", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of the Fourier map", TypeConverters.toInt)
    dim = Param(Params._dummy(), "dim", "input feature count", TypeConverters.toInt)
    means = Param(Params._dummy(), "means", "scaler means", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "scaler population deviations", TypeConverters.toListFloat)
    coefficients = Param(Params._dummy(), "coefficients", "linear weights on z", TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "intercept or threshold", TypeConverters.toFloat)

    def _mapped(self, dataset: DataFrame, col: str = "features"):
        scaled = scale_column(F.col(col), self.getOrDefault(self.means), self.getOrDefault(self.stds))
        return fourier_features(scaled, self.getOrDefault(self.dim), self.getOrDefault(self.components),
                                self.getOrDefault(self.gamma), self.getOrDefault(self.seed))

    def _copy_kernel(self, other: "_KernelParams", **extra) -> None:
        for p in ("gamma", "components", "seed"):
            other._set(**{p: self.getOrDefault(getattr(self, p))})
        other._set(**extra)


class KernelSVC(Estimator, _KernelParams, DefaultParamsReadable, DefaultParamsWritable):
    """Approximate RBF C-SVM on population-standardised features."""

    C = Param(Params._dummy(), "C", "inverse regularisation strength", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, gamma: float = 0.01, C: float = 1.0, components: int = 512, seed: int = 17):
        super().__init__()
        self._set(**self._input_kwargs)
        self._setDefault(gamma=0.01, C=1.0, components=512, seed=17)

    def _fit(self, dataset: DataFrame) -> "KernelSVCModel":
        means, stds = feature_moments(dataset)
        model = KernelSVCModel()
        self._copy_kernel(model, means=means, stds=stds, dim=len(means))
        mapped = dataset.select(array_to_vector(model._mapped(dataset)).alias("z"), "label").persist()
        n = mapped.count()
        svc = LinearSVC(featuresCol="z", labelCol="label", regParam=1.0 / (self.getOrDefault(self.C) * n),
                        standardization=False, maxIter=MAX_ITERATIONS, tol=1e-4)
        fitted = svc.fit(mapped)
        mapped.unpersist()
        return model._set(coefficients=fitted.coefficients.toArray().tolist(),
                          intercept=float(fitted.intercept))


class KernelSVCModel(Model, _KernelParams, DefaultParamsReadable, DefaultParamsWritable):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        margin = weighted_sum(self._mapped(dataset), self.getOrDefault(self.coefficients)) + self.getOrDefault(self.intercept)
        out = dataset.withColumn("margin", margin)
        return out.withColumn("prediction", F.when(F.col("margin") > 0, 1.0).otherwise(0.0))


class OneClassKernelSVM(Estimator, _KernelParams, DefaultParamsReadable, DefaultParamsWritable):
    """Approximate RBF one-class SVM; inliers get prediction 1.0."""

    nu = Param(Params._dummy(), "nu", "outlier fraction bound", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, gamma: float = 0.01, nu: float = 0.5, components: int = 512, seed: int = 23):
        super().__init__()
        self._set(**self._input_kwargs)
        self._setDefault(gamma=0.01, nu=0.5, components=512, seed=23)

    def _fit(self, dataset: DataFrame) -> "OneClassKernelSVMModel":
        nu = self.getOrDefault(self.nu)
        means, stds = feature_moments(dataset)
        model = OneClassKernelSVMModel()
        self._copy_kernel(model, means=means, stds=stds, dim=len(means))
        z = dataset.select(model._mapped(dataset).alias("z")).persist()
        w = one_class_weights(z, self.getOrDefault(self.components), nu).tolist()
        scores = z.select(weighted_sum(F.col("z"), w).alias("s"))
        threshold = scores.approxQuantile("s", [nu], 1e-4)[0]
        z.unpersist()
        return model._set(coefficients=w, intercept=float(threshold))


class OneClassKernelSVMModel(Model, _KernelParams, DefaultParamsReadable, DefaultParamsWritable):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        score = weighted_sum(self._mapped(dataset), self.getOrDefault(self.coefficients))
        out = dataset.withColumn("margin", score - F.lit(self.getOrDefault(self.intercept)))
        return out.withColumn("prediction", F.when(F.col("margin") >= 0, 1.0).otherwise(0.0))


__all__ = ["KernelSVC", "KernelSVCModel", "OneClassKernelSVM", "OneClassKernelSVMModel",
           "fourier_features", "vector_to_array"]
