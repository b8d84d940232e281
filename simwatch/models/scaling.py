"""Population z-score scaling of array features."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feature_moments(df: DataFrame, col: str = "features") -> tuple[list[float], list[float]]:
    """Per-position mean and population standard deviation of an array column.

    One aggregation; only one pair of numbers per feature reaches the driver.
    """
    exploded = df.select(F.posexplode(col).alias("pos", "x"))
    stats = exploded.groupBy("pos").agg(F.avg("x").alias("m"), F.stddev_pop("x").alias("s"))
    rows = sorted(stats.collect(), key=lambda r: r["pos"])
    return [float(r["m"]) for r in rows], [float(r["s"] or 0.0) for r in rows]


def scale_column(col: Column, means: list[float], stds: list[float]) -> Column:
    """(x - m) / s per position, 0 where the deviation is 0."""
    m = F.array(*[F.lit(float(v)) for v in means])
    s = F.array(*[F.lit(float(v)) for v in stds])
    return F.transform(col, lambda x, i: F.when(s[i] == 0, F.lit(0.0)).otherwise((x - m[i]) / s[i]))


class _ScalerParams(HasInputCol, HasOutputCol):
    means = Param(Params._dummy(), "means", "feature means", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "population standard deviations", TypeConverters.toListFloat)


class PopulationStandardScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Z-score scaler using population (not sample) deviations; constant features map to 0."""

    @keyword_only
    def __init__(self, *, inputCol: str = "features", outputCol: str = "scaled"):
        super().__init__()
        self._setDefault(inputCol="features", outputCol="scaled")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "PopulationStandardScalerModel":
        means, stds = feature_moments(dataset, self.getInputCol())
        model = PopulationStandardScalerModel(inputCol=self.getInputCol(), outputCol=self.getOutputCol())
        return model._set(means=means, stds=stds)


class PopulationStandardScalerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCol: str = "features", outputCol: str = "scaled"):
        super().__init__()
        self._setDefault(inputCol="features", outputCol="scaled")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), scale_column(
            F.col(self.getInputCol()), self.getOrDefault(self.means), self.getOrDefault(self.stds)))
