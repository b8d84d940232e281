"""The six-model diversion detector suite: build, fit, save, load, score.

Names: ``NB`` Gaussian naive Bayes, ``lr`` L1 logistic regression (C = 100),
``knn`` 50-nearest-neighbour vote, ``rf`` 10-tree random forest, ``svc``
approximate RBF SVM (gamma 0.01, C = 1), ``onesvm`` approximate RBF one-class
SVM (gamma 0.01, nu = 0.5) fitted on flagged training rows only.  Every model
starts from the raw features; the SVMs carry their own fitted scaler.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle
from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (DecisionTreeClassifier, NaiveBayes, RandomForestClassificationModel,
                                       RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from simwatch.models.kernel_svm import KernelSVC, KernelSVCModel, OneClassKernelSVM, OneClassKernelSVMModel
from simwatch.models.knn import KNNClassifier, KNNModel
from simwatch.models.l1_logistic import L1Logistic, L1LogisticModel
from simwatch.operators.panel import row_tasks

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MODEL_NAMES = ("NB", "lr", "knn", "rf", "svc", "onesvm")
MAX_TREE_DEPTH = 30
TREE_BINS = 128
FOREST_SEED = 42
FOREST_PARTITIONS = 8
TREE_SEED = 7


class ArrayToVector(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Array<double> column to an ML vector column, JVM-side."""

    @keyword_only
    def __init__(self, *, inputCol: str = "features", outputCol: str = "fvec"):
        super().__init__()
        self._setDefault(inputCol="features", outputCol="fvec")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), array_to_vector(F.col(self.getInputCol())))


def _pipeline(est) -> Pipeline:
    return Pipeline(stages=[ArrayToVector(), est])


def naive_bayes() -> Pipeline:
    return _pipeline(NaiveBayes(featuresCol="fvec", labelCol="label", modelType="gaussian"))


def fixed_layout(train: DataFrame) -> DataFrame:
    """The training rows in partitions and an order that depend on the rows alone.

    A forest draws its samples by partition and position, so this makes its fit repeatable.
    """
    tasks = row_tasks(train)
    spread = train.repartition(FOREST_PARTITIONS, "iccid") if tasks == 1 else train.repartition(max(FOREST_PARTITIONS, tasks), "iccid", "features")
    return spread.sortWithinPartitions("iccid", "label", "features")


def random_forest(trees: int = 10, features_per_split: str = "sqrt", seed: int = FOREST_SEED,
                  min_leaf: int = 1) -> Pipeline:
    return _pipeline(RandomForestClassifier(
        featuresCol="fvec", labelCol="label", numTrees=trees, impurity="gini", maxDepth=MAX_TREE_DEPTH,
        featureSubsetStrategy=features_per_split, minInstancesPerNode=min_leaf, bootstrap=True, seed=seed,
        maxBins=TREE_BINS))


def decision_tree(min_leaf: int = 1, seed: int = TREE_SEED) -> Pipeline:
    """Single Gini tree.  A minimum split size of 4 is approximated by a minimum leaf of 2."""
    return _pipeline(DecisionTreeClassifier(featuresCol="fvec", labelCol="label", impurity="gini",
                                            maxDepth=MAX_TREE_DEPTH, minInstancesPerNode=min_leaf, seed=seed,
                                            maxBins=TREE_BINS))


def fit_model(name: str, train: DataFrame):
    """Fit one named model on labelled training rows."""
    if name == "NB":
        return naive_bayes().fit(train)
    if name == "lr":
        return L1Logistic(C=100.0, tol=1e-4).fit(train)
    if name == "knn":
        return KNNClassifier(k=50).fit(train)
    if name == "rf":
        return random_forest().fit(fixed_layout(train))
    if name == "svc":
        return KernelSVC(gamma=0.01, C=1.0).fit(train)
    if name == "onesvm":
        return OneClassKernelSVM(gamma=0.01, nu=0.5).fit(train.where(F.col("label") == 1.0))
    raise ValueError(f"unknown model {name!r}")


def fit_all(fits: dict[str, Callable[[], object]], parallelism: int | None = None) -> dict[str, object]:
    """Run independent fits side by side from a thread pool, as ``CrossValidator``
    does with its ``parallelism``.

    Each fit is a chain of small Spark jobs over one bounded training table
    (an iteration of an optimiser, a level of a tree), which alone leaves most
    executor slots idle; concurrent jobs fill them.  Results do not depend on
    the order in which the fits finish.
    """
    workers = max(1, min(parallelism or len(fits), len(fits)))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(inheritable_thread_target(fit)) for name, fit in fits.items()}
        return {name: futures[name].result() for name in fits}


def fit_suite(train: DataFrame, parallelism: int | None = None) -> dict[str, object]:
    """The six models fitted on the same training rows, concurrently."""
    fits = {name: (lambda name=name: fit_model(name, train)) for name in MODEL_NAMES}
    return fit_all(fits, parallelism)


def forest_vote(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Majority of tree votes, a tie going to flagged; ``score`` is the forest's flagged probability."""
    forest = model.stages[-1]
    out = forest.transform(model.stages[0].transform(rows))
    out = out.withColumn("score", vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction")
    votes = []
    for i, tree in enumerate(forest.trees):
        tree = (tree.copy().setFeaturesCol("fvec").setPredictionCol(f"_vote{i}")
                .setRawPredictionCol(f"_raw{i}").setProbabilityCol(f"_prob{i}"))
        out = tree.transform(out).drop(f"_raw{i}", f"_prob{i}")
        votes.append(f"_vote{i}")
    share = sum((F.col(v) for v in votes), F.lit(0.0)) / F.lit(float(len(votes)))
    return out.withColumn("prediction", F.when(share >= 0.5, 1.0).otherwise(0.0)).drop(*votes, "fvec")


def predict(model, rows: DataFrame) -> DataFrame:
    """Rows with ``prediction`` and ``score`` (flagged probability, vote share or margin)."""
    if isinstance(model, PipelineModel) and isinstance(model.stages[-1], RandomForestClassificationModel):
        return forest_vote(model, rows)
    out = model.transform(rows)
    if isinstance(model, PipelineModel):
        out = out.withColumn("score", vector_to_array("probability")[1]).drop(
            "fvec", "rawPrediction", "probability")
    elif isinstance(model, KNNModel):
        out = out.withColumnRenamed("vote_share", "score")
    elif "margin" in out.columns:
        out = out.withColumnRenamed("margin", "score")
    return out


SCORE_KIND = {"NB": "probability", "lr": "probability", "rf": "probability", "knn": "vote_share",
              "svc": "margin", "onesvm": "margin"}

LOADERS = {"NB": PipelineModel, "lr": L1LogisticModel, "rf": PipelineModel, "knn": KNNModel,
           "svc": KernelSVCModel, "onesvm": OneClassKernelSVMModel}


def save_model(model, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(name: str, path: str):
    return LOADERS[name].load(path)
