"""The L1 logistic fit reaches the least objective, also where measures are large and add up to each other."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from local_spark import data_dir
from simwatch.models.l1_logistic import MAX_STEPS, L1Logistic, L1LogisticModel, newton_direction
from simwatch.plans import training


def objective(model, x, y, C):
    weights = np.array(model.getOrDefault(model.coefficients))
    margin = x @ weights + model.getOrDefault(model.intercept)
    return np.logaddexp(0, np.where(y == 1, -margin, margin)).sum() + abs(weights).sum() / C


@pytest.mark.parametrize("C", [0.05, 1.0, 100.0])
def test_reaches_the_objective_of_a_long_first_order_fit(spark, C):
    draw = np.random.default_rng(3)
    x = draw.normal(0, 1, (400, 6))
    y = (x[:, 0] - x[:, 1] + draw.normal(0, 1, 400) > 0).astype(float)
    df = spark.createDataFrame([(r.tolist(), float(v)) for r, v in zip(x, y)], "features array<double>, label double")
    model = L1Logistic(C=C).fit(df)
    slow = LogisticRegression(featuresCol="v", elasticNetParam=1.0, regParam=1 / (C * 400), tol=1e-9, maxIter=2000, standardization=False).fit(
        df.withColumn("v", array_to_vector("features")))
    least = L1LogisticModel()._set(coefficients=slow.coefficients.toArray().tolist(), intercept=float(slow.intercept))
    assert objective(model, x, y, C) <= objective(least, x, y, C) + 1e-4 * 400 * np.log(2)
    assert model.getOrDefault(model.steps) < 20


def test_direction_satisfies_the_conditions_of_a_minimum():
    draw = np.random.default_rng(4)
    for _ in range(50):
        half = draw.normal(0, 1, (8, 8))
        weights, gradient, penalty = draw.normal(0, 1, 8) * (draw.random(8) < 0.5), draw.normal(0, 3, 8), np.append(draw.uniform(0.1, 3, 7), 0.0)
        found = weights + newton_direction(weights, gradient, half @ half.T, penalty)
        slope = gradient + half @ half.T @ (found - weights)
        assert np.allclose(slope[found != 0], -(penalty * np.sign(found))[found != 0], atol=1e-4)
        assert (abs(slope[found == 0]) <= penalty[found == 0] + 1e-4).all()


def test_ends_early_on_usage_panels(spark):
    prepared = training.prepare(spark, data_dir("sf0.1"))
    model = L1Logistic().fit(prepared.train)
    assert model.getOrDefault(model.steps) < 30 < MAX_STEPS
    rows = [(r.prediction, r.label) for r in model.transform(prepared.train).collect()]
    assert np.mean([p == v for p, v in rows]) > 0.98
