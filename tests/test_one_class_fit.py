"""The one-class fit reaches the minimum of its objective in few passes over the rows."""

import numpy as np

from simwatch.models.kernel_svm import OneClassKernelSVM, one_class_weights


def test_weights_minimise_the_objective(spark):
    draw = np.random.default_rng(3)
    z = draw.normal(0.3, 0.4, (300, 12))
    weights = one_class_weights(spark.createDataFrame([(row.tolist(),) for row in z], "z array<double>"), 12, 0.5)

    def objective(w):
        return np.maximum(1 - z @ w, 0).mean() + 0.25 * (z.mean(0) ** 2).sum() * w @ w

    least = objective(weights)
    assert least < objective(np.zeros(12))
    for size in (1e-3, 1e-2, 1e-1):
        assert all(objective(weights + size * draw.normal(size=12)) > least for _ in range(200))


def test_fit_takes_few_jobs(spark):
    draw = np.random.default_rng(4)
    rows = spark.createDataFrame([(row.tolist(),) for row in draw.lognormal(3, 2, (400, 10))], "features array<double>")
    spark.sparkContext.setJobGroup("one-class-fit", "one-class fit")
    OneClassKernelSVM().fit(rows)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("one-class-fit")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) < 150
