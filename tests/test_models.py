"""Models: exact kNN against brute force, scaler against NumPy, kernel SVM laws, save and load."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from simwatch.models import suite
from simwatch.models.kernel_svm import KernelSVC, KernelSVCModel, OneClassKernelSVM, OneClassKernelSVMModel
from simwatch.models.knn import KNNClassifier, KNNModel, knn_vote
from simwatch.models.scaling import PopulationStandardScaler


def _data(spark, n=300, d=5, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 20, size=(n, d)).astype(float)
    y = (x[:, 0] + rng.normal(0, 3, n) > 10).astype(float)
    x[:, 0] += 5 * y  # planted signal
    rows = [(f"c{i}", [float(v) for v in x[i]], float(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "iccid string, features array<double>, label double"), x, y


@pytest.mark.parametrize("shared_rows", [90, 1000])
def test_knn_matches_brute_force(spark, shared_rows):
    train, x, y = _data(spark, 400, 4, 1)
    queries, q, _ = _data(spark, 60, 4, 2)
    k = 7
    got = {tuple(r["features"]): r["vote_share"] for r in knn_vote(train, queries, k, shared_rows).collect()}
    for row in q:
        d = np.sqrt(((x - row) ** 2).sum(axis=1))
        kth = np.sort(d)[k - 1]
        strictly = y[d < kth]
        tied = y[d == kth]
        need = k - len(strictly)
        lo = (strictly.sum() + np.sort(tied)[:need].sum()) / k
        hi = (strictly.sum() + np.sort(tied)[::-1][:need].sum()) / k
        assert lo - 1e-9 <= got[tuple(row)] <= hi + 1e-9


def test_knn_with_fewer_training_rows_than_k_uses_all(spark):
    train, _, y = _data(spark, 10, 3, 3)
    queries, _, _ = _data(spark, 5, 3, 4)
    shares = [r["vote_share"] for r in knn_vote(train, queries, 50).collect()]
    assert all(abs(s - y.mean()) < 1e-9 for s in shares)


def test_population_scaler(spark):
    df, x, _ = _data(spark, 100, 3, 5)
    df = df.withColumn("features", F.concat("features", F.array(F.lit(7.0))))  # a constant feature
    scaled = np.array([r["scaled"] for r in PopulationStandardScaler().fit(df).transform(df).orderBy("iccid").collect()])
    order = sorted(range(100), key=lambda i: f"c{i}")
    expect = (x[order] - x.mean(axis=0)) / x.std(axis=0)
    assert np.allclose(scaled[:, :3], expect)
    assert np.allclose(scaled[:, 3], 0.0)


def test_kernel_models_are_deterministic_and_survive_reload(spark, tmp_path):
    df, _, _ = _data(spark, 200, 4, 6)
    svc = KernelSVC(components=64).fit(df)
    a = [r["prediction"] for r in svc.transform(df).orderBy("iccid").collect()]
    b = [r["prediction"] for r in KernelSVC(components=64).fit(df).transform(df).orderBy("iccid").collect()]
    assert a == b and np.mean(a) > 0
    svc.write().overwrite().save(str(tmp_path / "svc"))
    c = [r["prediction"] for r in KernelSVCModel.load(str(tmp_path / "svc")).transform(df).orderBy("iccid").collect()]
    assert a == c
    flagged = df.where(F.col("label") == 1.0)
    one = OneClassKernelSVM(components=64).fit(flagged)
    share = one.transform(flagged).agg(F.avg("prediction")).first()[0]
    assert abs(share - 0.5) <= 0.1
    one.write().overwrite().save(str(tmp_path / "one"))
    again = OneClassKernelSVMModel.load(str(tmp_path / "one"))
    assert [r["prediction"] for r in one.transform(df).orderBy("iccid").collect()] == \
        [r["prediction"] for r in again.transform(df).orderBy("iccid").collect()]


def test_suite_models_save_and_reload(spark, tmp_path):
    df, _, _ = _data(spark, 200, 4, 7)
    for name in ("NB", "lr", "rf", "knn"):
        model = suite.fit_model(name, df)
        before = [r["prediction"] for r in suite.predict(model, df).orderBy("iccid").collect()]
        suite.save_model(model, str(tmp_path / name))
        again = suite.load_model(name, str(tmp_path / name))
        after = [r["prediction"] for r in suite.predict(again, df).orderBy("iccid").collect()]
        assert before == after, name
    nb = suite.predict(suite.fit_model("NB", df), df)
    assert nb.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0] > 0.8
    assert isinstance(KNNClassifier().fit(df), KNNModel)
