"""Approximate monitors against exact answers, standardisation against NumPy,
and the per-card hold-out split, on the sf0.01 tables."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from compare import duckdb_rows
from local_spark import data_dir
from simwatch.operators import features as fe
from simwatch.plans import training
from simwatch.plans.reference_sql import shared_ctes


def _exact(sql_tail: str, root: str):
    return duckdb_rows(shared_ctes() + "\n" + sql_tail, root)


def test_standardize_matches_numpy(spark):
    root = data_dir("sf0.01")
    rows = training.union_labelled_cohorts(spark, root).collect()
    x = np.array([r["features"] for r in rows], dtype=float)
    mean, std = x.mean(axis=0), x.std(axis=0)
    z = np.where(std > 0, (x - mean) / np.where(std > 0, std, 1.0), 0.0)
    expected = sorted((r["iccid"], r["label"], tuple(np.round(z[i], 6))) for i, r in enumerate(rows))
    got = sorted((r["iccid"], r["label"], tuple(np.round(np.array(r["scaled"]), 6)))
                 for r in training.standardize_features(spark, root).collect())
    assert len(got) == len(expected)
    for (ei, el, ez), (gi, gl, gz) in zip(expected, got):
        assert (ei, el) == (gi, gl)
        assert np.allclose(ez, gz, atol=1e-6)


def test_holdout_side_depends_only_on_card(spark):
    root = data_dir("sf0.01")
    split = training.holdout_split(spark, root)
    rows = split.collect()
    assert rows and {r["label"] for r in rows} == {1.0} and {r["side"] for r in rows} <= {"train", "test"}
    sides = {}
    for r in rows:
        sides.setdefault(r["iccid"], set()).add(r["side"])
    assert all(len(s) == 1 for s in sides.values())
    # The same cards alone, in another order and partitioning, get the same sides.
    alone = spark.createDataFrame([(c, [0.0], 1.0) for c in sorted(sides, reverse=True)],
                                  "iccid string, features array<double>, label double").repartition(3)
    again = {r["iccid"]: r["side"] for r in fe.holdout_split(alone, training.HOLDOUT_FRACTION,
                                                              training.HOLDOUT_SEED).collect()}
    assert again == {c: next(iter(s)) for c, s in sides.items()}


def test_holdout_fraction_on_many_cards(spark):
    cards = spark.range(20000).select(F.format_string("8988%015d", "id").alias("iccid"),
                                      F.array(F.lit(0.0)).alias("features"), F.lit(1.0).alias("label"))
    sides = Counter(r["side"] for r in fe.holdout_split(cards, 0.4, 4).collect())
    assert abs(sides["test"] / 20000 - 0.4) <= 0.05
