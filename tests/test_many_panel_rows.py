"""A card with several profile rows on each day has very many panel rows; no task or search may suffer from it."""

import itertools

import numpy as np

from simwatch.models.knn import TrainingPart
from simwatch.operators import panel


def test_neighbours_within_one_card_are_found_by_few_comparisons():
    """Made-up card with two accounts of different volume and two message counts on each of seven days."""
    days = itertools.product([(v, n) for v in (1e4, 3e6) for n in (0.0, 1.0)], repeat=7)
    features = np.array([[number for day in days_of_row for number in day] for days_of_row in days])
    keys, k = np.random.default_rng(5).permutation(len(features)), 20
    queries = features[::50]
    found = np.full((len(queries), k), np.inf), np.full((len(queries), k), 2 ** 63 - 1), np.zeros((len(queries), k))
    compared = TrainingPart(features, keys, keys % 2.0).improve(queries, *found)
    away = np.array([((features - query) ** 2).sum(1) for query in queries])
    assert (found[1] == np.array([keys[np.lexsort((keys, row))[:k]] for row in away])).all()
    assert compared < 0.06 * len(queries) * len(features)


def test_rows_of_one_card_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(panel, "ROWS_PER_TASK", 100)
    one_task = spark.range(0, 1000, 1, 1).selectExpr("'card' AS iccid", "id AS d1_data_total")
    stored = panel.stored_panel(one_task)
    sizes = stored.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(sizes) == 1000 and len(sizes) == 10 and max(sizes) < 200
    assert sorted(r.d1_data_total for r in stored.collect()) == list(range(1000))
