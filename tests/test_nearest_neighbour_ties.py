"""Nearest rows are exact, ties are settled by key, and far groups are skipped."""

import numpy as np
import pytest

from simwatch.models import knn
from simwatch.models.knn import TrainingPart


def direct(queries, features, keys, k):
    """Keys of each query's nearest rows, by computing every distance."""
    away = ((queries[:, None] - features[None]) ** 2).sum(2)
    return np.array([keys[np.lexsort((keys, row))[:k]] for row in away])


@pytest.mark.parametrize("spread", [1, 1000])
def test_nearest_rows_with_ties(spread):
    """Made-up whole-numbered rows around a few places, so that many distances are equal."""
    draw = np.random.default_rng(6)
    places = draw.integers(0, 5, (12, 4)) * spread
    features = (places[draw.integers(0, 12, 3000)] + draw.integers(0, 3, (3000, 4))).astype(float)
    queries = (places[draw.integers(0, 12, 200)] + draw.integers(0, 3, (200, 4))).astype(float)
    keys, k = draw.permutation(3000), 20
    found = np.full((200, k), np.inf), np.full((200, k), 2 ** 63 - 1), np.zeros((200, k))
    compared = 0
    for part in (slice(0, 1000), slice(1000, 3000)):
        compared += TrainingPart(features[part], keys[part], keys[part] % 2.0).improve(queries, *found)
    assert (found[1] == direct(queries, features, keys, k)).all()
    assert (found[2] == found[1] % 2).all()
    if spread == 1000:
        assert compared < 0.3 * queries.shape[0] * features.shape[0]


def test_few_rows_are_measured_exactly(monkeypatch):
    """Most rows are ruled out by a bound, although all lie so close together that no group can be skipped."""
    draw = np.random.default_rng(8)
    features, queries, keys, k = draw.normal(5e6, 1e6, (4000, 20)), draw.normal(5e6, 1e6, (300, 20)), draw.permutation(4000), 10
    measured, measure = [], knn.squared_distances
    monkeypatch.setattr(knn, "squared_distances", lambda a, b: measured.append(measure(a, b)) or measured[-1])
    found = np.full((300, k), np.inf), np.full((300, k), 2 ** 63 - 1), np.zeros((300, k))
    TrainingPart(features, keys, keys % 2.0).improve(queries, *found)
    assert (found[1] == direct(queries, features, keys, k)).all()
    assert sum(distances.size for distances in measured) < 0.2 * len(queries) * len(features)
