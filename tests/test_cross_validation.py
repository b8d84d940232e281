"""Every labelled card is judged once by each model, and never by one that saw it."""

import numpy as np

from simwatch.models import suite
from simwatch.plans import training

SCHEMA = "iccid string, features array<double>, label double"


def labelled_cards(spark):
    """Made-up cards with two rows each; every fifth is in both cohorts."""
    draw = np.random.default_rng(5)
    rows = [(f"c{k}", draw.normal(4 * label, 1, 3).tolist(), float(label)) for k in range(90) for label in ((0, 1) if k % 5 == 0 else (k % 2,) * 2)]
    return spark.createDataFrame(rows, SCHEMA)


def test_no_card_is_judged_by_a_model_that_saw_it(spark, monkeypatch):
    rows, trained, judged = labelled_cards(spark), [], []
    predict = training._suite_predictions

    def fit(train):
        trained.append({r.iccid for r in train.collect()})
        return {name: suite.naive_bayes().fit(train) for name in suite.MODEL_NAMES}

    def note(models, own):
        judged.append([r.iccid for r in own.collect()])
        return predict(models, own)

    monkeypatch.setattr(suite, "fit_suite", fit)
    monkeypatch.setattr(training, "_suite_predictions", note)
    found = training.fold_rates(rows).collect()
    assert len(trained) == len(judged) == 3 and all(seen and not seen & set(own) for seen, own in zip(trained, judged))
    assert sorted(sum(judged, [])) == sorted(r.iccid for r in rows.collect())
    flagged = rows.where("label = 1").count()
    assert {(r.model, r.flagged_rows, r.normal_rows) for r in found} == {(name, flagged, rows.count() - flagged) for name in suite.MODEL_NAMES}
    assert all(r.detection_rate > 0.9 and r.false_alarm_rate < 0.1 for r in found)


def test_rates_are_null_without_both_classes(spark):
    for rows in (labelled_cards(spark).where("label = 0"), spark.createDataFrame([], SCHEMA)):
        found = training.fold_rates(rows).collect()
        assert [tuple(r) for r in found] == [(name, 0, rows.count(), None, None) for name in suite.MODEL_NAMES]
