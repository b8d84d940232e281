"""Laws of the training and scoring jobs on the sf0.01 tables."""

from collections import Counter

from pyspark.sql import functions as F

from local_spark import data_dir
from simwatch.plans import training


def test_training_set_laws(spark):
    root = data_dir("sf0.01")
    ts = training.build_training_set(spark, root)
    rows = ts.collect()
    assert not [r for r in rows if r["split"] == "test" and r["label"] == 0.0]
    sides = {}
    for r in rows:
        if r["label"] == 1.0:
            sides.setdefault(r["iccid"], set()).add(r["split"])
    assert all(len(s) == 1 for s in sides.values())
    normals = Counter((r["iccid"], tuple(r["features"])) for r in training.union_labelled_cohorts(spark, root)
                      .where(F.col("label") == 0.0).collect())
    kept = Counter((r["iccid"], tuple(r["features"])) for r in rows if r["label"] == 0.0)
    assert kept and not (kept - normals)


def test_suite_report_and_scores(spark):
    root = data_dir("sf0.01")
    report = {(r["model"], r["metric"]): r["value"] for r in training.train_model_suite(spark, root).collect()}
    models = {m for m, _ in report}
    assert models == {"NB", "lr", "knn", "rf", "svc", "onesvm"}
    assert len({report[(m, "held_out_rows")] for m in models}) == 1
    assert all(0.0 <= report[(m, "detection_rate")] <= 1.0 for m in models)
    first = sorted(tuple(r) for r in training.score_saved_models(spark, root).collect())
    assert [r[0] for r in first] == sorted(models)
    assert all(r[1] is None or 0.0 <= r[1] <= 1.0 for r in first)


def test_account_card_shares_hand_case(spark):
    scores = spark.createDataFrame(
        [("normal", "c1", 0.9), ("normal", "c2", 0.5), ("normal", "c3", 0.2), ("flagged", "c1", 0.1)],
        "cohort string, iccid string, probability double")
    # c1 is under two normal accounts and also, with its own score, in the flagged cohort;
    # c2 sits exactly on the threshold, which does not count as above it; c9 has no score.
    pairs = spark.createDataFrame(
        [("normal", "c1", "a1"), ("normal", "c1", "a2"), ("normal", "c2", "a1"), ("normal", "c3", "a2"),
         ("flagged", "c1", "a3"), ("normal", "c9", "a4")],
        "cohort string, iccid string, account_id string")
    got = {(r["cohort"], r["account_id"]): (r["cards"], r["cards_above"], r["share"])
           for r in training.account_card_shares(scores, pairs, 0.5).collect()}
    assert got == {("normal", "a1"): (2, 1, 0.5), ("normal", "a2"): (2, 1, 0.5), ("flagged", "a3"): (1, 0, 0.0)}


def test_account_diversion_share_laws(spark):
    root = data_dir("sf0.01")
    rows = training.account_diversion_share(spark, root).collect()
    assert rows and len({(r["cohort"], r["account_id"]) for r in rows}) == len(rows)
    assert all(0 <= r["cards_above"] <= r["cards"] and r["share"] == r["cards_above"] / r["cards"] for r in rows)
    assert {r["cohort"] for r in rows} <= {"flagged", "normal"}


def test_recall_trend_covers_every_window(spark):
    root = data_dir("sf0.01")
    rows = training.cohort_weekly_recall_trend(spark, root).collect()
    windows = {r["window_start"] for r in rows}
    assert len(windows) == 8 and len(rows) == 8 * 6
    flagged = Counter(r["window_start"] for r in training.sliding_panels(
        training.both_profiles(training.read_typed_feeds(spark, root)),
        training.TRAINING_WEEK, training.LAST_WINDOW_START).where(F.col("cohort") == "flagged")
        .select("window_start").collect())
    for r in rows:
        assert r["rows"] == flagged.get(r["window_start"], 0)
        assert r["detection_rate"] is None or 0.0 <= r["detection_rate"] <= 1.0
        assert r["training_week"] == (r["window_start"] == training.TRAINING_WEEK)
