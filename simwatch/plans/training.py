"""Labelled panels, label cleaning, training, saving and scoring jobs.

The training week's flagged panel (label 1) and normal panel (label 0) form
the labelled rows.  About 40% of flagged cards are held out first; Gaussian
naive Bayes fitted on the remaining flagged rows and all normal rows then
keeps only the normal rows it also predicts normal (the normal cohort is
merely "not on the watchlist" and hides diverted cards).  The six models are
fitted on the cleaned rows and evaluated on the held-out flagged cards, where
the share predicted flagged is the detection rate (recall).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from simwatch.models import suite
from simwatch.models.l1_logistic import L1Logistic
from simwatch.models.scaling import PopulationStandardScaler
from simwatch.operators import cohorts as co
from simwatch.operators import features as fe
from simwatch.operators.panel import PANEL_DAYS, panel_columns, row_tasks, sliding_panels, stored_panel, weekly_panel
from simwatch.operators.sampling import cap_rows, shuffle_rows as shuffle_op
from simwatch.plans.feeds import read_typed_feeds
from simwatch.plans.profiles import (CAP_SEED, LAST_WINDOW_START, NORMAL_PANEL_CAP, SCORING_WEEK,
                                     TRAINING_WEEK, both_profiles, cohort_panels)
from simwatch.session import run_dir, shared_dir
from simwatch.sinks import files as sink
from simwatch.sources.layouts import MEASURES

CLASS_CAP = 50_000
SHUFFLE_SEED = 0
HOLDOUT_FRACTION = 0.4
HOLDOUT_SEED = 4


def week_panels(spark: SparkSession, root: str, start=TRAINING_WEEK) -> DataFrame:
    """Both cohorts' uncapped panels of one week from a single aggregation, checkpointed
    in the shared folder so that later stages do not replay the profile plan."""
    shared_dir(spark)
    profiles = both_profiles(read_typed_feeds(spark, root))
    return stored_panel(weekly_panel(profiles, start))


def labelled_panels(spark: SparkSession, root: str, start=TRAINING_WEEK, capped_normal: bool = True):
    """(flagged labelled rows, normal labelled rows) of the week starting ``start``."""
    return labelled_cohorts(week_panels(spark, root, start), capped_normal)


def labelled_cohorts(panels: DataFrame, capped_normal: bool = True) -> tuple[DataFrame, DataFrame]:
    """(flagged labelled rows, normal labelled rows) of one week's panels."""
    flagged_panel = panels.where(F.col("cohort") == co.FLAGGED).drop("cohort")
    normal_panel = panels.where(F.col("cohort") == co.NORMAL).drop("cohort")
    if capped_normal:
        normal_panel = cap_rows(normal_panel, NORMAL_PANEL_CAP, CAP_SEED, salt="normal-panel")
    return fe.labelled(flagged_panel, fe.FLAGGED_LABEL), fe.labelled(normal_panel, fe.NORMAL_LABEL)


def flagged_rows(spark: SparkSession, root: str, start=TRAINING_WEEK) -> DataFrame:
    """Flagged labelled rows of one week; the normal cohort's panel is not built."""
    profiles = both_profiles(read_typed_feeds(spark, root)).where(F.col("cohort") == co.FLAGGED)
    shared_dir(spark)
    return fe.labelled(stored_panel(weekly_panel(profiles, start).drop("cohort")), fe.FLAGGED_LABEL)


def union_labelled_cohorts(spark: SparkSession, root: str) -> DataFrame:
    flagged, normal = labelled_panels(spark, root)
    return flagged.unionByName(normal)


def cap_rows_per_class(spark: SparkSession, root: str) -> DataFrame:
    return cap_rows(union_labelled_cohorts(spark, root), CLASS_CAP, by=("label",), salt="class-cap")


def shuffle_rows(spark: SparkSession, root: str) -> DataFrame:
    return shuffle_op(union_labelled_cohorts(spark, root), SHUFFLE_SEED)


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    return fe.holdout_split(flagged_rows(spark, root), HOLDOUT_FRACTION, HOLDOUT_SEED)


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    rows = union_labelled_cohorts(spark, root)
    model = PopulationStandardScaler(inputCol="features", outputCol="scaled").fit(rows)
    return model.transform(rows).select("iccid", "label", "scaled")


def called_normal(flagged_train: DataFrame, normal: DataFrame) -> DataFrame:
    """Normal rows that naive Bayes, fitted on training-side rows of both cohorts, predicts normal."""
    nb = suite.naive_bayes().fit(flagged_train.select("iccid", "features", "label").unionByName(normal))
    return nb.transform(normal).where(F.col("prediction") == 0.0).select("iccid", "features", "label")


def reliable_normal_rows(flagged_train: DataFrame, normal: DataFrame) -> DataFrame:
    """As ``called_normal``, but an error if no row is left to train on."""
    kept = called_normal(flagged_train, normal)
    if kept.isEmpty():
        raise ValueError("label cleaning kept no normal rows; the panels are too small to train on")
    return kept


def reliable_normals(spark: SparkSession, root: str) -> DataFrame:
    flagged, normal = labelled_panels(spark, root)
    split = fe.holdout_split(flagged, HOLDOUT_FRACTION, HOLDOUT_SEED)
    return reliable_normal_rows(split.where(F.col("side") == "train").drop("side"), normal)


def training_set(flagged: DataFrame, normal: DataFrame) -> DataFrame:
    """Rows with ``split``: training flagged cards and reliable normals, held-out flagged cards."""
    split = fe.holdout_split(flagged, HOLDOUT_FRACTION, HOLDOUT_SEED)
    train_flagged = split.where(F.col("side") == "train").drop("side")
    normals = reliable_normal_rows(train_flagged, normal)
    return (train_flagged.withColumn("split", F.lit("train"))
            .unionByName(normals.withColumn("split", F.lit("train")))
            .unionByName(split.where(F.col("side") == "test").drop("side").withColumn("split", F.lit("test"))))


def build_training_set(spark: SparkSession, root: str) -> DataFrame:
    return training_set(*labelled_panels(spark, root))


@dataclass
class Prepared:
    train: DataFrame
    test: DataFrame
    labelled: DataFrame


def prepare(spark: SparkSession, root: str) -> Prepared:
    """Checkpointed training set (lineage cut in the shared folder) and its parts."""
    return prepared_rows(*labelled_panels(spark, root))


def stored_for_fits(rows: DataFrame, tasks: int) -> DataFrame:
    """Training rows, checkpointed in partitions that suit iterative fits.

    Few rows are dealt by card, where adaptive execution joins near-empty partitions.  Many are
    spread over ``tasks`` by their features too, as a single card may have most of them.
    """
    return (rows.repartition("iccid") if tasks == 1 else rows.repartition(tasks, "iccid", "features")).checkpoint()


def prepared_rows(flagged: DataFrame, normal: DataFrame) -> Prepared:
    shared_dir(flagged.sparkSession)
    ts = stored_for_fits(training_set(flagged, normal), row_tasks(flagged.unionByName(normal)))
    return Prepared(ts.where(F.col("split") == "train").drop("split"),
                    ts.where(F.col("split") == "test").drop("split"),
                    flagged.unionByName(normal))


def _predictions(model, rows: DataFrame) -> DataFrame:
    return suite.predict(model, rows).select("iccid", "label", "prediction")


def _single_model(spark: SparkSession, root: str, name: str) -> DataFrame:
    p = prepare(spark, root)
    return _predictions(suite.fit_model(name, p.train), p.test)


def gaussian_nb(spark: SparkSession, root: str) -> DataFrame:
    """Naive Bayes fitted on the training rows, applied to every labelled panel row."""
    p = prepare(spark, root)
    model = suite.fit_model("NB", p.train)
    return suite.predict(model, p.labelled).select(
        "iccid", "label", "prediction", F.col("score").alias("probability"))


def knn_classify(spark: SparkSession, root: str) -> DataFrame:
    p = prepare(spark, root)
    model = suite.fit_model("knn", p.train)
    return suite.predict(model, p.test).select("iccid", "label", "prediction",
                                                F.col("score").alias("vote_share"))


def l1_logistic(spark: SparkSession, root: str) -> DataFrame:
    return _single_model(spark, root, "lr")


def random_forest(spark: SparkSession, root: str) -> DataFrame:
    return _single_model(spark, root, "rf")


def rbf_svc(spark: SparkSession, root: str) -> DataFrame:
    return _single_model(spark, root, "svc")


def one_class_svm(spark: SparkSession, root: str) -> DataFrame:
    return _single_model(spark, root, "onesvm")


def decision_tree(spark: SparkSession, root: str) -> DataFrame:
    p = prepare(spark, root)
    return _predictions(suite.decision_tree().fit(p.train), p.test)


def _every_model(spark: SparkSession, per_model: DataFrame, names=suite.MODEL_NAMES) -> DataFrame:
    """One row per model name, also for models with no scored rows."""
    models = spark.createDataFrame([(n,) for n in names], "model string")
    return models.join(per_model, "model", "left")


def detection_counts(predictions: DataFrame) -> DataFrame:
    """Per model: share of rows predicted equal to their label (null without rows),
    true positives and false negatives."""
    per = predictions.groupBy("model").agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("detection_rate"),
        F.sum(((F.col("label") == 1.0) & (F.col("prediction") == 1.0)).cast("long")).alias("true_pos"),
        F.sum(((F.col("label") == 1.0) & (F.col("prediction") == 0.0)).cast("long")).alias("false_neg"))
    return _every_model(predictions.sparkSession, per).select(
        "model", "detection_rate", F.coalesce("true_pos", F.lit(0)).alias("true_pos"),
        F.coalesce("false_neg", F.lit(0)).alias("false_neg"))


def _suite_predictions(models: dict, rows: DataFrame) -> DataFrame:
    out = None
    for name, model in models.items():
        p = _predictions(model, rows).withColumn("model", F.lit(name))
        out = p if out is None else out.unionByName(p)
    return out


def detection_rate(spark: SparkSession, root: str) -> DataFrame:
    p = prepare(spark, root)
    return detection_counts(_suite_predictions(suite.fit_suite(p.train), p.test))


def inlier_rate(spark: SparkSession, root: str) -> DataFrame:
    p = prepare(spark, root)
    pred = _predictions(suite.fit_model("onesvm", p.train), p.test)
    return pred.agg(F.avg((F.col("prediction") == 1.0).cast("double")).alias("inlier_rate"),
                    F.count(F.lit(1)).alias("rows"))


def report_rows(predictions: DataFrame) -> DataFrame:
    """Score report rows: detection rate (share predicted flagged) and held-out row count per model."""
    per = predictions.groupBy("model").agg(
        F.avg((F.col("prediction") == 1.0).cast("double")).alias("detection_rate"),
        F.count(F.lit(1)).cast("double").alias("held_out_rows"))
    per = _every_model(predictions.sparkSession, per).select(
        "model", "detection_rate", F.coalesce("held_out_rows", F.lit(0.0)).alias("held_out_rows"))
    return per.unpivot(["model"], ["detection_rate", "held_out_rows"], "metric", "value")


def train_and_save(spark: SparkSession, root: str, models_dir: str) -> DataFrame:
    """Fit the six models on the training week, save them and write the score report."""
    return fit_and_save(prepare(spark, root), models_dir)


def fit_and_save(p: Prepared, models_dir: str) -> DataFrame:
    """Fit the six models, save each by name under ``models_dir``, write the score report."""
    spark = p.train.sparkSession
    models = suite.fit_suite(p.train)
    for name, model in models.items():
        suite.save_model(model, f"{models_dir}/{name}")
    report = report_rows(_suite_predictions(models, p.test))
    report.write.mode("overwrite").parquet(f"{models_dir}/_report")
    return spark.read.parquet(f"{models_dir}/_report")


def train_model_suite(spark: SparkSession, root: str) -> DataFrame:
    return train_and_save(spark, root, run_dir(spark, "models"))


def load_suite(models_dir: str) -> dict[str, object]:
    return {name: suite.load_model(name, f"{models_dir}/{name}") for name in suite.MODEL_NAMES}


def save_and_load_models(spark: SparkSession, root: str) -> DataFrame:
    """Predictions on every labelled row before saving and after reloading each model."""
    p = prepare(spark, root)
    models_dir = run_dir(spark, "models")
    models = suite.fit_suite(p.train)
    out = None
    for name, model in models.items():
        before = suite.predict(model, p.labelled).select(
            "iccid", "features", "label", F.col("prediction").alias("prediction_before")).checkpoint()
        suite.save_model(model, f"{models_dir}/{name}")
        again = suite.load_model(name, f"{models_dir}/{name}")
        both = suite.predict(again, before).select(
            F.lit(name).alias("model"), "iccid", "prediction_before", F.col("prediction").alias("prediction_after"))
        out = both if out is None else out.unionByName(both)
    return out


def score_panel(models: dict, rows: DataFrame) -> DataFrame:
    """Per model: share of rows predicted flagged and rows scored (null rate for no rows)."""
    out = None
    for name in suite.MODEL_NAMES:
        pred = _predictions(models[name], rows).withColumn("model", F.lit(name))
        out = pred if out is None else out.unionByName(pred)
    agg = out.groupBy("model").agg(F.avg((F.col("prediction") == 1.0).cast("double")).alias("detection_rate"),
                                   F.count(F.lit(1)).alias("rows"))
    return _every_model(rows.sparkSession, agg).select(
        "model", "detection_rate", F.coalesce(F.col("rows"), F.lit(0)).alias("rows"))


def score_saved_models(spark: SparkSession, root: str) -> DataFrame:
    """Train and save the suite, reload it by name, score the next week's flagged panel."""
    models_dir = run_dir(spark, "models")
    train_and_save(spark, root, models_dir)
    models = load_suite(models_dir)
    return score_panel(models, flagged_rows(spark, root, SCORING_WEEK))


def diversion_probability(spark: SparkSession, root: str) -> DataFrame:
    """Each saved model's flagged score for every card row of the next week's panels."""
    models_dir = run_dir(spark, "models")
    train_and_save(spark, root, models_dir)
    models = load_suite(models_dir)
    flagged, normal = labelled_panels(spark, root, SCORING_WEEK, capped_normal=False)
    rows = flagged.unionByName(normal)
    out = None
    for name in suite.MODEL_NAMES:
        s = suite.predict(models[name], rows).select(
            F.lit(name).alias("model"), "iccid", F.col("score").cast("double").alias("score"),
            F.lit(suite.SCORE_KIND[name]).alias("score_kind"))
        out = s if out is None else out.unionByName(s)
    return out


def suspicious_normal_cards(spark: SparkSession, root: str, top: int = 100) -> DataFrame:
    """Normal cards of the next week ranked by the saved naive Bayes model's best probability."""
    models_dir = run_dir(spark, "models")
    suite.save_model(suite.fit_model("NB", prepare(spark, root).train), f"{models_dir}/NB")
    nb = suite.load_model("NB", f"{models_dir}/NB")
    _, normal = labelled_panels(spark, root, SCORING_WEEK, capped_normal=False)
    per_card = (suite.predict(nb, normal).groupBy("iccid").agg(F.max("score").alias("probability")))
    top_rows = per_card.orderBy(F.col("probability").desc(), "iccid").limit(top)
    w = Window.orderBy(F.col("probability").desc(), "iccid")
    return top_rows.select(F.row_number().over(w).cast("int").alias("rank"), "iccid", "probability")


PRESETS = {
    2: {"lr_C": 0.001, "tree_min_leaf": 1},
    3: {"lr_C": 100.0, "tree_min_leaf": 2},
}
PRESET_FOREST_SEED = 531


def model_presets(spark: SparkSession, root: str) -> DataFrame:
    """Detection rate per (preset, model) for the alternative line-ups, all fitted concurrently."""
    p = prepare(spark, root)
    line_ups = {}
    for preset, cfg in PRESETS.items():
        line_ups[(preset, "lr")] = L1Logistic(C=cfg["lr_C"])
        line_ups[(preset, "tree")] = suite.decision_tree(min_leaf=cfg["tree_min_leaf"])
        line_ups[(preset, "rf")] = suite.random_forest(10, "4", PRESET_FOREST_SEED)
        line_ups[(preset, "rf30")] = suite.random_forest(30, "sqrt", PRESET_FOREST_SEED)
    fitted = suite.fit_all({key: (lambda est=est: est.fit(suite.fixed_layout(p.train))) for key, est in line_ups.items()})
    out = None
    for (preset, name), model in fitted.items():
        pred = model.transform(p.test)
        rate = pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("detection_rate"))
        row = rate.select(F.lit(preset).alias("preset"), F.lit(name).alias("model"), "detection_rate")
        out = row if out is None else out.unionByName(row)
    return out


def load_labelled_features(spark: SparkSession, root: str) -> DataFrame:
    """Write both panels as CSV, then read them back as labelled feature rows."""
    panels = cohort_panels(both_profiles(read_typed_feeds(spark, root)))
    base = run_dir(spark, "panel-csv")
    text_schema = StructType([StructField(c, StringType()) for c in panel_columns()])
    out = None
    for cohort, label in ((co.FLAGGED, fe.FLAGGED_LABEL), (co.NORMAL, fe.NORMAL_LABEL)):
        sink.write_panel_csv(panels[cohort], f"{base}/{cohort}", single_file=True)
        text = spark.read.options(**sink.PANEL_CSV).schema(text_schema).csv(f"{base}/{cohort}")
        rows = fe.labelled_from_csv(text, label)
        out = rows if out is None else out.unionByName(rows)
    return out


def _trained_suite(spark: SparkSession, root: str) -> dict[str, object]:
    """Fit and save the six models, then reload them from their saved files."""
    models_dir = run_dir(spark, "models")
    train_and_save(spark, root, models_dir)
    return load_suite(models_dir)


def window_detection_rates(models: dict, windows: DataFrame, window_starts: list) -> DataFrame:
    """Per (window_start, model): share of a window's flagged panel rows each model
    predicts flagged, and the rows scored; windows without flagged rows report a
    null rate and 0 rows.

    ``windows`` are labelled rows carrying ``window_start``; every window is
    scored in the same pass, so each model reads the rows once.
    """
    out = None
    for name in suite.MODEL_NAMES:
        pred = suite.predict(models[name], windows).select(
            "window_start", F.lit(name).alias("model"), "prediction")
        out = pred if out is None else out.unionByName(pred)
    per = out.groupBy("window_start", "model").agg(
        F.avg((F.col("prediction") == 1.0).cast("double")).alias("detection_rate"),
        F.count(F.lit(1)).alias("rows"))
    grid = windows.sparkSession.createDataFrame(
        [(w, n) for w in window_starts for n in suite.MODEL_NAMES], "window_start date, model string")
    return grid.join(per, ["window_start", "model"], "left").select(
        "window_start", "model", "detection_rate", F.coalesce("rows", F.lit(0)).alias("rows"),
        (F.col("window_start") == F.lit(TRAINING_WEEK)).alias("training_week"))


def cohort_weekly_recall_trend(spark: SparkSession, root: str) -> DataFrame:
    """Detection rate of the saved suite on the flagged panel of every seven-day window.

    The suite is trained on the first week, saved and reloaded, then applied
    to the flagged cards of each sliding window of the span.  The first
    window contains the training rows (``training_week`` is true there), so
    its rate is optimistic; a rate that falls on later windows means diverted
    cards changed behaviour and the models are due for retraining.
    """
    models = _trained_suite(spark, root)
    profiles = both_profiles(read_typed_feeds(spark, root))
    panels = sliding_panels(profiles, TRAINING_WEEK, LAST_WINDOW_START)
    flagged = panels.where(F.col("cohort") == co.FLAGGED)
    rows = stored_panel(flagged.select("window_start", "iccid", fe.features_of(flagged).alias("features"),
                                       F.lit(fe.FLAGGED_LABEL).alias("label")))
    starts = [TRAINING_WEEK + dt.timedelta(days=i) for i in range((LAST_WINDOW_START - TRAINING_WEEK).days + 1)]
    return window_detection_rates(models, rows, starts)


DIVERSION_THRESHOLD = 0.5


def account_card_shares(card_scores: DataFrame, card_accounts: DataFrame,
                        threshold: float = DIVERSION_THRESHOLD) -> DataFrame:
    """Per (cohort, account): scored cards, cards scored above ``threshold`` and their share.

    ``card_scores`` has one ``(cohort, iccid, probability)`` row per card;
    ``card_accounts`` the distinct ``(cohort, iccid, account_id)`` pairs, so a
    card seen under two accounts counts for both.
    """
    joined = card_accounts.join(card_scores, ["cohort", "iccid"])
    per = joined.groupBy("cohort", "account_id").agg(
        F.count(F.lit(1)).alias("cards"),
        F.sum((F.col("probability") > threshold).cast("long")).alias("cards_above"))
    return per.withColumn("share", F.col("cards_above") / F.col("cards"))


def account_diversion_share(spark: SparkSession, root: str) -> DataFrame:
    """Per account of the scoring week, the share of its cards the naive Bayes
    model scores above 0.5, for both cohorts.

    Only cards active on all seven days have a panel row and so a score; a
    card's probability is the highest over its panel rows.  A normal account
    with a high share is a lead for the watchlist; a flagged account with a
    low share shows where the model misses.
    """
    nb = suite.fit_model("NB", prepare(spark, root).train)
    profiles = both_profiles(read_typed_feeds(spark, root))
    start = F.lit(SCORING_WEEK).cast("date")
    week = profiles.where((F.col("day") >= start) & (F.col("day") < F.date_add(start, PANEL_DAYS)))
    # The week's profile rows feed both the panel and the card-to-account pairs,
    # so they are written once to the shared folder instead of rebuilt twice.
    week = week.select("cohort", "day", "iccid", "account_id", "data_plan_id", "data_zone_id",
                       "customer_name", *MEASURES).checkpoint()
    panel = stored_panel(weekly_panel(week, SCORING_WEEK))
    rows = panel.select("cohort", "iccid", fe.features_of(panel).alias("features"),
                        F.lit(fe.FLAGGED_LABEL).alias("label"))
    scores = (suite.predict(nb, rows).groupBy("cohort", "iccid")
              .agg(F.max("score").cast("double").alias("probability")))
    pairs = week.select("cohort", "iccid", "account_id").where(F.col("account_id").isNotNull()).distinct()
    return account_card_shares(scores, pairs).select(
        "cohort", "account_id", "cards", "cards_above", "share")


FOLDS = 3
FOLD_SEED = 11


def with_fold(rows: DataFrame, folds: int = FOLDS, seed: int = FOLD_SEED) -> DataFrame:
    """Add ``fold``, which depends on the card alone, so all rows of a card share it."""
    return rows.withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), "iccid"), F.lit(folds)).cast("int"))


def fold_predictions(rows: DataFrame, fold: int) -> DataFrame | None:
    """``model, label, prediction`` for a fold's rows, by the suite fitted on all other folds.

    Labels are cleaned and features scaled on those other folds only.  None if they lack a class.
    """
    columns = ("iccid", "features", "label")
    others, own = rows.where(F.col("fold") != fold).select(*columns), rows.where(F.col("fold") == fold).select(*columns)
    flagged, normal = (others.where(F.col("label") == label) for label in (fe.FLAGGED_LABEL, fe.NORMAL_LABEL))
    if flagged.isEmpty() or normal.isEmpty():
        return None
    train = stored_for_fits(flagged.unionByName(called_normal(flagged, normal)), row_tasks(others))
    if train.where(F.col("label") == fe.NORMAL_LABEL).isEmpty():
        return None
    return _suite_predictions(suite.fit_suite(train), own).select("model", "label", "prediction")


def fold_rates(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Detection and false-alarm rate of every model over labelled rows, each judged by models that never saw its card."""
    shared_dir(rows.sparkSession)
    rows = with_fold(rows, folds).checkpoint()
    flagged = F.col("label") == fe.FLAGGED_LABEL
    judged = [fold_predictions(rows, fold) for fold in range(folds)]
    if any(found is None for found in judged):
        counts = rows.agg(F.count_if(flagged), F.count_if(~flagged)).first()
        return rows.sparkSession.createDataFrame(
            [(name, *counts, None, None) for name in suite.MODEL_NAMES],
            "model string, flagged_rows long, normal_rows long, detection_rate double, false_alarm_rate double")
    called = (F.col("prediction") == 1.0).cast("double")
    return reduce(DataFrame.unionByName, judged).groupBy("model").agg(
        F.count_if(flagged).alias("flagged_rows"), F.count_if(~flagged).alias("normal_rows"),
        F.avg(F.when(flagged, called)).alias("detection_rate"), F.avg(F.when(~flagged, called)).alias("false_alarm_rate"))


def cross_validated_detection(spark: SparkSession, root: str) -> DataFrame:
    """Detection and false-alarm rates of the six models over the training week, three-fold by card."""
    flagged, normal = labelled_panels(spark, root, capped_normal=False)
    return fold_rates(flagged.unionByName(normal))
