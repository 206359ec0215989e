"""Queries that train, tune, apply and stress-test the supervised detectors."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from txnsentry.detectors.classifiers import (
    Cascade,
    HoldOut,
    RandomForest,
    fit_startup_forest,
)
from txnsentry.detectors.fences import Fences
from txnsentry.detectors.isolation import IsolationForest
from txnsentry.jobs import drift, fit, score, studies, train
from txnsentry.operators.cleaning import filter_finite, keep_trainable
from txnsentry.operators.frames import union_with_source
from txnsentry.operators.sampling import TEST
from txnsentry.schema import BATCH, ID, LABEL, MEASURES, SCORE, PREDICTION
from txnsentry.session import run_concurrently
from txnsentry.sources.tables import read_feed, read_history
from txnsentry.workspace import new_scratch_path


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on the training split and score all trainable historical transactions."""
    return train.train_logistic(
        spark, read_history(spark, data_dir), new_scratch_path(spark, "reports")
    )


def random_forest_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the start-up random forest on the training split and score all trainable historical transactions."""
    return train.train_forest(
        spark, read_history(spark, data_dir), new_scratch_path(spark, "reports")
    )


def random_forest_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored feed with the start-up random forest, using the scaling fitted during training."""
    forest = fit_startup_forest(read_history(spark, data_dir))
    return forest.score(filter_finite(read_feed(spark, data_dir))).select(
        ID, BATCH, LABEL, SCORE, PREDICTION
    )


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated ROC AUC of 27 forest configurations. The best one is refitted and evaluated."""
    return train.search_forests(
        spark, read_history(spark, data_dir), new_scratch_path(spark, "reports")
    )


def best_hyperparameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best forest hyperparameters with their cross-validated ROC AUC and hold-out ``test_auc``."""
    report_dir = new_scratch_path(spark, "reports")
    cv_results_df = train.search_forests(
        spark, read_history(spark, data_dir), report_dir
    )
    test_metrics = (
        spark.read.parquet(f"{report_dir}/{train.QUALITY}")
        .filter(col("rows") == TEST)
        .first()
    )
    test_auc = lit(test_metrics["auc"]).cast("double").alias("test_auc")
    return cv_results_df.filter("is_best").select(
        "num_trees", "max_depth", "max_bins", "mean_auc", test_auc
    )


def iqr_forest_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score only the IQR outliers in the history with the start-up random forest."""
    history_df = read_history(spark, data_dir)
    return (
        Cascade.fit(history_df)
        .score(filter_finite(history_df))
        .select(ID, LABEL, SCORE, PREDICTION)
    )


def cascade_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frauds missed and false positives removed at each cascade stage on the feed."""
    return Cascade.fit(read_history(spark, data_dir)).confusion(
        keep_trainable(read_feed(spark, data_dir))
    )


def forest_shift_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the start-up forest's alerts with and without strong drift, using training and per-batch scaling."""
    return drift.forest_response(
        read_history(spark, data_dir), read_feed(spark, data_dir)
    )


def forest_retrain_on_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """On the latest 25% of batches, compare the start-up forest with one also trained on the earlier batches."""
    return drift.retraining_gain(
        read_history(spark, data_dir), read_feed(spark, data_dir)
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score historical transactions with both forests before and after a save/load round trip."""
    history_df = read_history(spark, data_dir)
    hold_out = HoldOut.of(history_df)
    training_set = hold_out.training()
    model_dir = new_scratch_path(spark, "models")
    forest_fits = [
        partial(fit_fn, training_set)
        for fit_fn in (RandomForest.fit, IsolationForest.fit)
    ]
    fitted = fit.FittedDetectors(
        *run_concurrently(spark, [partial(Fences.fit, history_df), *forest_fits])
    )

    def save_and_reload() -> fit.FittedDetectors:
        fitted.save(spark, model_dir)
        reloaded = fit.FittedDetectors.load(spark, model_dir)
        reloaded.random_forest.lay_out()
        return reloaded

    loaded, _ = run_concurrently(spark, [save_and_reload, fitted.random_forest.lay_out])

    def score_before_and_after(model_name: str) -> DataFrame:
        before_df = (
            getattr(fitted, model_name)
            .score(hold_out.rows)
            .withColumnRenamed(SCORE, "score_before")
        )
        return (
            getattr(loaded, model_name)
            .score(before_df)
            .withColumnRenamed(SCORE, "score_after")
        )

    scores_df = union_with_source(
        {
            name: score_before_and_after(name)
            for name in ("random_forest", "isolation_forest")
        },
        "model",
    )
    return scores_df.select(ID, "model", LABEL, "score_before", "score_after")


def fit_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the start-up job on the history and return a one-row summary of the saved detectors."""
    return fit.fit_detectors(
        spark, read_history(spark, data_dir), new_scratch_path(spark, "models")
    )


def score_with_saved_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the start-up job on the history, then score the feed using only the saved model directory."""
    model_dir = new_scratch_path(spark, "models")
    fit.fit_detectors(spark, read_history(spark, data_dir), model_dir)
    return score.score_table(
        spark, model_dir, read_feed(spark, data_dir), new_scratch_path(spark, "scored")
    ).drop(*MEASURES)


def classifier_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the classification job on the history and return a comparison of its four models."""
    return studies.classifier_study(
        spark, read_history(spark, data_dir), new_scratch_path(spark, "reports")
    )


def classifier_hold_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the classification job and return a comparison of its four models on the hold-out set."""
    report_dir = new_scratch_path(spark, "reports")
    studies.classifier_study(spark, read_history(spark, data_dir), report_dir)
    return spark.read.parquet(f"{report_dir}/{studies.HOLD_OUT}")
