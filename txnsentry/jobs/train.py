"""Jobs that rebalance historical data or train a single classifier on it, and write report tables to a folder."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from txnsentry.detectors.classifiers import HoldOut, LogisticModel, RandomForest
from txnsentry.detectors.tuning import PARAMS_SCHEMA, ParamGrid, tune_forest
from txnsentry.operators.evaluation import compute_metrics
from txnsentry.operators.frames import (
    create_small_df,
    union_with_source,
    fill_missing_keys,
)
from txnsentry.operators.sampling import (
    COPY_NUMBER,
    SPLIT,
    TEST,
    TRAIN,
    filter_by_split,
    oversample_minority,
)
from txnsentry.schema import COLUMNS, ID, LABEL, SCORE, PREDICTION
from txnsentry.sources.tables import write_reports
from txnsentry.sources.transactions import load_transactions

QUALITY = "quality"


def oversample_history(
    spark: SparkSession, history: str | DataFrame, report_folder: str
) -> DataFrame:
    """Return the labelled history with fraud rows oversampled. Writes before and after counts to ``class_counts``."""
    balanced = oversample_minority(load_transactions(spark, history))
    write_reports(spark, report_folder, {"class_counts": balanced.report()})
    return balanced.rows().select(ID, COPY_NUMBER, *COLUMNS)


def train_logistic(
    spark: SparkSession, history: str | DataFrame, report_folder: str
) -> DataFrame:
    """Train logistic regression on 80% of ``history``, write the ``quality`` report and return predictions."""
    hold_out = HoldOut.of(load_transactions(spark, history))
    return _write_report(
        LogisticModel.fit(hold_out.training(scaled=False)), hold_out, report_folder
    )


def train_forest(
    spark: SparkSession, history: str | DataFrame, report_folder: str
) -> DataFrame:
    """Train the random forest used to score the live feed, with the same split and reports as ``train_logistic``."""
    hold_out = HoldOut.of(load_transactions(spark, history))
    return _write_report(RandomForest.fit(hold_out.training()), hold_out, report_folder)


def search_forests(
    spark: SparkSession,
    history: str | DataFrame,
    report_folder: str,
    grid: ParamGrid = ParamGrid(),
) -> DataFrame:
    """Cross-validate forest sizes, refit the best model, write its reports and return the ``grid_search`` report."""
    hold_out = HoldOut.of(load_transactions(spark, history))
    search, forest = tune_forest(filter_by_split(hold_out.rows, TRAIN), grid)
    _write_report(forest, hold_out, report_folder)
    best_params_df = create_small_df(spark, [astuple(search.best)], PARAMS_SCHEMA)
    reports = {"grid_search": search.to_frame(spark), "tuned_forest": best_params_df}
    return write_reports(spark, report_folder, reports)["grid_search"]


def _write_report(
    model: LogisticModel | RandomForest, hold_out: HoldOut, folder: str
) -> DataFrame:
    """Write per-row predictions, plus confusion counts and ROC AUC keyed by ``rows`` ('all' or 'test')."""
    spark = hold_out.rows.sparkSession
    predictions_df = model.score(hold_out.rows).select(
        ID, LABEL, SPLIT, SCORE, PREDICTION
    )
    saved_df = write_reports(spark, folder, {"verdicts": predictions_df})["verdicts"]
    subsets = {"all": saved_df, TEST: filter_by_split(saved_df, TEST)}
    metrics_df = fill_missing_keys(
        compute_metrics(union_with_source(subsets, "rows"), ["rows"]),
        zip(subsets),
        "rows string",
    )
    write_reports(spark, folder, {QUALITY: metrics_df})
    return saved_df
