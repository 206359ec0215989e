"""Offline comparisons of detectors on historical transactions.

Each study writes its reports to a folder as Parquet tables for use in notebooks or dashboards, and returns
the ``comparison`` report.
"""

from dataclasses import astuple
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from txnsentry.detectors.centres import Centres
from txnsentry.detectors.classifiers import (
    SHALLOW_FOREST,
    Cascade,
    HoldOut,
    LogisticModel,
    RandomForest,
)
from txnsentry.detectors.dbscan import Dbscan
from txnsentry.detectors.fences import Fences
from txnsentry.detectors.isolation import IsolationForest
from txnsentry.detectors.tuning import PARAMS_SCHEMA, ParamGrid, tune_forest
from txnsentry.detectors.zscore import LOOSE_THRESHOLD, ZScore
from txnsentry.operators.cleaning import keep_class, keep_trainable
from txnsentry.operators.correlation import correlation_matrix
from txnsentry.operators.evaluation import (
    get_fraud_detections,
    count_detections,
    compute_metrics,
    binary_prediction_auc,
)
from txnsentry.operators.frames import (
    unpivot_expressions,
    create_small_df,
    union_with_source,
    fill_missing_keys,
)
from txnsentry.operators.profiling import describe, describe_by_group, fraud_by_period
from txnsentry.operators.sampling import SPLIT, TEST, TRAIN, filter_by_split
from txnsentry.operators.scaling import Scaling
from txnsentry.schema import ID, LABEL, SCORE, PREDICTION, MONITORED_COLUMNS
from txnsentry.session import run_concurrently
from txnsentry.sources.tables import write_reports
from txnsentry.sources.transactions import load_transactions

COMPARISON = "comparison"
HOLD_OUT = "hold_out"


def outlier_study(
    spark: SparkSession, history: str | DataFrame, report_folder: str
) -> DataFrame:
    """Profile all rows, including invalid ones, and compare IQR fences with a loose z-score threshold on amount.

    Returns the number of rows flagged and frauds detected by each.
    """
    transactions = load_transactions(spark, history)
    fences, zscore = run_concurrently(
        spark, [partial(Fences.fit, transactions), partial(ZScore.fit, transactions)]
    )
    prediction_exprs = {
        "iqr": fences.verdict(),
        "zscore": zscore.verdict(LOOSE_THRESHOLD),
    }
    counts_df = count_detections(
        unpivot_expressions(transactions, prediction_exprs, "detector", PREDICTION),
        ["detector"],
        ("n_rows", "n_legit", "n_fraud", "n_flagged", "n_caught"),
    )
    reports = {
        "correlation": correlation_matrix(transactions),
        "summary": describe(transactions),
        "summary_by_class": describe_by_group(transactions),
        "summary_of_outliers": describe(fences.outliers(transactions)),
        "fences": fences.to_frame(spark),
        "frauds": get_fraud_detections(fences.flag(transactions)),
        COMPARISON: fill_missing_keys(
            counts_df, product(prediction_exprs), "detector string"
        ),
    }
    return write_reports(spark, report_folder, reports)[COMPARISON]


def classifier_study(
    spark: SparkSession,
    history: str | DataFrame,
    report_folder: str,
    grid: ParamGrid = ParamGrid(),
) -> DataFrame:
    """Compare logistic regression, a shallow forest, a tuned forest and the cascade.

    The classifiers share one 80% training split. ``comparison`` covers all trainable rows, including the training
    data, so its metrics are optimistic; ``hold_out`` covers only the test split.
    """
    transactions = load_transactions(spark, history)
    hold_out = HoldOut.of(transactions)
    training_set = hold_out.training(scaled=False)
    tasks = [
        partial(tune_forest, filter_by_split(hold_out.rows, TRAIN), grid),
        partial(LogisticModel.fit, training_set),
        partial(RandomForest.fit, training_set, SHALLOW_FOREST),
        partial(Fences.fit, transactions),
    ]
    (search, tuned), logistic, forest, fences = run_concurrently(
        spark, tasks, parallelism=2
    )
    models = {
        "logistic": logistic,
        "forest": forest,
        "tuned_forest": tuned,
        "cascade": Cascade(fences, tuned),
    }
    scored_df = union_with_source(
        {name: model.score(hold_out.rows) for name, model in models.items()}, "model"
    )
    predictions_df = scored_df.select("model", ID, SPLIT, LABEL, SCORE, PREDICTION)
    saved_df = write_reports(spark, report_folder, {"verdicts": predictions_df})[
        "verdicts"
    ]

    def evaluate_models(df: DataFrame) -> DataFrame:
        return fill_missing_keys(
            compute_metrics(df, ["model"]), product(models), "model string"
        )

    reports = {
        "class_counts": training_set.balanced.report(),
        "fraud_by_period": fraud_by_period(transactions),
        "grid_search": search.to_frame(spark),
        "tuned_forest": create_small_df(spark, [astuple(search.best)], PARAMS_SCHEMA),
        HOLD_OUT: evaluate_models(filter_by_split(saved_df, TEST)),
        COMPARISON: evaluate_models(saved_df),
    }
    return write_reports(spark, report_folder, reports)[COMPARISON]


def anomaly_study(
    spark: SparkSession, history: str | DataFrame, report_folder: str
) -> DataFrame:
    """Compare three unsupervised anomaly detectors: k-means distance, isolation forest and DBSCAN noise."""
    df = keep_trainable(load_transactions(spark, history))
    scaling = Scaling.unit_deviation(df)

    def fit_and_flag_kmeans() -> tuple[Centres, DataFrame]:
        centres = Centres.fit_kmeans(df)
        return centres, centres.flag(df)

    (centres, kmeans_df), iforest_df, dbscan_df = run_concurrently(
        spark,
        [
            fit_and_flag_kmeans,
            partial(IsolationForest.fit_and_flag, df, scaling),
            partial(Dbscan(scaling).flag, df),
        ],
    )
    flagged_dfs = {
        "kmeans": kmeans_df,
        "isolation_forest": iforest_df,
        "dbscan": dbscan_df,
    }
    detector_dfs = [
        flagged_df.select(ID, flagged_df[PREDICTION].alias(name))
        for name, flagged_df in flagged_dfs.items()
    ]
    joined_df = reduce(
        lambda left, right: left.join(right, ID),
        detector_dfs,
        df.select(ID, LABEL, *MONITORED_COLUMNS),
    )
    saved_df = write_reports(spark, report_folder, {"verdicts": joined_df})["verdicts"]

    iforest_predictions_df = saved_df.withColumnRenamed("isolation_forest", PREDICTION)
    unpivoted_df = unpivot_expressions(
        saved_df, {name: saved_df[name] for name in flagged_dfs}, "detector", PREDICTION
    )
    reports = {
        "cluster_summary": centres.describe(df),
        "cluster_distances": centres.distance_histogram(df),
        "summary_of_isolated": describe(
            keep_class(iforest_predictions_df, 1, PREDICTION),
            MONITORED_COLUMNS,
            quartiles=True,
        ),
        "frauds": get_fraud_detections(iforest_predictions_df),
        COMPARISON: count_detections(unpivoted_df, ["detector"]).withColumn(
            "auc", binary_prediction_auc()
        ),
    }
    return write_reports(spark, report_folder, reports)[COMPARISON]
