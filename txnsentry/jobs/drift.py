"""Evaluate how detectors trained on historical data perform under data drift in a stored feed."""

from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from txnsentry.detectors.adaptive import flag_per_batch
from txnsentry.detectors.classifiers import RandomForest, fit_startup_forest
from txnsentry.detectors.fences import Fences
from txnsentry.detectors.isolation import IsolationForest
from txnsentry.detectors.live import BATCH_SCALING, TRAINED_SCALING
from txnsentry.operators.batches import split_by_batch
from txnsentry.operators.cleaning import drop_incomplete, filter_finite, keep_trainable
from txnsentry.operators.evaluation import (
    DETECTION_METRICS,
    count_detections,
    compute_metrics,
)
from txnsentry.operators.frames import (
    unpivot_expressions,
    union_with_source,
    fill_missing_keys,
)
from txnsentry.operators.groups import with_row_ids
from txnsentry.operators.scaling import ScaledBatches
from txnsentry.operators.shifts import (
    MILD_SHIFT,
    NO_SHIFT,
    STRONG_SHIFT,
    under_scenarios,
)
from txnsentry.operators.training import TrainingSet
from txnsentry.schema import BATCH, COLUMNS, LABEL, SCORE, VECTOR, PREDICTION
from txnsentry.session import run_concurrently
from txnsentry.sources.tables import write_reports
from txnsentry.sources.transactions import load_feed, load_transactions

# Fraction of batches, taken from the end of the feed, held out to test the retrained forest.
TEST_BATCH_FRACTION = 0.25


def drift_study(
    spark: SparkSession,
    history: str | DataFrame,
    feed: str | DataFrame,
    report_folder: str,
) -> DataFrame:
    """Write a report for each of the four drift analyses and return the ``retraining_gain`` report."""
    tables = load_transactions(spark, history), load_feed(spark, feed)
    analyses = (
        fence_response,
        forest_response,
        frozen_versus_adaptive,
        retraining_gain,
    )
    results = run_concurrently(
        spark, [partial(analysis, *tables) for analysis in analyses]
    )
    reports = {analysis.__name__: result for analysis, result in zip(analyses, results)}
    return write_reports(spark, report_folder, reports)[retraining_gain.__name__]


def fence_response(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Count detections per batch under no, mild and strong shift, using IQR fences fitted on ``history``."""
    shifted_df = under_scenarios(
        drop_incomplete(feed),
        {"none": NO_SHIFT, "mild": MILD_SHIFT, "strong": STRONG_SHIFT},
    )
    return count_detections(Fences.fit(history).flag(shifted_df), ["scenario", BATCH])


def forest_response(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Count startup forest detections with and without a strong shift, under training-time and per-batch scaling."""
    finite_df = filter_finite(feed)
    scenarios = {"none": NO_SHIFT, "strong": STRONG_SHIFT}
    tasks = [
        partial(ScaledBatches.of, shift.apply(finite_df))
        for shift in scenarios.values()
    ]
    forest, *batches = run_concurrently(
        feed.sparkSession, [partial(fit_startup_forest, history), *tasks]
    )
    scalings = {TRAINED_SCALING: forest.scaling.vector(), BATCH_SCALING: col(VECTOR)}
    shifted_df = union_with_source(
        {name: scaled.rows for name, scaled in zip(scenarios, batches)}, "scenario"
    )
    scored_df = forest.score(
        unpivot_expressions(shifted_df, scalings, "scaling", VECTOR), col(VECTOR)
    )
    counts_df = count_detections(scored_df, ["scenario", "scaling"])
    return fill_missing_keys(
        counts_df, product(scenarios, scalings), "scenario string, scaling string"
    )


def frozen_versus_adaptive(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare per-batch metrics for an isolation forest fitted once on ``history`` and one refitted on each batch."""
    df = filter_finite(feed)
    tasks = [
        lambda: IsolationForest.fit(TrainingSet.prepare(keep_trainable(history))),
        partial(ScaledBatches.of, df),
    ]
    forest, batches = run_concurrently(feed.sparkSession, tasks)
    frozen_df = forest.score(df).select(
        BATCH, LABEL, SCORE, PREDICTION, lit(forest.threshold).alias("threshold")
    )
    scored_df = union_with_source(
        {"frozen": frozen_df, "adaptive": flag_per_batch(batches, keep=[LABEL])},
        "strategy",
    )
    metrics_df = compute_metrics(
        scored_df, ["strategy", BATCH, "threshold"], DETECTION_METRICS
    )
    return metrics_df.select("strategy", BATCH, *DETECTION_METRICS, "threshold", "auc")


def retraining_gain(
    history: DataFrame, feed: DataFrame, test_share: float = TEST_BATCH_FRACTION
) -> DataFrame:
    """Compare a forest trained on ``history`` alone with one also trained on the feed's earlier batches.

    Both are evaluated on the latest batches.
    """
    history_df = keep_trainable(history)
    earlier_df, test_df = map(keep_trainable, split_by_batch(feed, test_share))
    # Reassign IDs: they repeat within the feed and across tables, but each row needs independent random values.
    train_dfs = {
        "startup": history_df,
        "retrained": with_row_ids(
            history_df.select(*COLUMNS).union(earlier_df.select(*COLUMNS))
        ),
    }

    def fit_and_score(train_df: DataFrame) -> DataFrame:
        return (
            RandomForest.fit(TrainingSet.prepare(train_df))
            .score(test_df)
            .select(LABEL, SCORE, PREDICTION)
        )

    scored_dfs = run_concurrently(
        feed.sparkSession, [partial(fit_and_score, df) for df in train_dfs.values()]
    )
    metrics_df = compute_metrics(
        union_with_source(dict(zip(train_dfs, scored_dfs)), "model"), ["model"]
    )
    return fill_missing_keys(metrics_df, product(train_dfs), "model string")
