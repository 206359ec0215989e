"""Metrics for evaluating predictions and scores against the labels."""

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr

from txnsentry.functions import sql
from txnsentry.operators.cleaning import keep_class, filter_finite, filter_labelled
from txnsentry.operators.frames import create_small_df, fill_missing_keys
from txnsentry.operators.groups import with_value_ranges
from txnsentry.operators.quantiles import compute_column_quantiles
from txnsentry.schema import (
    FRAUD,
    ID,
    LABEL,
    LEGIT,
    SCORE,
    PREDICTION,
    MONITORED_COLUMNS,
)

_IS_LEGIT = f"{LABEL} = {LEGIT}"
_IS_FRAUD = f"{LABEL} = {FRAUD}"

# SQL predicate for each count metric.
_COUNT_CONDITIONS = {
    "n_rows": "true",
    "n_legit": _IS_LEGIT,
    "n_fraud": _IS_FRAUD,
    "n_flagged": f"{PREDICTION} = 1",
    "n_caught": f"{PREDICTION} = 1 AND {_IS_FRAUD}",
    "tn": f"{PREDICTION} = 0 AND {_IS_LEGIT}",
    "fp": f"{PREDICTION} = 1 AND {_IS_LEGIT}",
    "fn": f"{PREDICTION} = 0 AND {_IS_FRAUD}",
    "tp": f"{PREDICTION} = 1 AND {_IS_FRAUD}",
}

DETECTION_METRICS = ("n_rows", "n_fraud", "n_flagged", "n_caught")
CONFUSION_METRICS = ("n_rows", "n_fraud", "tn", "fp", "fn", "tp")


def build_count_aggregates(*figures: str) -> list[Column]:
    """Build an aggregate expression for each named count metric, such as ``n_flagged`` or ``tp``."""
    return [
        expr(f"count_if({_COUNT_CONDITIONS[metric]}) AS {metric}") for metric in figures
    ]


def count_detections(
    predictions_df: DataFrame,
    by: Sequence[str] = (),
    figures: Sequence[str] = DETECTION_METRICS,
) -> DataFrame:
    """Compute count metrics per group: by default total rows, frauds, flagged rows and detected frauds."""
    return predictions_df.groupBy(*by).agg(*build_count_aggregates(*figures))


def with_precision_recall(confusion_df: DataFrame) -> DataFrame:
    """Add ``hit_rate`` (precision) and ``recall`` columns computed from the confusion counts."""
    return confusion_df.selectExpr(
        "*", "try_divide(tp, tp + fp) AS hit_rate", "try_divide(tp, tp + fn) AS recall"
    )


def confusion_matrix(
    predictions_df: DataFrame,
    prediction_columns: Sequence[str] = (PREDICTION,),
    outcomes: Sequence[tuple[int, ...]] = (),
) -> DataFrame:
    """Count labelled rows by label and predictions, including combinations with a zero count.

    ``outcomes`` lists the possible combinations of predictions and defaults to all of them.
    """
    outcomes = outcomes or list(product((0, 1), repeat=len(prediction_columns)))
    counts_df = (
        filter_labelled(predictions_df)
        .groupBy(LABEL, *prediction_columns)
        .agg(*build_count_aggregates("n_rows"))
    )
    expected_keys = [
        (label, *outcome) for label in (LEGIT, FRAUD) for outcome in outcomes
    ]
    return fill_missing_keys(
        counts_df,
        expected_keys,
        ", ".join(f"{column} int" for column in (LABEL, *prediction_columns)),
    )


def get_fraud_detections(
    predictions_df: DataFrame, columns: Sequence[str] = MONITORED_COLUMNS
) -> DataFrame:
    """Return each fraud's id, the given columns and whether it was flagged (``caught``)."""
    return keep_class(predictions_df, FRAUD).select(
        ID, *columns, col(PREDICTION).eqNullSafe(1).alias("caught")
    )


def compute_metrics(
    predictions_df: DataFrame,
    by: Sequence[str],
    figures: Sequence[str] = CONFUSION_METRICS,
) -> DataFrame:
    """Compute the given count metrics and the exact ROC AUC of ``score`` (``auc``) for each group.

    AUC is the fraction of (fraud, non-fraud) pairs in which the fraud scores higher, with ties counting as half.
    It is null unless both are present. Rows are aggregated by distinct score and range-partitioned, then pairs are
    counted within and across ranges, so no task has to sort an entire group.
    """
    count_metrics = list(dict.fromkeys(("n_rows", "n_fraud", *figures)))
    per_score_df = predictions_df.groupBy(*by, SCORE).agg(
        *build_count_aggregates(*count_metrics)
    )
    per_score_df = with_value_ranges(per_score_df, by, SCORE).withColumn(
        "wins", expr("(n_rows - n_fraud) / 2 * n_fraud")
    )
    per_range_df = _merge_auc_partials(
        per_score_df, [*by, "value_range"], SCORE, count_metrics
    )
    per_group_df = _merge_auc_partials(per_range_df, by, "value_range", count_metrics)
    return per_group_df.select(
        *by,
        *figures,
        expr("try_divide(wins, double(n_fraud) * (n_rows - n_fraud)) AS auc"),
    )


def _merge_auc_partials(
    partials_df: DataFrame,
    by: Sequence[str],
    order_by: str,
    count_metrics: Sequence[str],
) -> DataFrame:
    """Merge adjacent partial AUC aggregates. Frauds in each also outrank the non-fraud rows of all lower ones."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_df = partials_df.withColumn(
        "others_below", expr("sum(n_rows - n_fraud)").over(preceding_window)
    )
    return cumulative_df.groupBy(*by).agg(
        expr("sum(wins + double(n_fraud) * coalesce(others_below, 0)) AS wins"),
        *[expr(f"sum({metric}) AS {metric}") for metric in count_metrics],
    )


def binary_prediction_auc() -> Column:
    """Compute ROC AUC for binary predictions from ``DETECTION_METRICS``, as the mean of TPR and TNR."""
    return expr(
        "(try_divide(n_caught, n_fraud) + 1 - try_divide(n_flagged - n_caught, n_rows - n_fraud)) / 2"
    )


def roc_curve(
    df: DataFrame, score_column: str = SCORE, n_points: int = 1000
) -> DataFrame:
    """Compute the ROC curve and its AUC for the labelled rows at ``n_points`` thresholds.

    Thresholds are evenly spaced approximate quantiles of the score; the rates at those thresholds are exact.
    The result is empty unless both classes are present.
    """
    schema = "point_no int, threshold double, tpr double, fpr double, auc double"
    # Add zero to normalize -0.0 to 0.0; the binary search over thresholds would treat them as different values.
    scores_df = filter_finite(filter_labelled(df), [score_column]).selectExpr(
        LABEL, f"double({sql.name(score_column)}) + 0 AS {SCORE}"
    )
    probabilities = [(n_points - point) / n_points for point in range(1, n_points + 1)]
    quantiles = compute_column_quantiles(
        scores_df, [SCORE], probabilities, relative_error=0.5 / n_points
    )[SCORE]
    if not quantiles.n_values:
        return create_small_df(df.sparkSession, [], schema)

    bin_edges = sorted(set(quantiles.values))
    binned_df = Bucketizer(
        splits=[-np.inf, *bin_edges, np.inf], inputCol=SCORE, outputCol="bin"
    ).transform(scores_df)
    counts = np.zeros((len(bin_edges) + 1, 2))
    for bin_number, label, n_rows in binned_df.groupBy("bin", LABEL).count().collect():
        counts[int(bin_number), label] = n_rows
    counts_at_or_above = counts[::-1].cumsum(axis=0)[::-1]
    if not counts_at_or_above[0].all():
        return create_small_df(df.sparkSession, [], schema)

    rates = (
        counts_at_or_above[np.searchsorted(bin_edges, quantiles.values) + 1]
        / counts_at_or_above[0]
    )
    tpr, fpr = rates[:, FRAUD], rates[:, LEGIT]
    auc = float(np.sum(np.diff(fpr, prepend=0) * (tpr - np.diff(tpr, prepend=0) / 2)))
    points = zip(range(1, n_points + 1), quantiles.values, tpr, fpr, [auc] * n_points)
    return create_small_df(df.sparkSession, points, schema)
