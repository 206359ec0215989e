"""Tests for profiling, correlation and evaluation metrics on small, hand-checkable datasets."""

import numpy as np
import pytest

from tests.helpers import (
    INF,
    NAN,
    assert_same_rows,
    make_transactions_df,
    roc_auc,
    rows,
    make_transactions,
)
from txnsentry.detectors.fences import Fences
from txnsentry.jobs.studies import outlier_study
from txnsentry.operators import profiling
from txnsentry.operators.correlation import correlation_matrix, top_correlated
from txnsentry.operators.evaluation import (
    confusion_matrix,
    count_detections,
    roc_curve,
    compute_metrics,
    binary_prediction_auc,
)
from txnsentry.operators.frames import create_small_df


def test_reports_handle_empty_input(spark, tmp_path):
    empty_df = make_transactions_df(spark, [])
    assert rows(profiling.compute_class_balance(empty_df)) == [(0, 0, 0, 0, 0, None)]
    assert rows(profiling.describe(empty_df, ["amount"])) == [
        ("amount", 0, None, None, None, None)
    ]
    assert (
        rows(
            profiling.describe_by_group(empty_df, ["v1"], quartiles=True),
            "n_values",
            "p50",
        )
        == [(0, None)] * 2
    )
    assert rows(profiling.fraud_by_period(empty_df), "n_fraud") == [(0,)] * 4
    assert (
        rows(correlation_matrix(empty_df, ["v1", "v2"]), "n_pairs", "r")
        == [(0, None)] * 4
    )
    assert rows(profiling.infer_column_types(empty_df, ["v1"])) == [
        ("v1", "string", 0, 0, 0, 0)
    ]
    assert (
        rows(Fences.fit(empty_df).compare_subsets(empty_df), "n_flagged", "recall")
        == [(0, None)] * 15
    )
    assert rows(outlier_study(spark, empty_df, str(tmp_path))) == [
        ("iqr", 0, 0, 0, 0, 0),
        ("zscore", 0, 0, 0, 0, 0),
    ]
    assert (
        profiling.histogram_by_group(empty_df, "amount").isEmpty()
        and profiling.head(empty_df).isEmpty()
    )


def test_stddev_is_null_for_single_value_and_zero_for_constant_column(spark):
    df = create_small_df(
        spark, [(0.1, 5.0), *[(0.1, NAN)] * 49], "same double, single double"
    )
    assert rows(profiling.describe(df, df.columns), "n_values", "stddev") == [
        (1, None),
        (50, 0.0),
    ]


def test_histogram_last_bin_is_inclusive_and_constant_group_has_one_bin(spark):
    data = [(0, 0.0), (0, 10.0), (0, INF), (1, 7.0), (1, 7.0), (None, 1.0)]
    df = create_small_df(spark, data, "class_label int, x double")
    bins_df = profiling.histogram_by_group(df, "x")
    assert rows(bins_df.filter("n_rows > 0")) == [
        (0, 1, 0.0, 0.2, 1),
        (0, 50, 9.8, 10.0, 1),
        (1, 1, 7.0, 7.0, 2),
    ]
    assert bins_df.count() == 51


def test_head_and_tail_handle_small_table(spark):
    df = make_transactions_df(spark, make_transactions(3)[::-1])
    assert rows(profiling.tail(df), "place", "txn_id") == [(1, 0), (2, 1), (3, 2)]
    assert rows(profiling.head(df, 2), "place", "txn_id") == [(1, 0), (2, 1)]


def test_correlation_is_null_when_column_is_constant_over_valid_pairs(spark):
    data = [(0.1, 1.0, 3.0), (0.1, 2.0, 2.0), (0.1, 3.0, 1.0), (9.0, None, INF)]
    df = create_small_df(spark, data, "a double, b double, c double")
    result = {
        (a, b): (n, r) for a, b, n, r in correlation_matrix(df, df.columns).collect()
    }
    assert result["a", "b"] == result["b", "a"] == (3, None)
    assert result["a", "a"] == pytest.approx((4, 1)) and result[
        "b", "c"
    ] == pytest.approx((3, -1))


def test_features_are_ranked_by_signed_correlation(spark):
    df = spark.range(50).selectExpr(
        "id AS y",
        "-id AS falls",
        "id % 7 AS weak",
        "id AS v10",
        "id AS v9",
        "1 AS flat",
    )
    ranked_df = top_correlated(
        df, ["y"], ["falls", "flat", "weak", "v9", "v10"], n_places=5
    )
    assert rows(ranked_df, "place", "feature") == [
        (1, "v9"),
        (2, "v10"),
        (3, "weak"),
        (4, "falls"),
    ]


def test_binary_prediction_auc_equals_balanced_accuracy(spark):
    predictions_df = create_small_df(
        spark,
        [(1, 1), (1, 0), (0, 1), (0, 0), (0, 0), (0, 0)],
        "class_label int, is_anomaly int",
    )
    metrics_df = compute_metrics(
        predictions_df.selectExpr("*", "is_anomaly AS score", "'a' AS name"), ["name"]
    )
    assert rows(metrics_df) == [("a", 6, 2, 3, 1, 1, 1, 0.625)]
    assert rows(count_detections(predictions_df).select(binary_prediction_auc())) == [
        (0.625,)
    ]
    assert rows(confusion_matrix(predictions_df.filter("class_label = 0"))) == [
        (0, 0, 3),
        (0, 1, 1),
        (1, 0, 0),
        (1, 1, 0),
    ]


def test_auc_is_exact_with_tied_scores_across_partitions(spark, many_partitions):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 4000)
    groups = rng.integers(0, 3, 4000)
    scores = np.where(rng.random(4000) < 0.3, 0.0, np.rint(100 * rng.normal(labels)))
    data = [*zip(groups, labels, scores), (3, 1, 0.5)]
    metrics_df = compute_metrics(
        create_small_df(spark, data, "name int, class_label int, score double"),
        ["name"],
        (),
    )
    expected = [
        (group, roc_auc(labels[groups == group], scores[groups == group]))
        for group in range(3)
    ]
    assert_same_rows(rows(metrics_df), [*expected, (3, None)])


def test_roc_curve_requires_both_classes_and_treats_signed_zeros_as_equal(spark):
    df = create_small_df(
        spark,
        [(1, 1.0), (1, -0.0), (0, 0.0), (0, -1.0), (-1, 9.0)],
        "class_label int, score double",
    )
    assert rows(roc_curve(df, n_points=2)) == [
        (1, 0.0, 1.0, 0.5, 0.75),
        (2, -1.0, 1.0, 1.0, 0.75),
    ]
    assert (
        roc_curve(df.filter("class_label = 0")).isEmpty()
        and roc_curve(df.filter("false")).isEmpty()
    )
