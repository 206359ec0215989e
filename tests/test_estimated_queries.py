"""Tests that approximate and randomized queries stay within their stated error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.helpers import covers_query, run_duckdb_sql, table
from txnsentry.plans import features, outliers, profiles
from txnsentry.schema import COLUMNS, FEATURES, ID, LABEL, MEASURES, MONITORED_COLUMNS


def finite_sorted(values: pd.Series) -> np.ndarray:
    return np.sort(values[np.isfinite(values)].to_numpy())


def assert_rank_near(
    sorted_values: np.ndarray, value: float, rank: float, tolerance: float
):
    min_rank = np.searchsorted(sorted_values, value) + 1
    max_rank = np.searchsorted(sorted_values, value, "right")
    assert min_rank <= max_rank
    assert min_rank - tolerance <= rank <= max_rank + tolerance


def count_copies_per_row(actual: pd.DataFrame, source: pd.DataFrame) -> pd.Series:
    """Return the number of copies of each source row, asserting that copy numbers are consecutive from 1."""
    copy_stats = actual.groupby(ID).copy_no.agg(["min", "max", "nunique", "size"])
    assert (copy_stats["min"] == 1).all() and (
        copy_stats["max"] == copy_stats["size"]
    ).all()
    assert (
        copy_stats["nunique"] == copy_stats["size"]
    ).all() and copy_stats.index.isin(source[ID]).all()
    return copy_stats["size"].reindex(source[ID], fill_value=0)


def assert_rebalanced(actual: pd.DataFrame, source: pd.DataFrame):
    copies = count_copies_per_row(actual, source)
    is_fraud = (source[LABEL] == 1).to_numpy()
    deficit = (~is_fraud).sum() - is_fraud.sum()
    mean = deficit / is_fraud.sum()
    assert (copies[~is_fraud] == 1).all()
    assert abs(copies[is_fraud].sum() - deficit) <= 5 * math.sqrt(deficit)
    assert (abs(copies[is_fraud] - mean) <= 7 * math.sqrt(mean) + 7).all()


def lookup_source_values(
    actual: pd.DataFrame, source: pd.DataFrame, columns, key: str = ID
) -> np.ndarray:
    return source.set_index(ID).loc[actual[key], list(columns)].to_numpy()


@covers_query(profiles.approx_quantiles, "given", "odd")
def test_approx_quantiles_are_within_one_percent_rank_error(found, folder):
    feed = table(folder, "txn_feed", finite=False)
    assert len(found) == 4 * len(MEASURES)
    for column, estimates in found.sort_values("pct").groupby("column_name"):
        sorted_values = finite_sorted(feed[column])
        assert (
            estimates.n_values == len(sorted_values)
        ).all() and estimates.quantile_value.is_monotonic_increasing
        for percent, value in zip(estimates.pct, estimates.quantile_value):
            assert_rank_near(
                sorted_values,
                value,
                percent * len(sorted_values) / 100,
                len(sorted_values) / 100 + 1,
            )


@covers_query(outliers.approx_iqr_bounds, "given", "odd")
def test_approx_iqr_bounds_report_exact_outlier_counts(found, folder):
    history = table(folder, "txn_history", finite=False)
    assert sorted(found.feature) == sorted(MONITORED_COLUMNS)
    for bounds in found.itertuples():
        sorted_values = finite_sorted(history[bounds.feature])
        assert_rank_near(
            sorted_values,
            bounds.q1,
            len(sorted_values) / 4,
            len(sorted_values) / 1000 + 1,
        )
        assert_rank_near(
            sorted_values,
            bounds.q3,
            3 * len(sorted_values) / 4,
            len(sorted_values) / 1000 + 1,
        )
        margin = 1.5 * (bounds.q3 - bounds.q1)
        assert (bounds.lower_fence, bounds.upper_fence) == (
            bounds.q1 - margin,
            bounds.q3 + margin,
        )
        assert bounds.n_values == len(sorted_values)
        assert (
            bounds.n_outside
            == (
                (sorted_values < bounds.lower_fence)
                | (sorted_values > bounds.upper_fence)
            ).sum()
        )


@covers_query(outliers.approx_roc_curve, "given", "odd")
def test_roc_curve_has_exact_rates_at_quantile_thresholds(found, folder):
    history = table(folder, "txn_history", finite=False, labelled=True)
    history = history[np.isfinite(history.v11)]
    curve = found.sort_values("point_no")
    neg_scores = finite_sorted(-history.v11)
    assert list(curve.point_no) == list(range(1, 1001))
    assert (
        curve.threshold.is_monotonic_decreasing
        and curve.threshold.iloc[-1] == history.v11.min()
    )
    for point in curve.itertuples():
        assert_rank_near(
            neg_scores,
            -point.threshold,
            point.point_no * len(history) / 1000,
            len(history) / 1000 + 1,
        )
    for label, rates in ((1, curve.tpr), (0, curve.fpr)):
        scores = finite_sorted(history.v11[history[LABEL] == label])
        np.testing.assert_allclose(
            rates,
            1 - np.searchsorted(scores, curve.threshold) / len(scores),
            atol=1e-12,
        )
    np.testing.assert_allclose(
        curve.auc, np.trapezoid([0, *curve.tpr], [0, *curve.fpr])
    )


@covers_query(features.sample_with_replacement, "given", "odd")
def test_sample_with_replacement_has_poisson_copy_counts(found, folder):
    history = table(folder, "txn_history", finite=False)
    copies = count_copies_per_row(found, history)
    n_rows = len(history)
    assert abs(len(found) - 1.5 * n_rows) <= 5 * math.sqrt(1.5 * n_rows)
    assert abs((copies == 0).sum() - n_rows * math.exp(-1.5)) <= 2.5 * math.sqrt(n_rows)
    np.testing.assert_array_equal(
        found[list(COLUMNS)], lookup_source_values(found, history, COLUMNS)
    )


@covers_query(features.oversample_minority, "given", "odd")
def test_oversampling_balances_classes_and_preserves_values(found, folder):
    history = table(folder, "txn_history", finite=False, labelled=True)
    assert_rebalanced(found, history)
    np.testing.assert_array_equal(
        found[list(COLUMNS)], lookup_source_values(found, history, COLUMNS)
    )


@covers_query(features.prepare_training_set, "given", "odd")
def test_training_set_is_balanced_and_min_max_scaled_on_sampled_rows(found, folder):
    history = table(folder, "txn_history", labelled=True)
    assert_rebalanced(found, history)
    raw = lookup_source_values(found, history, FEATURES)
    span = np.ptp(raw, axis=0)
    scaled = np.divide(
        raw - raw.min(axis=0), span, out=np.full(raw.shape, 0.5), where=span > 0
    )
    np.testing.assert_allclose(found[list(FEATURES)], scaled)


@covers_query(features.train_test_split, "given", "odd")
def test_split_holds_out_twenty_percent_across_subsets(found, folder):
    assert sorted(found[ID]) == sorted(table(folder, "txn_history", finite=False)[ID])
    by_id = found.sort_values(ID)
    for subset in (
        found,
        found[found[LABEL] == 1],
        by_id.head(len(found) // 3),
        by_id.iloc[::5],
    ):
        assert abs((subset.side == "test").sum() - len(subset) / 5) <= 2 * math.sqrt(
            len(subset)
        )
    assert set(found.side) == {"train", "test"}


@covers_query(features.approx_fraud_neighbours, "given", "odd")
def test_approx_nearest_neighbours_have_high_recall(found, folder):
    history = table(folder, "txn_history")
    kth_distance = (
        run_duckdb_sql(folder, features.FRAUD_NEIGHBOURS_SQL)
        .to_pandas()
        .groupby(ID)
        .distance.max()
    )
    assert found.groupby(ID).neighbour_id.nunique().to_dict() == dict.fromkeys(
        kth_distance.index, 5
    )
    diffs = lookup_source_values(found, history, MEASURES) - lookup_source_values(
        found, history, MEASURES, "neighbour_id"
    )
    np.testing.assert_allclose(found.distance, np.linalg.norm(diffs, axis=1))
    assert (
        found.distance.to_numpy() <= kth_distance[found[ID]].to_numpy() * (1 + 1e-12)
    ).mean() >= 0.9


@covers_query(features.with_synthetic_frauds, "given", "odd")
def test_smote_interpolates_between_neighbours_and_balances_classes_exactly(
    result, folder
):
    history = table(folder, "txn_history", labelled=True)
    real = result.to_pandas().query("not is_synthetic")
    synthetic = result.filter(result["is_synthetic"]).to_pandas()
    assert sorted(real[ID]) == sorted(history[ID]) and real[
        ["base_id", "neighbour_id", "gap"]
    ].isna().all(axis=None)
    np.testing.assert_array_equal(
        real[list(COLUMNS)], lookup_source_values(real, history, COLUMNS)
    )

    n_fraud = int(history[LABEL].sum())
    first_id = table(folder, "txn_history", finite=False)[ID].max() + 1
    assert sorted(synthetic[ID]) == list(
        range(first_id, first_id + len(history) - 2 * n_fraud)
    )
    neighbours = run_duckdb_sql(folder, features.FRAUD_NEIGHBOURS_SQL).to_pandas()
    ranks = synthetic.merge(
        neighbours.rename(columns={ID: "base_id"}), on=["base_id", "neighbour_id"]
    ).place
    assert len(ranks) == len(synthetic) and (synthetic[LABEL] == 1).all()
    assert list(ranks.value_counts(normalize=True)) == pytest.approx(
        [0.2] * 5, abs=2 / math.sqrt(len(synthetic))
    )
    base, neighbour = (
        lookup_source_values(synthetic, history, MEASURES, key)
        for key in ("base_id", "neighbour_id")
    )
    np.testing.assert_allclose(
        synthetic[list(MEASURES)],
        base + synthetic.gap.to_numpy()[:, None] * (neighbour - base),
    )
    assert synthetic.gap.between(0, 1, "left").all() and abs(
        synthetic.gap.mean() - 0.5
    ) <= 1.5 / math.sqrt(len(synthetic))
    mean_per_base = len(synthetic) / n_fraud
    assert (
        abs(synthetic.base_id.value_counts() - mean_per_base)
        <= 7 * math.sqrt(mean_per_base) + 7
    ).all()
