"""Tests that model-fitting queries score the expected rows, satisfy their invariants and detect fraud."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.helpers import covers_query, roc_auc, run_duckdb_sql, table
from txnsentry.plans import anomalies, classification, outliers, replays
from txnsentry.schema import AMOUNT, BATCH, FEATURES, ID, LABEL, MEASURES

FEED_KEY = [ID, BATCH, LABEL]


def load_with_outlier_flags(
    folder: str, table_name: str, labelled: bool = False
) -> pd.DataFrame:
    """Load a table's finite rows and add an ``outlier`` flag based on the history table's IQR bounds."""
    source = table(folder, table_name, labelled=labelled)
    iqr_bounds = (
        run_duckdb_sql(folder, outliers.IQR_BOUNDS_SQL).to_pandas().itertuples()
    )
    in_bounds = [
        source[bounds.feature].between(bounds.lower_fence, bounds.upper_fence)
        for bounds in iqr_bounds
    ]
    return source.assign(outlier=~np.all(in_bounds, axis=0))


def assert_one_result_per_row(
    actual: pd.DataFrame, source: pd.DataFrame, columns=(ID, LABEL)
):
    """Assert that there is exactly one result per source row, including duplicates."""
    assert sorted(actual[list(columns)].itertuples(index=False)) == sorted(
        source[list(columns)].itertuples(index=False)
    )


def assert_min_auc(predictions: pd.DataFrame, min_auc: float):
    assert (
        predictions.score.between(0, 1).all()
        and (predictions.is_anomaly == (predictions.score > 0.5)).all()
    )
    assert roc_auc(predictions[LABEL], predictions.score) >= min_auc


def assert_top_percent_flagged(predictions: pd.DataFrame):
    assert predictions.score.between(0, 1, "right").all()
    threshold = np.sort(predictions.score)[99 * (len(predictions) - 1) // 100]
    assert (predictions.is_anomaly == (predictions.score > threshold)).all()


def assert_confusion_counts(row, source: pd.DataFrame):
    assert (row.n_rows, row.n_fraud) == (len(source), (source[LABEL] == 1).sum())
    assert (row.tn + row.fp + row.fn + row.tp, row.tp + row.fn) == (
        row.n_rows,
        row.n_fraud,
    )


def best_time_split_cost(history: pd.DataFrame) -> float:
    """Return the minimum within-cluster sum of squares over all two-way splits by time."""
    points = history.sort_values("time_s")[list(MEASURES)].to_numpy()
    points = points - points.mean(axis=0)
    n_left = np.arange(1, len(points))
    gain = np.square(points.cumsum(axis=0)[:-1]).sum(axis=1) * (
        1 / n_left + 1 / (len(points) - n_left)
    )
    return np.square(points).sum() - gain.max()


@covers_query(classification.logistic_regression)
def test_logistic_scores_are_linear_in_the_log_odds(found, folder):
    history = table(folder, "txn_history", labelled=True)
    assert_one_result_per_row(found, history)
    assert_min_auc(found, 0.9)
    assert found.is_anomaly[found[LABEL] == 1].mean() >= 0.75
    unsaturated = history.merge(found[found.score.between(1e-6, 1 - 1e-6)], on=ID)
    design = unsaturated[list(FEATURES)].assign(one=1)
    log_odds = np.log(unsaturated.score / (1 - unsaturated.score))
    np.testing.assert_allclose(
        design @ np.linalg.lstsq(design, log_odds)[0], log_odds, atol=1e-6
    )


@covers_query(classification.random_forest_train)
def test_random_forest_generalizes_to_test_split(found, folder):
    assert_one_result_per_row(found, table(folder, "txn_history", labelled=True))
    assert abs((found.side == "test").sum() - len(found) / 5) <= 2 * math.sqrt(
        len(found)
    )
    assert_min_auc(found[found.side == "train"], 0.95)
    assert_min_auc(found[found.side == "test"], 0.8)


@covers_query(classification.random_forest_flag)
def test_random_forest_detects_feed_fraud_with_low_false_positive_rate(found, folder):
    assert_one_result_per_row(found, table(folder, "txn_feed"), FEED_KEY)
    assert_min_auc(found, 0.85)
    assert found.is_anomaly[found[LABEL] == 0].mean() < 0.05


@covers_query(classification.iqr_forest_cascade)
def test_cascade_scores_exactly_the_iqr_outliers(found, folder):
    assert_one_result_per_row(
        found, load_with_outlier_flags(folder, "txn_history").query("outlier")
    )
    assert_min_auc(found, 0.85)


@covers_query(classification.cascade_confusion)
def test_cascade_confirms_fraud_and_reduces_false_positives(found, folder):
    feed = load_with_outlier_flags(folder, "txn_feed", labelled=True)
    counts = found.set_index([LABEL, "iqr_flag", "prediction"]).n_rows
    assert len(counts) == 6
    assert (
        counts.groupby(level=[0, 1]).sum().to_dict()
        == feed.groupby([LABEL, "outlier"]).size().to_dict()
    )
    assert (
        counts[1, 1, 1] > 0.4 * (counts[1, 1, 0] + counts[1, 1, 1])
        and counts[0, 1, 0] > counts[0, 1, 1]
    )


@covers_query(classification.forest_shift_response)
def test_batch_scaling_masks_drift_visible_with_trained_scaling(found, folder):
    feed = table(folder, "txn_feed")
    cases = found.set_index(["scaling", "scenario"])
    assert (
        len(cases) == 4
        and (cases.n_rows == len(feed)).all()
        and (cases.n_fraud == (feed[LABEL] == 1).sum()).all()
    )
    assert (
        abs(cases.loc["batch", "strong"] - cases.loc["batch", "none"])
        <= 1 + len(feed) / 1000
    ).all()
    assert cases.n_flagged["trained", "strong"] > cases.n_flagged["trained", "none"]
    assert (cases.n_caught["trained"] > cases.n_fraud["trained"] / 2).all()


@covers_query(classification.forest_retrain_on_feed)
def test_startup_and_retrained_forests_are_evaluated_on_latest_batches(found, folder):
    batch_ids = np.unique(table(folder, "txn_feed", finite=False)[BATCH])
    feed = table(folder, "txn_feed", labelled=True)
    assert sorted(found.model) == ["retrained", "startup"]
    for row in found.itertuples():
        assert_confusion_counts(
            row, feed[feed[BATCH] >= batch_ids[-math.ceil(len(batch_ids) / 4)]]
        )
        assert row.auc >= 0.8


@covers_query(classification.model_roundtrip)
def test_model_save_and_load_preserves_scores(found, folder):
    assert (
        found.score_before == found.score_after
    ).all() and found.score_after.between(0, 1).all()
    for model, min_auc in (("random_forest", 0.8), ("isolation_forest", 0.7)):
        scores = found[found.model == model]
        assert_one_result_per_row(scores, table(folder, "txn_history", labelled=True))
        assert roc_auc(scores[LABEL], scores.score_after) >= min_auc


@covers_query(classification.fit_detectors)
def test_fit_detectors_reports_bounds_and_metrics(found, folder):
    history, [row] = table(folder, "txn_history", labelled=True), found.itertuples()
    for bounds in (
        run_duckdb_sql(folder, outliers.IQR_BOUNDS_SQL).to_pandas().itertuples()
    ):
        actual_bounds = getattr(row, f"{bounds.feature}_lower"), getattr(
            row, f"{bounds.feature}_upper"
        )
        assert actual_bounds == (bounds.lower_fence, bounds.upper_fence)
    assert (row.n_rows, row.n_fraud) == (len(history), history[LABEL].sum())
    assert (
        row.tn + row.fp + row.fn + row.tp
        == row.n_test
        == pytest.approx(row.n_rows / 5, abs=2 * row.n_rows**0.5)
    )
    assert row.auc >= 0.8 and 0 < row.iforest_threshold < 1


@covers_query(classification.score_with_saved_detectors)
def test_saved_detectors_score_the_feed(found, folder):
    feed = load_with_outlier_flags(folder, "txn_feed")
    assert_one_result_per_row(
        found, feed.assign(iqr_flag=feed.outlier.astype(int)), [*FEED_KEY, "iqr_flag"]
    )
    assert (found.forest_flag == (found.forest_score > 0.5)).all()
    assert (found.iforest_flag == (found.iforest_score > found.iforest_threshold)).all()
    assert (
        roc_auc(found[LABEL], found.forest_score) >= 0.85
        and roc_auc(found[LABEL], found.iforest_score) >= 0.7
    )
    assert (
        found[found[LABEL] == 0][["forest_flag", "iforest_flag"]].mean() < 0.05
    ).all()


@covers_query(anomalies.kmeans_cluster)
def test_kmeans_cluster_stats_match_source_and_cost_is_low(found, folder):
    history = table(folder, "txn_history")[list(MEASURES)]
    by_column = found.assign(total=found.n_rows * found["mean"]).groupby("column_name")
    assert len(found) == 60 and (by_column.n_rows.sum() == len(history)).all()
    np.testing.assert_allclose(
        by_column.total.sum()[history.columns], history.sum(), atol=1e-6
    )
    assert by_column.min_value.min().to_dict() == history.min().to_dict()
    assert by_column.max_value.max().to_dict() == history.max().to_dict()
    assert (
        found[found.column_name == "time_s"]
        .sort_values("cluster_id")
        .centre.is_monotonic_increasing
    )
    assert (
        abs(found.centre - found["mean"])
        <= 0.05 * history.std()[found.column_name].to_numpy()
    ).all()
    assert (
        (found.n_rows - 1) * found.stddev**2
    ).sum() <= 1.05 * best_time_split_cost(history)


@covers_query(anomalies.kmeans_flag)
def test_kmeans_flags_top_one_percent_by_centroid_distance(found, folder):
    history = table(folder, "txn_history")
    assert_one_result_per_row(found, history)
    assert (
        found.threshold == np.sort(found.distance)[math.ceil(99 * len(found) / 100) - 1]
    ).all()
    assert (found.is_anomaly == (found.distance >= found.threshold)).all()
    clustered = history.merge(found, on=ID)
    residuals = clustered[list(MEASURES)] - clustered.groupby("cluster_id")[
        list(MEASURES)
    ].transform("mean")
    assert found.distance.sum() == pytest.approx(
        np.square(residuals).to_numpy().sum(), rel=0.01
    )
    assert found.distance.sum() <= 1.05 * best_time_split_cost(history)


@covers_query(anomalies.kmeans_distance_histogram)
def test_distance_bins_are_contiguous_and_cover_all_rows(found, folder):
    assert found.n_rows.sum() == len(table(folder, "txn_history")) and set(
        found.cluster_id
    ) == {0, 1}
    for _, bins in found.sort_values("bin_no").groupby("cluster_id"):
        assert (
            list(bins.bin_no) == list(range(1, 51))
            and bins.n_rows.iloc[[0, -1]].min() > 0
        )
        assert (
            list(bins.bin_lower[1:]) == list(bins.bin_upper[:-1])
            and bins.bin_lower.min() >= 0
        )


@covers_query(anomalies.kmeans_distance_cutoffs)
def test_distance_cutoffs_are_within_the_rank_error(spark, found, folder):
    distances = anomalies.kmeans_flag(spark, folder).toPandas().distance
    assert (
        list(found.pct) == [90, 95, 99]
        and (found.n_values == len(table(folder, "txn_history"))).all()
    )
    for row in found.itertuples():
        assert abs((distances <= row.quantile_value).mean() - row.pct / 100) <= 0.01


@covers_query(anomalies.iforest_fit, "given", "odd")
def test_startup_isolation_forest_has_100_valid_trees(found):
    nodes = found.set_index(["tree_id", "node_id"], verify_integrity=True)
    assert found[found.node_id == 1].set_index(
        "tree_id"
    ).n_rows.to_dict() == dict.fromkeys(range(100), 256)
    assert (
        found.depth == np.floor(np.log2(found.node_id))
    ).all() and found.depth.max() == 8
    children = found[found.node_id > 1]
    children = children.groupby([children.tree_id, children.node_id // 2]).n_rows
    internal_nodes = nodes[nodes.feature.notna()]
    assert (
        children.sum().to_dict() == internal_nodes.n_rows.to_dict()
        and (children.size() == 2).all()
    )
    assert (
        internal_nodes.feature.isin(FEATURES).all()
        and internal_nodes.split_value.between(0, 1).all()
    )
    assert (
        found.n_rows.min() == 1
        and (found.feature.isna() == found.split_value.isna()).all()
    )


@covers_query(anomalies.iforest_flag)
def test_isolation_forest_ranks_frauds_high(found, folder):
    assert_one_result_per_row(found, table(folder, "txn_history"))
    assert_top_percent_flagged(found)
    assert roc_auc(found[LABEL], found.score) >= 0.8


@pytest.mark.parametrize("tables", ["given", "odd"])
@pytest.mark.parametrize(
    "query", [anomalies.iforest_per_batch, replays.stream_adaptive_iforest]
)
def test_isolation_forest_flags_top_one_percent_per_batch(found, folder):
    assert_one_result_per_row(found, table(folder, "txn_feed"), FEED_KEY)
    for _, batch in found.groupby(BATCH):
        assert_top_percent_flagged(batch)
        assert len(batch) > 1 or batch.score.item() == 0.5
    assert roc_auc(found[LABEL], found.score) >= 0.75


@covers_query(anomalies.iforest_frozen_vs_adaptive)
def test_frozen_and_adaptive_forests_are_compared_on_every_batch(found, folder):
    batch_sizes = table(folder, "txn_feed").groupby(BATCH).size().to_dict()
    frozen, adaptive = (
        found[found.strategy == strategy].set_index(BATCH)
        for strategy in ("frozen", "adaptive")
    )
    for metrics in (frozen, adaptive):
        assert (
            len(metrics) == len(batch_sizes)
            and metrics.n_rows.to_dict() == batch_sizes
            and metrics.auc.mean() >= 0.7
        )
        assert (
            metrics.auc.isna()
            == ((metrics.n_fraud == 0) | (metrics.n_fraud == metrics.n_rows))
        ).all()
    assert (
        frozen.threshold.nunique() == 1
        and found.threshold.between(0, 1, "neither").all()
    )
    assert (adaptive.n_flagged <= np.ceil((adaptive.n_rows - 1) / 100)).all()
    assert adaptive.n_caught.sum() >= adaptive.n_fraud.sum() / 10


@covers_query(anomalies.anomaly_study)
def test_anomaly_study_compares_three_detectors(found, folder):
    history = table(folder, "txn_history", labelled=True)
    detectors = found.set_index("detector")
    n_rows = len(history)
    n_fraud = history[LABEL].sum()
    assert sorted(found.detector) == ["dbscan", "isolation_forest", "kmeans"]
    assert (found.n_rows == n_rows).all() and (found.n_fraud == n_fraud).all()
    assert detectors.n_flagged["kmeans"] == pytest.approx(
        n_rows - math.ceil(0.99 * n_rows) + 1, abs=1
    )
    assert (
        0
        <= math.ceil((n_rows - 1) / 100) - detectors.n_flagged["isolation_forest"]
        <= 1
    )
    assert detectors.n_caught["isolation_forest"] >= n_fraud / 10
    points = (history[list(FEATURES)] / history[list(FEATURES)].std()).to_numpy()
    adjacency = np.array(
        [np.square(points - point).sum(axis=1) <= 0.25 for point in points]
    )
    is_noise = ~adjacency[:, adjacency.sum(axis=1) >= 10].any(axis=1)
    assert list(detectors.loc["dbscan", ["n_flagged", "n_caught"]]) == [
        is_noise.sum(),
        history[LABEL][is_noise].sum(),
    ]
    false_positive_rate = (found.n_flagged - found.n_caught) / (n_rows - n_fraud)
    np.testing.assert_allclose(
        found.auc, (found.n_caught / n_fraud + 1 - false_positive_rate) / 2
    )


@covers_query(replays.stream_random_forest)
def test_streaming_random_forest_detects_fraud_with_batch_scaling(found, folder):
    assert_one_result_per_row(found, table(folder, "txn_feed"), FEED_KEY)
    assert_min_auc(found, 0.65)
    assert set(found.approach) == {"RandomForest"}


@covers_query(replays.stream_cascade)
def test_streaming_cascade_scores_exactly_the_iqr_outliers(found, folder):
    assert_one_result_per_row(
        found, load_with_outlier_flags(folder, "txn_feed").query("outlier"), FEED_KEY
    )
    assert_min_auc(found, 0.85)


@covers_query(replays.stream_detector_comparison)
def test_running_totals_show_streaming_detectors_beat_random_baseline(found, folder):
    feed = load_with_outlier_flags(folder, "txn_feed", labelled=True)
    assert sorted(found.approach) == ["IQR", "IsolationForest", "RandomForest"]
    for row in found.itertuples():
        assert_confusion_counts(row, feed)
        assert row.hit_rate == row.tp / (row.tp + row.fp) > row.n_fraud / row.n_rows
        assert row.recall == row.tp / row.n_fraud
    iqr_row = found.set_index("approach").loc["IQR"]
    assert [iqr_row.tn, iqr_row.fp, iqr_row.fn, iqr_row.tp] == list(
        feed.groupby([LABEL, "outlier"]).size()
    )


@covers_query(replays.stream_alarms_per_batch)
def test_streaming_alerts_are_counted_per_detector_and_batch(found, folder):
    batches = (
        load_with_outlier_flags(folder, "txn_feed")
        .query("abs(time_s) <= 1e9")
        .groupby(BATCH)
    )
    iqr, iforest, random_forest = (
        counts.set_index(BATCH) for _, counts in found.groupby("approach")
    )
    assert all(
        counts.n_rows.to_dict() == batches.size().to_dict()
        for counts in (iqr, iforest, random_forest)
    )
    assert iqr.n_flagged.to_dict() == batches.outlier.sum().to_dict()
    assert (
        iforest.n_flagged <= np.ceil((iforest.n_rows - 1) / 100)
    ).all() and iforest.n_caught.sum() > 0
    assert random_forest.n_caught.sum() > random_forest.n_flagged.sum() / 2


@covers_query(replays.score_live_feed, "given", "odd")
def test_score_live_feed_writes_three_points_per_row(found, folder):
    feed = load_with_outlier_flags(folder, "txn_feed").query("abs(time_s) <= 1e9")
    offsets = (
        np.rint(feed.time_s * 1e6).astype("int64").to_numpy().astype("timedelta64[us]")
    )
    feed = feed.assign(
        point_time=np.datetime64("2024-01-01") + offsets,
        is_anomaly=feed.outlier.astype(float),
    )
    assert set(found.approach) == {"IQR", "RandomForest", "IsolationForest"}
    for _, points in found.groupby("approach"):
        assert_one_result_per_row(points, feed, [*FEED_KEY, AMOUNT, "point_time"])
        flag_rates = points.groupby(LABEL).is_anomaly.mean()
        assert flag_rates[1] > flag_rates[0]
    assert_one_result_per_row(
        found[found.approach == "IQR"], feed, [*FEED_KEY, AMOUNT, "is_anomaly"]
    )
    batches = found[found.approach == "IsolationForest"].groupby(BATCH).is_anomaly
    shortfall = np.ceil((batches.size() - 1) / 100) - batches.sum()
    is_duplicate = feed.duplicated([BATCH, *FEATURES])
    assert shortfall.between(
        0, is_duplicate.groupby(feed[BATCH]).sum() + (batches.size() == 2)
    ).all()


@covers_query(replays.stream_drift_monitor, "given", "odd")
def test_drift_ks_statistics_are_within_tolerance(found, folder):
    history, feed = (
        table(folder, name, finite=False) for name in ("txn_history", "txn_feed")
    )
    assert (
        len(found)
        == len(found.drop_duplicates([BATCH, "column_name"]))
        == 29 * feed[BATCH].nunique()
    )
    for row in found.itertuples():
        samples = (
            feed[row.column_name][feed[BATCH] == row.batch_id].to_numpy(),
            history[row.column_name].to_numpy(),
        )
        current, baseline = (np.sort(values[np.isfinite(values)]) for values in samples)
        assert (row.n_values, row.n_history) == (len(current), len(baseline))
        if len(current) and len(baseline):
            ecdfs = [
                values.searchsorted(np.append(current, baseline), "right") / len(values)
                for values in (current, baseline)
            ]
            assert row.distance == pytest.approx(
                np.abs(ecdfs[0] - ecdfs[1]).max(), abs=0.001
            )
            assert row.threshold == pytest.approx(
                0.001 + 1.95 * math.sqrt(1 / len(current) + 1 / len(baseline))
            )
            assert row.is_shifted == (row.distance > row.threshold)
        else:
            assert (
                np.isnan([row.distance, row.threshold]).all() and row.is_shifted is None
            )


@covers_query(replays.stream_latency_report)
def test_latency_is_measured_per_1000_row_batch(found, folder):
    [report] = found.itertuples()
    assert report.n_batches == math.ceil(
        len(table(folder, "txn_feed", finite=False)) / 1000
    )
    assert (
        0 < report.median_s <= report.p95_s <= report.max_s and report.cold_start_s > 0
    )
    assert report.meets_goal == (report.p95_s <= report.goal_s)
