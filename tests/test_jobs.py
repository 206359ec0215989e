"""End-to-end job tests. Jobs with no return value are run through the CLI."""

import json

import numpy as np
import pandas as pd
import pytest

from tests.helpers import (
    HEADER,
    NAN,
    to_csv_text,
    make_transactions_df,
    roc_auc,
    make_transactions,
)
from txnsentry.cli import main
from txnsentry.detectors.tuning import ParamGrid
from txnsentry.jobs.studies import classifier_study
from txnsentry.jobs.train import oversample_history, search_forests
from txnsentry.schema import COLUMNS, MONITORED_COLUMNS


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Write a CSV file with a header and no IDs: 270 legitimate rows, 30 frauds and two rows invalid for training."""
    path = tmp_path_factory.mktemp("history") / "history.csv"
    path.write_text(
        to_csv_text(
            make_transactions(300, 30)
            + make_transactions(1, 1, v1=NAN)
            + make_transactions(1, class_label=None)
        )
    )
    return path


@pytest.fixture(scope="module")
def inbox(tmp_path_factory):
    """Create an input directory with four 50-row batches, each containing five frauds."""
    input_dir = tmp_path_factory.mktemp("inbox")
    for batch_id in range(19, 23):
        (input_dir / f"feed_{batch_id}.csv").write_text(
            to_csv_text(make_transactions(50, 5, seed=batch_id))
        )
    return input_dir


def run(*args):
    return main([str(arg) for arg in args])


def sizes(output_dir):
    return {
        table.name: len(pd.read_parquet(table)) for table in output_dir.glob("[!_.]*")
    }


def assert_report_matches(metrics, predictions):
    """Assert that a report row's confusion matrix and ROC AUC match the given predictions."""
    confusion_counts = np.bincount(
        2 * predictions.class_label + predictions.is_anomaly, minlength=4
    )
    assert [metrics.tn, metrics.fp, metrics.fn, metrics.tp] == list(confusion_counts)
    assert metrics.auc == pytest.approx(
        roc_auc(predictions.class_label, predictions.score), nan_ok=True
    )


def make_custom_feature_rows(n_rows, n_fraud, seed):
    """Build transactions without most PCA components, where only a custom column predicts fraud."""
    df = pd.DataFrame(make_transactions(n_rows, n_fraud, seed))
    return df[["txn_id", "time_s", "v1", "amount", "class_label"]].assign(
        **{"Risk Score": df.v2 + df.v4}
    )


def test_jobs_support_custom_feature_and_iqr_columns(spark, tmp_path, capsys):
    history_path = tmp_path / "history.csv"
    input_dir = tmp_path / "inbox"
    model_dir = tmp_path / "models"
    make_custom_feature_rows(300, 30, 0).to_csv(history_path, index=False)
    input_dir.mkdir()
    make_custom_feature_rows(50, 5, 3).to_csv(input_dir / "feed_1.csv", index=False)
    assert (
        run("fit", history_path, model_dir, "--fenced", "risk score")
        == run("score", model_dir, input_dir, tmp_path)
        == 0
    )
    predictions = pd.read_parquet(tmp_path / "verdicts").sort_values("txn_id")
    assert (
        list(predictions.forest_flag) == [1] * 5 + [0] * 45
        and predictions.iqr_flag[:5].all()
    )
    assert json.loads((model_dir / "random_forest/scaling.json").read_text())[
        "features"
    ] == ["v1", "amount", "risk score"]

    watch_args = (
        "watch",
        history_path,
        input_dir,
        tmp_path / "output",
        tmp_path / "state",
        "--once",
    )
    assert (
        run(*watch_args, "--fenced", "risk score", "--forest-scaling", "trained") == 0
    )
    points = pd.read_parquet(tmp_path / "output/points").pivot(
        index="txn_id", columns="approach", values="is_anomaly"
    )
    assert list(points.IQR) == list(predictions.iqr_flag) and list(
        points.RandomForest
    ) == list(predictions.forest_flag)

    make_custom_feature_rows(5, 1, 0).drop(columns="v1").to_csv(
        tmp_path / "short.csv", index=False
    )
    expected_errors = {
        ("fit", history_path, model_dir, "--fenced", ""): "must be fenced",
        ("fit", history_path, model_dir, "--fenced", "luck"): "missing column(s): luck",
        ("score", model_dir, tmp_path / "short.csv", tmp_path): "missing column(s): v1",
        (*watch_args, "--no-feed-ids"): "missing column(s): risk score",
    }
    for args, message in expected_errors.items():
        assert run(*args) == 2
        assert message in capsys.readouterr().err


@pytest.mark.parametrize("command", ["train-logistic", "train-forest", "tune-forest"])
def test_training_writes_metrics_matching_predictions(
    spark, history, tmp_path, command
):
    if command == "tune-forest":
        search_results = search_forests(
            spark, str(history), str(tmp_path), ParamGrid((1, 4), (1,), (16,))
        ).toPandas()
        assert (
            pd.read_parquet(tmp_path / "tuned_forest")
            .merge(search_results)
            .is_best.item()
        )
    else:
        assert run(command, history, tmp_path) == 0
    predictions = pd.read_parquet(tmp_path / "verdicts")
    metrics = pd.read_parquet(tmp_path / "quality").set_index("rows")
    assert len(predictions) == 300
    assert_report_matches(metrics.loc["all"], predictions)
    assert_report_matches(metrics.loc["test"], predictions[predictions.side == "test"])


def test_oversampling_writes_class_counts(spark, history, tmp_path):
    n_sampled = (
        oversample_history(spark, str(history), str(tmp_path))
        .where("class_label = 1")
        .count()
    )
    counts = pd.read_parquet(tmp_path / "class_counts")
    assert sorted(counts.itertuples(index=False)) == [
        ("after", 270, n_sampled),
        ("before", 270, 31),
    ]


def test_saved_detectors_score_unlabelled_rows_in_a_later_job(history, tmp_path):
    unlabelled_rows = [
        row | {"class_label": None} for row in make_transactions(50, 5, seed=3)
    ]
    (tmp_path / "new.csv").write_text(
        to_csv_text(unlabelled_rows, with_ids=True).replace(",Class", "")
    )
    assert run("fit", history, tmp_path / "models") == 0
    assert (
        run("score", tmp_path / "models", tmp_path / "new.csv", tmp_path / "output")
        == 0
    )
    predictions = (
        pd.read_parquet(tmp_path / "output/verdicts").set_index("txn_id").sort_index()
    )
    assert (
        list(predictions.forest_flag) == [1] * 5 + [0] * 45
        and predictions.iqr_flag[:5].all()
    )
    assert predictions.iforest_score.between(0, 1).all()


def test_invalid_history_reports_clear_error(spark, tmp_path, capsys):
    expected_errors = {
        to_csv_text(make_transactions(20)): "no fraud",
        HEADER.replace("V4,", ""): "missing column(s): v4",
    }
    for text, message in expected_errors.items():
        (tmp_path / "history.csv").write_text(text)
        assert run("fit", tmp_path / "history.csv", tmp_path / "models") == 2
        assert message in capsys.readouterr().err


def test_invalid_paths_and_options_report_clear_errors(history, tmp_path, capsys):
    stream_dirs = (tmp_path / "output", tmp_path / "state")
    expected_errors = {
        ("score", tmp_path, history, tmp_path): "holds no saved fences",
        ("watch", history, tmp_path / "absent", *stream_dirs): "no folder named",
        (
            "watch",
            history,
            tmp_path,
            *stream_dirs,
            "--files-per-trigger",
            0,
        ): "at least one file",
    }
    for args, message in expected_errors.items():
        assert run(*args) == 2
        assert message in capsys.readouterr().err


def test_watch_ingests_exported_chunks(history, tmp_path):
    assert (
        run(
            "export",
            history,
            tmp_path,
            "--chunk-rows",
            200,
            "--first-rescaled-chunk",
            1,
            "--factor",
            2,
        )
        == 0
    )
    chunks = [pd.read_csv(path) for path in sorted(tmp_path.glob("chunks/*/*.csv"))]
    assert [(len(chunk), chunk.Class.sum()) for chunk in chunks] == [
        (200, 30),
        (200, 100),
        (140, 140),
    ]
    amounts = [
        row["amount"] * (1 + row["txn_id"] // 200) for row in make_transactions(300, 30)
    ]
    assert (
        list(pd.concat(chunks).Amount[:300]) == pytest.approx(amounts)
        and ",".join(chunks[0]) == HEADER
    )

    stream_dirs = [tmp_path / name for name in ("chunks", "output", "state")]
    watch_args = ("watch", history, *stream_dirs, "--once", "--keep-unlabelled")
    assert run(*watch_args, "--files-per-trigger", 3, "--anchor", "2030-05-01") == 0
    (tmp_path / "chunks/feed_7.csv").write_text(
        to_csv_text(make_transactions(5, class_label=None))
    )
    assert run(*watch_args, "--shift", "7:0") == 0
    points = pd.read_parquet(tmp_path / "output/points").groupby("batch_id")
    assert points.size().to_dict() == {0: 600, 1: 600, 2: 420, 7: 15}
    assert (
        points.point_time.min()[7] == pd.Timestamp("2030-05-01")
        and points.amount.max()[7] == 0
    )
    assert (
        json.loads((tmp_path / "state/random_forest/hold_out.json").read_text())["auc"]
        > 0.9
    )


def test_export_points_partitions_stream_output_by_batch(history, inbox, tmp_path):
    stream_dirs = (tmp_path / "output", tmp_path / "state")
    assert (
        run(
            "stream",
            "fence-points",
            history,
            inbox,
            *stream_dirs,
            "--once",
            "--files-per-trigger",
            4,
        )
        == 0
    )
    assert run("export-points", tmp_path / "output/points", tmp_path) == 0
    partitions = {
        path.parent.name: path.read_text().splitlines()
        for path in tmp_path.glob("lines/*/*.txt")
    }
    assert {name: len(lines) for name, lines in partitions.items()} == {
        f"batch_id={batch_id}": 50 for batch_id in range(19, 23)
    }


def test_drift_study_writes_its_reports(history, inbox, tmp_path):
    assert run("drift-study", history, inbox, tmp_path) == 0
    expected = {
        "fence_response": 12,
        "forest_response": 4,
        "frozen_versus_adaptive": 8,
        "retraining_gain": 2,
    }
    assert sizes(tmp_path) == expected
    flagged_counts = (
        pd.read_parquet(tmp_path / "fence_response").groupby("scenario").n_flagged.sum()
    )
    assert flagged_counts["none"] < flagged_counts["mild"] < flagged_counts["strong"]


def test_outlier_study_writes_its_reports(history, tmp_path):
    assert run("outlier-study", history, tmp_path) == 0
    assert sizes(tmp_path) == {
        "correlation": 961,
        "summary": 31,
        "summary_by_class": 62,
        "summary_of_outliers": 31,
        "fences": 4,
        "frauds": 31,
        "comparison": 2,
    }
    source = pd.read_csv(history, header=0, names=COLUMNS)
    summary = pd.read_parquet(tmp_path / "summary").set_index("column_name")
    np.testing.assert_allclose(
        summary.loc[source.columns, ["mean", "stddev"]], source.agg(["mean", "std"]).T
    )
    monitored = source[list(MONITORED_COLUMNS)]
    bounds = (
        pd.read_parquet(tmp_path / "fences").set_index("feature").loc[monitored.columns]
    )
    np.testing.assert_allclose(
        bounds.q1, np.quantile(monitored, 0.25, axis=0, method="inverted_cdf")
    )
    is_outlier = (
        (monitored < bounds.lower_fence) | (monitored > bounds.upper_fence)
    ).any(axis=1)
    assert (
        pd.read_parquet(tmp_path / "comparison").set_index("detector").n_flagged["iqr"]
        == is_outlier.sum()
    )
    assert (
        pd.read_parquet(tmp_path / "frauds").caught.sum()
        == source.class_label[is_outlier].sum()
    )


def test_anomaly_study_writes_its_reports(history, tmp_path):
    assert run("anomaly-study", history, tmp_path) == 0
    assert sizes(tmp_path) == {
        "verdicts": 300,
        "cluster_summary": 60,
        "cluster_distances": 100,
        "summary_of_isolated": 4,
        "frauds": 30,
        "comparison": 3,
    }
    assert set(pd.read_parquet(tmp_path / "summary_of_isolated").n_values) == {3}
    predictions = pd.read_parquet(tmp_path / "verdicts")
    for row in pd.read_parquet(tmp_path / "comparison").itertuples():
        flags = predictions[row.detector]
        assert (row.n_flagged, row.n_caught) == (
            flags.sum(),
            flags @ predictions.class_label,
        )


def test_classifier_study_writes_its_reports(spark, tmp_path):
    classifier_study(
        spark,
        make_transactions_df(spark, make_transactions(300, 30)),
        str(tmp_path),
        ParamGrid((5, 10), (2, 3), (16,)),
    )
    row_counts = sizes(tmp_path)
    assert row_counts.pop("verdicts") > 900
    assert row_counts == {
        "class_counts": 2,
        "fraud_by_period": 4,
        "grid_search": 4,
        "tuned_forest": 1,
        "hold_out": 4,
        "comparison": 4,
    }
    predictions = pd.read_parquet(tmp_path / "verdicts")
    for report, evaluated in (
        ("comparison", predictions),
        ("hold_out", predictions[predictions.side == "test"]),
    ):
        for metrics in pd.read_parquet(tmp_path / report).itertuples():
            assert_report_matches(metrics, evaluated[evaluated.model == metrics.model])
