"""Tests for concurrent execution of the drift analysis jobs."""

from threading import Event

from tests.helpers import make_transactions_df, rows, make_transactions
from txnsentry.jobs import drift
from txnsentry.operators.scaling import ScaledBatches


def test_batch_ranges_are_computed_concurrently_with_forest_fit(spark, monkeypatch):
    original_fit = drift.fit_startup_forest
    original_scale = ScaledBatches.of
    scaling_started = Event()

    def signal_and_scale(df):
        scaling_started.set()
        return original_scale(df)

    def wait_and_fit(history_df):
        assert scaling_started.wait(20)
        return original_fit(history_df)

    monkeypatch.setattr(ScaledBatches, "of", signal_and_scale)
    monkeypatch.setattr(drift, "fit_startup_forest", wait_and_fit)
    history_df = make_transactions_df(spark, make_transactions(100, 20))
    feed_df = make_transactions_df(spark, make_transactions(30, 4, seed=1, batch_id=25))
    assert (
        rows(drift.forest_response(history_df, feed_df), "n_rows", "n_fraud")
        == [(30, 4)] * 4
    )
