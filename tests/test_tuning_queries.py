"""Tests for queries that run the full random forest grid search. They share one search, so its result is cached."""

import math

import numpy as np
import pytest

from tests.helpers import data_dir, rows
from tests.test_model_queries import assert_confusion_counts, load_with_outlier_flags
from txnsentry.detectors.tuning import GridSearch
from txnsentry.plans import classification, features
from txnsentry.schema import ID

PARAM_COLUMNS = ["num_trees", "max_depth", "max_bins"]
MODELS = ["cascade", "forest", "logistic", "tuned_forest"]


@pytest.fixture(scope="module")
def run(spark):
    """Yield a query runner for the test dataset that memoizes grid searches by row IDs and arguments."""
    original_search, cache = GridSearch.run, {}

    def run_cached_search(df, *args, **kwargs):
        key = (*rows(df, ID), *args, *kwargs.items())
        if key not in cache:
            cache[key] = original_search(df, *args, **kwargs)
        return cache[key]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(GridSearch, "run", run_cached_search)
        yield lambda query: query(spark, data_dir("sf0.01")).toPandas()


def test_grid_search_selects_best_of_27_parameter_combinations(run):
    result = run(classification.forest_grid_search)
    assert len(result.drop_duplicates(PARAM_COLUMNS)) == len(result) == 27
    np.testing.assert_allclose(
        result.mean_auc, result[["auc_1", "auc_2", "auc_3"]].mean(axis=1)
    )
    ranked = result.sort_values(
        ["mean_auc", *PARAM_COLUMNS], ascending=[False, True, True, True]
    )
    assert list(ranked.is_best) == [True] + [False] * 26
    assert result.mean_auc.min() >= 0.8


def test_best_hyperparameters_match_grid_search_and_generalize_to_test_set(run):
    best_params = run(classification.best_hyperparameters)
    assert (
        best_params.merge(run(classification.forest_grid_search)).is_best.item()
        and best_params.test_auc.item() >= 0.8
    )


def test_classifier_study_compares_four_models(run):
    result = run(classification.classifier_study)
    history = load_with_outlier_flags(data_dir("sf0.01"), "txn_history", True)
    assert sorted(result.model) == MODELS
    for row in result.itertuples():
        assert_confusion_counts(
            row, history[history.outlier] if row.model == "cascade" else history
        )
        assert row.auc >= 0.85


def test_holdout_comparison_covers_exactly_the_test_set(run):
    result = run(classification.classifier_hold_out)
    history = load_with_outlier_flags(data_dir("sf0.01"), "txn_history", True)
    test_set = history[
        history[ID].isin(run(features.train_test_split).query("side == 'test'")[ID])
    ]
    assert sorted(result.model) == MODELS and abs(
        len(test_set) - len(history) / 5
    ) <= 2 * math.sqrt(len(history))
    for row in result.itertuples():
        assert_confusion_counts(
            row, test_set[test_set.outlier] if row.model == "cascade" else test_set
        )
        assert row.auc >= 0.8
