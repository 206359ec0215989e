"""Tests for the IQR fence, z-score and centroid distance detectors."""

import pytest

from tests.helpers import (
    INF,
    NAN,
    assert_same_rows,
    make_transactions_df,
    rows,
    make_transactions,
)
from txnsentry.detectors.centres import Centres
from txnsentry.detectors.fences import Fence, Fences
from txnsentry.detectors.zscore import ZScore
from txnsentry.errors import InputError, MissingColumnError
from txnsentry.operators.frames import create_small_df


def pairs(spark, data):
    return create_small_df(spark, data, "x double, y double")


def collect_predictions(df):
    return [row.is_anomaly for row in df.collect()]


@pytest.fixture(scope="module")
def fences(spark):
    return Fences.fit(pairs(spark, [(n, n) for n in range(1, 9)]), ["x", "y"])


def test_fences_fit_computes_quartiles_and_bounds(fences):
    assert fences.fences[0] == Fence("x", 8, 2, 6, -4, 12)


def test_fence_bounds_are_inclusive_and_nulls_use_three_valued_logic(spark, fences):
    df = pairs(
        spark, [*[(x, 0) for x in (-4.5, -4, 12, 12.5, NAN, -INF, None)], (None, 99)]
    )
    assert collect_predictions(fences.flag(df)) == [1, 0, 0, 1, 1, 1, None, 1]
    assert fences.outliers(df).count() == 5


def test_column_without_finite_values_is_never_flagged(spark):
    df = pairs(spark, [(1, NAN), (2, INF), (3, None)])
    assert collect_predictions(Fences.fit(df, ["x", "y"]).flag(df)) == [0, 0, None]


def test_save_overwrites_existing_fences(spark, fences, tmp_path):
    Fences((Fence("z", 0),)).save(spark, str(tmp_path))
    fences.save(spark, str(tmp_path))
    assert Fences.load(spark, str(tmp_path)) == fences


def test_fences_fit_rejects_empty_or_missing_features(spark):
    with pytest.raises(InputError, match="at least one"):
        Fences.fit(pairs(spark, []), [])
    with pytest.raises(MissingColumnError, match="amount, v11"):
        Fences.fit(pairs(spark, []))


def test_zscore_threshold_is_exclusive(spark):
    df = pairs(spark, [(1, 7), (2, 7), (3, 7), (INF, 7), (None, 7)])
    zscore = ZScore.fit(df, "x")
    assert [row.zscore for row in zscore.flag(df).collect()] == [-1, 0, 1, None, None]
    assert (
        collect_predictions(zscore.flag(df, 0.35)),
        collect_predictions(zscore.flag(df, 1)),
    ) == ([1, 0, 1, 0, 0], [0] * 5)
    assert rows(ZScore.fit(df, "y").flag(df), "zscore", "is_anomaly") == [(None, 0)] * 5


def test_assign_picks_first_centroid_on_tie_and_skips_missing_centroids(spark):
    df = pairs(spark, [(1, 0), (2, 1)])
    two_centroids = Centres(("x", "y"), ((0, 0), (2, 0)))
    one_centroid = Centres(("x", "y"), (None, (2, 0)))
    assert rows(two_centroids.assign(df), "x", "distance", "cluster_id") == [
        (1, 1, 0),
        (2, 1, 1),
    ]
    assert (
        rows(one_centroid.assign(df), "distance_0", "distance", "cluster_id")
        == [(None, 1, 1)] * 2
    )


def test_kmeans_recovers_two_clusters_and_flags_outlier(spark):
    transactions = make_transactions(40, time_s=9000.0, amount=1.0) + make_transactions(
        59, first_id=40, time_s=0.0, amount=1.0
    )
    transactions[7]["amount"] = 401.0
    df = make_transactions_df(spark, transactions)
    centroids = Centres.fit_kmeans(df, ["time_s", "amount"])
    assert_same_rows(centroids.points, [(0.0, 1.0), (9000.0, 11.0)])
    assert rows(
        centroids.flag(df).filter("is_anomaly = 1"), "txn_id", "cluster_id"
    ) == [(7, 1)]


def test_identical_rows_form_one_cluster_with_one_bin(spark):
    df = make_transactions_df(spark, make_transactions(5, time_s=1.0, amount=2.0))
    assert rows(
        Centres.fit_kmeans(df, ["time_s", "amount"]).distance_histogram(df)
    ) == [(0, 1, 0.0, 0.0, 5)]
