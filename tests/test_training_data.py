"""Tests for sampling, class rebalancing, SMOTE and feature scaling."""

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.helpers import NAN, make_transactions_df, rows, make_transactions
from txnsentry.errors import InputError, NoFraudError
from txnsentry.operators.frames import create_small_df
from txnsentry.operators.sampling import (
    oversample_minority,
    sample_with_replacement,
    train_test_split,
)
from txnsentry.operators.scaling import ScaledBatches, Scaling
from txnsentry.operators.smote import smote
from txnsentry.operators.training import TrainingSet

SAMPLERS = {
    "sample": lambda df: sample_with_replacement(df, 1.5),
    "oversample": lambda df: oversample_minority(df).rows(),
    "split": train_test_split,
    "smote": smote,
}


@pytest.mark.parametrize("draw", SAMPLERS)
def test_sampling_is_independent_of_row_order_and_partitioning(spark, draw):
    transactions = make_transactions(100, 8)
    coalesced_df = make_transactions_df(spark, transactions).coalesce(1)
    repartitioned_df = make_transactions_df(spark, transactions[::-1]).repartition(7)
    assert rows(SAMPLERS[draw](coalesced_df)) == rows(SAMPLERS[draw](repartitioned_df))


@pytest.mark.parametrize("fraction", [0.05, 600])
def test_sample_counts_have_poisson_mean_and_variance(spark, fraction):
    counts_df = (
        sample_with_replacement(spark.range(4000), fraction, key="id")
        .groupBy("id")
        .count()
    )
    counts = np.zeros(4000)
    counts[: counts_df.count()] = counts_df.toPandas()["count"]
    assert counts.mean() == pytest.approx(fraction, abs=4 * (fraction / 4000) ** 0.5)
    assert counts.var() == pytest.approx(counts.mean(), rel=0.1)


def test_zero_fraction_returns_no_rows_and_negative_fraction_raises(spark):
    assert sample_with_replacement(spark.range(100), 0, key="id").isEmpty()
    with pytest.raises(InputError):
        sample_with_replacement(spark.range(100), -1, key="id")


def test_oversampling_requires_fraud_rows_and_is_noop_for_fraud_majority(spark):
    with pytest.raises(NoFraudError, match="no fraud"):
        oversample_minority(make_transactions_df(spark, make_transactions(5)))
    unchanged_df = oversample_minority(
        make_transactions_df(spark, make_transactions(5, 3))
    ).rows()
    assert rows(unchanged_df, "txn_id", "copy_no") == [
        (txn_id, 1) for txn_id in range(5)
    ]


def test_keeping_originals_adds_each_fraud_row_once(spark):
    df = make_transactions_df(spark, make_transactions(60, 25))
    without_originals, with_originals = (
        rows(oversample_minority(df, keep_originals).report())
        for keep_originals in (False, True)
    )
    assert with_originals == [
        ("after", 35, without_originals[0][2] + 25),
        ("before", 35, 25),
    ]


def test_oversampling_single_fraud_row_uses_multiple_partitions(spark):
    df = spark.range(400_000, numPartitions=1).selectExpr(
        "id AS txn_id", "int(id = 0) AS class_label"
    )
    fraud_df = (
        oversample_minority(df)
        .rows()
        .where("class_label = 1")
        .withColumn("task", spark_partition_id())
    )
    n_copies, n_distinct_copies, max_copy_no, n_tasks = fraud_df.selectExpr(
        "count(*)", "count(DISTINCT copy_no)", "max(copy_no)", "count(DISTINCT task)"
    ).first()
    assert (
        n_copies == n_distinct_copies == max_copy_no == pytest.approx(400_000, rel=0.01)
        and n_tasks > 1
    )


def test_expanded_and_weighted_examples_preserve_class_counts(spark):
    training_set = TrainingSet.prepare(
        make_transactions_df(spark, make_transactions(200, 9))
    )
    class_counts = rows(training_set.rows().groupBy("class_label").count())
    assert rows(training_set.examples().groupBy("label").count()) == class_counts
    assert (
        rows(training_set.weighted_examples().groupBy("label").sum("n_copies"))
        == class_counts
    )


@pytest.mark.parametrize(
    ("n_fraud", "n_synthetic"), [(1, 0), (2, 22), (6, 14), (20, 0)]
)
def test_smote_balances_classes_and_assigns_ids_after_max_id(
    spark, n_fraud, n_synthetic
):
    balanced_df = smote(
        make_transactions_df(
            spark,
            make_transactions(26, n_fraud) + make_transactions(1, first_id=99, v1=NAN),
        )
    )
    synthetic_rows = rows(
        balanced_df.where("is_synthetic"), "txn_id", "base_id", "neighbour_id"
    )
    assert [txn_id for txn_id, _, _ in synthetic_rows] == list(
        range(100, 100 + n_synthetic)
    )
    assert all(
        base_id != neighbour_id and max(base_id, neighbour_id) < n_fraud
        for _, base_id, neighbour_id in synthetic_rows
    )


def test_min_max_scaling_does_not_clip_and_round_trips_through_save(spark, tmp_path):
    train_df, test_df = (
        create_small_df(spark, data, "x double, y double")
        for data in ([(1, 7), (2, 7), (3, 7)], [(5, 9)])
    )
    scaler = Scaling.min_max(train_df, ["x", "y"])
    assert (rows(scaler.apply(train_df)), rows(scaler.apply(test_df))) == (
        [(0, 0.5), (0.5, 0.5), (1, 0.5)],
        [(2, 0.5)],
    )
    assert rows(
        Scaling.min_max(train_df.where("false"), ["x", "y"]).apply(test_df)
    ) == [(None, None)]
    scaler.save(spark, str(tmp_path))
    assert Scaling.load(spark, str(tmp_path)) == scaler


def test_stddev_scaling_does_not_centre_and_maps_constant_columns_to_zero(spark):
    df = create_small_df(spark, [(1, 0.1), (2, 0.1), (3, 0.1)], "x double, y double")
    assert rows(Scaling.unit_deviation(df, df.columns).apply(df)) == [
        (1, 0),
        (2, 0),
        (3, 0),
    ]
    assert rows(
        Scaling.unit_deviation(df.where("x = 2"), df.columns).apply(df.where("x = 2"))
    ) == [(0, 0)]


def test_batches_are_scaled_independently(spark):
    df = create_small_df(
        spark,
        [(0, 1), (0, 2), (0, 5), (1, 10), (1, 20), (1, 50), (2, 4)],
        "batch_id bigint, x double",
    )
    scaled = ScaledBatches.of(df, ["x"])
    assert [vector for _, vector in rows(scaled.rows, "batch_id", "features")] == [
        [0],
        [0.25],
        [1],
    ] * 2 + [[0.5]]
    assert scaled.largest_batch == 3
