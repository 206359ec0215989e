"""Tests that query results are unaffected by repeated executor loss during execution."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from tests.helpers import assert_same_rows, data_dir, rows
from txnsentry.plans import anomalies, classification, features, outliers, preparation

MAX_LOSSES = 20


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keys()):
        spark_env.blockManager().master().removeRdd(rdd_id, False)


def assert_survives_lost_executors(spark, query):
    def run_query():
        return rows(query(spark, data_dir("sf0.01")))

    expected, n_losses = run_query(), 0
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_query)
        while n_losses < MAX_LOSSES and wait([future], timeout=0.3).not_done:
            simulate_executor_loss(spark)
            n_losses += 1
    assert n_losses > 0
    assert_same_rows(future.result(), expected)


@pytest.mark.parametrize(
    "query",
    [
        preparation.chunked_csv_sink,
        outliers.roc_auc,
        features.with_synthetic_frauds,
        anomalies.dbscan_clusters,
        classification.random_forest_flag,
    ],
)
def test_query_recovers_from_executor_loss(spark, many_partitions, query):
    assert_survives_lost_executors(spark, query)
