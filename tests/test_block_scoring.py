"""Tests that block scoring of large forests returns exactly the same probabilities as MLlib."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.helpers import (
    INF,
    NAN,
    make_transactions_df,
    physical_plan,
    rows,
    make_transactions,
)
from txnsentry.detectors.classifiers import ForestParams, RandomForest
from txnsentry.kernels.voting_trees import FlatTree
from txnsentry.operators.training import TrainingSet
from txnsentry.schema import FEATURES
from txnsentry.streaming.replay import FeedReplay
from txnsentry.streaming.scoring import forest_stream
from txnsentry.streaming.setup import StreamSetup

SMALL_FOREST_NODES = "txnsentry.detectors.classifiers._SMALL_FOREST_NODES"


def round_to_grid(records: list[dict], step: float) -> list[dict]:
    return [
        row | {column: round(row[column] / step) * step for column in FEATURES}
        for row in records
    ]


@pytest.fixture(scope="module")
def forest(spark):
    """Fit a forest on integer features and arbitrary labels, giving half-integer thresholds and impure leaves."""
    records = [
        row | {"class_label": int(row["txn_id"] % 3 == 0)}
        for row in round_to_grid(make_transactions(600), 1.0)
    ]
    return RandomForest.fit(
        TrainingSet.prepare(make_transactions_df(spark, records), scaled=False),
        ForestParams(5, 7),
    )


def test_large_forest_block_scoring_matches_row_by_row_scoring(
    spark, forest, monkeypatch, tmp_path
):
    records = round_to_grid(make_transactions(900, seed=1), 0.5)
    records += [
        records[0] | dict.fromkeys(FEATURES, special_value)
        for special_value in (INF, -INF, NAN, -0.0)
    ]
    df = make_transactions_df(spark, records)
    expected = rows(forest.score_row_by_row(df), "txn_id", "score", "is_anomaly")
    monkeypatch.setattr(SMALL_FOREST_NODES, 0)
    forest.save(spark, str(tmp_path))
    for large_forest in (
        RandomForest(forest.scaling, forest.model),
        RandomForest.load(spark, str(tmp_path)),
    ):
        scored_df = large_forest.score(df)
        assert (
            "ArrowEvalPython" in physical_plan(scored_df)
            and scored_df.dtypes == forest.score_row_by_row(df).dtypes
        )
        assert rows(scored_df, "txn_id", "score", "is_anomaly") == expected
    assert len({score for _, score, _ in expected}) > 100
    assert rows(large_forest.score(df.repartition(2).filter(col("txn_id") < 0))) == []


def test_stream_output_is_unchanged_with_block_scoring(
    spark, forest, monkeypatch, tmp_path
):
    feed_df = make_transactions_df(
        spark,
        make_transactions(40, batch_id=1) + make_transactions(40, seed=1, batch_id=2),
    )

    def run_replay(work_dir):
        forest.save(spark, f"{work_dir}/state/random_forest")
        replay = FeedReplay(feed_df, str(work_dir))
        setup = StreamSetup(spark, f"{work_dir}/output", f"{work_dir}/state")
        return rows(
            replay.run(lambda: forest_stream(replay.stream(), setup), n_deliveries=2)
        )

    expected = run_replay(tmp_path / "small")
    monkeypatch.setattr(SMALL_FOREST_NODES, 0)
    assert run_replay(tmp_path / "large") == expected and len(expected) == 80


@pytest.mark.parametrize(
    "nodes", [[None], [(1, 2.0), (1, -1.0), None, (0, 0.0), None, None, None]]
)
def test_each_representative_point_is_routed_to_its_leaf(nodes):
    tree = FlatTree.of(nodes)
    leaves, points = tree.point_per_leaf(2)
    assert len(leaves) == nodes.count(None)
    np.testing.assert_array_equal(tree.leaves(points), leaves)
