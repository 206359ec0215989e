"""Tests for streaming jobs under restarts, replays and edge-case batches."""

from datetime import datetime
from functools import partial
from itertools import count
from threading import Barrier

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import (
    to_csv_text,
    make_transactions_df,
    physical_plan,
    rows,
    make_transactions,
)
from txnsentry.detectors.shift_monitor import Baseline
from txnsentry.schema import FEED_SCHEMA
from txnsentry.sources.csv_files import read_csv_stream
from txnsentry.sources.stream_tables import compact
from txnsentry.streaming import monitoring, scoring
from txnsentry.streaming.replay import FeedReplay
from txnsentry.streaming.setup import StreamSetup

ANCHOR = datetime(2024, 1, 1)

STREAMS = {
    "fences": scoring.fence_stream,
    "cascade": scoring.cascade_stream,
    "forest": scoring.forest_stream,
    "adaptive": scoring.adaptive_stream,
    "live": partial(scoring.live_stream, anchor=ANCHOR),
    "latest points": partial(scoring.latest_point_stream, anchor=ANCHOR),
    "intake": monitoring.intake_stream,
    "value counts": monitoring.value_count_stream,
    "timeline": partial(monitoring.timeline_stream, anchor=ANCHOR),
    "comparison": monitoring.comparison_stream,
}


class StreamHarness:
    """Manage a stream's landing, output and state directories. With no history, the stream must use saved models."""

    def __init__(self, spark, folder, saved_state_dir):
        self.spark = spark
        self.folder = folder
        self.deliveries = count()
        for name in ("landing", "state"):
            (folder / name).mkdir()
        for model in ("fences", "random_forest"):
            (folder / "state" / model).symlink_to(saved_state_dir / model)

    def deliver(self, transactions):
        make_transactions_df(self.spark, transactions).coalesce(2).write.parquet(
            str(self.folder / "landing" / str(next(self.deliveries)))
        )

    def setup(self):
        return StreamSetup(
            self.spark, str(self.folder / "output"), str(self.folder / "state")
        )

    def job(self, stream_factory):
        feed_df = self.spark.readStream.schema(FEED_SCHEMA).parquet(
            str(self.folder / "landing"), recursiveFileLookup=True
        )
        return stream_factory(feed_df, self.setup())

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a failure between a micro-batch's writes and its commit."""
        last_commit = max((self.folder / "state/progress/commits").glob("[0-9]*"))
        last_commit.unlink()
        for checksum in last_commit.parent.glob(f"*{last_commit.name}.crc*"):
            checksum.unlink()


def collect_stream_results(job, *columns):
    job.catch_up()
    return rows(job.result(), *columns)


def test_compaction_sorts_large_points_file_in_small_partitions(
    spark, tmp_path, monkeypatch
):
    table_path = str(tmp_path / "points")
    partition_sizes = []
    points_df = spark.range(4000).selectExpr(
        "id", "timestamp_seconds(id * 7919 % 4000) AS point_time"
    )
    points_df.write.parquet(f"{table_path}/micro_batch=0")
    original_sort = type(points_df).sortWithinPartitions

    def record_sizes_and_sort(df, *columns):
        partition_sizes.extend(df.rdd.glom().map(len).collect())
        return original_sort(df, *columns)

    monkeypatch.setattr(
        "txnsentry.sources.stream_tables.POINTS_PER_SORT", 500, raising=False
    )
    monkeypatch.setattr(type(points_df), "sortWithinPartitions", record_sizes_and_sort)
    compact(spark, table_path)
    [compacted_file] = tmp_path.glob("points/micro_batch=-1/*.parquet")
    assert pq.read_table(compacted_file)["id"].to_pylist() == sorted(
        range(4000), key=lambda row_id: row_id * 7919 % 4000
    )
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1000


def test_replay_writes_batch_ranges_without_partition_by_sort(
    spark, tmp_path, monkeypatch
):
    feed_df = spark.range(12).selectExpr("id AS txn_id", "id % 4 AS batch_id")
    monkeypatch.setattr(type(feed_df.write), "partitionBy", None)
    replay = FeedReplay(feed_df, str(tmp_path))
    replay.prepare([-1, 0, 2])
    prepared_rows = rows(spark.read.parquet(replay.prepared), "batch_id", "delivery")
    assert prepared_rows == sorted([(0, 1), (1, 2), (2, 2), (3, 3)] * 3)


def test_drift_ks_statistic_is_computed_without_aggregate_in_plan(spark):
    history = make_transactions(300)
    transactions = [
        row | {"batch_id": i % 2}
        for i, row in enumerate(make_transactions(200, seed=1))
    ]
    baseline = Baseline.fit(make_transactions_df(spark, history), ["v1"])
    drift_df = baseline.compare(
        baseline.place(make_transactions_df(spark, transactions).repartition(5))
    )
    assert "Aggregate" not in physical_plan(drift_df) and drift_df.count() == 2
    for batch_id, n_values, distance in rows(
        drift_df, "batch_id", "n_values", "distance"
    ):
        samples = [
            np.sort([row["v1"] for row in sample])
            for sample in (history, transactions[batch_id::2])
        ]
        baseline_cdf, batch_cdf = (
            sample.searchsorted(np.concatenate(samples), "right") / len(sample)
            for sample in samples
        )
        assert (n_values, distance) == (
            100,
            pytest.approx(np.abs(baseline_cdf - batch_cdf).max()),
        )


def test_csv_stream_listing_does_not_launch_one_task_per_file(spark, tmp_path):
    for i in range(100):
        (tmp_path / f"feed_{i}.csv").write_text(to_csv_text(make_transactions(1)))
    stream_df = read_csv_stream(spark, str(tmp_path), files_per_trigger=None)
    writer = stream_df.writeStream.format("noop").option(
        "checkpointLocation", f"{tmp_path}-state"
    )
    query = writer.trigger(availableNow=True).start()
    tracker = spark.sparkContext.statusTracker()
    query.awaitTermination()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    assert (
        max(
            tracker.getStageInfo(stage).numTasks
            for job in jobs
            for stage in job.stageIds
        )
        < 100
    )
    assert query.lastProgress.numInputRows == 200


def test_replay_splits_single_partition_into_files_for_parallel_reads(spark, tmp_path):
    replay = FeedReplay(
        spark.range(0, 200_000, 1, 1).selectExpr("id", "id DIV 1000 AS batch_id"),
        str(tmp_path),
    )
    replay.prepare([179])
    replay.deliver(0)
    ids_per_file = [
        pq.read_table(path)["id"].to_numpy()
        for path in (tmp_path / "landing").rglob("*.parquet")
    ]
    assert len(ids_per_file) == 4
    np.testing.assert_array_equal(
        np.sort(np.concatenate(ids_per_file)), np.arange(180_000)
    )


def test_replay_writes_deliveries_concurrently_with_correct_batches(
    spark, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet
    barrier = Barrier(3, timeout=30)

    def wait_and_write(writer, path):
        barrier.wait()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", wait_and_write)
    FeedReplay(
        spark.range(90).selectExpr("id", "id DIV 10 AS batch_id"), str(tmp_path)
    ).prepare([2, 5])
    for delivery_id in range(3):
        written_ids = pq.read_table(tmp_path / "prepared" / f"delivery={delivery_id}")[
            "id"
        ].to_pylist()
        assert sorted(written_ids) == list(
            range(30 * delivery_id, 30 * delivery_id + 30)
        )
