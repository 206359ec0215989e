"""Queries that replay the stored feed through a streaming job and return its output table."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from txnsentry.detectors.live import TRAINED_SCALING
from txnsentry.jobs import score
from txnsentry.operators.batches import find_boundary_batch
from txnsentry.operators.evaluation import count_detections
from txnsentry.operators.points import POINT_TIME, summarise_points
from txnsentry.plans import sql_parts as part
from txnsentry.plans.time_series import ANCHOR, FENCE_POINTS_SQL
from txnsentry.schema import AMOUNT, APPROACH, BATCH, COLUMNS, ID, LABEL, PREDICTION
from txnsentry.sources.chunks import get_chunk_dir, assign_chunk_ids, write_chunks
from txnsentry.sources.tables import read_feed, read_history
from txnsentry.streaming import monitoring, scoring
from txnsentry.streaming.latency import latency_report, time_micro_batches
from txnsentry.streaming.replay import FeedReplay
from txnsentry.streaming.setup import StreamJob, StreamSetup
from txnsentry.workspace import new_scratch_path


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    build_job: Callable[[DataFrame, StreamSetup], StreamJob],
) -> DataFrame:
    folder = new_scratch_path(spark, "replay")
    replay = FeedReplay(read_feed(spark, data_dir), folder)
    setup = StreamSetup(
        spark, f"{folder}/output", f"{folder}/state", read_history(spark, data_dir)
    )
    return replay.run(lambda: build_job(replay.stream(), setup))


def stream_micro_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion log with each batch's sequence number and counts of kept and dropped rows."""
    return _run_replay(spark, data_dir, monitoring.intake_stream)


BATCH_LOG_SQL = f"""
    SELECT batch_id, row_number() OVER (ORDER BY batch_id) - 1 AS epoch_no, count(*) AS n_rows,
           {part.count_where(part.IS_COMPLETE)} AS n_kept, n_rows - n_kept AS n_dropped, n_kept = 0 AS skipped
    FROM txn_feed GROUP BY batch_id"""


def stream_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming transactions against IQR bounds fixed at startup."""
    return _run_replay(spark, data_dir, scoring.fence_stream)


FEED_PREDICTIONS_SQL = f"""
    SELECT txn_id, batch_id, 'IQR' AS approach, amount, class_label, is_anomaly
    FROM {part.flag_iqr_outliers(part.COMPLETE_FEED)}"""


def stream_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming batches with the random forest trained at startup, using per-batch min-max scaling."""
    return _run_replay(spark, data_dir, scoring.forest_stream)


def stream_adaptive_iforest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming batch with an isolation forest refitted on that batch."""
    return _run_replay(spark, data_dir, scoring.adaptive_stream)


def stream_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the random forest trained at startup to incoming transactions flagged by the fixed IQR bounds."""
    return _run_replay(spark, data_dir, scoring.cascade_stream)


def stream_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prediction and label value counts for each incoming batch, ranked by descending frequency."""
    return _run_replay(spark, data_dir, monitoring.value_count_stream)


BATCH_VALUE_COUNTS_SQL = part.value_counts(
    part.flag_iqr_outliers(part.COMPLETE_FEED), "batch_id,"
)


def stream_alert_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly transaction, alert and fraud counts for the dashboard, including late-arriving rows."""
    return _run_replay(
        spark, data_dir, partial(monitoring.timeline_stream, anchor=ANCHOR)
    )


ALERT_TIMELINE_SQL = f"""
    SELECT TIMESTAMP '2024-01-01' + to_hours(floor(time_s / 3600)::BIGINT) AS hour_start, {part.DETECTION_METRICS},
           sum(if(is_anomaly = 1, amount, 0)) AS flagged_amount
    FROM {part.flag_iqr_outliers(part.VALID_POINTS_FEED)} GROUP BY hour_start"""


def stream_detector_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative classification metrics for each of the three live detectors."""
    return _run_replay(spark, data_dir, monitoring.comparison_stream)


def stream_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift from the history per batch and feature, and report whether it is statistically significant."""
    return _run_replay(spark, data_dir, monitoring.drift_stream)


def stream_alarms_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts and true positives per live detector and batch. The random forest uses training-time scaling."""
    points_df = _run_replay(
        spark,
        data_dir,
        partial(scoring.live_stream, anchor=ANCHOR, forest_scaling=TRAINED_SCALING),
    )
    return count_detections(points_df, [APPROACH, BATCH])


def metric_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert time-series points by approach and timestamp, and return the latest point for each key."""
    points_df = _run_replay(
        spark, data_dir, partial(scoring.latest_point_stream, anchor=ANCHOR)
    )
    return points_df.select(APPROACH, POINT_TIME, ID, BATCH, AMOUNT, LABEL, PREDICTION)


LATEST_POINTS_SQL = f"""
    SELECT approach, point_time, txn_id, batch_id, amount, class_label, is_anomaly FROM ({FENCE_POINTS_SQL})
    QUALIFY row_number() OVER (PARTITION BY point_time
        ORDER BY batch_id DESC, txn_id DESC, amount DESC, class_label DESC, is_anomaly DESC) = 1"""


def stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart a stream halfway through the feed and return per-batch statistics of the points written.

    The second run starts a day later with no history, so it must recover the state saved by the first run.
    """
    folder = new_scratch_path(spark, "replay")
    feed_df = read_feed(spark, data_dir)
    replay = FeedReplay(feed_df, folder)
    replay.prepare([find_boundary_batch(feed_df, share=0.5) or 0])
    runs = [(read_history(spark, data_dir), ANCHOR), (None, ANCHOR + timedelta(days=1))]
    for run_index, (history_df, anchor) in enumerate(runs):
        replay.deliver(run_index)
        setup = StreamSetup(spark, f"{folder}/output", f"{folder}/state", history_df)
        job = scoring.fence_point_stream(replay.stream(), setup, anchor)
        job.catch_up()
    return summarise_points(job.result(), [BATCH]).select(
        BATCH, "n_points", "n_flagged", "first_time", "last_time"
    )


POINTS_PER_BATCH_SQL = f"""
    SELECT batch_id, count(*) AS n_points, {part.N_FLAGGED}, min(point_time) AS first_time, max(point_time) AS last_time
    FROM ({FENCE_POINTS_SQL}) GROUP BY batch_id"""


def score_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job on the feed, replayed as CSV files with headers, and return the points written."""
    folder = new_scratch_path(spark, "replay")
    replay = FeedReplay(read_feed(spark, data_dir), folder, as_csv=True)
    points_df = replay.run(
        partial(
            _start_scoring_job,
            spark,
            data_dir,
            replay.landing,
            folder,
            files_per_trigger=None,
        )
    )
    return points_df.drop("measurement")


def stream_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the scoring job's micro-batch latency, replaying the full feed as one 1000-row file per trigger."""
    folder = new_scratch_path(spark, "latency")
    indexed_df = read_feed(spark, data_dir).withColumn(
        "position", monotonically_increasing_id()
    )
    write_chunks(
        assign_chunk_ids(indexed_df, [BATCH, "position"]), folder, (ID, *COLUMNS)
    )
    job = _start_scoring_job(
        spark, data_dir, get_chunk_dir(folder), folder, files_per_trigger=1
    )
    return latency_report(spark, time_micro_batches(job.start_bounded()))


def _start_scoring_job(
    spark: SparkSession, data_dir: str, watched: str, folder: str, **options
) -> StreamJob:
    history_df = read_history(spark, data_dir)
    output_dir = f"{folder}/output"
    state_dir = f"{folder}/state"
    return score.score_live_feed(
        spark, history_df, watched, output_dir, state_dir, anchor=ANCHOR, **options
    )
