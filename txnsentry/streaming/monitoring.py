"""Streaming jobs that maintain the small tables used by monitoring dashboards."""

from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from txnsentry.detectors.live import APPROACHES, LiveDetectors
from txnsentry.detectors.shift_monitor import FINDINGS_SCHEMA
from txnsentry.functions.clock import hour_start
from txnsentry.operators.cleaning import (
    drop_incomplete,
    is_complete,
    filter_valid_points,
    filter_finite,
    filter_labelled,
)
from txnsentry.operators.evaluation import (
    CONFUSION_METRICS,
    DETECTION_METRICS,
    count_detections,
    build_count_aggregates,
    with_precision_recall,
)
from txnsentry.operators.frames import fill_missing_keys
from txnsentry.operators.groups import with_row_index
from txnsentry.operators.profiling import value_counts
from txnsentry.schema import AMOUNT, APPROACH, BATCH, LABEL, PREDICTION, build_ddl
from txnsentry.sources import files
from txnsentry.streaming.scoring import (
    BATCH_COUNTS,
    flag_outliers_by_fences,
    with_cached_batch,
)
from txnsentry.streaming.setup import StreamJob, StreamSetup
from txnsentry.streaming.sinks import append_once, merge_once

TRANSACTIONS = "transactions"
BATCH_LOG = "batch_log"
HOURS = "hours"
TOTALS = "totals"
SHIFTS = "shifts"

BATCH_COUNTS_SCHEMA = (
    f"{BATCH} bigint, column_name string, column_value int, n_rows bigint, place int"
)
_BATCH_LOG_SCHEMA = f"{BATCH} bigint, epoch_no bigint, n_rows bigint, n_kept bigint, n_dropped bigint, skipped boolean"


def intake_stream(feed: DataFrame, setup: StreamSetup) -> StreamJob:
    """Ingest the complete rows of each batch, and log its epoch number and its kept and dropped row counts.

    A batch with no complete rows is logged as skipped and writes no transactions.
    """
    # Each micro-batch saves the starting epoch for the next one, so a retry reuses the same epoch numbers.
    epochs_dir = f"{setup.state}/epochs"

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        append_once(
            drop_incomplete(batch_df), setup.table(TRANSACTIONS), micro_batch_id
        )
        counts_df = batch_df.groupBy(BATCH).agg(
            *build_count_aggregates("n_rows"),
            expr(f"count_if({is_complete()}) AS n_kept"),
        )
        start_epoch = (
            files.read_json(setup.spark, f"{epochs_dir}/{micro_batch_id}.json")
            if micro_batch_id
            else 0
        )
        log_df = with_row_index(counts_df, [BATCH]).selectExpr(
            "* EXCEPT (ordinal)",
            f"ordinal + {start_epoch} AS epoch_no",
            "n_rows - n_kept AS n_dropped",
            "n_kept = 0 AS skipped",
        )
        append_once(log_df, setup.table(BATCH_LOG), micro_batch_id)
        files.write_json(
            setup.spark,
            f"{epochs_dir}/{micro_batch_id + 1}.json",
            start_epoch + log_df.count(),
        )

    return setup.for_each(
        feed,
        with_cached_batch(process_batch),
        setup.reader(BATCH_LOG, _BATCH_LOG_SCHEMA),
    )


def value_count_stream(feed: DataFrame, setup: StreamSetup) -> StreamJob:
    """Compute value counts of the IQR predictions and labels over the complete rows of each batch."""
    scored_df = flag_outliers_by_fences(drop_incomplete(feed), setup.fences()).select(
        BATCH, PREDICTION, LABEL
    )

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        append_once(
            value_counts(batch_df, [PREDICTION, LABEL], [BATCH]),
            setup.table(BATCH_COUNTS),
            micro_batch_id,
        )

    return setup.for_each(
        scored_df, process_batch, setup.reader(BATCH_COUNTS, BATCH_COUNTS_SCHEMA)
    )


def timeline_stream(feed: DataFrame, setup: StreamSetup, anchor: datetime) -> StreamJob:
    """Aggregate transactions, alerts and frauds by event-time hour, updating the totals as late data arrives.

    No watermark is set, so late rows are never dropped. The state and the table hold one small row per hour.
    Spark keeps one state store per shuffle partition, so use few shuffle partitions on this stream's first run.
    """
    scored_df = flag_outliers_by_fences(filter_valid_points(feed), setup.fences())
    hourly_df = scored_df.groupBy(
        hour_start(setup.anchor(anchor)).alias("hour_start")
    ).agg(
        *build_count_aggregates(*DETECTION_METRICS),
        expr(f"sum(if({PREDICTION} = 1, {AMOUNT}, 0)) AS flagged_amount"),
    )
    table = files.reserve_output_dir(setup.spark, setup.output, HOURS)

    def publish_snapshot(snapshot_df: DataFrame, _micro_batch_id: int) -> None:
        # Atomically replace the table's single small file, so dashboards never read an empty or partial table.
        staging_dir = files.reserve_output_dir(setup.spark, setup.state, "draft")
        snapshot_df.repartition(1).write.mode("overwrite").option(
            "maxRecordsPerFile", 0
        ).parquet(staging_dir)
        [part_file] = files.glob_paths(setup.spark, f"{staging_dir}/part-*")
        files.make_dirs(setup.spark, table)
        files.commit_file(setup.spark, part_file, f"{table}/{HOURS}.parquet")

    return setup.for_each(
        hourly_df,
        publish_snapshot,
        setup.reader(HOURS, hourly_df.schema),
        mode="complete",
    )


def comparison_stream(feed: DataFrame, setup: StreamSetup) -> StreamJob:
    """Track running confusion counts, precision and recall for the three live detectors on labelled rows."""
    detectors = LiveDetectors(*setup.fences_and_forest())
    read_totals = setup.reader(
        TOTALS, f"{APPROACH} string, {build_ddl(CONFUSION_METRICS, 'bigint')}"
    )

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(APPROACH).agg(
            *[F.sum(metric).alias(metric) for metric in CONFUSION_METRICS]
        )

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        counts_df = count_detections(
            filter_labelled(detectors.judge(batch_df)), [APPROACH], CONFUSION_METRICS
        )
        # The merge reads its input twice, so collect these three rows to avoid running the detectors again.
        updates_df = batch_df.sparkSession.createDataFrame(counts_df.toArrow())
        merge_once(
            updates_df,
            setup.table(TOTALS),
            APPROACH,
            sum_counts,
            f"{setup.state}/journal",
            micro_batch_id,
        )

    def read_result() -> DataFrame:
        return with_precision_recall(
            fill_missing_keys(read_totals(), product(APPROACHES), f"{APPROACH} string")
        )

    return setup.for_each(
        filter_finite(feed), with_cached_batch(process_batch), read_result
    )


def drift_stream(feed: DataFrame, setup: StreamSetup) -> StreamJob:
    """Measure drift from the historical baseline per batch and feature, to indicate when to retrain."""
    baseline = setup.baseline()

    def process_batch(binned_df: DataFrame, micro_batch_id: int) -> None:
        append_once(baseline.compare(binned_df), setup.table(SHIFTS), micro_batch_id)

    return setup.for_each(
        baseline.place(feed), process_batch, setup.reader(SHIFTS, FINDINGS_SCHEMA)
    )
