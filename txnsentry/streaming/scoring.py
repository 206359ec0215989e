"""Streaming jobs that score incoming transactions and write the predictions.

Each takes a streaming ``feed`` with ``txn_id``, ``batch_id`` and the transaction columns. Jobs that fit per batch
need each batch to arrive in a single micro-batch. Results do not depend on how many batches a micro-batch contains.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from txnsentry.detectors.adaptive import flag_per_batch, warm_up
from txnsentry.detectors.classifiers import Cascade
from txnsentry.detectors.fences import Fences
from txnsentry.detectors.live import BATCH_SCALING, LiveDetectors
from txnsentry.errors import require_columns
from txnsentry.operators.cleaning import (
    drop_incomplete,
    filter_valid_points,
    filter_finite,
    get_required_columns,
)
from txnsentry.operators.frames import cached
from txnsentry.operators.points import (
    IQR,
    ISOLATION_FOREST,
    POINT_SCHEMA,
    RANDOM_FOREST,
    to_points,
)
from txnsentry.operators.profiling import value_counts
from txnsentry.operators.scaling import ScaledBatches
from txnsentry.schema import (
    AMOUNT,
    APPROACH,
    BATCH,
    ID,
    LABEL,
    SCORE,
    TIME,
    VECTOR,
    PREDICTION,
)
from txnsentry.session import run_concurrently
from txnsentry.streaming.setup import StreamJob, StreamSetup
from txnsentry.streaming.sinks import append_once, read_appended, upsert_once

PREDICTIONS = "verdicts"
POINTS = "points"
BATCH_COUNTS = "batch_counts"

_SCORED_SCHEMA = f"{ID} bigint, {BATCH} bigint, {APPROACH} string, {LABEL} int, {SCORE} double, {PREDICTION} int"


def flag_outliers_by_fences(df: DataFrame, fences: Fences) -> DataFrame:
    """Add ``is_anomaly`` based on the IQR fences and set ``approach`` to IQR."""
    return df.withColumns({APPROACH: lit(IQR), PREDICTION: fences.verdict()})


def with_cached_batch(
    process_batch: Callable[[DataFrame, int], None],
) -> Callable[[DataFrame, int], None]:
    """Wrap ``process_batch`` to cache each micro-batch, so multiple actions parse its files only once."""

    def process_cached_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        # coalesce(1) tells the planner there is only one partition, so it can aggregate without a shuffle.
        is_single_partition = batch_df.rdd.getNumPartitions() == 1
        with cached(batch_df):
            process_batch(
                batch_df.coalesce(1) if is_single_partition else batch_df,
                micro_batch_id,
            )

    return process_cached_batch


def fence_stream(feed: DataFrame, setup: StreamSetup) -> StreamJob:
    """Score every complete row against the IQR fences fixed at startup."""
    scored_df = flag_outliers_by_fences(drop_incomplete(feed), setup.fences())
    return setup.append(
        scored_df.select(ID, BATCH, APPROACH, AMOUNT, LABEL, PREDICTION), PREDICTIONS
    )


def cascade_stream(feed: DataFrame, setup: StreamSetup) -> StreamJob:
    """Select candidates with the fixed IQR fences and write the pretrained random forest's prediction for each."""
    scored_df = Cascade(*setup.fences_and_forest()).score(filter_finite(feed))
    return setup.append(
        scored_df.select(ID, BATCH, LABEL, SCORE, PREDICTION), PREDICTIONS
    )


def forest_stream(feed: DataFrame, setup: StreamSetup) -> StreamJob:
    """Score each batch with the pretrained random forest after per-batch scaling, which masks batch-level drift."""
    forest = setup.forest()

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        scaled_df = ScaledBatches.of(
            batch_df, forest.scaling.features, expect_few=True
        ).in_few_tasks()
        append_once(
            _select_predictions(
                forest.score(scaled_df, scaled_df[VECTOR]), RANDOM_FOREST
            ),
            setup.table(PREDICTIONS),
            micro_batch_id,
        )

    return setup.for_each(
        filter_finite(feed),
        with_cached_batch(process_batch),
        setup.reader(PREDICTIONS, _SCORED_SCHEMA),
    )


def adaptive_stream(feed: DataFrame, setup: StreamSetup) -> StreamJob:
    """Score each batch with an isolation forest fitted on it, and also write its prediction and label counts."""

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        scored_df = flag_per_batch(ScaledBatches.of(batch_df, expect_few=True))
        append_once(
            _select_predictions(scored_df, ISOLATION_FOREST),
            setup.table(PREDICTIONS),
            micro_batch_id,
        )
        written_df = read_appended(
            batch_df.sparkSession,
            setup.table(PREDICTIONS),
            micro_batch_id,
            _SCORED_SCHEMA,
        )
        append_once(
            value_counts(written_df, [PREDICTION, LABEL], [BATCH]),
            setup.table(BATCH_COUNTS),
            micro_batch_id,
        )

    return setup.for_each(
        filter_finite(feed),
        with_cached_batch(process_batch),
        setup.reader(PREDICTIONS, _SCORED_SCHEMA),
    )


def live_stream(
    feed: DataFrame,
    setup: StreamSetup,
    anchor: datetime,
    forest_scaling: str = BATCH_SCALING,
    keep_unlabelled: bool = False,
) -> StreamJob:
    """Write three points per row: the IQR, random forest and isolation forest predictions.

    All values in a row must be finite, except the label if ``keep_unlabelled`` is set.
    """
    startup_tasks = [
        lambda: LiveDetectors(*setup.fences_and_forest(), forest_scaling),
        lambda: warm_up(setup.spark),
    ]
    (detectors, _), anchor = run_concurrently(setup.spark, startup_tasks), setup.anchor(
        anchor
    )
    required_columns = [
        TIME,
        AMOUNT,
        LABEL,
        *detectors.forest.scaling.features,
        *detectors.fences.features,
    ]
    require_columns(feed.columns, required_columns)
    input_df = feed.drop(*set(feed.columns).difference([ID, BATCH], required_columns))

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        append_once(
            to_points(detectors.judge(batch_df), anchor),
            setup.table(POINTS),
            micro_batch_id,
        )

    valid_df = filter_valid_points(
        input_df, get_required_columns(input_df, keep_unlabelled)
    )
    return setup.for_each(
        valid_df, with_cached_batch(process_batch), setup.reader(POINTS, POINT_SCHEMA)
    )


def fence_point_stream(
    feed: DataFrame, setup: StreamSetup, anchor: datetime
) -> StreamJob:
    """Append one point per row with its IQR prediction."""
    return _build_point_outlier_job(feed, setup, anchor, append_once)


def latest_point_stream(
    feed: DataFrame, setup: StreamSetup, anchor: datetime
) -> StreamJob:
    """Upsert one IQR prediction per timestamp. The last write wins, however late it arrives."""
    return _build_point_outlier_job(feed, setup, anchor, upsert_once)


def _build_point_outlier_job(
    feed: DataFrame,
    setup: StreamSetup,
    anchor: datetime,
    write_batch: Callable[[DataFrame, str, int], None],
) -> StreamJob:
    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        write_batch(batch_df, setup.table(POINTS), micro_batch_id)

    points = to_points(
        flag_outliers_by_fences(filter_valid_points(feed), setup.fences()),
        setup.anchor(anchor),
    )
    return setup.for_each(points, process_batch, setup.reader(POINTS, POINT_SCHEMA))


def _select_predictions(scored_df: DataFrame, approach: str) -> DataFrame:
    return scored_df.select(
        ID, BATCH, lit(approach).alias(APPROACH), LABEL, SCORE, PREDICTION
    )
