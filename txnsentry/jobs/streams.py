"""Run an individual stream as a standalone job, using the same input folder format as the main job."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txnsentry.errors import require_columns
from txnsentry.functions.clock import anchor_for_run
from txnsentry.schema import COLUMNS
from txnsentry.sources.csv_files import BATCH_PREFIX, read_feed_stream
from txnsentry.streaming import monitoring, scoring
from txnsentry.streaming.setup import StreamJob, StreamSetup

_BASIC_STREAMS = {
    "intake": monitoring.intake_stream,
    "fences": scoring.fence_stream,
    "forest": scoring.forest_stream,
    "adaptive": scoring.adaptive_stream,
    "cascade": scoring.cascade_stream,
    "value-counts": monitoring.value_count_stream,
    "comparison": monitoring.comparison_stream,
    "drift": monitoring.drift_stream,
}
_EVENT_TIME_STREAMS = {
    "fence-points": scoring.fence_point_stream,
    "latest-points": scoring.latest_point_stream,
    "timeline": monitoring.timeline_stream,
}
STREAM_KINDS = (*_BASIC_STREAMS, *_EVENT_TIME_STREAMS)


def open_stream(
    spark: SparkSession,
    kind: str,
    history: str | DataFrame,
    feed_folder: str,
    output: str,
    state: str,
    *,
    feed_layout: Sequence[str] | None = None,
    files_per_trigger: int | None = 1,
    batch_prefix: str = BATCH_PREFIX,
    anchor: datetime | None = None,
) -> StreamJob:
    """Build the streaming job for ``kind``, one of ``STREAM_KINDS``. See ``score_live_feed`` for other arguments."""
    setup = StreamSetup(spark, output, state, history)
    feed = read_feed_stream(
        spark,
        feed_folder,
        feed_layout or setup.history_layout(),
        files_per_trigger,
        batch_prefix,
    )
    require_columns(feed.columns, COLUMNS)
    if kind in _EVENT_TIME_STREAMS:
        return _EVENT_TIME_STREAMS[kind](feed, setup, anchor or anchor_for_run())
    return _BASIC_STREAMS[kind](feed, setup)
