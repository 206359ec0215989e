"""Read and compact streaming output tables, which have one Parquet partition per micro-batch.

Compaction merges the partitions up to micro-batch n into partition -(n + 1). It commits atomically by replacing the
table's state file, so readers see each row exactly once even if compaction is interrupted.
"""

import math
import uuid
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from txnsentry.errors import InputError
from txnsentry.operators.frames import parse_schema, create_small_df
from txnsentry.operators.points import POINT_TIME, get_latest_points
from txnsentry.sources import files
from txnsentry.workspace import materialize

MICRO_BATCH = "micro_batch"
TARGET_FILE_BYTES = 128 * 2**20

# Approximate limit on points sorted per task. A file can hold many more, as points take a tenth of the space on disk.
POINTS_PER_SORT = 500_000

_STATE_FILE = "_table.json"


@dataclass(frozen=True)
class TableState:
    """A table's compaction progress, and whether its points are deduplicated by approach and time (last write wins)."""

    compacted_through: int = -1
    compacted_bytes: int = 0
    appended_bytes: int = 0
    last_write_counts: bool = False

    @classmethod
    def of(cls, spark: SparkSession, table: str) -> "TableState":
        """Load the table's saved state, defaulting to that of an uncompacted, append-only table."""
        path = f"{table}/{_STATE_FILE}"
        return (
            cls(**files.read_json(spark, path)) if files.exists(spark, path) else cls()
        )

    def save(self, spark: SparkSession, table: str) -> None:
        """Write this state to the table's state file."""
        files.write_json(spark, f"{table}/{_STATE_FILE}", asdict(self))

    def is_current(self, partition_id: int | Column) -> bool | Column:
        """Return whether the partition is active, i.e. committed and not superseded by a compaction."""
        return (partition_id > self.compacted_through) | (
            partition_id == -1 - self.compacted_through
        )


def get_micro_batch_dir(table: str, partition_id: int) -> str:
    """Return the partition directory for a micro-batch or a compaction."""
    return f"{table}/{MICRO_BATCH}={partition_id}"


def read_current(
    spark: SparkSession, table: str, schema: str | StructType
) -> DataFrame:
    """Read the table's current snapshot with the given schema. The result is empty before the first write."""
    struct = parse_schema(schema)
    state = TableState.of(spark, table)
    if not files.exists(spark, table):
        return create_small_df(spark, [], struct)
    df = spark.read.schema(struct).parquet(table)
    if MICRO_BATCH in df.columns:
        df = df.filter(state.is_current(col(MICRO_BATCH)))
    return (get_latest_points(df) if state.last_write_counts else df).select(
        *struct.names
    )


def compact(
    spark: SparkSession, table: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a streaming output table into files of roughly the target size. The stream can resume afterwards.

    Superseded partitions and stale staging directories are deleted only if this run created them. Those from earlier
    runs are left in place: ``read_current`` ignores them, and they are returned as ``replaced_folder`` for cleanup.
    """
    if target_file_bytes < 1:
        raise InputError(f"a file needs at least one byte, not {target_file_bytes}")
    partition_ids = [
        int(path.rpartition("=")[2])
        for path in files.glob_paths(spark, f"{table}/{MICRO_BATCH}=*")
    ]
    if not partition_ids and (
        not files.exists(spark, table) or files.glob_exists(spark, f"{table}/[!_.]*")
    ):
        raise InputError(f"{table} is no table of micro-batches")
    state = TableState.of(spark, table)
    if max(partition_ids, default=-1) > state.compacted_through:
        source_dirs = [
            get_micro_batch_dir(table, part_id)
            for part_id in partition_ids
            if state.is_current(part_id)
        ]
        target_dir = get_micro_batch_dir(table, -1 - max(partition_ids))
        # If the target exists, it was fully written by a compaction that was interrupted just before its commit.
        if not files.exists(spark, target_dir):
            staging_dir = f"{table}/_compacting-{uuid.uuid4().hex}"
            files.track_dir_if_new(spark, staging_dir)
            n_files = math.ceil(
                sum(files.get_size_bytes(spark, path) for path in source_dirs)
                / target_file_bytes
            )
            _repartition_for_compaction(
                spark.read.parquet(*source_dirs), state, max(1, n_files)
            ).write.parquet(staging_dir)
            files.track_dir_if_new(spark, target_dir)
            files.move(spark, staging_dir, target_dir)
        state = replace(
            state,
            compacted_through=max(partition_ids),
            compacted_bytes=files.get_size_bytes(spark, target_dir),
        )
        replace(state, appended_bytes=0).save(spark, table)
    stale_dirs = [
        get_micro_batch_dir(table, part_id)
        for part_id in partition_ids
        if not state.is_current(part_id)
    ]
    stale_dirs += files.glob_paths(spark, f"{table}/_compacting-*")
    remaining_dirs = [
        (path,) for path in stale_dirs if not files.remove_dir_if_tracked(spark, path)
    ]
    return create_small_df(spark, remaining_dirs, "replaced_folder string")


def _repartition_for_compaction(
    df: DataFrame, state: TableState, n_files: int
) -> DataFrame:
    """Repartition into ``n_files``, clustering points by time so time filters can skip files and row groups."""
    if POINT_TIME not in df.columns:
        return df.repartition(n_files)
    points = get_latest_points(df) if state.last_write_counts else df
    n_ranges = n_files * max(1, math.ceil(df.count() / (n_files * POINTS_PER_SORT)))
    partitioned_df = points.repartitionByRange(
        n_ranges, POINT_TIME, xxhash64(*points.columns)
    )
    sorted_df = partitioned_df.sortWithinPartitions(POINT_TIME)
    # Materialize first so that coalesce does not reduce the parallelism of the sort.
    return (
        sorted_df if n_ranges == n_files else materialize(sorted_df).coalesce(n_files)
    )
