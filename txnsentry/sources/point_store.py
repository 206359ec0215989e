"""Store time-series points as a table or as line protocol files for bulk loading. No database connection is made.

Executors write the files. Rows are rebalanced by batch first, so a typical batch produces one file while a
backlog can still be written by many tasks.
"""

from pyspark.sql import DataFrame, SparkSession

from txnsentry.operators.frames import create_small_df
from txnsentry.operators.points import POINT_SCHEMA, to_line_protocol
from txnsentry.schema import APPROACH, BATCH
from txnsentry.sources import files
from txnsentry.sources.stream_tables import read_current
from txnsentry.sources.tables import overwrite_partitions


def write_points(points: DataFrame, table: str) -> None:
    """Write complete batches of points, overwriting only the (batch, approach) partitions present in ``points``."""
    overwrite_partitions(
        points.hint("rebalance", BATCH, APPROACH), table, [BATCH, APPROACH]
    )


def read_points(spark: SparkSession, table: str) -> DataFrame:
    """Read all stored points. Filters on batch or approach benefit from partition pruning."""
    return read_current(spark, table, POINT_SCHEMA)


def write_line_protocol(points: DataFrame, path: str) -> None:
    """Write one line per point to ``<path>/batch_id=<n>/``, overwriting only the batches present in ``points``."""
    lines_df = points.hint("rebalance", BATCH).select(
        BATCH, to_line_protocol().alias("point_line")
    )
    overwrite_partitions(lines_df, path, [BATCH], "text")


def read_line_protocol(spark: SparkSession, path: str) -> DataFrame:
    """Read the line protocol files as ``batch_id`` and ``point_line`` columns."""
    schema = f"{BATCH} bigint, point_line string"
    if not files.glob_exists(spark, f"{path}/{BATCH}=*"):
        return create_small_df(spark, [], schema)
    return spark.read.schema(schema).text(path).select(BATCH, "point_line")
