"""Read and write an ordered table as CSV chunks with headers, one file per ``<base_dir>/chunks/chunk_id=<n>/``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from txnsentry.errors import InputError
from txnsentry.operators.groups import with_row_index
from txnsentry.schema import CSV_HEADERS, ID
from txnsentry.sources import files

CHUNK = "chunk_id"
CHUNK_ROWS = 1000

_ROW_INDEX = "ordinal"
_SUBFOLDER = "chunks"


def assign_chunk_ids(
    df: DataFrame, order_by: Sequence[str] = (ID,), chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Add zero-based ``ordinal`` and ``chunk_id`` columns. Only the last chunk may be smaller than ``chunk_rows``."""
    if chunk_rows < 1:
        raise InputError(f"a chunk needs at least one row, not {chunk_rows}")
    return with_row_index(df, order_by, _ROW_INDEX).withColumn(
        CHUNK, expr(f"{_ROW_INDEX} DIV {chunk_rows}")
    )


def get_chunk_dir(base_dir: str) -> str:
    """Return the chunk directory for an export to ``base_dir``."""
    return f"{base_dir}/{_SUBFOLDER}"


def with_csv_headers(df: DataFrame) -> DataFrame:
    """Rename the transaction columns to their CSV header names."""
    return df.toDF(*[CSV_HEADERS.get(column, column) for column in df.columns])


def write_chunks(chunked_df: DataFrame, base_dir: str, columns: Sequence[str]) -> None:
    """Write ``columns`` from the output of ``assign_chunk_ids``, overwriting all previously exported chunks."""
    sorted_df = chunked_df.repartition(CHUNK).sortWithinPartitions(CHUNK, _ROW_INDEX)
    output_df = with_csv_headers(sorted_df.select(CHUNK, *columns))
    writer = output_df.write.mode("overwrite").options(
        partitionOverwriteMode="static", maxRecordsPerFile=0
    )
    writer.partitionBy(CHUNK).csv(
        files.reserve_output_dir(chunked_df.sparkSession, base_dir, _SUBFOLDER),
        header=True,
    )


def read_chunks(spark: SparkSession, base_dir: str, schema: str) -> DataFrame:
    """Read exported chunks using ``schema`` plus the ``chunk_id`` partition column."""
    return spark.read.schema(f"{schema}, {CHUNK} bigint").csv(
        get_chunk_dir(base_dir), header=True
    )
