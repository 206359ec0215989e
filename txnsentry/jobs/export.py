"""Export jobs: class-balanced CSV chunks for streaming, and points for a time-series store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from txnsentry.errors import InputError
from txnsentry.operators.evaluation import build_count_aggregates
from txnsentry.operators.shifts import MILD_SHIFT, Shift
from txnsentry.operators.smote import SYNTHETIC, smote
from txnsentry.schema import AMOUNT, BATCH, COLUMNS, ID
from txnsentry.sources import files
from txnsentry.sources.chunks import CHUNK, CHUNK_ROWS, assign_chunk_ids, write_chunks
from txnsentry.sources.point_store import (
    read_line_protocol,
    read_points,
    write_line_protocol,
)
from txnsentry.sources.transactions import load_transactions


def export_balanced_chunks(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    chunk_rows: int = CHUNK_ROWS,
    first_rescaled_chunk: int = MILD_SHIFT.start,
    factor: float = MILD_SHIFT.factor,
) -> DataFrame:
    """Write the complete rows of ``source`` in ID order, followed by synthetic fraud rows to balance the classes.

    Monitored columns are multiplied by ``factor`` from ``first_rescaled_chunk`` onwards. Overwrites any previous
    export in ``output``. Returns one row of summary statistics per chunk.
    """
    balanced_df = smote(load_transactions(spark, source)).select(
        ID, SYNTHETIC, *COLUMNS
    )
    chunks_df = Shift(first_rescaled_chunk, factor).apply(
        assign_chunk_ids(balanced_df, [ID], chunk_rows), CHUNK
    )
    write_chunks(chunks_df, output, COLUMNS)
    return chunks_df.groupBy(CHUNK).agg(
        *build_count_aggregates("n_rows", "n_fraud"),
        expr(f"count_if({SYNTHETIC}) AS n_synthetic"),
        expr(f"sum({AMOUNT}) FILTER (WHERE NOT {SYNTHETIC}) AS real_amount"),
    )


def export_points(spark: SparkSession, points_table: str, output: str) -> DataFrame:
    """Export a points table to ``<output>/lines`` in line protocol and return the line count per batch."""
    if not files.exists(spark, points_table):
        raise InputError(f"there is no table at {points_table}")
    folder = files.reserve_output_dir(spark, output, "lines")
    write_line_protocol(read_points(spark, points_table), folder)
    return (
        read_line_protocol(spark, folder)
        .groupBy(BATCH)
        .agg(count("*").alias("n_lines"))
    )
