"""Ingest a folder of transaction CSV files into a clean table, recording every line as loaded or rejected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from txnsentry.errors import InputError
from txnsentry.operators.cleaning import IS_TRAINABLE
from txnsentry.operators.evaluation import build_count_aggregates
from txnsentry.operators.frames import cached, create_small_df, union_with_source
from txnsentry.schema import AMOUNT, COLUMNS, LABEL, TRANSACTION_SCHEMA
from txnsentry.sources import files
from txnsentry.sources.csv_files import (
    FILE,
    LINE,
    relative_file_path,
    read_lines_stream,
)
from txnsentry.streaming.setup import StreamSetup
from txnsentry.streaming.sinks import append_once

LOADED_TABLE = "transactions"
REJECTED_TABLE = "rejected"

LOADED_SCHEMA = f"{FILE} string, {TRANSACTION_SCHEMA}"
REJECTED_SCHEMA = f"{FILE} string, {LINE} string"

# Input size per micro-batch. Limits how much is cached between the two writes and reprocessed after a restart.
_BYTES_PER_STEP = 256 * 2**30


def load_csv(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Incrementally load new files from ``folder`` and return one row of summary statistics per file.

    Complete rows are written to ``<output>/transactions`` and all other lines, as raw text, to ``<output>/rejected``.
    Files are tracked by their path relative to ``folder``, so reruns are idempotent and each output is tied to one
    source folder. Spark skips hidden files (names starting with '_' or '.'); these are reported with null statistics.
    """
    setup = StreamSetup(spark, output, f"{output}/_state")
    lines_df = read_lines_stream(
        spark, folder, COLUMNS, None, maxBytesPerTrigger=_BYTES_PER_STEP
    )
    source = files.qualify_path(spark, folder)
    if (stored_source := setup.decide_once("source", lambda: source)) != source:
        raise InputError(
            f"{output} holds the files of {stored_source}; choose another output for {folder}"
        )
    lines_df = lines_df.withColumn("is_complete", expr(f"({IS_TRAINABLE}) IS TRUE"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            append_once(
                batch_df.filter("is_complete").select(FILE, *COLUMNS),
                setup.table(LOADED_TABLE),
                batch_id,
            )
            append_once(
                batch_df.filter("NOT is_complete").select(FILE, LINE),
                setup.table(REJECTED_TABLE),
                batch_id,
            )

    def compute_file_stats() -> DataFrame:
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(folder)
        )
        dfs_by_status = {
            "listed": files_df.select(relative_file_path(spark, folder).alias(FILE)),
            "loaded": setup.reader(LOADED_TABLE, LOADED_SCHEMA)().select(
                FILE, AMOUNT, LABEL
            ),
            "rejected": setup.reader(REJECTED_TABLE, REJECTED_SCHEMA)().select(FILE),
        }
        stats_df = (
            union_with_source(dfs_by_status, "fate")
            .groupBy(FILE)
            .agg(
                expr("count_if(fate = 'loaded') AS n_loaded"),
                expr("count_if(fate = 'rejected') AS n_rejected"),
                *build_count_aggregates("n_fraud"),
                F.sum(AMOUNT).alias("amount_sum"),
            )
        )
        hidden_files_df = create_small_df(
            spark, zip(files.list_hidden_files(spark, folder, ".csv")), f"{FILE} string"
        )
        return stats_df.unionByName(hidden_files_df, allowMissingColumns=True)

    job = setup.for_each(
        lines_df.withColumn(LINE, expr(f"if(is_complete, NULL, {LINE})")),
        write_batch,
        compute_file_stats,
    )
    job.catch_up()
    return job.result()
