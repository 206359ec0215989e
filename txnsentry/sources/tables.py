"""Read transaction tables and write result tables."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txnsentry.operators.frames import parse_schema, create_small_df
from txnsentry.schema import FEED_SCHEMA, HISTORY_SCHEMA, RAW_SCHEMA
from txnsentry.session import run_concurrently
from txnsentry.sources import files


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled historical transactions used to fit detectors. ``txn_id`` is unique."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{data_dir}/txn_history.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read new transactions with their batch IDs. A transaction may have been delivered more than once."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/txn_feed.parquet")


def read_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw transactions whose values are unparsed strings."""
    return spark.read.schema(RAW_SCHEMA).parquet(f"{data_dir}/raw_txns.parquet")


def overwrite_partitions(
    df: DataFrame, table: str, partition_by: Sequence[str], file_format: str = "parquet"
) -> None:
    """Overwrite only the partitions present in ``df``. The write is idempotent."""
    writer = (
        df.write.format(file_format)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy(*partition_by).save(table)


def read_table_or_empty(
    spark: SparkSession, table: str, schema: str | StructType
) -> DataFrame:
    """Read a result table with the given schema, or return an empty DataFrame if it does not exist yet."""
    struct = parse_schema(schema)
    if not files.exists(spark, table):
        return create_small_df(spark, [], struct)
    return spark.read.schema(struct).parquet(table).select(*struct.names)


def write_reports(
    spark: SparkSession, output_dir: str, reports: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write each report to ``<output_dir>/<name>``, overwriting any previous version, and return the written tables."""

    def write_report(name: str, report: DataFrame) -> DataFrame:
        table = files.reserve_output_dir(spark, output_dir, name)
        report.write.mode("overwrite").parquet(table)
        return spark.read.schema(report.schema).parquet(table)

    return dict(
        zip(
            reports,
            run_concurrently(
                spark, [partial(write_report, *item) for item in reports.items()]
            ),
        )
    )
