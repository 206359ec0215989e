"""Queries that cast, clean, combine and export transactions."""

from pyspark.sql import DataFrame, SparkSession

from txnsentry.functions import clock
from txnsentry.jobs import export
from txnsentry.operators import cleaning, profiling
from txnsentry.operators.frames import union_with_source
from txnsentry.operators.shifts import MILD_SHIFT
from txnsentry.plans import sql_parts as part
from txnsentry.schema import (
    BATCH,
    COLUMNS,
    FRAUD,
    HISTORY_SCHEMA,
    ID,
    LABEL,
    MONITORED_COLUMNS,
)
from txnsentry.sources.chunks import CHUNK, assign_chunk_ids, read_chunks, write_chunks
from txnsentry.sources.tables import read_feed, read_history, read_raw_export
from txnsentry.workspace import new_scratch_path


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each raw export column and count its missing, numeric and non-numeric values."""
    return profiling.infer_column_types(read_raw_export(spark, data_dir))


COLUMN_TYPES_SQL = f"""
    SELECT column_name,
           CASE WHEN n_other > 0 OR n_missing = n THEN 'string' WHEN n_decimal > 0 THEN 'double' ELSE 'integer' END
               AS inferred_type,
           n_missing, n_integer, n_decimal, n_other
    FROM (SELECT column_name, count(*) AS n,
                 {part.count_where("coalesce(cell, '') = ''")} AS n_missing,
                 {part.count_where("regexp_full_match(cell, '[+-]?[0-9]+')")} AS n_integer,
                 {part.count_where(f"regexp_full_match(cell, '{part.NUMBER_PATTERN}')")} - n_integer AS n_decimal,
                 n - n_missing - n_integer - n_decimal AS n_other
          FROM (SELECT unnest({list(COLUMNS)}) AS column_name, {part.trim(f"unnest([{part.ALL_COLUMNS}])")} AS cell
                FROM raw_txns)
          GROUP BY column_name)"""


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw export's values to double, replacing unparseable values with null."""
    return cleaning.coerce_numeric(read_raw_export(spark, data_dir))


_NUMBER_OR_INFINITY = f"""
    CASE WHEN lower({part.trim("{c}")}) IN ('inf', '+inf', 'infinity', '+infinity') THEN 'inf'::DOUBLE
         WHEN lower({part.trim("{c}")}) IN ('-inf', '-infinity') THEN '-inf'::DOUBLE
         ELSE {part.parse_number("{c}")} END AS {{c}}"""
NUMERIC_CELLS_SQL = f"SELECT txn_id, {part.format_per_column(_NUMBER_OR_INFINITY, COLUMNS)} FROM raw_txns"


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop feed rows that have missing values."""
    return cleaning.drop_incomplete(read_feed(spark, data_dir))


COMPLETE_ROWS_SQL = f"SELECT * FROM {part.COMPLETE_FEED}"


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ID, model features (excluding time) and label of historical transactions."""
    history_df = read_history(spark, data_dir)
    return history_df.select(ID, *cleaning.get_feature_columns(history_df), LABEL)


FEATURE_COLUMNS_SQL = (
    f"SELECT txn_id, {part.ALL_FEATURES}, class_label FROM txn_history"
)


def filter_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical transactions labelled as fraud."""
    return cleaning.keep_class(read_history(spark, data_dir), FRAUD)


KNOWN_FRAUDS_SQL = "SELECT * FROM txn_history WHERE class_label = 1"


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the history and the feed without deduplicating, tagging each row with its ``origin``."""
    union_df = union_with_source(
        {"history": read_history(spark, data_dir), "feed": read_feed(spark, data_dir)},
        "origin",
    )
    return union_df.select("origin", ID, BATCH, *COLUMNS)


ALL_TRANSACTIONS_SQL = f"""
    SELECT 'history' AS origin, txn_id, NULL::BIGINT AS batch_id, {part.ALL_COLUMNS} FROM txn_history
    UNION ALL SELECT 'feed', txn_id, batch_id, {part.ALL_COLUMNS} FROM txn_feed"""


def rescale_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the feed's monitored columns by 1.25 from batch 20 onwards."""
    return MILD_SHIFT.apply(read_feed(spark, data_dir))


RESCALED_FEED_SQL = f"""
    SELECT * REPLACE ({part.format_per_column("if(batch_id >= 20, {c} * 1.25, {c}) AS {c}", MONITORED_COLUMNS)}) FROM txn_feed"""


def hour_and_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the hour and period of day for each historical transaction."""
    hour = clock.hour_of_day()
    period = clock.day_period(hour)
    return read_history(spark, data_dir).select(
        ID, hour.alias("hour_of_day"), period.alias("day_period")
    )


HOUR_AND_PERIOD_SQL = f"SELECT txn_id, {part.HOUR} AS hour_of_day, {part.PERIOD} AS day_period FROM txn_history"


def chunked_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history in ID order as 1000-row CSV files and read them back."""
    output_dir = new_scratch_path(spark, "export")
    write_chunks(
        assign_chunk_ids(read_history(spark, data_dir)), output_dir, (ID, *COLUMNS)
    )
    return read_chunks(spark, output_dir, HISTORY_SCHEMA).select(ID, CHUNK, *COLUMNS)


CHUNKED_HISTORY_SQL = f"""
    SELECT txn_id, (row_number() OVER (ORDER BY txn_id) - 1) // 1000 AS chunk_id, {part.ALL_COLUMNS} FROM txn_history"""


def export_balanced_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job on the raw export and return statistics for each chunk written."""
    return export.export_balanced_chunks(
        spark, read_raw_export(spark, data_dir), new_scratch_path(spark, "export")
    )


BALANCED_CHUNKS_SQL = f"""
    WITH typed AS (SELECT txn_id, {part.format_per_column(part.parse_number("{c}") + " AS {c}", COLUMNS)} FROM raw_txns),
    kept AS MATERIALIZED (SELECT txn_id, amount, class_label FROM typed WHERE {part.IS_FINITE} AND {part.IS_LABELLED}),
    classes AS (SELECT count(*) AS n, {part.N_FRAUD} FROM kept),
    numbered AS (
        SELECT row_number() OVER (ORDER BY txn_id) - 1 AS ordinal, amount, class_label FROM kept
        UNION ALL SELECT unnest(range(n, 2 * (n - n_fraud))), NULL, 1 FROM classes WHERE n_fraud >= 2)
    SELECT ordinal // 1000 AS chunk_id, count(*) AS n_rows, {part.N_FRAUD}, count(*) - count(amount) AS n_synthetic,
           sum(if(ordinal >= 20000, amount * 1.25, amount)) AS real_amount
    FROM numbered GROUP BY chunk_id"""
