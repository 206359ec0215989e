"""Batch and streaming readers for transaction CSV files with headers.

Files are read with Spark's text source, and the declared columns are parsed from each line by position. Spark's CSV
reader is avoided because it accepts '2d' as a number, fails on lines with too many fields, skips lines of control
characters, treats the first transaction as the header after a blank line, and does not expose rejected lines' text.
"""

import logging
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_extract, xxhash64
from pyspark.sql.streaming import DataStreamReader

from txnsentry.errors import InputError
from txnsentry.functions import sql
from txnsentry.functions.numbers import INFINITY_PATTERN, NAN_PATTERN, NUMBER_PATTERN
from txnsentry.operators.cleaning import (
    IS_LABELLED,
    get_feature_columns,
    keep_trainable,
)
from txnsentry.schema import BATCH, COLUMNS, ID, LABEL, MEASURES
from txnsentry.sources import files

log = logging.getLogger(__name__)

FILE = "file_name"
LINE = "line_text"

# A top-level file named with this prefix and a number, e.g. 'feed_12.csv', uses that number as its batch ID.
BATCH_PREFIX = "feed_"

# All files in a partition directory such as 'chunk_id=12' use the partition value as their batch ID.
_BATCH_PARTITION_PATTERN = r"(?:^|/)(?:batch|chunk)_id=(-?[0-9]+)/[^/]*$"

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def scan_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``file_name`` and the 31 columns of each data line. Non-finite measures and invalid labels become null."""
    measure_exprs = [f"{sql.finite_or_null(column)} AS {column}" for column in MEASURES]
    return read_csv(spark.read, input_dir).selectExpr(
        FILE, *measure_exprs, f"if({IS_LABELLED}, {LABEL}, NULL) AS {LABEL}"
    )


def read_csv_stream(
    spark: SparkSession, input_dir: str, files_per_trigger: int | None = 1
) -> DataFrame:
    """Stream complete rows from files arriving in ``input_dir``, with the same schema as ``scan_csv``."""
    return keep_trainable(
        read_lines_stream(spark, input_dir, COLUMNS, files_per_trigger)
    ).select(FILE, *COLUMNS)


def read_feed_stream(
    spark: SparkSession,
    input_dir: str,
    columns: Sequence[str],
    files_per_trigger: int | None = 1,
    batch_prefix: str = BATCH_PREFIX,
) -> DataFrame:
    """Stream all data lines as feed rows. ``columns`` lists the CSV columns in file order."""
    return to_feed_rows(
        read_lines_stream(spark, input_dir, columns, files_per_trigger), batch_prefix
    )


def to_feed_rows(lines_df: DataFrame, batch_prefix: str = BATCH_PREFIX) -> DataFrame:
    """Convert ``read_csv`` output to feed rows, one batch per file unless a column or partition sets the batch ID.

    A file named with ``batch_prefix`` and a number uses that number as its batch ID. Other files use a hash of their
    path, so 'eu_1.csv' and 'us_1.csv' do not collide. A missing ``txn_id`` defaults to a hash of the path and line
    text. Both hashes are stable across restarts. If there is no label column, all labels are null.
    """
    id_columns, batch_columns = (
        [column] if column in lines_df.columns else [] for column in (ID, BATCH)
    )
    patterns = (
        _BATCH_PARTITION_PATTERN,
        rf"\A{re.escape(batch_prefix)}(0|[1-9][0-9]*)\.csv\z",
    )
    path_batch_ids = [
        regexp_extract(FILE, pattern, 1).try_cast("bigint") for pattern in patterns
    ]
    return lines_df.select(
        coalesce(*id_columns, xxhash64(FILE, LINE)).alias(ID),
        coalesce(*batch_columns, *path_batch_ids, xxhash64(FILE)).alias(BATCH),
        *map(sql.name, get_feature_columns(lines_df, [FILE, LINE, LABEL])),
        col(LABEL) if LABEL in lines_df.columns else lit(None).cast("int").alias(LABEL),
    )


def read_lines_stream(
    spark: SparkSession,
    input_dir: str,
    columns: Sequence[str],
    files_per_trigger: int | None,
    **options,
) -> DataFrame:
    """Stream ``read_csv`` output with up to ``files_per_trigger`` new files per micro-batch (``None`` for no limit)."""
    if not files.glob_exists(spark, input_dir):
        raise InputError(f"there is no folder named {input_dir}")
    if files_per_trigger is not None:
        if files_per_trigger < 1:
            raise InputError(
                f"a micro-batch needs at least one file, not {files_per_trigger}"
            )
        options["maxFilesPerTrigger"] = files_per_trigger
    # Cap listing parallelism: each trigger relists the directory, by default with a task per subdirectory and new file.
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    # By default Spark ignores files last modified over a week before the newest one, even if they just arrived.
    return read_csv(
        spark.readStream.options(maxFileAge="36500d", **options), input_dir, columns
    )


def read_csv(
    reader: DataFrameReader | DataStreamReader,
    input_dir: str,
    columns: Sequence[str] = COLUMNS,
) -> DataFrame:
    """Parse CSV files into ``columns`` by position, skipping each file's first line and empty or space-only lines.

    Returns ``file_name`` (relative to ``input_dir``), ``line_text`` and the columns cast to their table types. NaN
    and infinities are preserved. Missing and unparseable fields become null; extra fields are ignored. Logs a
    warning listing any hidden files that Spark skips.
    """
    text_df = reader.text(input_dir, recursiveFileLookup=True)
    spark = text_df.sparkSession
    if hidden_files := files.list_hidden_files(spark, input_dir, ".csv"):
        log.warning(
            "these files in %s are not read while their names start with '_' or '.': %s",
            input_dir,
            hidden_files,
        )
    # Only a file's first split starts with its header.
    header_split_id = expr(
        "if(_metadata.file_block_start = 0, xxhash64(_metadata.file_path) | 1, 0) AS headed_file"
    )
    lines_df = _parse_csv_lines(
        text_df.select(
            relative_file_path(spark, input_dir).alias(FILE),
            col("value").alias(LINE),
            header_split_id,
        ),
        columns,
    )
    # Dropping headers last also blocks predicate pushdown, which would duplicate the parsing in downstream filters.
    return lines_df.mapInArrow(
        _drop_headers, lines_df.drop("headed_file").schema
    ).filter(f"trim({LINE}) != ''")


def relative_file_path(spark: SparkSession, base_path: str) -> Column:
    """Return each row's source file path relative to ``base_path``, or the file name if ``base_path`` is that file."""
    prefix_pattern = rf"\A[^:/]+:(?://[^/]*)?(?:/[^/]+){{0,{files.get_path_depth(spark, base_path)}}}/"
    # Spark reports the path as a URI, where '+' is literal and must not be decoded as a space.
    return expr(
        f"url_decode(replace(regexp_replace(_metadata.file_path, r'{prefix_pattern}', ''), '+', '%2B'))"
    )


def _drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the first line of each file's first split. Streams expose no other way to locate a row within its file."""
    previous_split_id = 0
    for batch in batches:
        split_ids = batch["headed_file"].to_numpy()
        yield batch.drop_columns("headed_file").filter(
            (split_ids == 0)
            | (split_ids == np.append(previous_split_id, split_ids[:-1]))
        )
        previous_split_id = split_ids[-1]


def _parse_csv_lines(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    # Unquote fully quoted fields. Those containing a comma or quote cannot be numeric, so they become empty.
    unquoted_line = rf"""regexp_replace({LINE}, r'(?<=^|,)"(?:([^",]*+)|(?:[^"]++|"")*+)"(?=,|\z)', '$1')"""
    non_numeric_pattern = rf"(?<=^|,)(?![ \t]*+(?:{NUMBER_PATTERN}|{INFINITY_PATTERN}|{NAN_PATTERN})[ \t]*+(?:,|\z))[^,]++"
    # Fast path: nearly all lines contain only these characters, for which a cast accepts exactly the valid numbers.
    has_only_numeric_chars = rf"{LINE} RLIKE r'\A[-+.,0-9eE]*+\z'"
    fields_expr = f"split(if({has_only_numeric_chars}, {LINE}, regexp_replace({unquoted_line}, r'{non_numeric_pattern}', '')), ',', {len(columns) + 1})"

    def build_cast_expr(index: int, column: str) -> str:
        if column in (ID, BATCH):
            return f"try_cast(get(_cells, {index}) AS bigint)"
        number_expr = f"get(_numbers, {index})"
        return sql.int_or_null(number_expr) if column == LABEL else number_expr

    split_df = lines_df.withColumn("_cells", expr(fields_expr))
    parsed_df = split_df.withColumn(
        "_numbers", expr("try_cast(_cells AS array<double>)")
    )
    cast_exprs = [
        f"{build_cast_expr(index, column)} AS {sql.name(column)}"
        for index, column in enumerate(columns)
    ]
    return parsed_df.selectExpr(*lines_df.columns, *cast_exprs)
