"""Load a job's input transactions from any supported source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower

from txnsentry.errors import InputError, require_columns
from txnsentry.functions import sql
from txnsentry.functions.numbers import INFINITY_PATTERN, NAN_PATTERN, parse_double
from txnsentry.operators.groups import with_row_ids
from txnsentry.schema import BATCH, COLUMNS, CSV_HEADERS, ID, LABEL, TIME
from txnsentry.sources import files
from txnsentry.sources.csv_files import to_feed_rows, read_csv
from txnsentry.workspace import materialize

_COLUMN_BY_HEADER = {header.lower(): column for column, header in CSV_HEADERS.items()}


def load_transactions(
    spark: SparkSession, source: str | DataFrame, columns: Sequence[str] = COLUMNS
) -> DataFrame:
    """Load ``txn_id`` and typed ``columns`` from CSV files with headers, Parquet, a catalog table or a DataFrame.

    Columns are matched by table column name or CSV header. Parsed strings are materialized because jobs scan their
    input many times. IDs are generated if the source has none; existing IDs in historical data must be unique.
    """
    df, is_csv = _read_source(spark, source, columns)
    if is_csv:
        df = read_csv(spark.read, source, df.columns)
    dtypes = dict(df.dtypes)
    cast_exprs = [_build_cast_expr(column, dtypes[column]) for column in columns]
    if ID not in dtypes:
        return with_row_ids(df.selectExpr(*cast_exprs)).select(
            ID, *map(sql.name, columns)
        )
    transactions = df.selectExpr(_build_cast_expr(ID, dtypes[ID]), *cast_exprs)
    return (
        materialize(transactions)
        if is_csv or "string" in map(dtypes.get, columns)
        else transactions
    )


def load_history(
    spark: SparkSession,
    source: str | DataFrame,
    features: Sequence[str] | None,
    fence_columns: Sequence[str],
) -> tuple[DataFrame, list[str]]:
    """Load historical data with a custom schema and return it with its feature names.

    Features default to all columns except the IDs, time and label.
    """
    source_columns = layout_of(spark, source)
    features = list(
        features
        or [
            column
            for column in source_columns
            if column not in (ID, BATCH, TIME, LABEL)
        ]
    )
    if not features or not fence_columns:
        raise InputError(
            "at least one column must be a feature, and at least one must be fenced"
        )
    selected_columns = dict.fromkeys(
        [*{TIME}.intersection(source_columns), *features, *fence_columns, LABEL]
    )
    return load_transactions(spark, source, list(selected_columns)), features


def load_feed(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Load a feed from a directory of CSV files with headers (one per batch) or a table with row and batch IDs."""
    df, is_csv = _read_source(spark, source, COLUMNS)
    if is_csv:
        return materialize(to_feed_rows(read_csv(spark.read, source, df.columns)))
    require_columns(df.columns, (ID, BATCH))
    dtypes = dict(df.dtypes)
    return df.selectExpr(
        *[_build_cast_expr(column, dtypes[column]) for column in (ID, BATCH, *COLUMNS)]
    )


def _build_cast_expr(column: str, source_type: str) -> str:
    name = sql.name(column)
    if column in (ID, BATCH):
        return f"bigint({name}) AS {name}"
    double_expr = (
        parse_double(column, INFINITY_PATTERN, NAN_PATTERN)
        if source_type == "string"
        else f"double({name})"
    )
    if column != LABEL:
        return f"{double_expr} AS {name}"
    return name if source_type == "int" else f"{sql.int_or_null(double_expr)} AS {name}"


def layout_of(spark: SparkSession, source: str | DataFrame) -> list[str]:
    """Return the source's normalized, lowercase column names in their original order."""
    return _read_source(spark, source, ())[0].columns


def _read_source(
    spark: SparkSession, source: str | DataFrame, required_columns: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Return the source with normalized column names, and whether it consists of CSV files."""
    is_csv = False
    if isinstance(source, DataFrame):
        df = source
    elif files.glob_exists(spark, source):
        is_csv = _contains_csv_files(spark, source)
        df = (
            spark.read.csv(source, header=True, recursiveFileLookup=True)
            if is_csv
            else spark.read.parquet(source)
        )
    elif all(
        part.isidentifier() for part in source.split(".")
    ) and spark.catalog.tableExists(source):
        df = spark.table(source)
    else:
        raise InputError(f"there is no file, folder or table named {source}")
    names = [
        _COLUMN_BY_HEADER.get(name, name)
        for name in (column.strip().lower() for column in df.columns)
    ]
    require_columns(names, required_columns)
    return df.toDF(*names), is_csv


def _contains_csv_files(spark: SparkSession, path: str) -> bool:
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    first_file = files_df.select(lower("_metadata.file_name")).first()
    if first_file is None:
        raise InputError(f"there are no data files in {path}")
    return ".csv" in first_file[0]
