"""General-purpose DataFrame helpers shared by the other operators."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, explode, inline, lit, struct
from pyspark.sql.types import LongType, StructType

# Approximate row count of an input split, and the minimum row count that justifies a separate task.
_ROWS_PER_SPLIT = 500_000
_MIN_ROWS_PER_TASK = 2_500

# Target rows per task for model fitting, and the task count at which tasks start growing to the size of a split.
_ROWS_PER_FIT_TASK, SMALL_FIT_TASKS = 20_000, 128


def parse_schema(schema: str | StructType) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that its plan needs no Python workers."""
    parsed_schema = parse_schema(schema)
    rows = list(rows)
    columns = {
        name: pa.array([row[index] for row in rows])
        for index, name in enumerate(parsed_schema.names)
    }
    return spark.createDataFrame(pa.table(columns), parsed_schema)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block. Lineage is preserved, so lost partitions can be recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def union_with_source(
    dfs_by_source: Mapping[str, DataFrame], source_column: str
) -> DataFrame:
    """Union DataFrames by column name, recording each row's source in ``source_column``.

    Duplicates are kept, and missing columns are filled with nulls.
    """
    tagged_dfs = [
        df.select(lit(source).alias(source_column), "*")
        for source, df in dfs_by_source.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def unpivot_expressions(
    df: DataFrame,
    expressions: Mapping[str, Column],
    name_column: str,
    value_column: str,
) -> DataFrame:
    """Unpivot each row into one row per named expression, so the expressions can be compared in a single scan."""
    structs = [
        struct(lit(name).alias(name_column), expr.alias(value_column))
        for name, expr in expressions.items()
    ]
    id_columns = [
        column for column in df.columns if column not in (name_column, value_column)
    ]
    return df.select(*id_columns, inline(array(*structs)))


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, evaluating each expression once per row regardless of downstream operations.

    Catalyst pushes a filter through a projection by inlining the expressions at every reference. It does not push
    one through a generator, so a single-row ``explode`` acts as an optimization barrier.
    """
    values_struct = struct(*[expr.alias(name) for name, expr in columns.items()])
    exploded_df = df.withColumn("_values", explode(array(values_struct))).drop(*columns)
    return exploded_df.selectExpr("* EXCEPT (_values)", "_values.*")


def fill_missing_keys(
    summary_df: DataFrame, keys: Iterable[Sequence], key_schema: str
) -> DataFrame:
    """Reindex a summary with at most one row per key to ``keys``. Missing keys get zero counts and nulls elsewhere."""
    keys_df = create_small_df(summary_df.sparkSession, keys, key_schema)
    count_columns = [
        field.name for field in summary_df.schema if field.dataType == LongType()
    ]
    return keys_df.join(broadcast(summary_df), keys_df.columns, "left").fillna(
        0, count_columns
    )


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the task count for compute-heavy work. Use only when the result does not depend on partitioning."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / _MIN_ROWS_PER_TASK)
    )
    return max(2, parallelism, n_rows // _ROWS_PER_SPLIT)


def repartition_for_fit(
    df: DataFrame, n_rows: int, key: str, n_small_tasks: int = SMALL_FIT_TASKS
) -> DataFrame:
    """Repartition and sort deterministically, based only on the keys and the row count.

    MLlib samples by position within a partition. A deterministic layout makes its samples reproducible across
    clusters and runs, and when a lost partition is recomputed during a fit.
    """
    return df.repartition(
        _fit_task_count(n_rows, n_small_tasks), key
    ).sortWithinPartitions(key)


def estimate_fit_parallelism(
    spark: SparkSession, n_rows: int, n_small_tasks: int
) -> int:
    """Return how many concurrent fits of ``n_rows`` rows saturate the cores, plus one for idle time between stages."""
    return (
        spark.sparkContext.defaultParallelism // _fit_task_count(n_rows, n_small_tasks)
        + 1
    )


def _fit_task_count(n_rows: int, n_small_tasks: int) -> int:
    return max(
        1,
        min(n_small_tasks, math.ceil(n_rows / _ROWS_PER_FIT_TASK)),
        n_rows // _ROWS_PER_SPLIT,
    )
