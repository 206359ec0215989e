"""Data profiling summaries. Each uses map-side aggregation, so only a few rows per column or group are shuffled."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, expr, row_number

from txnsentry.functions import sql
from txnsentry.functions.clock import DAY_PERIODS, day_period, hour_of_day
from txnsentry.functions.numbers import CELL_TYPES, infer_cell_type
from txnsentry.operators.cleaning import keep_class, filter_finite
from txnsentry.operators.evaluation import build_count_aggregates
from txnsentry.operators.frames import create_small_df, fill_missing_keys
from txnsentry.operators.groups import GroupFacts
from txnsentry.operators.quantiles import (
    unpivot_finite_values,
    compute_interpolated_quantiles,
)
from txnsentry.schema import COLUMNS, FRAUD, ID, LABEL, LEGIT

HISTOGRAM_BINS = 50

_MOMENTS = ("n_values", "mean", "stddev", "min_value", "max_value")
_WITH_QUARTILES = (
    "n_values",
    "mean",
    "stddev",
    "min_value",
    "p25",
    "p50",
    "p75",
    "max_value",
)


def compute_class_balance(df: DataFrame) -> DataFrame:
    """Return one row with the class counts and the number of extra copies per fraud needed to balance the classes."""
    return df.agg(*build_count_aggregates("n_rows", "n_legit", "n_fraud")).selectExpr(
        "*",
        "n_rows - n_legit - n_fraud AS n_other",
        "n_legit - n_fraud AS deficit",
        "try_divide(n_legit - n_fraud, n_fraud) AS oversample_ratio",
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count each non-null value in label or prediction columns, ranked by descending frequency in ``place``."""
    unpivoted_df = df.unpivot(
        list(by), list(columns), "column_name", "column_value"
    ).dropna(subset="column_value")
    counts_df = unpivoted_df.groupBy(*by, "column_name", "column_value").agg(
        *build_count_aggregates("n_rows")
    )
    frequency_window = Window.partitionBy(*by, "column_name").orderBy(
        desc("n_rows"), "column_value"
    )
    return counts_df.withColumn("place", row_number().over(frequency_window))


def describe(
    df: DataFrame, columns: Sequence[str] = COLUMNS, quartiles: bool = False
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of each column's finite values.

    ``quartiles`` adds exact interpolated quartiles, which require extra passes over the data.
    """
    return _describe_series(
        unpivot_finite_values(df, columns),
        list(product(columns)),
        "column_name string",
        quartiles,
    )


def describe_by_group(
    df: DataFrame,
    columns: Sequence[str] = COLUMNS,
    by: str = LABEL,
    groups: Sequence[int] = (LEGIT, FRAUD),
    quartiles: bool = False,
) -> DataFrame:
    """Compute ``describe`` statistics for each listed class, prediction or cluster, ignoring other groups."""
    offset_cases = " ".join(
        f"WHEN {int(group)} THEN {index * len(columns)}"
        for index, group in enumerate(groups)
    )
    values_df = unpivot_finite_values(df.filter(col(by).isin(*groups)), columns, by)
    values_df = values_df.selectExpr(
        f"series + CASE {sql.name(by)} {offset_cases} END AS series", "value"
    )
    return _describe_series(
        values_df,
        list(product(groups, columns)),
        f"{by} int, column_name string",
        quartiles,
    )


def _describe_series(
    values_df: DataFrame, keys: Sequence[tuple], key_schema: str, quartiles: bool
) -> DataFrame:
    spark = values_df.sparkSession
    keys_df = create_small_df(
        spark,
        [(*key, series) for series, key in enumerate(keys)],
        f"{key_schema}, series int",
    )
    stats_df = values_df.groupBy("series").agg(
        expr("count(*) AS n_values"),
        expr("avg(value) AS mean"),
        expr(f"{sql.deviation('value')} AS stddev"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
    )
    summary_df = keys_df.join(broadcast(stats_df), "series", "left").fillna(
        0, ["n_values"]
    )
    if not quartiles:
        return summary_df.select(*keys_df.columns[:-1], *_MOMENTS)
    series_quantiles = compute_interpolated_quantiles(
        values_df, len(keys), (0.25, 0.5, 0.75)
    )
    rows = [
        (series, *quantiles.values) for series, quantiles in enumerate(series_quantiles)
    ]
    summary_df = summary_df.join(
        create_small_df(spark, rows, "series int, p25 double, p50 double, p75 double"),
        "series",
    )
    return summary_df.select(*keys_df.columns[:-1], *_WITH_QUARTILES)


def histogram_by_group(
    df: DataFrame, column: str, by: str = LABEL, n_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram over each group's own range of finite values, including empty bins.

    The last bin includes its upper bound. A group whose values are all equal has a single bin.
    """
    values_df = (
        filter_finite(df, [column])
        .select(by, col(column).cast("double").alias("value"))
        .dropna(subset=by)
    )
    ranges_df = values_df.groupBy(by).agg(
        expr("min(value) AS low"),
        expr("max(value) AS high"),
        *build_count_aggregates("n_rows"),
    )
    bin_expr = f"if(low = high, 1, int(least(floor({n_bins} * (value - low) / (high - low)) + 1, {n_bins})))"
    counts_df = (
        GroupFacts.of(ranges_df, by, "n_rows", expect_few=True)
        .attach(values_df)
        .groupBy(by, "low", "high", expr(bin_expr).alias("bin_no"))
        .count()
        .groupBy(by, "low", "high")
        .agg(
            expr("map_from_entries(collect_list(struct(bin_no, count))) AS filled_bins")
        )
    )
    return counts_df.selectExpr(
        "*", f"explode(sequence(1, if(low = high, 1, {n_bins}))) AS bin_no"
    ).selectExpr(
        sql.name(by),
        "bin_no",
        f"low + (bin_no - 1) * (high - low) / {n_bins} AS bin_lower",
        f"low + bin_no * (high - low) / {n_bins} AS bin_upper",
        "coalesce(try_element_at(filled_bins, bin_no), 0) AS n_rows",
    )


def infer_column_types(df: DataFrame, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Infer the narrowest type that fits all values of each string column, and count the values of each type."""
    cell_types_df = df.unpivot([], list(columns), "column_name", "cell").select(
        "column_name", infer_cell_type("cell").alias("kind")
    )
    count_exprs = [
        expr(f"count_if(kind = '{cell_type}') AS n_{cell_type}")
        for cell_type in CELL_TYPES
    ]
    counts_df = cell_types_df.groupBy("column_name").agg(*count_exprs)
    return fill_missing_keys(
        counts_df, product(columns), "column_name string"
    ).selectExpr(
        "column_name",
        """CASE WHEN n_other > 0 OR n_integer + n_decimal = 0 THEN 'string'
                WHEN n_decimal > 0 THEN 'double'
                ELSE 'integer' END AS inferred_type""",
        *[f"n_{cell_type}" for cell_type in CELL_TYPES],
    )


def fraud_by_period(df: DataFrame) -> DataFrame:
    """Count the frauds in each of the four periods of the day."""
    counts_df = (
        keep_class(df, FRAUD)
        .groupBy(day_period(hour_of_day()).alias("day_period"))
        .agg(*build_count_aggregates("n_fraud"))
    )
    return fill_missing_keys(counts_df, product(DAY_PERIODS), "day_period string")


def head(df: DataFrame, n_rows: int = 5, order_by: str = ID) -> DataFrame:
    """Return the first ``n_rows`` rows sorted by ``order_by``, with a 1-based row number in ``place``."""
    return _with_row_numbers(df.orderBy(order_by).limit(n_rows), order_by)


def tail(df: DataFrame, n_rows: int = 5, order_by: str = ID) -> DataFrame:
    """Return the last ``n_rows`` rows sorted by ``order_by``, with an ascending 1-based row number in ``place``."""
    return _with_row_numbers(df.orderBy(desc(order_by)).limit(n_rows), order_by)


def _with_row_numbers(preview_df: DataFrame, order_by: str) -> DataFrame:
    sorted_df = preview_df.selectExpr(
        f"sort_array(collect_list(struct({sql.name(order_by)}, struct(*) AS row))) AS rows"
    )
    return sorted_df.selectExpr("posexplode(rows.row)").selectExpr(
        "pos + 1 AS place", "col.*"
    )
