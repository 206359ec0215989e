"""Data profiling queries that do not depend on any detector."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from txnsentry.functions import clock
from txnsentry.operators import correlation, profiling
from txnsentry.operators.cleaning import keep_class, filter_labelled
from txnsentry.operators.evaluation import build_count_aggregates
from txnsentry.operators.frames import union_with_source
from txnsentry.operators.quantiles import build_quantile_table
from txnsentry.plans import sql_parts as part
from txnsentry.schema import (
    AMOUNT,
    COLUMNS,
    COMPONENTS,
    FRAUD,
    MEASURES,
    TIME,
    MONITORED_COLUMNS,
)
from txnsentry.sources.tables import read_feed, read_history

PERCENTS = (25, 50, 75, 99)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the history's class counts and the oversampling ratio needed to balance them."""
    return profiling.compute_class_balance(read_history(spark, data_dir))


CLASS_BALANCE_SQL = f"""
    SELECT count(*) AS n_rows, {part.count_where("class_label = 0")} AS n_legit, {part.N_FRAUD},
           n_rows - n_legit - n_fraud AS n_other, n_legit - n_fraud AS deficit,
           deficit / nullif(n_fraud, 0) AS oversample_ratio
    FROM txn_history"""


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of each of the history's 31 columns."""
    return profiling.describe(read_history(spark, data_dir))


COLUMN_SUMMARY_SQL = part.summary("txn_history", COLUMNS)


def mean_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monitored column's mean and standard deviation in the history and the feed to show drift."""
    tables = {
        "history": read_history(spark, data_dir),
        "feed": read_feed(spark, data_dir),
    }
    summaries = {
        origin: profiling.describe(df, MONITORED_COLUMNS)
        for origin, df in tables.items()
    }
    return union_with_source(summaries, "origin").select(
        "origin", "column_name", "mean", "stddev"
    )


MONITORED_MOMENTS_SQL = f"""
    SELECT 'history' AS origin, column_name, mean, stddev FROM ({part.summary("txn_history", MONITORED_COLUMNS)})
    UNION ALL SELECT 'feed', column_name, mean, stddev FROM ({part.summary("txn_feed", MONITORED_COLUMNS)})"""


def describe_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class summary statistics, including quartiles, for time and the monitored columns."""
    return profiling.describe_by_group(
        read_history(spark, data_dir), (TIME, *MONITORED_COLUMNS), quartiles=True
    )


CLASS_SUMMARY_SQL = part.summary_by_group(
    "txn_history", (TIME, *MONITORED_COLUMNS), "class_label"
)


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and 99th percentile of each measure in the history, without interpolation."""
    return build_quantile_table(read_history(spark, data_dir), MEASURES, PERCENTS)


EXACT_QUANTILES_SQL = f"""
    SELECT column_name, pct, count(x) AS n_values, min(x) FILTER (WHERE 100 * place >= pct * n) AS quantile_value
    FROM {part.rank_finite_values("txn_history", MEASURES)}, (SELECT unnest({list(PERCENTS)}) AS pct)
    GROUP BY column_name, pct"""


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of each measure in the feed in one pass, within 1% rank error."""
    return build_quantile_table(
        read_feed(spark, data_dir), MEASURES, PERCENTS, relative_error=0.01
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between the history's columns, including the label."""
    return correlation.correlation_matrix(read_history(spark, data_dir))


def _correlations_sql(left_columns: Sequence[str], right_columns: Sequence[str]) -> str:
    return f"""
        SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS n_pairs,
               CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS r
        FROM {part.unpivot_finite_values("txn_history", left_columns)} a
        JOIN {part.unpivot_finite_values("txn_history", right_columns)} b USING (txn_id)
        GROUP BY column_a, column_b"""


CORRELATION_MATRIX_SQL = f"""
    SELECT column_a, column_b, coalesce(n_pairs, 0) AS n_pairs, r
    FROM {part.names(COLUMNS)} a(column_a) JOIN {part.names(COLUMNS)} b(column_b) ON true
    LEFT JOIN ({_correlations_sql(COLUMNS, COLUMNS)}) USING (column_a, column_b)"""


def top_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three components by signed correlation with each target: the fraud label and the amount."""
    return correlation.top_correlated(read_history(spark, data_dir))


TOP_CORRELATED_SQL = f"""
    SELECT column_a AS target,
           (row_number() OVER (PARTITION BY column_a ORDER BY r DESC, substr(column_b, 2)::INT))::INT AS place,
           column_b AS feature, r
    FROM ({_correlations_sql(("class_label", "amount"), COMPONENTS)}) WHERE r IS NOT NULL QUALIFY place <= 3"""


def histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of amounts for each class, binned over that class's range."""
    return profiling.histogram_by_group(
        filter_labelled(read_history(spark, data_dir)), AMOUNT
    )


AMOUNT_HISTOGRAM_SQL = part.histogram("txn_history", "amount", "class_label")


def head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five transactions and the last five frauds in the history."""
    history_df = read_history(spark, data_dir)
    return union_with_source(
        {
            "head": profiling.head(history_df),
            "tail": profiling.tail(keep_class(history_df, FRAUD)),
        },
        "preview",
    )


PREVIEW_SQL = f"""
    SELECT preview, (row_number() OVER (PARTITION BY preview ORDER BY txn_id))::INT AS place, txn_id, {part.ALL_COLUMNS}
    FROM ((SELECT 'head' AS preview, * FROM txn_history ORDER BY txn_id LIMIT 5)
          UNION ALL (SELECT 'tail', * FROM txn_history WHERE class_label = 1 ORDER BY txn_id DESC LIMIT 5))"""


def fraud_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical frauds by period of day: night, morning, afternoon and evening."""
    return profiling.fraud_by_period(read_history(spark, data_dir))


FRAUD_BY_PERIOD_SQL = f"""
    SELECT day_period, {part.N_FRAUD}
    FROM (SELECT unnest(['Night', 'Morning', 'Afternoon', 'Evening']) AS day_period)
    LEFT JOIN (SELECT {part.PERIOD} AS day_period, class_label FROM txn_history) USING (day_period)
    GROUP BY day_period"""


def fraud_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the labelled transaction count and fraud rate by hour of day."""
    return _fraud_rate(
        read_history(spark, data_dir), clock.hour_of_day().alias("hour_of_day")
    )


def fraud_rate_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the labelled transaction count and fraud rate by period of day."""
    return _fraud_rate(
        read_history(spark, data_dir),
        clock.day_period(clock.hour_of_day()).alias("day_period"),
    )


def _fraud_rate(history_df: DataFrame, group_column: Column) -> DataFrame:
    counts_df = (
        filter_labelled(history_df)
        .groupBy(group_column)
        .agg(*build_count_aggregates("n_rows", "n_fraud"))
    )
    return counts_df.selectExpr("*", "n_fraud / n_rows AS fraud_rate")


_FRAUD_RATE = f"""count(*) AS n_rows, {part.N_FRAUD}, n_fraud / n_rows AS fraud_rate
    FROM txn_history WHERE {part.IS_LABELLED} GROUP BY 1"""
FRAUD_RATE_BY_HOUR_SQL = f"SELECT {part.HOUR} AS hour_of_day, {_FRAUD_RATE}"
FRAUD_RATE_BY_PERIOD_SQL = f"SELECT {part.PERIOD} AS day_period, {_FRAUD_RATE}"
