"""Pairwise-complete Pearson correlation: each pair of columns uses all rows where both are finite.

MLlib's correlation requires complete rows, and one SQL aggregate per pair would mean nearly a thousand aggregates.
Instead, each task computes partial moments for every pair with a few matrix products, and Spark merges them.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit, row_number

from txnsentry.functions import sql
from txnsentry.kernels.moments import PairMoments
from txnsentry.operators.frames import fill_missing_keys
from txnsentry.schema import AMOUNT, COLUMNS, COMPONENTS, LABEL, build_ddl


def correlation_matrix(
    df: DataFrame,
    columns: Sequence[str] = COLUMNS,
    other_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return one correlation row per pair of ``columns`` and ``other_columns``, which defaults to ``columns``.

    ``r`` is null if the pair has fewer than two rows or either column is constant over them.
    """
    pairs = list(product(columns, other_columns or columns))
    partial_moments = _compute_partial_moments(df, pairs)

    # Each partition's sums of squares are centred on its own means. Recentring on the global means before summing
    # avoids the precision loss of raw sums of squares on columns far from zero.
    pair_window = Window.partitionBy("column_a", "column_b")
    mean_shifts = {
        f"shift_{side}": col(f"mean_{side}")
        - expr(f"sum(n * mean_{side})").over(pair_window) / F.sum("n").over(pair_window)
        for side in "ab"
    }
    norm_a, norm_b = (
        f"sqrt(sum(squares_{side} + n * shift_{side} * shift_{side}))" for side in "ab"
    )
    merged = (
        partial_moments.withColumns(mean_shifts)
        .groupBy("column_a", "column_b")
        .agg(
            expr("bigint(sum(n)) AS n_pairs"),
            expr("min(low_a) < max(high_a) AND min(low_b) < max(high_b) AS both_vary"),
            expr(
                f"try_divide(sum(products + n * shift_a * shift_b), {norm_a} * {norm_b}) AS r"
            ),
        )
    )
    clamped_r = "if(column_a = column_b, 1, greatest(least(r, 1), -1))"
    r_or_null = f"if(both_vary AND {sql.is_finite('r')}, {clamped_r}, NULL) AS r"
    matrix = merged.selectExpr("column_a", "column_b", "n_pairs", r_or_null)
    return fill_missing_keys(matrix, pairs, "column_a string, column_b string")


def top_correlated(
    df: DataFrame,
    targets: Sequence[str] = (LABEL, AMOUNT),
    features: Sequence[str] = COMPONENTS,
    n_places: int = 3,
) -> DataFrame:
    """Return the top ``n_places`` features per target by signed correlation. Ties go to the feature listed first."""
    matrix = correlation_matrix(df, targets, features).filter("r IS NOT NULL")
    feature_position = array_position(lit(list(features)), col("column_b"))
    # Round so that floating-point noise from summation order does not break ties.
    rank = row_number().over(
        Window.partitionBy("column_a").orderBy(
            F.round("r", 12).desc(), feature_position
        )
    )
    ranked = matrix.withColumn("place", rank).filter(col("place") <= n_places)
    return ranked.selectExpr("column_a AS target", "place", "column_b AS feature", "r")


def _compute_partial_moments(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    names_a, names_b = zip(*pairs)
    input_columns = list(dict.fromkeys(names_a + names_b))
    idx_a, idx_b = (
        [input_columns.index(name) for name in names] for names in (names_a, names_b)
    )
    univariate_stats = ("mean", "squares", "low", "high")

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            np.array([values.to_numpy(zero_copy_only=False) for values in batch]).T
            for batch in batches
        )
        moments = reduce(
            PairMoments.merge,
            map(PairMoments.of, blocks),
            PairMoments.of(np.empty((0, len(input_columns)))),
        )
        stats = {
            "column_a": names_a,
            "column_b": names_b,
            "n": moments.n[idx_a, idx_b],
            "products": moments.products[idx_a, idx_b],
        }
        stats |= {
            f"{name}_a": getattr(moments, name)[idx_a, idx_b]
            for name in univariate_stats
        }
        stats |= {
            f"{name}_b": getattr(moments, name)[idx_b, idx_a]
            for name in univariate_stats
        }
        yield pa.RecordBatch.from_pydict(stats).filter(stats["n"] > 0)

    stat_columns = [
        "n",
        "products",
        *[f"{name}_{side}" for side in "ab" for name in univariate_stats],
    ]
    numeric_df = df.selectExpr(
        *[
            f"double({sql.name(column)}) AS {sql.name(column)}"
            for column in input_columns
        ]
    )
    return numeric_df.mapInArrow(
        aggregate_partition,
        f"column_a string, column_b string, {build_ddl(stat_columns, 'double')}",
    )
