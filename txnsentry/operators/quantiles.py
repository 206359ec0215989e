"""Exact and approximate quantiles for multiple columns at once.

Spark's percentile aggregates finish in a single task, which receives either every distinct value of a column or one
sketch per input partition. This module uses iterative histogram refinement instead: each pass counts the values per
bucket, the bucket containing the target rank becomes the next search range, and the search stops when that rank is
within tolerance of a range boundary. Each pass is a scan with map-side aggregation, so the data is never sorted and
only bucket counts are shuffled. An approximate result usually takes one pass; an exact result takes two for millions
of rows, and three or four for trillions.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from txnsentry.errors import InputError
from txnsentry.functions import sql
from txnsentry.operators.frames import create_small_df

# The value range is unknown on the first pass, so it uses log-scale buckets, a fixed number per octave (power of two).
# Doubles span 4,200 octaves and typical columns a few dozen. Approximate quantiles use up to the maximum bucket count
# to avoid a second pass.
_MIN_BUCKETS_PER_OCTAVE = 16
_MAX_BUCKETS_PER_OCTAVE = 1024

# Total buckets per refinement pass, across all unresolved ranges. Limits how much is collected to the driver.
BUCKETS_PER_PASS = 2**19


@dataclass(frozen=True)
class Quantiles:
    """The quantiles of one series, in the requested order. Values are ``None`` if the series is empty."""

    n_values: int
    values: tuple[float | None, ...]


@dataclass(frozen=True)
class _Range:
    """A value range of one series, from ``low`` to ``high``, covering the ``n_values`` ranks after ``n_below``."""

    series: int
    low: float
    high: float
    n_below: int
    n_values: int

    def value_near(self, rank: int, tolerance: float) -> float | None:
        """Return the bound nearest to ``rank``, or ``None`` if the bounds differ and neither is within ``tolerance`` ranks."""
        distance_to_low = rank - self.n_below - 1
        distance_to_high = self.n_below + self.n_values - rank
        if self.low < self.high and min(distance_to_low, distance_to_high) > tolerance:
            return None
        return self.low if distance_to_low <= distance_to_high else self.high


@dataclass(frozen=True)
class _Histogram:
    """Non-empty buckets in ascending order, with inclusive cumulative counts in ``n_through``."""

    low: np.ndarray
    high: np.ndarray
    n_through: np.ndarray

    def bucket_of(self, series: int, rank: int, n_below: int = 0) -> _Range:
        index = int(np.searchsorted(self.n_through, rank - n_below))
        n_preceding = int(self.n_through[index - 1]) if index else 0
        bucket_size = int(self.n_through[index]) - n_preceding
        return _Range(
            series,
            float(self.low[index]),
            float(self.high[index]),
            n_below + n_preceding,
            bucket_size,
        )


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot to one row per finite value, with ``series`` (the column index), ``value`` and the ``id_columns``."""
    array_expr = sql.array(f"double({sql.name(column)})" for column in columns)
    unpivoted_df = df.selectExpr(
        *map(sql.name, id_columns), f"posexplode({array_expr}) AS (series, value)"
    )
    return unpivoted_df.filter(sql.is_finite("value"))


def compute_column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    relative_error: float = 0.0,
) -> dict[str, Quantiles]:
    """Return each column's finite values at rank ``ceil(probability * n)``, within ``relative_error * n`` ranks.

    These are nearest-rank quantiles, so they always occur in the column: for 1..8 the quartiles are 2 and 6.
    """
    if not 0 <= relative_error < 1:
        raise InputError(
            f"the relative error must lie between 0 and 1, not {relative_error}"
        )

    def get_nearest_rank(probability: Fraction, n_values: int) -> Fraction:
        return Fraction(max(1, math.ceil(probability * n_values)))

    # Use half the allowed error. With the full error, a 99th percentile could resolve to the maximum, which is
    # within bounds but useless as a threshold.
    quantiles = _compute_quantiles(
        unpivot_finite_values(df, columns),
        len(columns),
        probabilities,
        get_nearest_rank,
        error=relative_error / 2,
    )
    return dict(zip(columns, quantiles))


def build_quantile_table(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    relative_error: float = 0.0,
) -> DataFrame:
    """Return ``compute_column_quantiles`` results as a DataFrame with one row per column and percentile."""
    quantiles_by_column = compute_column_quantiles(
        df, columns, [percentile / 100 for percentile in percentiles], relative_error
    )
    rows = [
        (column, percentile, quantiles.n_values, value)
        for column, quantiles in quantiles_by_column.items()
        for percentile, value in zip(percentiles, quantiles.values)
    ]
    return create_small_df(
        df.sparkSession,
        rows,
        "column_name string, pct int, n_values bigint, quantile_value double",
    )


def compute_interpolated_quantiles(
    values_df: DataFrame,
    n_series: int,
    probabilities: Sequence[float],
    weight_column: str | None = None,
) -> list[Quantiles]:
    """Compute exact, linearly interpolated quantiles from the output of ``unpivot_finite_values``.

    For 1..8 the quartiles are 2.75 and 6.25. ``weight_column`` holds positive integer frequency weights.
    """
    return _compute_quantiles(
        values_df,
        n_series,
        probabilities,
        lambda probability, n_values: 1 + probability * (n_values - 1),
        weight_column,
    )


def _compute_quantiles(
    values_df: DataFrame,
    n_series: int,
    probabilities: Sequence[float],
    rank_fn: Callable[[Fraction, int], Fraction],
    weight_column: str | None = None,
    error: float = 0.0,
) -> list[Quantiles]:
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise InputError(f"quantiles must lie between 0 and 1: {list(probabilities)}")
    # Use exact fractions so that 0.07 of 100 values is rank 7; floating-point arithmetic would give 8.
    fractions = [Fraction(str(probability)) for probability in probabilities]

    def get_target_ranks(n_values: int) -> set[int]:
        return {
            round_fn(rank_fn(probability, n_values))
            for probability in fractions
            for round_fn in (math.floor, math.ceil)
        }

    sizes, order_stats = compute_order_statistics(
        values_df, get_target_ranks, weight_column, error
    )

    def interpolate(series: int, rank: Fraction) -> float:
        lower = order_stats[series, math.floor(rank)]
        upper = order_stats[series, math.ceil(rank)]
        return lower + float(rank % 1) * (upper - lower)

    return [
        (
            Quantiles(
                sizes[series],
                tuple(
                    interpolate(series, rank_fn(probability, sizes[series]))
                    for probability in fractions
                ),
            )
            if series in sizes
            else Quantiles(0, (None,) * len(probabilities))
        )
        for series in range(n_series)
    ]


def compute_order_statistics(
    values_df: DataFrame,
    get_target_ranks: Callable[[int], Iterable[int]],
    weight_column: str | None = None,
    error: float = 0.0,
    buckets_per_pass: int = BUCKETS_PER_PASS,
) -> tuple[dict[int, int], dict[tuple[int, int], float]]:
    """Return the size of each series and its values at the 1-based ranks given by ``get_target_ranks(size)``."""
    values_df = values_df.selectExpr(
        "series",
        "value",
        f"bigint({sql.name(weight_column) if weight_column else 1}) AS weight",
    )
    buckets_per_octave = int(
        np.clip(
            1.5 / error if error else 0,
            _MIN_BUCKETS_PER_OCTAVE,
            _MAX_BUCKETS_PER_OCTAVE,
        )
    )
    # The offset keeps the logarithm of the smallest double positive.
    bucket_expr = f"if(value = 0, 0, signum(value) * floor({buckets_per_octave} * (log2(abs(value)) + 1100)))"
    initial_histograms = _collect_histograms(values_df, "series", bucket_expr)
    sizes = {
        series: int(histogram.n_through[-1])
        for series, histogram in initial_histograms.items()
    }
    ranges = {
        (series, rank): initial_histograms[series].bucket_of(series, rank)
        for series, size in sizes.items()
        for rank in get_target_ranks(size)
    }
    while True:
        order_stats = {
            target: span.value_near(target[1], error * sizes[span.series])
            for target, span in ranges.items()
        }
        unresolved_ranges = {
            target: ranges[target]
            for target, value in order_stats.items()
            if value is None
        }
        if not unresolved_ranges:
            return sizes, order_stats
        refined_histograms = _refine_ranges(
            values_df, list(set(unresolved_ranges.values())), buckets_per_pass
        )
        ranges |= {
            target: refined_histograms[span].bucket_of(*target, span.n_below)
            for target, span in unresolved_ranges.items()
        }


def _refine_ranges(
    values_df: DataFrame, spans: Sequence[_Range], buckets_per_pass: int
) -> dict[_Range, _Histogram]:
    """Compute a histogram within each range. A range with no more values than buckets gets one bucket per value."""
    n_buckets = max(4, buckets_per_pass // len(spans))
    bounds_df = create_small_df(
        values_df.sparkSession,
        [
            (span_id, span.series, span.low, span.high, span.n_values <= n_buckets)
            for span_id, span in enumerate(spans)
        ],
        "span int, series int, low double, high double, by_value boolean",
    )
    in_range_df = values_df.join(broadcast(bounds_df), "series").filter(
        "value >= low AND value <= high"
    )
    histograms = _collect_histograms(
        in_range_df,
        "span",
        f"if(by_value, value, floor((value - low) / (high - low) * {n_buckets}))",
    )
    return {span: histograms[span_id] for span_id, span in enumerate(spans)}


def _collect_histograms(
    values_df: DataFrame, key_column: str, bucket_expr: str
) -> dict[int, _Histogram]:
    buckets_df = values_df.groupBy(key_column, expr(bucket_expr)).agg(
        expr("min(value) AS low"),
        expr("max(value) AS high"),
        expr("sum(weight) AS size"),
    )
    table = buckets_df.toArrow().sort_by("low")
    keys, low, high, counts = (
        table[column].to_numpy() for column in (key_column, "low", "high", "size")
    )
    return {
        int(key): _Histogram(
            low[keys == key], high[keys == key], counts[keys == key].cumsum()
        )
        for key in np.unique(keys)
    }
