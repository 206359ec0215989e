"""Tests for exact quantiles computed by iterative range narrowing, focusing on numerical edge cases."""

import numpy as np
import pytest

from tests.helpers import INF, NAN
from txnsentry.errors import InputError
from txnsentry.operators.frames import create_small_df
from txnsentry.operators.quantiles import (
    Quantiles,
    compute_column_quantiles,
    unpivot_finite_values,
    compute_interpolated_quantiles,
    compute_order_statistics,
)


def test_quartiles_ignore_non_finite_values(spark):
    df = create_small_df(
        spark,
        [(x, None) for x in (*map(float, range(1, 9)), NAN, INF, -INF, None)],
        "x double, y double",
    )
    result = compute_column_quantiles(df, ["x", "y"], [0, 0.25, 0.75, 1])
    assert result == {"x": Quantiles(8, (1, 2, 6, 8)), "y": Quantiles(0, (None,) * 4)}
    assert compute_interpolated_quantiles(
        unpivot_finite_values(df, ["x"]), 1, [0.25, 0.75]
    ) == [Quantiles(8, (2.75, 6.25))]


def test_quantile_rank_is_unaffected_by_floating_point_error(spark):
    assert compute_column_quantiles(spark.range(1, 101), ["id"], [0.07])[
        "id"
    ].values == (7,)


def test_order_statistics_are_exact_over_multiple_passes(spark):
    rng = np.random.default_rng(0)
    series = [
        1e9 + rng.random(3000) * 1e-3,
        np.concatenate([np.full(1000, 1.0), 1 + rng.normal(size=2000) * 1e-9]),
        rng.normal(size=3000) * 10.0 ** rng.integers(-300, 300, 3000),
        np.array(
            [
                -1.7e308,
                -5e-324,
                -0.0,
                0.0,
                5e-324,
                1e-323,
                np.nextafter(1.7e308, 0),
                1.7e308,
            ]
        ),
    ]
    data = [
        (series_id, value)
        for series_id, values in enumerate(series)
        for value in values
    ]
    df = create_small_df(spark, data, "series int, value double")
    sizes, result = compute_order_statistics(
        df, lambda n: range(1, n + 1, max(1, n // 11)), buckets_per_pass=200
    )
    assert sizes == dict(enumerate(map(len, series)))
    assert (
        result
        == {
            (series_id, rank): np.sort(series[series_id])[rank - 1]
            for series_id, rank in result
        }
        and len(result) == 44
    )


def test_weighted_quantiles_match_repeated_values(spark):
    rng = np.random.default_rng(1)
    values = rng.random(300)
    weights = rng.integers(1, 50, 300)
    df = create_small_df(spark, zip(values, weights), "x double, w bigint")
    [result] = compute_interpolated_quantiles(
        unpivot_finite_values(df, ["x"], "w"), 1, [0.5, 0.99], "w"
    )
    assert result.n_values == weights.sum()
    assert result.values == pytest.approx(
        np.quantile(np.repeat(values, weights), [0.5, 0.99])
    )


def test_approximate_p99_does_not_return_the_maximum(spark):
    [estimate] = compute_column_quantiles(
        spark.range(100_000), ["id"], [0.99], relative_error=0.01
    )["id"].values
    assert 98_500 < estimate < 99_500


@pytest.mark.parametrize(("shares", "error"), [([1.5], 0), ([0.5], 2)])
def test_rejects_invalid_probability_or_relative_error(spark, shares, error):
    with pytest.raises(InputError):
        compute_column_quantiles(spark.range(3), ["id"], shares, error)
