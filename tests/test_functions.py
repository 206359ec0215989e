"""Tests for column expressions. The malformed values used here are synthetic."""

from datetime import datetime, timedelta, timezone

import numpy as np
from pyspark.sql.functions import expr, struct

from tests.helpers import INF, NAN
from txnsentry.functions import clock
from txnsentry.functions.draws import uniform_int, uniform
from txnsentry.functions.numbers import (
    INFINITY_PATTERN,
    infer_cell_type,
    parse_double,
    format_decimal,
)
from txnsentry.operators.frames import create_small_df


def evaluate(spark, column, values, data_type="double"):
    return [
        value
        for (value,) in create_small_df(spark, zip(values), f"x {data_type}")
        .select(column)
        .collect()
    ]


def test_parse_double_accepts_only_standard_numeric_formats(spark):
    valid = {
        " 2 ": 2.0,
        "\t+.5": 0.5,
        "5.": 5.0,
        "1E-3": 0.001,
        "-INF": -INF,
        "+Infinity ": INF,
        "1e999": INF,
    }
    invalid = [
        None,
        "",
        "x",
        "NaN",
        "2d",
        "0x1p3",
        "1,5",
        "1e",
        ".",
        "4\n",
        "1 2",
        "−1",
        "１",
        "9" * 20000 + "x",
    ]
    parsed = evaluate(
        spark, expr(parse_double("x", INFINITY_PATTERN)), [*valid, *invalid], "string"
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_infers_cell_types(spark):
    cases = {
        None: "missing",
        " \t": "missing",
        "-" + "9" * 30: "integer",
        "1e3": "decimal",
        "1.": "decimal",
    }
    cases |= {"inf": "other", "\N{NO-BREAK SPACE}": "other"}
    assert evaluate(spark, infer_cell_type("x"), cases, "string") == list(
        cases.values()
    )


def test_format_decimal_uses_shortest_form_without_exponent(spark):
    values = [
        12.5,
        3.0,
        -0.99,
        100.0,
        1e7,
        12345678.9,
        -1.5e-7,
        2e23,
        1e23,
        0.1 + 0.2,
        5e-324,
        1.5e300,
        0.002,
    ]
    expected = [np.format_float_positional(value, trim="-") for value in values]
    assert evaluate(spark, format_decimal("x"), [*values, 0.0, -0.0, None]) == [
        *expected,
        "0",
        "0",
        None,
    ]


def test_format_decimal_round_trips_across_magnitudes(spark):
    rng = np.random.default_rng(0)
    values = (rng.normal(size=3000) * 10.0 ** rng.integers(-25, 25, 3000)).tolist()
    formatted = evaluate(spark, format_decimal("x"), values)
    assert [float(text) for text in formatted] == values
    assert [len(text) for text in formatted] == [
        len(np.format_float_positional(value, trim="-")) for value in values
    ]


def test_hour_of_day_and_day_period_edge_cases(spark):
    cases = {
        21599.0: (5, "Night"),
        21600.0: (6, "Morning"),
        43200.0: (12, "Afternoon"),
        64800.0: (18, "Evening"),
        86400.0: (0, "Night"),
        -1.0: (0, "Night"),
        -7200.0: (-2, "Evening"),
        **dict.fromkeys((None, NAN, INF), (None, "Evening")),
    }
    hour = clock.hour_of_day("x")
    assert evaluate(spark, struct(hour, clock.day_period(hour)), cases) == list(
        cases.values()
    )


def test_event_times_round_to_microseconds_and_ignore_daylight_saving(spark):
    anchor = datetime(2024, 3, 10)
    expected = [
        anchor + timedelta(microseconds=offset)
        for offset in (123457, -1, 0, 9000 * 10**6)
    ]
    assert (
        evaluate(
            spark,
            clock.event_time(anchor, "x"),
            [0.1234567, -0.0000007, 0.0000004, 9000.0],
        )
        == expected
    )
    hours = evaluate(spark, clock.hour_start(anchor, "x"), [-0.5, 9000.0])
    assert hours == [anchor - timedelta(hours=1), anchor + timedelta(hours=2)]


def test_anchor_is_three_days_before_run_start_in_utc():
    started_at = datetime(2024, 1, 4, 2, tzinfo=timezone(timedelta(hours=2)))
    assert clock.anchor_for_run(started_at) == datetime(2024, 1, 1)


def test_random_values_are_uniform_and_independent_across_purposes(spark):
    exprs = [
        *[uniform("id", seed=1, purpose=purpose) for purpose in "ab"],
        uniform_int(3, "id", seed=1, purpose="c"),
    ]
    sample_a, sample_b, int_sample = np.array(
        spark.range(20000).select(*exprs).collect()
    ).T
    assert 0 <= sample_a.min() and sample_a.max() < 1
    assert np.abs(np.sort(sample_a) - np.linspace(0, 1, len(sample_a))).max() < 0.02
    assert abs(np.corrcoef(sample_a, sample_b)[0, 1]) < 0.03
    np.testing.assert_allclose(
        np.bincount(int_sample.astype(int)) / len(int_sample), [1 / 3] * 3, atol=0.02
    )
