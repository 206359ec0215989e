"""Spark SQL string builders for expressions repeated across many columns.

A transaction has 31 columns. Building an expression for each from ``Column`` objects takes hundreds of JVM
calls, a large share of a micro-batch's time budget. The equivalent SQL string takes a single call.
"""

from collections.abc import Iterable
from itertools import batched

NULL_DOUBLE = "double(NULL)"

_ELEMENTS_PER_METHOD = 10


def name(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Build a double literal that evaluates to exactly ``value``."""
    return NULL_DOUBLE if value is None else f"double('{float(value)!r}')"


def array(elements: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(elements)})"


def chunked_array(elements: Iterable[str]) -> str:
    """Build an ``array`` in chunks when the generated code is too large for the JVM to compile as one method.

    Each chunk is deliberately referenced twice, so that Spark's subexpression elimination extracts it into a
    separate method and evaluates it once.
    """
    chunks = map(array, batched(elements, _ELEMENTS_PER_METHOD))
    return f"concat({', '.join(f'greatest({chunk}, {chunk})' for chunk in chunks)})"


def is_finite(column: str) -> str:
    """Build a predicate that is true for finite values, false for NaN and +/-infinity, and null for null."""
    return f"abs({name(column)}) < double('inf')"


def finite_or_null(column: str) -> str:
    """Cast a column to double, replacing NaN and +/-infinity with null."""
    return f"if({is_finite(column)}, double({name(column)}), NULL)"


def int_or_null(expression: str) -> str:
    """Cast an expression to int, returning null for non-integer or out-of-range values."""
    return f"if({expression} = rint({expression}), try_cast({expression} AS int), NULL)"


def deviation(column: str) -> str:
    """Build SQL for the sample standard deviation.

    The result is exactly zero for a constant column, regardless of how partial aggregates are merged.
    """
    value = name(column)
    return f"stddev_samp({value}) * if(min({value}) = max({value}), 0, 1)"
