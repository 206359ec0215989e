"""Columns taken together as a point in space."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from txnsentry.functions import sql


def vector(columns: Sequence[str]) -> Column:
    """The columns, in order, as one array of doubles."""
    return expr(sql.array(f"double({sql.name(column)})" for column in columns))


def squared_distance(columns: Sequence[str], centre: Sequence[float]) -> Column:
    """Squared Euclidean distance to a fixed point, as plain arithmetic that stays inside generated code."""
    gaps = [
        f"{sql.name(column)} - {sql.double(value)}"
        for column, value in zip(columns, centre, strict=True)
    ]
    return expr(" + ".join(f"pow({gap}, 2)" for gap in gaps))
