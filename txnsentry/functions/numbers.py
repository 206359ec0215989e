"""Parse and format numeric strings."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from txnsentry.functions import sql

# Accepted numeric formats, ignoring surrounding spaces and tabs. A plain cast would also accept JVM-specific
# literals such as '2d' and '0x1p3', which indicate corrupt data in an export.
INTEGER_PATTERN = r"[+-]?[0-9]++"
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
INFINITY_PATTERN = r"(?i:[+-]?inf(?:inity)?)"
NAN_PATTERN = r"(?i:nan)"

CELL_TYPES = ("missing", "integer", "decimal", "other")


def _matches_any(column: str, *patterns: str) -> str:
    return rf"{sql.name(column)} RLIKE r'\A[ \t]*+(?:{'|'.join(patterns)})[ \t]*+\z'"


def parse_double(column: str, *extra_patterns: str) -> str:
    """Build SQL that parses a string column as a double, returning null for invalid values.

    Pass ``INFINITY_PATTERN`` or ``NAN_PATTERN`` in ``extra_patterns`` to accept those values too.
    """
    return f"if({_matches_any(column, NUMBER_PATTERN, *extra_patterns)}, try_cast({sql.name(column)} AS double), NULL)"


def infer_cell_type(column: str) -> Column:
    """Classify each value of a string column as one of ``CELL_TYPES``."""
    return expr(f"""
        CASE WHEN {_matches_any(column, INTEGER_PATTERN)} THEN 'integer'
             WHEN {_matches_any(column, NUMBER_PATTERN)} THEN 'decimal'
             WHEN {sql.name(column)} IS NULL OR {_matches_any(column, "")} THEN 'missing'
             ELSE 'other' END""")


def format_decimal(column: str) -> Column:
    """Format a finite double as the shortest decimal that round-trips, with no exponent or trailing '.0'."""
    value = sql.name(column)
    text = f"string({value})"
    # The JVM produces the shortest representation for up to 15 digits. Longer strings, and those with an
    # exponent, are rebuilt from the shortest scientific notation that round-trips.
    return expr(f"""
        CASE WHEN {value} = 0 THEN '0'
             WHEN length({text}) > 16 OR contains({text}, 'E')
                 THEN concat(if({value} < 0, '-', ''), {_format_shortest_positional(f"abs({value})")})
             WHEN endswith({text}, '.0') THEN substring_index({text}, '.', 1)
             ELSE {text} END""")


def _format_shortest_positional(magnitude: str) -> str:
    candidates = f"transform(sequence(0, 16), places -> format_string(concat('%.', places, 'e'), {magnitude}))"
    shortest = (
        f"slice(filter({candidates}, spelling -> double(spelling) = {magnitude}), 1, 1)"
    )
    digits = "replace(substring_index(best, 'e', 1), '.', '')"
    point_pos = "(int(substring_index(best, 'e', -1)) + 1)"
    return f"""get(transform({shortest}, best ->
        CASE WHEN {point_pos} <= 0 THEN concat('0.', repeat('0', -{point_pos}), {digits})
             WHEN {point_pos} >= length({digits}) THEN rpad({digits}, {point_pos}, '0')
             ELSE concat(left({digits}, {point_pos}), '.', substring({digits}, {point_pos} + 1)) END), 0)"""
