"""Cast, filter and project transactions. Every transformation is shuffle-free and supports streaming DataFrames."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from txnsentry.functions import sql
from txnsentry.functions.clock import MAX_OFFSET_SECONDS
from txnsentry.functions.numbers import INFINITY_PATTERN, parse_double
from txnsentry.functions.vectors import vector
from txnsentry.schema import (
    BATCH,
    COLUMNS,
    FEATURES,
    FRAUD,
    ID,
    LABEL,
    LEGIT,
    MEASURES,
    TIME,
    VECTOR,
)

IS_LABELLED = f"{LABEL} IN ({LEGIT}, {FRAUD})"
IS_TRAINABLE = " AND ".join([*map(sql.is_finite, MEASURES), IS_LABELLED])


def coerce_numeric(df: DataFrame, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Parse string columns as doubles. Values that are neither a number nor an infinity become null."""
    return df.withColumns(
        {column: expr(parse_double(column, INFINITY_PATTERN)) for column in columns}
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns``. Infinite values are kept."""
    return df.filter(is_complete(columns))


def is_complete(columns: Sequence[str] = COLUMNS) -> str:
    """Return a SQL predicate that is true if none of ``columns`` is null or NaN, and false otherwise."""
    return " AND ".join(
        f"{sql.name(column)} IS NOT NULL AND NOT isnan({sql.name(column)})"
        for column in columns
    )


def filter_finite(df: DataFrame, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Keep rows that are valid model input: no null, NaN or infinity in ``columns``."""
    return df.filter(" AND ".join(sql.is_finite(column) for column in columns))


def filter_labelled(df: DataFrame) -> DataFrame:
    """Keep rows labelled as legitimate or fraudulent."""
    return df.filter(IS_LABELLED)


def keep_class(df: DataFrame, value: int, column: str = LABEL) -> DataFrame:
    """Keep rows whose class, prediction or cluster ``column`` equals ``value``."""
    return df.filter(col(column) == value)


def keep_trainable(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Keep rows usable for training: labelled, and finite in all ``measures``."""
    return filter_labelled(filter_finite(df, measures))


def filter_valid_points(df: DataFrame, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Keep valid time-series points: finite in ``columns``, with a time offset within the timestamp range."""
    return filter_finite(df, columns).filter(F.abs(TIME) <= MAX_OFFSET_SECONDS)


def get_feature_columns(
    df: DataFrame, exclude: Iterable[str] = (TIME, LABEL)
) -> list[str]:
    """Return the feature columns in schema order. Identifier columns are always excluded."""
    excluded_columns = {ID, BATCH, *exclude}
    return [column for column in df.columns if column not in excluded_columns]


def get_required_columns(df: DataFrame, keep_unlabelled: bool = False) -> list[str]:
    """Return the columns required for scoring: all except identifiers and, with ``keep_unlabelled``, the label."""
    return get_feature_columns(df, [LABEL] if keep_unlabelled else [])


def assemble_features(df: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Assemble ``columns``, in order, into the ``features`` vector used as model input."""
    return df.withColumn(VECTOR, vector(columns))


def unpack_features(df: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Replace ``features`` with one column per element."""
    elements = {
        column: expr(f"{VECTOR}[{position}]") for position, column in enumerate(columns)
    }
    return df.withColumns(elements).drop(VECTOR)
