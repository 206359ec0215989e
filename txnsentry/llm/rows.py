"""Shared helpers for corpus operators: building row keys and joining results back to the documents.

Operators compute their results on narrow rows and join them back to the texts once. ``doc_id`` may be null or
duplicated, so the join key also includes a digest of the text.
"""

from collections.abc import Callable, Mapping
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from txnsentry.workspace import materialize

KEY = ("key_id", "key_digest")

# Replaces null ids in join keys and sorts after all other ids.
_NULL_ID_SENTINEL = 2**63 - 1


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def document_key(*extra_columns: str) -> dict[str, Column]:
    """Build the non-null ``KEY`` columns, which are equal for rows with the same id, text and ``extra_columns``."""
    columns = [col(name) for name in ("doc_id", "text", *extra_columns)]
    digest = xxhash64(*columns, *[column.isNull() for column in columns])
    return dict(
        zip(
            KEY,
            [coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL)), digest],
        )
    )


def select_aliased(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Select the expressions in ``columns``, each aliased to its key."""
    return df.select(*[column.alias(name) for name, column in columns.items()])


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{base_name}_{suffix}") not in existing_names
    )


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and clean up its upstream shuffle files.

    Shuffle files otherwise remain until garbage collection and accumulate over a job. A checkpointed DataFrame also
    has no partitioning to preserve, so adaptive query execution can split skewed keys when it is joined.
    """
    checkpointed_df = materialize(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


def lookup_join(
    df: DataFrame,
    join_keys: Mapping[str, Column],
    lookup_df: DataFrame,
    output_col: str,
    one_per_fact: bool = False,
) -> DataFrame:
    """Add the non-key columns of the single matching ``lookup_df`` row as the struct ``output_col``, null if unmatched.

    With ``one_per_fact``, drop unmatched rows and deduplicate the result on ``join_keys``.
    """
    key_aliases = {key: unused_column_name(df, key) for key in join_keys}
    values = struct(
        *[column for column in lookup_df.columns if column not in join_keys]
    ).alias(output_col)
    right_df = lookup_df.select(
        *[col(key).alias(name) for key, name in key_aliases.items()], values
    )
    left_df = df.withColumns(
        {key_aliases[key]: column for key, column in join_keys.items()}
    )
    on = list(key_aliases.values())
    joined_df = (
        left_df.join(right_df, on).dropDuplicates(on)
        if one_per_fact
        else left_df.join(right_df, on, "left")
    )
    return joined_df.drop(*on)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for every array element."""
    return transform(array(value), lambda x: body(x))[0]


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove ``spans``, a sorted array of disjoint (start, end) byte ranges, from ``data``. Null spans are a no-op."""

    @arrow_udf("binary")
    def remove_byte_ranges(
        texts: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        cleaned_texts = [
            (
                None
                if text is None
                else b"".join(
                    text[a:b]
                    for a, b in zip([0, *span_ends], [*span_starts, len(text)])
                )
            )
            for text, span_starts, span_ends in zip(
                texts.to_pylist(), starts.to_pylist(), ends.to_pylist()
            )
        ]
        return pa.array(cleaned_texts, pa.binary())

    return coalesce(
        remove_byte_ranges(when(spans.isNotNull(), data), spans["start"], spans["end"]),
        data,
    )
