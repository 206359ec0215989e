"""Mix sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998; Srinivasan, 2001).

All documents in a source have the same expected copy count, which is usually fractional. Each step randomly transfers
word mass between two fractions until one is an integer, then pairs the other with the next fraction. This preserves
each document's expected count and the source's total, so a source misses its target by at most half a document,
whereas the error of independent sampling grows with the square root of the document count. Rounding starts in small
leaf groups and passes each group's residual fraction up a tree, so no task has to hold an entire source.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    least,
    lit,
    regexp_count,
    struct,
    when,
)

from txnsentry.errors import InputError, require_columns
from txnsentry.functions import sql
from txnsentry.functions.draws import uniform
from txnsentry.llm.rows import (
    KEY,
    document_key,
    lookup_join,
    select_aliased,
    checkpoint_and_release,
    unused_column_name,
)
from txnsentry.operators.groups import (
    repartition_and_group,
    repeat_rows,
    with_row_index,
)

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
# Approximate number of fractions rounded in each tree node.
FAN_IN = 1024

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A document is oversized if the squared sizes of all later documents sum to less than this multiple of its own square.
_OVERSIZE_FACTOR = 16


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] | DataFrame = WEIGHTS,
    budget: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute each document's ``copies``, along with its ``size`` in words and its source's size and ``target``.

    ``budget`` times the total word count is allocated to sources by weight. Each source is capped at ``max_repeats``
    times its size, and the excess is redistributed. ``weights`` is either a DataFrame (``source``, ``weight``), where
    missing sources get weight 0, or a sequence that is cycled over the sources in code-point order.

    A null source is treated as a separate source and sorts last. Null or blank text has size 0 and no copies. Rows
    with the same ID, text and source are grouped and counted in ``n_rows``; null IDs are treated like any other ID.
    Random draws are hashes of the row and ``seed``, so results are deterministic regardless of partitioning. Other
    columns are ignored. Text is never truncated on read, and empty input gives an empty result.
    """
    require_columns(docs.columns, ["doc_id", "text", "source"])
    if budget < 0 or max_repeats < 1 or fan_in < 2:
        raise InputError(
            "budget must not be negative, max_repeats must be at least 1 and fan_in at least 2"
        )
    word_count = regexp_count(coalesce("text", lit("")), lit(_WORD_PATTERN)).cast(
        "bigint"
    )
    group_cols = document_key("source") | {
        "doc_id": col("doc_id"),
        "source": col("source"),
        "size": word_count,
    }
    unique_docs_df = checkpoint_and_release(
        select_aliased(docs, group_cols)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n_rows"))
    )
    sources_df = unique_docs_df.groupBy("source").agg(
        expr("sum(size * n_rows) AS source_size"), F.count("*").alias("n_units")
    )
    targets_df = checkpoint_and_release(
        _with_targets(
            checkpoint_and_release(
                _with_weights(checkpoint_and_release(sources_df), weights)
            ),
            budget,
            max_repeats,
        )
    )

    joined_df = unique_docs_df.join(
        targets_df.withColumnRenamed("source", "name"), expr("source <=> name")
    ).drop("name")
    expected_copies = (
        f"if(size = 0, 0, n_rows * least(target / source_size, {max_repeats}))"
    )
    leaves_df = joined_df.selectExpr(
        *unique_docs_df.columns,
        "source_size",
        "target",
        f"floor({expected_copies}) AS copies",
        f"{expected_copies} % 1 AS fraction",
        f"pmod(xxhash64(key_digest, {seed}), ceil(n_units / {fan_in})) AS node",
    )
    max_source_docs = targets_df.agg(F.max("n_units")).first()[0] or 1
    return _round_in_tree(leaves_df, -(-max_source_docs // fan_in), fan_in, seed)


def summarise_mix(plan: DataFrame) -> DataFrame:
    """Expand the plan to one summary row per original input row.

    Columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled), ``copies`` and ``source``.
    """
    expanded_df = repeat_rows(
        plan.withColumn("n_alike", col("n_rows")), "n_rows", "row", KEY
    )
    allocated_df = expanded_df.withColumn(
        "copies", expr("(copies + n_alike - row) DIV n_alike")
    )
    return allocated_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Resample ``docs`` to the copy counts in ``plan``, preserving all columns and IDs."""
    plan_col = unused_column_name(docs, "plan")
    copies_df = plan.filter("copies > 0").select(*KEY, "copies")
    selected_df = lookup_join(
        docs, document_key("source"), copies_df, plan_col, one_per_fact=True
    )
    row_copies_df = selected_df.select(
        struct(*map(sql.name, docs.columns)).alias("row"), f"{plan_col}.copies"
    )
    return repeat_rows(row_copies_df, "copies", "copy").select("row.*")


def pivotal_round(
    fractions: np.ndarray, sizes: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Round all but one fraction to 0 or 1, preserving each expected value and the size-weighted sum.

    With ``sizes`` in descending order, the residual fraction tends to belong to a short document.
    """
    fractions = _round_oversized(fractions, sizes, draws)
    rounded = np.floor(fractions)
    pivot = None
    pivot_mass = 0.0
    for i in np.flatnonzero(fractions % 1).tolist():
        size, mass = sizes[i], fractions[i] * sizes[i]
        if pivot is None:
            pivot, pivot_mass = i, mass
            continue
        total = pivot_mass + mass
        lower = max(0.0, total - size)
        upper = min(sizes[pivot], total)
        recipient, donor = (
            (pivot, i)
            if draws[i] * (upper - lower) < pivot_mass - lower
            else (i, pivot)
        )
        if total >= sizes[recipient]:
            rounded[recipient] = 1
            pivot = donor
            pivot_mass = total - sizes[recipient]
        else:
            pivot, pivot_mass = recipient, total
    if pivot is not None:
        rounded[pivot] = min(1.0, pivot_mass / sizes[pivot])
    return rounded


def _round_oversized(
    fractions: np.ndarray, sizes: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Round each oversized document against the pooled mass of all later documents.

    With pairwise rounding it would end up as the residual, and rounding it last would miss the target by a wide margin.
    """
    fractions = fractions.copy()
    squares = np.square(sizes, dtype=float)
    is_oversized = _OVERSIZE_FACTOR * squares > squares.sum() - squares.cumsum()
    for i in np.flatnonzero(is_oversized & (sizes > np.median(sizes))):
        fraction, tail = fractions[i], fractions[i + 1 :]
        if 0 < fraction < 1 and (tail_mass := tail @ sizes[i + 1 :]):
            scale_down = 1 - (1 - fraction) * sizes[i] / tail_mass
            scale_up = 1 + fraction * sizes[i] / tail_mass
            if scale_down > 0 and scale_up * tail.max() < 1:
                fractions[i] = draws[i] < fraction
                tail *= scale_down if fractions[i] else scale_up
    return fractions


def _with_weights(
    sources_df: DataFrame, weights: Sequence[float] | DataFrame
) -> DataFrame:
    if isinstance(weights, DataFrame):
        weights_df = weights.groupBy(col("source").alias("name")).agg(
            F.max("weight").cast("double").alias("weight")
        )
        return (
            sources_df.join(weights_df, expr("source <=> name"), "left")
            .drop("name")
            .fillna(0, ["weight"])
        )
    if not weights:
        raise InputError("give at least one weight")
    ranked_df = with_row_index(
        sources_df.withColumn("is_null", isnull("source")), ["is_null", "source"]
    )
    weight = lit([float(value) for value in weights])[
        (col("ordinal") % len(weights)).cast("int")
    ]
    return ranked_df.select(*sources_df.columns, weight.alias("weight"))


def _with_targets(sources_df: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add each source's ``target`` word count, redistributing the excess from capped sources by water-filling."""
    is_invalid = expr(f"weight < 0 OR NOT {sql.is_finite('weight')}")
    n_words, n_invalid = sources_df.agg(
        F.sum("source_size"), count_if(is_invalid)
    ).first()
    if n_invalid:
        raise InputError("weights must be finite and not negative")
    cap = when(col("weight") > 0, col("source_size") * max_repeats).otherwise(0)
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= col("weight") * scale
        n_capped, capped_words, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources_df.withColumn(
                "target", least(cap.cast("double"), col("weight") * scale)
            )
        scale = max(scale, (budget * n_words - (capped_words or 0)) / uncapped_weight)
        prev_n_capped = n_capped


def _round_in_tree(rows: DataFrame, n_nodes: int, fan_in: int, seed: int) -> DataFrame:
    """Round within each node and pass the residual to its parent. The root's residual rounds to the nearest integer."""
    resolved_dfs = []
    for level in count():
        draws_df = rows.withColumn(
            "draw", uniform(*KEY, seed=seed, purpose=f"pivot {level}")
        )
        rounded_df = checkpoint_and_release(
            repartition_and_group(draws_df, "source", "node").applyInArrow(
                _round_node, draws_df.schema
            )
        )
        if n_nodes == 1:
            resolved_dfs.append(
                rounded_df.withColumn("copies", expr("copies + int(fraction >= 0.5)"))
            )
            return reduce(DataFrame.union, resolved_dfs).drop(
                "fraction", "node", "draw"
            )
        resolved_dfs.append(rounded_df.filter("fraction = 0"))
        rows = rounded_df.filter("fraction > 0").withColumn(
            "node", expr(f"node DIV {fan_in}")
        )
        n_nodes = -(-n_nodes // fan_in)


def _round_node(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by(
        [("size", "descending"), ("key_digest", "ascending"), ("key_id", "ascending")]
    )
    rounded = pivotal_round(
        *[rows[name].to_numpy() for name in ("fraction", "size", "draw")]
    )
    updated_cols = {
        "copies": rows["copies"].to_numpy() + (rounded == 1),
        "fraction": rounded % 1,
    }
    return pa.table(
        {name: updated_cols.get(name, rows[name]) for name in rows.column_names},
        schema=rows.schema,
    )
