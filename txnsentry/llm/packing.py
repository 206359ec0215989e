"""Pack document chunks into training sequences by minimum bin slack (Gupta and Ho, 1999).

Chunks of equal length are interchangeable, so the packing is computed on the length histogram, whose size is bounded
by the capacity regardless of corpus size. Spark then ranks the chunks of each length and derives each chunk's
sequence and offset arithmetically from its rank.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from txnsentry.errors import InputError, require_columns
from txnsentry.llm.rows import checkpoint_and_release, unused_column_name
from txnsentry.llm.tokens import MAX_SEQUENCE_LENGTH, TOKEN_DTYPE
from txnsentry.operators.frames import create_small_df

# Minimum size and approximate maximum number of the salted groups used to rank chunks of the same length.
_MIN_GROUP_ROWS, _MAX_GROUPS = 128, 200_000


def pack_pieces(chunks_df: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` within that sequence to each chunk (see ``tokenize_and_chunk``).

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Chunks of equal length are
    assigned by a hash of ``doc_id`` and ``start``, so the result does not depend on partitioning. Duplicate chunks each
    get their own position, and null IDs are allowed. A ``length`` that is null or outside 1 to ``capacity`` raises
    ``InputError``. Existing ``sequence_id`` and ``offset`` columns are overwritten; other columns are preserved.
    Empty input gives an empty result.
    """
    require_columns(chunks_df.columns, ["doc_id", "start", "length"])
    chunks_df = checkpoint_and_release(chunks_df)
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(chunks_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise InputError(f"every piece needs a length between 1 and {capacity}")

    rank_col = unused_column_name(chunks_df, "rank")
    slot_col = unused_column_name(chunks_df, "slot")
    schema = "length bigint, first_rank bigint, end_rank bigint, per_sequence bigint, sequence bigint, offset bigint"
    slots_df = create_small_df(
        chunks_df.sparkSession, _allocate_slots(histogram, capacity), schema
    ).select(struct("*").alias(slot_col))
    join_condition = f"length = {slot_col}.length AND {rank_col} >= {slot_col}.first_rank AND {rank_col} < {slot_col}.end_rank"
    joined_df = _with_rank(chunks_df, histogram, rank_col).join(
        broadcast(slots_df), expr(join_condition)
    )
    # Assign consecutive ranks to sequences round-robin to keep copies of a repeated document apart.
    slot_rank = f"({rank_col} - {slot_col}.first_rank)"
    n_sequences = (
        f"(({slot_col}.end_rank - {slot_col}.first_rank) DIV {slot_col}.per_sequence)"
    )
    position_cols = {
        "sequence_id": expr(f"{slot_col}.sequence + {slot_rank} % {n_sequences}"),
        "offset": expr(f"{slot_col}.offset + {slot_rank} DIV {n_sequences} * length"),
    }
    return joined_df.withColumns(position_cols).drop(rank_col, slot_col)


def assemble_sequences(
    packed_df: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return ``token_ids`` padded to ``capacity``, ``n_tokens``, ``doc_ids`` and ``offsets`` per ``sequence_id``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    grouped_df = packed_df.groupBy("sequence_id").agg(
        sorted_chunks, F.sum("length").alias("n_tokens")
    )
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(pad_id.to_bytes(TOKEN_DTYPE.itemsize, "little"))
    return grouped_df.select(
        "sequence_id",
        rpad(token_ids, capacity * TOKEN_DTYPE.itemsize, padding).alias("token_ids"),
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (a multiset of chunk lengths) and the number of sequences that use it.

    Each pattern starts with the longest remaining chunk, so long chunks are packed before the short ones run out.
    """
    remaining = Counter(dict(sorted(histogram.items(), reverse=True)))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = Counter([longest]) + solve_subset_sum(remaining, capacity - longest)
        remaining[longest] += 1
        repeats = min(remaining[length] // n_used for length, n_used in pattern.items())
        for length, n_used in pattern.items():
            remaining[length] -= repeats * n_used
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of available lengths with the largest sum up to ``capacity``, preferring earlier entries.

    Uses dynamic programming over a bitset: bit s is set if the sum s is reachable from the lengths seen so far.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, n_available in length_counts.items():
        if length > capacity or not n_available:
            continue
        history.append((length, reachable))
        n_remaining = min(n_available, capacity // length)
        batch_size = 1
        while n_remaining:
            reachable |= (
                reachable << min(batch_size, n_remaining) * length
            ) & capacity_mask
            n_remaining = max(0, n_remaining - batch_size)
            batch_size = 2 * batch_size
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            total -= length
            selected[length] += 1
    return selected


def _allocate_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the rank range, chunks per sequence, and starting sequence and offset for each length in each pattern."""
    n_assigned, sequence_id = Counter(), 0
    for pattern, repeats in minimum_slack_patterns(histogram, capacity):
        offset = 0
        for length, n_used in pattern.items():
            yield length, n_assigned[length], n_assigned[
                length
            ] + repeats * n_used, n_used, sequence_id, offset
            n_assigned[length] += repeats * n_used
            offset += length * n_used
        sequence_id += repeats


def _with_rank(
    chunks_df: DataFrame, histogram: Mapping[int, int], output_col: str
) -> DataFrame:
    """Add a zero-based rank within each chunk length, salting frequent lengths to avoid skew."""
    rows_per_group = max(_MIN_GROUP_ROWS, sum(histogram.values()) // _MAX_GROUPS)
    n_salts = [
        histogram.get(length, 0) // rows_per_group + 1
        for length in range(max(histogram, default=0) + 1)
    ]
    salt = pmod(
        xxhash64("doc_id", "start"),
        expr(f"array({', '.join(map(str, n_salts))})[length]"),
    )
    group_col = unused_column_name(chunks_df, "group")
    salted_df = chunks_df.withColumn(group_col, col("length") + len(n_salts) * salt)

    running_counts, rank_offsets = Counter(), []
    for group_id, size in sorted(salted_df.groupBy(group_col).count().collect()):
        rank_offsets.append((group_id, running_counts[group_id % len(n_salts)]))
        running_counts[group_id % len(n_salts)] += size
    offsets_df = create_small_df(
        chunks_df.sparkSession, rank_offsets, f"{group_col} bigint, {output_col} bigint"
    )
    local_rank = (
        row_number().over(
            Window.partitionBy(group_col).orderBy(xxhash64("start", "doc_id"))
        )
        - 1
    )
    return (
        salted_df.join(broadcast(offsets_df), group_col)
        .withColumn(output_col, col(output_col) + local_rank)
        .drop(group_col)
    )
