"""Remove long duplicate substrings using distributed prefix doubling (Manber and Myers, 1993).

Suffixes with the same first h bytes have the same rank. Spark sorts positions by the pair (rank, rank h bytes later),
and equal pairs get the same new rank, which represents 2h bytes. A suffix is dropped as soon as it is unique, and
doubling stops at the target length. Initial ranks are the raw bytes, so the result is exact.

Ranks are only compared for equality, so a rank is simply a position at which its substring occurs. Three optimisations
keep the sort input far smaller than the text:

- Only segments that can contain a repeat are processed (see ``repeat_candidates``).
- Segments are packed into blocks, with related segments co-located, and each block deduplicates its pairs before the
  shuffle. This also limits skew from a hot pair, such as one found in a third of the corpus.
- A pair (r, r + h) represents exactly the substring at position r, so r is its new rank without any sorting.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    shiftright,
    sort_array,
    spark_partition_id,
)

from txnsentry.errors import InputError, require_columns
from txnsentry.llm.repeat_candidates import (
    MAX_SEGMENT_BYTES,
    find_candidate_segments,
    eight_byte_words,
    merge_spans,
)
from txnsentry.llm.rows import (
    KEY,
    document_key,
    lookup_join,
    select_aliased,
    checkpoint_and_release,
    unused_column_name,
    text_bytes,
    remove_spans,
)

MIN_BYTES = 200
BLOCK_BYTES = 1 << 20

# Bit layout: a position is a block id followed by an offset, and a block id is a partition id followed by a counter.
_OFFSET_BITS, _BLOCKS_PER_TASK_BITS = 22, 18
_INITIAL_LENGTH = 16
# The first doubling step has by far the most pairs. Sort them in this many sequential passes to reduce disk usage.
_INITIAL_PARTS = 3
_UNIQUE_RANK = -1
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_SEGMENT_TYPE = pa.struct(
    {**dict.fromkeys(KEY, pa.int64()), "start": pa.int32(), "n_bytes": pa.int32()}
)

# A single-row table or batch representing one block.
_Block = pa.Table | pa.RecordBatch


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``removed_spans``, the maximal (start, end) ranges removed from each UTF-8 text, and the ``kept`` bytes.

    A byte is removed if it is part of a substring of ``min_bytes`` that also starts at another position, in the same
    row or any other. All occurrences are removed, so duplicate rows all lose their text. Matches never cross document
    boundaries. A span may split a multi-byte character, so ``kept`` is binary. Null texts are treated as empty, and ids
    may be null or duplicated. Other columns are preserved, unless they share a name with the two output columns. Texts
    are never truncated. Empty input gives an empty result.
    """
    repeats_col = unused_column_name(docs, "repeats")
    joined_df = lookup_join(
        docs,
        document_key(),
        checkpoint_and_release(find_repeated_spans(docs, min_bytes, block_bytes)),
        repeats_col,
    )
    spans = col(repeats_col)["spans"]
    output_cols = {
        "removed_spans": coalesce(spans, array().cast(_SPANS_TYPE)),
        "kept": remove_spans(text_bytes(), spans),
    }
    return joined_df.withColumns(output_cols).drop(repeats_col)


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the key and repeated ``spans`` of each document that ``remove_repeats`` would remove text from."""
    require_columns(docs.columns, ["doc_id", "text"])
    if not (
        _INITIAL_LENGTH <= min_bytes <= BLOCK_BYTES and 0 < block_bytes <= BLOCK_BYTES
    ):
        raise InputError(
            f"min_bytes must be at least {_INITIAL_LENGTH}; it and block_bytes at most {BLOCK_BYTES}"
        )
    texts_df = select_aliased(docs, document_key() | {"data": text_bytes()})
    segments_df = checkpoint_and_release(
        find_candidate_segments(
            texts_df, min_bytes, min(block_bytes, MAX_SEGMENT_BYTES)
        )
    )
    blocks_df = checkpoint_and_release(_build_blocks(segments_df, block_bytes))
    length = _INITIAL_LENGTH // 2
    while length < min_bytes and not blocks_df.isEmpty():
        shift = min(length, min_bytes - length)
        blocks_df = checkpoint_and_release(
            _double_prefix_length(blocks_df, length, shift)
        )
        length = length + shift
    return _spans_per_document(blocks_df, min_bytes)


def _build_blocks(segments_df: DataFrame, block_bytes: int) -> DataFrame:
    """Pack segments into blocks, with their metadata in ``stretches`` and NUL-terminated bytes as initial ``state``."""

    def pack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_id = TaskContext.get().partitionId() << _BLOCKS_PER_TASK_BITS
        for batch in batches:
            block_indices = (
                np.cumsum(batch["n_bytes"].to_numpy() + 1, dtype=np.int64)
                // block_bytes
            )
            bounds = np.flatnonzero(np.diff(block_indices, prepend=-1, append=-1))
            for start, stop in zip(bounds, bounds[1:]):
                rows, block_id = batch[start:stop], block_id + 1
                segments = pa.array(
                    [rows.select(_SEGMENT_TYPE.names).to_pylist()],
                    pa.list_(_SEGMENT_TYPE),
                )
                data = b"\0".join([*rows["data"].to_pylist(), b""])
                yield pa.record_batch(
                    {"block": [block_id], "stretches": segments, "state": [data]}
                )

    sort_cols = ["family", *KEY, "start"]
    # The origin column is only a salt that spreads a heavily duplicated row across several range partitions.
    partitioned_df = segments_df.withColumn(
        "origin", spark_partition_id()
    ).repartitionByRange(*sort_cols, "origin")
    sorted_df = partitioned_df.sortWithinPartitions(*sort_cols).select(
        *KEY, "start", F.length("data").alias("n_bytes"), "data"
    )
    segments_type = (
        "array<struct<key_id: bigint, key_digest: bigint, start: int, n_bytes: int>>"
    )
    return sorted_df.mapInArrow(
        pack_segments, f"block bigint, stretches {segments_type}, state binary"
    )


def _double_prefix_length(blocks_df: DataFrame, length: int, shift: int) -> DataFrame:
    """Extend the ranked prefixes from ``length`` to ``length + shift`` bytes. Drop blocks with only unique suffixes."""

    def apply_rank_updates(block: pa.Table, updates: pa.Table) -> pa.Table:
        ranks = _DoublingStep(block, length, shift).new_ranks(
            updates["position"].to_numpy(), updates["new_rank"].to_numpy()
        )
        updated_block = block.drop_columns("state").append_column(
            "state", pa.array([_compress_ranks(ranks)], pa.binary())
        )
        return updated_block[: int((ranks != _UNIQUE_RANK).any())]

    if length < _INITIAL_LENGTH:
        parts = [
            checkpoint_and_release(
                _rank_shared_pairs(blocks_df, length, shift, part, _INITIAL_PARTS)
            )
            for part in range(_INITIAL_PARTS)
        ]
    else:
        parts = [_rank_shared_pairs(blocks_df, length, shift)]
    updates_df = reduce(DataFrame.union, parts).select(
        _block_of("position"), "position", "new_rank"
    )
    return (
        blocks_df.groupBy("block")
        .cogroup(updates_df.groupBy("home"))
        .applyInArrow(apply_rank_updates, blocks_df.schema)
    )


def _rank_shared_pairs(
    blocks_df: DataFrame, length: int, shift: int, part: int = 0, n_parts: int = 1
) -> DataFrame:
    """Sort one part of the rank pairs. Pairs found in multiple blocks get their minimum position as ``new_rank``."""

    def emit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_rows(batches):
            step = _DoublingStep(block, length, shift, part, n_parts)
            yield pa.record_batch(
                {
                    "rank": step.pairs[:, 0],
                    "next_rank": step.pairs[:, 1],
                    "position": step.positions,
                }
            )

    pair_window = Window.partitionBy("rank", "next_rank")
    pairs_df = blocks_df.mapInArrow(
        emit_pairs, "rank bigint, next_rank bigint, position bigint"
    )
    ranked_df = pairs_df.withColumns(
        {
            "new_rank": F.min("position").over(pair_window),
            "n": count("*").over(pair_window),
        }
    )
    return ranked_df.filter("n > 1").select("position", "new_rank")


class _DoublingStep:
    """Per-block state for one doubling step: the distinct ``pairs`` to sort and their first ``positions``."""

    def __init__(
        self, block: _Block, length: int, shift: int, part: int = 0, n_parts: int = 1
    ) -> None:
        bounds = _segment_bounds(block)
        self.ranks = np.full(bounds[-1], _UNIQUE_RANK)
        if length < _INITIAL_LENGTH:
            prev_ranks = eight_byte_words(block["state"][0].as_py()).view("<i8")
            fits_in_segment = np.ones(bounds[-1], bool)
            fits_in_segment[bounds[1:, None] - np.arange(1, _INITIAL_LENGTH + 1)] = (
                False
            )
            self.open = np.flatnonzero(fits_in_segment)
        else:
            prev_ranks = _decompress_ranks(block)
            is_shared = (prev_ranks[:-shift] != _UNIQUE_RANK) & (
                prev_ranks[shift:] != _UNIQUE_RANK
            )
            is_contiguous = is_shared & (
                prev_ranks[shift:] - prev_ranks[:-shift] == shift
            )
            np.copyto(self.ranks[:-shift], prev_ranks[:-shift], where=is_contiguous)
            self.open = np.flatnonzero(is_shared & ~is_contiguous)
        if n_parts > 1:
            self.open = self.open[prev_ranks[self.open] % n_parts == part]

        pairs = np.column_stack([prev_ranks[self.open], prev_ranks[shift:][self.open]])
        pair_bytes = pa.Array.from_buffers(
            pa.binary(16), len(pairs), [None, pa.py_buffer(pairs.ravel())]
        )
        self.numbers = pair_bytes.dictionary_encode().indices.to_numpy()
        first_indices = np.flatnonzero(
            np.diff(np.maximum.accumulate(self.numbers), prepend=-1)
        )
        self.pairs, self.positions = (
            pairs[first_indices],
            _first_position(block) + self.open[first_indices],
        )

    def new_ranks(
        self, shared_positions: np.ndarray, shared_ranks: np.ndarray
    ) -> np.ndarray:
        """Return all ranks after this step, given the positions and new ranks of pairs shared with other blocks."""
        pair_ranks = np.where(
            np.bincount(self.numbers) > 1, self.positions, _UNIQUE_RANK
        )
        order = shared_positions.argsort()
        pair_ranks[np.searchsorted(self.positions, shared_positions[order])] = (
            shared_ranks[order]
        )
        self.ranks[self.open] = pair_ranks[self.numbers]
        return self.ranks


def _spans_per_document(blocks_df: DataFrame, min_bytes: int) -> DataFrame:
    """Convert final ranks to merged spans per document. If a suffix's rank is another position, both start a repeat."""

    def emit_repeated_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_rows(batches):
            ranks = _decompress_ranks(block)
            distances = np.where(
                ranks == _UNIQUE_RANK,
                0,
                ranks - np.arange(len(ranks)) - _first_position(block),
            )
            run_bounds = np.flatnonzero(np.diff(distances, prepend=0, append=0))
            is_repeat = distances[run_bounds[:-1]] != 0
            run_starts = run_bounds[:-1][is_repeat]
            n_bytes = np.diff(run_bounds)[is_repeat] + min_bytes - 1
            starts = np.append(run_starts + _first_position(block), ranks[run_starts])
            yield pa.record_batch(
                list(merge_spans(starts, starts + np.tile(n_bytes, 2))),
                names=["start", "end"],
            )

    def map_to_document_offsets(block: pa.Table, spans: pa.Table) -> pa.Table:
        starts, ends = merge_spans(
            *[
                spans[side].to_numpy() - _first_position(block)
                for side in ("start", "end")
            ]
        )
        bounds = _segment_bounds(block)
        segment_indices = np.searchsorted(bounds, starts, side="right") - 1
        segments = block["stretches"][0].values.take(segment_indices)
        offsets = segments.field("start").to_numpy() - bounds[segment_indices]
        return pa.table(
            {
                **{key: segments.field(key) for key in KEY},
                "start": starts + offsets,
                "end": ends + offsets,
            }
        )

    longest_spans_df = (
        blocks_df.mapInArrow(emit_repeated_spans, "start bigint, end bigint")
        .groupBy("start")
        .agg(F.max("end").alias("end"))
    )
    by_block = blocks_df.select("block", "stretches").groupBy("block")
    cogrouped = by_block.cogroup(
        longest_spans_df.select(_block_of("start"), "start", "end").groupBy("home")
    )
    doc_spans_df = cogrouped.applyInArrow(
        map_to_document_offsets,
        "key_id bigint, key_digest bigint, start bigint, end bigint",
    )
    endpoint_aggs = [
        sort_array(collect_list(side)).alias(f"{side}s") for side in ("start", "end")
    ]
    merged_starts = "filter(starts, (start, i) -> i = 0 OR start > get(ends, i - 1))"
    merged_ends = (
        "filter(ends, (end, i) -> i + 1 = size(ends) OR end < get(starts, i + 1))"
    )
    merged_spans = expr(f"arrays_zip({merged_starts}, {merged_ends})").cast(_SPANS_TYPE)
    return (
        doc_spans_df.distinct()
        .groupBy(*KEY)
        .agg(*endpoint_aggs)
        .select(*KEY, merged_spans.alias("spans"))
    )


def _block_of(position_col: str) -> Column:
    return shiftright(position_col, _OFFSET_BITS).alias("home")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[row : row + 1] for batch in batches for row in range(len(batch)))


def _first_position(block: _Block) -> int:
    return block["block"][0].as_py() << _OFFSET_BITS


def _segment_bounds(block: _Block) -> np.ndarray:
    return np.cumsum(
        np.append(0, block["stretches"][0].values.field("n_bytes").to_numpy() + 1)
    )


def _compress_ranks(ranks: np.ndarray) -> bytes:
    """Delta-encode and compress ranks. They increase by one along a repeated passage, so the deltas compress well."""
    return pa.compress(np.diff(ranks, prepend=0), "zstd", asbytes=True)


def _decompress_ranks(block: _Block) -> np.ndarray:
    deltas = pa.decompress(
        block["state"][0].as_buffer(), 8 * _segment_bounds(block)[-1], "zstd"
    )
    return np.frombuffer(deltas, np.int64).cumsum()
