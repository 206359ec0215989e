"""Find text segments that may contain long repeated substrings, so that only their suffixes need sorting.

Anchors are closed syncmers over bytes, chosen so that every substring of the target length contains a complete
anchor. If the substring repeats, so does its anchor. Text that is not near a repeated anchor is therefore guaranteed
to be unique, and hash collisions can only cause false positives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    collect_set,
    expr,
    inline,
    struct,
)
from xxhash import xxh3_64_intdigest

from txnsentry.kernels.blocks import as_list_array
from txnsentry.llm.rows import KEY, checkpoint_and_release

# Longer segments are split, with just enough overlap that each target-length substring fits in exactly one part.
MAX_SEGMENT_BYTES = 1 << 18

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_candidate_segments(
    texts_df: DataFrame, min_bytes: int, max_segment_bytes: int = MAX_SEGMENT_BYTES
) -> DataFrame:
    """Given ``KEY`` and ``data``, return segments (``start``, ``data``) covering all repeats of length ``min_bytes``.

    ``family`` is the document's smallest repeated anchor digest, which exact and near duplicates tend to share.
    """

    @arrow_udf("struct<digest: array<bigint>, first: array<int>, last: array<int>>")
    def find_anchors(batch: pa.Array) -> pa.Array:
        anchors = [_find_anchors(text.as_py(), min_bytes) for text in batch]
        columns = [
            as_list_array(np.concatenate(arrays), list(map(len, arrays)))
            for arrays in zip(*anchors)
        ]
        return pa.StructArray.from_arrays(columns, ["digest", "first", "last"])

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, starts, segments = [], [], []
            for row_idx, (text, first_offsets, last_offsets) in enumerate(
                zip(batch["data"], batch["first"], batch["last"])
            ):
                data = text.as_py()
                span_starts = np.maximum(
                    0,
                    first_offsets.values.to_numpy()
                    + _anchor_length(min_bytes)
                    - min_bytes,
                )
                for low, high in zip(
                    *merge_spans(
                        span_starts,
                        np.minimum(
                            len(data), last_offsets.values.to_numpy() + min_bytes
                        ),
                    )
                ):
                    for start in range(low, high - min_bytes + 1, max_segment_bytes):
                        row_indices.append(row_idx)
                        starts.append(start)
                        segments.append(
                            data[
                                start : min(
                                    high, start + max_segment_bytes + min_bytes - 1
                                )
                            ]
                        )
            key_batch = batch.select([*KEY, "family"]).take(
                pa.array(row_indices, pa.int32())
            )
            segment_batch = key_batch.append_column(
                "start", pa.array(starts, pa.int32())
            )
            yield segment_batch.append_column("data", pa.array(segments, pa.binary()))

    doc_anchors_df = checkpoint_and_release(
        texts_df.select(*KEY, find_anchors("data").alias("anchors"))
    ).select(*KEY, "anchors.*")
    anchors_df = doc_anchors_df.select(
        *KEY, inline(arrays_zip("digest", "first", "last"))
    )
    counts_df = anchors_df.groupBy("digest").agg(
        expr("sum(if(first = last, 1, 2)) AS n")
    )
    repeated_anchors_df = anchors_df.join(
        checkpoint_and_release(counts_df.filter("n > 1").select("digest")), "digest"
    )
    offsets_df = repeated_anchors_df.groupBy(*KEY).agg(
        F.min("digest").alias("family"),
        collect_set(struct("first", "last")).alias("places"),
    )
    candidates_df = texts_df.join(
        checkpoint_and_release(
            offsets_df.select(*KEY, "family", "places.first", "places.last")
        ),
        list(KEY),
    )
    return candidates_df.mapInArrow(
        extract_segments,
        "key_id bigint, key_digest bigint, family bigint, start int, data binary",
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return the resulting starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap_after = starts[1:] > ends[:-1]
    return np.append(starts[:1], starts[1:][has_gap_after]), np.append(
        ends[:-1][has_gap_after], ends[-1:]
    )


def eight_byte_words(data: bytes) -> np.ndarray:
    """Return a zero-copy view of ``data`` with one uint64 per sliding 8-byte window."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def _anchor_length(min_bytes: int) -> int:
    """Return the largest k such that k - 8 consecutive k-mers, which must include an anchor, fit in ``min_bytes``."""
    return (min_bytes + 9) // 2


def _find_anchors(
    data: bytes, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a text's distinct anchor digests with the first and last offset of each."""
    k, offsets = _anchor_length(min_bytes), np.empty(0, np.int32)
    if len(data) >= min_bytes:
        smer_hashes = (
            eight_byte_words(data) * _HASH_MULTIPLIER >> np.uint64(32)
        ).astype(np.uint32)
        minima, width = smer_hashes, 1
        while step := min(width, k - 7 - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        offsets = np.flatnonzero(
            (minima == smer_hashes[: len(minima)])
            | (minima == smer_hashes[width - 1 :])
        ).astype(np.int32)
    digests = np.array(
        [xxh3_64_intdigest(data[offset : offset + k]) for offset in offsets.tolist()],
        np.uint64,
    )
    order = digests.argsort(kind="stable")
    digests, offsets = digests[order], offsets[order]
    is_boundary = np.ones(len(digests) + 1, bool)
    is_boundary[1:-1] = digests[1:] != digests[:-1]
    return (
        digests[is_boundary[1:]].view(np.int64),
        offsets[is_boundary[:-1]],
        offsets[is_boundary[1:]],
    )
