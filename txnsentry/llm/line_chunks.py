"""Deduplicate multi-line passages across the corpus using overlapping chunks.

Chunks come from a sliding window over a document's non-blank lines. Each chunk depends only on its own lines, so a
duplicate passage is fully covered by duplicate chunks regardless of its position. Chunks with matching digests are
then compared byte for byte, so a hash collision cannot remove any text.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from txnsentry.errors import InputError, require_columns
from txnsentry.llm.rows import (
    KEY,
    document_key,
    let,
    lookup_join,
    select_aliased,
    checkpoint_and_release,
    unused_column_name,
    remove_spans,
)

MIN_LINES = 2

_CHUNK_TYPE = pa.struct(
    dict.fromkeys(["start", "end", "n_bytes", "place"], pa.int32())
    | {"digest": pa.int64()}
)


def remove_repeated_chunks(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Remove runs of ``min_lines`` or more lines from ``text`` if they occur earlier in the corpus.

    The first occurrence is kept, ordered by ``doc_id`` (nulls last), then text hash, then position. Single lines are
    never removed, blank lines belong to the preceding chunk, and the remaining lines are unchanged. Text may become
    empty; null text stays null. Rows with the same ID and text count as one document and get the same result.
    All rows and other columns are preserved. Text is never truncated on read, and empty input gives an empty result.
    """
    require_columns(docs.columns, ["doc_id", "text"])
    repeats_col = unused_column_name(docs, "repeats")
    joined_df = lookup_join(
        docs,
        document_key(),
        checkpoint_and_release(find_repeated_chunks(docs, min_lines)),
        repeats_col,
    )
    deduped_bytes = remove_spans(_terminated_lines(), col(repeats_col)["spans"])
    deduped_text = let(
        deduped_bytes, lambda data: substring(data, 1, length(data) - 1)
    ).cast("string")
    return joined_df.withColumn(
        "text", when(col(repeats_col).isNull(), col("text")).otherwise(deduped_text)
    ).drop(repeats_col)


def find_repeated_chunks(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Return the key and the byte ``spans`` (start, end) to remove for each document that repeats earlier chunks."""
    if min_lines < 2:
        raise InputError("chunks need at least two lines")

    @arrow_udf(
        "array<struct<start: int, end: int, n_bytes: int, place: int, digest: bigint>>"
    )
    def extract_chunks(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_line_chunks(text.as_py(), min_lines) for text in texts],
            pa.list_(_CHUNK_TYPE),
        )

    texts_df = select_aliased(docs, document_key() | {"data": _terminated_lines()})
    chunks_df = checkpoint_and_release(
        texts_df.select(*KEY, extract_chunks("data").alias("chunks"))
    ).select(*KEY, inline("chunks"))
    duplicate_digests_df = checkpoint_and_release(
        chunks_df.groupBy("digest").count().filter("count > 1").select("digest")
    )
    candidates_df = checkpoint_and_release(
        chunks_df.join(duplicate_digests_df, "digest").distinct()
    )

    doc_chunks_df = candidates_df.groupBy(*KEY).agg(
        collect_list(struct("digest", "start", "n_bytes")).alias("chunks")
    )
    content_expr = "transform(chunks, c -> struct(c.digest, c.start, substring(data, c.start + 1, c.n_bytes)))"
    content_df = texts_df.join(doc_chunks_df, list(KEY)).selectExpr(
        *KEY, f"inline({content_expr}) AS (digest, start, content)"
    )
    first_seen_df = (
        content_df.groupBy("digest", "content")
        .agg(F.min(struct(*KEY, "start")).alias("first"))
        .select("first.*")
    )
    duplicates_df = candidates_df.join(
        first_seen_df.withColumnRenamed("start", "place"), [*KEY, "place"], "left_anti"
    )
    spans = sort_array(collect_list(struct("start", "end")))
    return duplicates_df.groupBy(*KEY).agg(let(spans, _merge_spans).alias("spans"))


def extract_line_chunks(
    data: bytes, min_lines: int = MIN_LINES
) -> list[tuple[int, int, int, int, int]]:
    """Return (start, end, n_bytes, place, digest) for each window of ``min_lines`` non-blank lines.

    ``n_bytes`` counts up to the end of the window's last non-blank line. ``place`` identifies the occurrence and is
    normally the chunk's start offset. A chunk that overlaps the first identical chunk in the text uses that chunk's
    offset instead, so a passage is never removed as a duplicate of itself.
    """
    starts, ends, position = [], [], 0
    for line in data.split(b"\n"):
        if line.strip():
            starts.append(position)
            ends.append(position + len(line))
        position += len(line) + 1
    starts.append(len(data))

    chunks, first_offsets = [], {}
    for start, content_end, end in zip(
        starts, ends[min_lines - 1 :], starts[min_lines:]
    ):
        content = data[start:content_end]
        first_offset = first_offsets.setdefault(content, start)
        occurrence_offset = (
            first_offset if start < first_offset + len(content) else start
        )
        chunks.append((start, end, len(content), occurrence_offset, _digest(content)))
    return chunks


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""
    start_spans = F.filter(
        spans, lambda span, i: (i == 0) | (get(spans, i - 1)["end"] < span["start"])
    )
    end_spans = F.filter(
        spans,
        lambda span, i: (i == size(spans) - 1)
        | (span["end"] < get(spans, i + 1)["start"]),
    )
    return zip_with(
        start_spans,
        end_spans,
        lambda a, b: struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _digest(content: bytes) -> int:
    return xxh3_64_intdigest(content) >> 1


def _terminated_lines() -> Column:
    """Return ``text`` as bytes with a newline appended, so every line can be removed with its terminator."""
    return concat(coalesce("text", lit("")), lit("\n")).cast("binary")
