"""Tokenize documents with a byte-level BPE vocabulary and split them into chunks that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from tokenizers import Tokenizer

from txnsentry.errors import InputError, require_columns

MAX_SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1
DEFAULT_VOCABULARY = "byte_bpe_50k.json"
TOKEN_DTYPE = np.dtype("<u4")

_CHUNK_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "token_ids")
_MAX_BATCH_BYTES = 2 << 20
_REMEMBERED_WORDS = 250_000
_WORDS_PER_CALL = 200


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``token_ids``.

    Each document is encoded as little-endian 32-bit token ids followed by ``eos_token_id``, and split only at multiples
    of ``capacity``. Null or empty text yields just the EOS token, and special token strings are treated as plain text.
    Every row is tokenized, including those with null or duplicate ids; other columns are ignored. ``vocabulary_path``
    is a ``tokenizers`` file, by default in ``TOKENIZER_DIR``. Its contents are serialized with the tasks, so executors
    do not need access to it. Texts are never truncated, and empty input returns an empty result.
    """
    require_columns(docs.columns, ["doc_id", "text"])
    tokenizer_json = _read_vocabulary(vocabulary_path)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or CachedWordEncoder(tokenizer_json)
            sizes = np.diff(_relative_offsets(batch["text"]))
            bounds = np.flatnonzero(
                np.diff(np.cumsum(sizes) // _MAX_BATCH_BYTES, prepend=-1, append=-1)
            )
            for start, stop in zip(bounds, bounds[1:]):
                ids, text_ends = encoder.encode(batch["text"][start:stop])
                yield _build_chunk_batch(
                    batch["doc_id"][start:stop],
                    np.insert(ids, text_ends, eos_token_id),
                    text_ends,
                    capacity,
                )
        # The Python worker is reused across tasks, so release unused buffers before it goes idle.
        pa.default_memory_pool().release_unused()

    text = make_valid_utf8(coalesce("text", lit(""))).alias("text")
    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
    return docs.select(col("doc_id").cast("bigint"), text).mapInArrow(
        tokenize_partition, schema
    )


class CachedWordEncoder:
    """Encoder that produces the same ids as the tokenizer, but calls it only for words that are not cached.

    A byte-level pre-tokenizer never merges a non-whitespace character with the whitespace after it, so text can be
    split at that boundary, and the resulting words concatenated in any order, without changing their ids.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocab = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocab.values()) + 1, np.int32)
        self.token_bytes[list(vocab.values())] = list(map(len, vocab))
        self.known_words = self.known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text's ids."""
        words, word_ends = _split_words(texts)
        dictionary_array = words.dictionary_encode()
        encoded = self._ids_of(dictionary_array.dictionary).take(
            dictionary_array.indices
        )
        return (
            _value_bytes(encoded).view(TOKEN_DTYPE),
            _relative_offsets(encoded)[word_ends] // TOKEN_DTYPE.itemsize,
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        cache_indices = (
            pc.index_in(distinct_words, self.known_words)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known_words) + np.arange(
            len(uncached_words)
        )
        ids = pa.concat_arrays([self.known_ids, self._encode_words(uncached_words)])
        # Frequent words tend to appear early, so drop the newest entries when the cache is full.
        self.known_words = pa.concat_arrays([self.known_words, uncached_words])[
            :_REMEMBERED_WORDS
        ]
        self.known_ids = ids[:_REMEMBERED_WORDS]
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        offsets = _relative_offsets(words)
        data = _value_bytes(words)
        is_segment_boundary = ~_word_start_mask(data)[offsets]
        is_segment_boundary[::_WORDS_PER_CALL] = True
        segments = _array_from_offsets(
            pa.large_string(), offsets[is_segment_boundary], data
        )
        encodings = (
            self.tokenizer.encode_batch_fast(
                [segment.as_py()], add_special_tokens=False
            )[0]
            for segment in segments
        )
        ids = np.concatenate(
            [
                np.empty(0, TOKEN_DTYPE),
                *(np.array(encoding.ids, TOKEN_DTYPE) for encoding in encodings),
            ]
        )
        token_offsets = np.searchsorted(
            np.cumsum(self.token_bytes[ids]), offsets, side="right"
        )
        return _array_from_offsets(
            pa.large_binary(), token_offsets * TOKEN_DTYPE.itemsize, ids
        )


def _read_vocabulary(path: str | None) -> str:
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError("name a vocabulary file, or set TOKENIZER_DIR")
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    has_supported_options = (
        pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
    )
    if pre_tokenizer.get("type") != "ByteLevel" or not has_supported_options:
        raise InputError(
            "the vocabulary must be byte-level BPE without a normalizer or an added prefix space"
        )
    return tokenizer_json


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words, each with its leading whitespace, and the cumulative word count at the end of each text."""
    offsets = _relative_offsets(texts)
    data = _value_bytes(texts)
    is_start = _word_start_mask(data)
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return _array_from_offsets(pa.large_binary(), starts, data), np.searchsorted(
        starts, offsets[1:]
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Mark each space or line feed after a known non-whitespace character. The mask has length ``len(data) + 1``."""
    is_non_whitespace = (data > 0x20) & (data < 0x80)
    # Two-byte UTF-8 characters at or above U+00C0 are never whitespace.
    is_non_whitespace[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = is_non_whitespace[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    return is_start


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, text_ends: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_tokens = np.diff(text_ends, prepend=0) + 1
    n_chunks = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(doc_ids)), n_chunks)
    starts = (
        np.arange(len(doc_indices)) - (np.cumsum(n_chunks) - n_chunks)[doc_indices]
    ) * capacity
    lengths = np.minimum(capacity, doc_tokens[doc_indices] - starts)
    packed_ids = _array_from_offsets(
        pa.large_binary(), np.cumsum(np.append(0, lengths)) * TOKEN_DTYPE.itemsize, ids
    )
    columns = [
        doc_ids.take(doc_indices),
        starts,
        lengths,
        doc_tokens[doc_indices],
        packed_ids.cast(pa.binary()),
    ]
    return pa.record_batch(columns, names=_CHUNK_COLUMNS)


def _relative_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offset of each string or binary value in ``_value_bytes``, plus the final end offset."""
    offsets = _raw_offsets(values)
    return (offsets - offsets[0]).astype(np.int64, copy=False)


def _value_bytes(values: pa.Array) -> np.ndarray:
    offsets = _raw_offsets(values)
    return np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]


def _raw_offsets(values: pa.Array) -> np.ndarray:
    if not len(values):
        return np.zeros(1, np.int64)
    offset_dtype = (
        np.int64 if values.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    return np.frombuffer(
        values.buffers()[1], offset_dtype, values.offset + len(values) + 1
    )[values.offset :]


def _array_from_offsets(
    kind: pa.DataType, offsets: np.ndarray, data: np.ndarray
) -> pa.Array:
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
