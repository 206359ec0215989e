"""Exact round-trip tests for tokenization and sequence packing."""

import os
import zlib
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import data_dir, rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    load_test_table,
    with_conflicting_columns,
)
from txnsentry.errors import InputError
from txnsentry.llm import queries, tokens
from txnsentry.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    minimum_slack_patterns,
    pack_pieces,
)
from txnsentry.llm.tokens import (
    DEFAULT_VOCABULARY,
    CachedWordEncoder,
    tokenize_and_chunk,
)

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=300
)
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　aé日1.'\x00",
    "  ",
    "\n\n",
    "'s",
    " the",
    "\U0001f600",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_text()


@pytest.fixture(scope="module")
def plain_ids(definition):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(definition):
    return CachedWordEncoder(definition)


@deterministic_settings
@for_all(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    ids, end_offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert [text_ids.tolist() for text_ids in np.split(ids, end_offsets[:-1])] == [
        plain_ids(text) for text in texts
    ]


def test_full_word_cache_does_not_change_token_ids(definition, plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 300)
    small_cache_encoder = CachedWordEncoder(definition)
    for text in load_test_table("documents").text[:20]:
        assert small_cache_encoder.encode(pa.array([text]))[0].tolist() == plain_ids(
            text
        )
    assert len(small_cache_encoder.known_words) == 300


@deterministic_settings
@for_all(
    st.dictionaries(st.integers(1, 30), st.integers(1, 5), max_size=4),
    st.integers(0, 60),
)
def test_subset_sum_solution_is_optimal(length_counts, capacity):
    candidates = product(
        *[
            range(0, length * count + 1, length)
            for length, count in length_counts.items()
        ]
    )
    solution = solve_subset_sum(length_counts, capacity)
    assert solution <= Counter(length_counts)
    assert sum(solution.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )


def test_plan_for_billions_of_pieces_is_compact_and_assigns_each_once():
    histogram = {length: 10**9 // (length + 200) + length for length in range(1, 513)}
    patterns = list(minimum_slack_patterns(histogram, 512))
    packed_counts = Counter()
    for pattern, repeats in patterns:
        assert sum(pattern.elements()) <= 512
        packed_counts.update(
            {length: n_used * repeats for length, n_used in pattern.items()}
        )
    assert packed_counts == histogram and len(patterns) < 3 * 512
    assert 512 * sum(repeats for _, repeats in patterns) < 1.001 * sum(
        length * count for length, count in histogram.items()
    )


def test_query_packs_every_token_once_with_little_padding(spark, plain_ids):
    pieces = (
        queries.packed_pieces(spark, data_dir("sf0.01"))
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    expected = []
    for doc in load_test_table("documents").itertuples():
        ids = np.array([*plain_ids(doc.text), 1], "<u4")
        chunks = {
            start: ids[start : start + 2048] for start in range(0, len(ids), 2048)
        }
        expected += [
            (doc.doc_id, start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks.items()
        ]
    assert sorted(pieces.iloc[:, :5].itertuples(index=False)) == sorted(expected)
    lengths = pieces.groupby("sequence_id").length
    assert (lengths.cumsum() - pieces.length == pieces.offset).all()
    assert lengths.sum().max() == 2048 and lengths.sum().mean() > 0.99 * 2048
    assert list(lengths.sum().index) == list(range(lengths.ngroups))


def test_edge_case_rows_round_trip_through_packed_sequences(
    spark, many_partitions, plain_ids
):
    pieces = tokenize_and_chunk(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS)), capacity=128
    )
    packed = pack_pieces(with_conflicting_columns(pieces), 128)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, 128, pad_id=7).collect()
    }
    actual = []
    for piece in packed.collect():
        sequence = sequences[piece.sequence_id]
        ids = np.frombuffer(sequence.token_ids, "<u4")
        assert len(ids) == 128 and (ids[sequence.n_tokens :] == 7).all()
        actual.append(
            (
                piece.doc_id,
                piece.start,
                tuple(ids[piece.offset : piece.offset + piece.length]),
            )
        )
    tokenized_docs = [
        (doc_id, (*plain_ids(text), 1)) for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert Counter(actual) == Counter(
        (doc_id, start, ids[start : start + 128])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 128)
    )
    assert_conflicting_columns_preserved(packed)


def test_packing_is_independent_of_partitioning_and_distributes_skewed_lengths(
    spark, many_partitions
):
    pieces = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS start", "if(id % 2 = 0, 30, id % 97 + 1) AS length"
    )
    single_partition = pack_pieces(pieces.coalesce(1), 100)
    repartitioned = pack_pieces(pieces.repartition(7), 100)
    assert rows(single_partition) == rows(repartitioned)
    assert (
        len(
            set(
                rows(
                    repartitioned.where("length = 30").selectExpr(
                        "spark_partition_id()", "offset >= 0"
                    )
                )
            )
        )
        > 3
    )


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    assert pack_pieces(tokenize_and_chunk(make_documents_df(spark, []))).isEmpty()
    with pytest.raises(InputError, match="length"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS start, 11 AS length"), 10)
