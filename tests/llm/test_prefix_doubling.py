"""Tests for repeated substring removal against a brute-force reference."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from tests.helpers import assert_same_rows, data_dir, rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    load_test_table,
    make_text,
    with_conflicting_columns,
)
from txnsentry.llm import queries
from txnsentry.llm.prefix_doubling import remove_repeats


def reference_remove_repeats(input_rows: list[tuple], length: int) -> list[tuple]:
    """Remove repeated substrings by brute force, returning (id, remaining bytes, removed spans) for each row."""
    texts = [(row[1] or "").encode() for row in input_rows]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    results = []
    for row, text in zip(input_rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = True
        spans = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results.append(
            (
                row[0],
                np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes(),
                list(map(tuple, spans)),
            )
        )
    return results


def collect_results(cleaned) -> list[tuple]:
    return [
        (row.doc_id, bytes(row.kept), list(map(tuple, row.removed_spans)))
        for row in cleaned.collect()
    ]


def test_query_matches_brute_force(spark):
    table = load_test_table("documents", "sf0.001")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for text, (doc_id, remaining, spans) in zip(
            table.text,
            reference_remove_repeats(list(zip(table.doc_id, table.text)), 200),
        )
    ]
    assert rows(queries.repeat_removal(spark, data_dir("sf0.001"))) == sorted(expected)


def test_length_threshold_is_exact_and_matches_respect_document_boundaries(spark):
    a, b, c, d = (
        make_text(seed, 60).lower().replace("é", "e")[:300] for seed in range(4)
    )
    texts = [
        f"<{a[:199]}>",
        f"[{a[:199]}]",
        f"<{b[:200]}>",
        f"[{b[:200]}]",
        c[:150],
        c[150:],
        c,
        f"{d}-{d}",
    ]
    texts += ["x" * 200, "y" * 201, f"é{b[100:300]}", f"©{b[100:300]}"]
    input_rows = list(enumerate(texts))
    actual = sorted(
        collect_results(remove_repeats(make_documents_df(spark, input_rows)))
    )
    assert actual == reference_remove_repeats(input_rows, 200)
    assert [doc_id for doc_id, _, spans in actual if spans] == [
        2,
        3,
        7,
        9,
        10,
        11,
    ] and actual[10][1] == b"\xc3"


@pytest.mark.parametrize(("length", "block_bytes"), [(16, 300), (37, 2000), (200, 500)])
def test_random_fragments_across_small_blocks_match_brute_force(
    spark, many_partitions, length, block_bytes
):
    rng = random.Random(length)
    source_texts = [
        make_text(0, 200),
        "".join(rng.choices("a\0", k=1000)),
        "abc" * 300,
        make_text(1, 40) * 5,
    ]

    def make_fragment() -> str:
        passage = rng.choice(source_texts)[rng.randrange(700) :][
            : rng.randrange(2 * length)
        ]
        return passage + make_text(rng.getrandbits(30), rng.randrange(9))

    input_rows = [
        (doc_id, "".join(make_fragment() for _ in range(rng.randrange(8))))
        for doc_id in range(60)
    ]
    assert sorted(
        collect_results(
            remove_repeats(make_documents_df(spark, input_rows), length, block_bytes)
        )
    ) == reference_remove_repeats(input_rows, length)


def test_handles_edge_case_rows(spark):
    input_rows = EDGE_CASE_ROWS + [(8, make_text(7, 50))] * 100 + [(9, "ab" * 400_000)]
    cleaned = remove_repeats(
        with_conflicting_columns(make_documents_df(spark, input_rows))
    )
    assert_same_rows(
        collect_results(cleaned), reference_remove_repeats(input_rows, 200)
    )
    assert_conflicting_columns_preserved(cleaned)


@pytest.mark.parametrize(
    "made", [[], [(1, make_text(0, 100))]], ids=["no rows", "no repeats"]
)
def test_input_without_repeats_is_unchanged(spark, made):
    assert collect_results(
        remove_repeats(make_documents_df(spark, made))
    ) == reference_remove_repeats(made, 200)
