"""Tests for closed syncmers against a reference implementation of their definition."""

import random

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from tests.helpers import physical_plan, rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_text,
    with_conflicting_columns,
)
from txnsentry.errors import InputError
from txnsentry.llm.syncmers import (
    CHARACTERS,
    WORDS,
    compute_fingerprint,
    likeness,
    find_duplicate_passages,
    shared_passages,
)


def chained_hash(tokens: list[bytes]) -> int:
    """Compute Spark's XXH64 over the token hashes, using each result as the seed for the next."""
    value = 42
    for token in tokens:
        value = xxh64_intdigest(xxh64_intdigest(token, 42).to_bytes(8, "little"), value)
    return (value + 2**63) % 2**64 - 2**63


def reference_anchors(tokens: list[bytes], k: int, s: int) -> list[tuple[int, int]]:
    smer_hashes = [
        chained_hash(tokens[start : start + s]) for start in range(len(tokens) - s + 1)
    ]
    starts = [
        i
        for i in range(len(tokens) - k + 1)
        if min(smer_hashes[i : i + k - s + 1])
        in (smer_hashes[i], smer_hashes[i + k - s])
    ]
    return [(start, chained_hash(tokens[start : start + k])) for start in starts] or [
        (0, chained_hash(tokens))
    ] * bool(tokens)


def compare_pairs(spark, pairs, compare_fn):
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    return [
        value
        for (value,) in pairs_df.select(
            compare_fn(
                compute_fingerprint(pairs_df.one), compute_fingerprint(pairs_df.other)
            )
        ).collect()
    ]


@pytest.mark.parametrize(
    ("k", "s", "split_at"), [(5, 2, WORDS), (3, 1, WORDS), (12, 4, CHARACTERS)]
)
def test_anchors_match_reference_on_edge_case_rows(spark, k, s, split_at):
    records = (
        [*EDGE_CASE_ROWS, (0, "tie " * 30)]
        if split_at == WORDS
        else EDGE_CASE_ROWS[:-1]
    )
    fingerprints_df = make_documents_df(spark, records).select(
        "text", compute_fingerprint(col("text"), k, s, split_at)
    )
    assert "Python" not in physical_plan(fingerprints_df)
    for text, anchors in fingerprints_df.collect():
        tokens = (
            (text or "").encode().split()
            if split_at == WORDS
            else [character.encode() for character in text or ""]
        )
        assert list(map(tuple, anchors)) == reference_anchors(tokens, k, s)
        assert all(
            current.position - previous.position <= k - s
            for previous, current in zip(anchors, anchors[1:])
        )


def test_similarity_decreases_with_fraction_of_changed_text(spark):
    a, b, c = (make_text(seed, 300) for seed in range(3))
    pairs = [
        (a, a),
        (None, ""),
        (f"{a} {b}", f"{b} {a}"),
        (f"{a} {b}", f"{a} {c}"),
        (a, b),
        (a, None),
    ]
    reordered_score = pytest.approx(0.98, abs=0.019)
    half_replaced_score = pytest.approx(1 / 3, abs=0.04)
    assert compare_pairs(spark, pairs, likeness) == [
        1,
        1,
        reordered_score,
        half_replaced_score,
        0,
        0,
    ]


def test_text_without_word_anchors_falls_back_to_character_anchors(spark):
    texts = [
        make_text(0, 100).replace(" ", ""),
        make_text(1, 4),
        make_text(1, 4).replace(" ", " \n") + "\t",
    ]
    for text, anchors in (
        make_documents_df(spark, list(enumerate(texts)))
        .select("text", compute_fingerprint(col("text")))
        .collect()
    ):
        characters = [character.encode() for character in " ".join(text.split())]
        assert len(anchors) > 1 and list(map(tuple, anchors)) == reference_anchors(
            characters, 5, 2
        )


def test_similarity_detects_edited_copies_of_unspaced_cjk_text(spark):
    # Synthetic text: random Chinese and Japanese characters, some outside the Basic Multilingual Plane.
    cjk_chars = [
        chr(block_start + n)
        for block_start in (0x4E00, 0x3041, 0x30A1, 0x20000)
        for n in range(80)
    ]
    a, b = ("".join(random.Random(seed).choices(cjk_chars, k=600)) for seed in range(2))
    line_wrapped = "\n".join(a[start : start + 50] for start in range(0, 600, 50))
    variants = [
        line_wrapped,
        f"{a[:300]}x{a[301:]}",
        a[:300] + b[:300],
        a[:300] + make_text(0, 300),
        b,
    ]
    single_edit_score = pytest.approx(0.98, abs=0.019)
    half_replaced_score = pytest.approx(1 / 3, abs=0.04)
    assert compare_pairs(spark, [(a, variant) for variant in variants], likeness) == [
        1,
        single_edit_score,
        half_replaced_score,
        half_replaced_score,
        0,
    ]
    mixed_tokens = [token for character in a for token in (character, "ab")]
    assert compare_pairs(
        spark, [("".join(mixed_tokens), " ".join(mixed_tokens))], likeness
    ) == [1]


def test_locates_shared_passage_regardless_of_surrounding_text(spark):
    passage = make_text(0, 60)
    pairs = [
        (
            f"{make_text(1, 10)} {passage} {make_text(2, 30)}",
            f"{make_text(3, 25)} {passage}",
        ),
        (make_text(1, 50), passage),
    ]
    [match], unrelated_matches, empty_matches = compare_pairs(
        spark, [*pairs, ("", "")], shared_passages
    )
    assert (
        match.other_start - match.start == 15
        and 10 <= match.start <= 12
        and 68 <= match.start + match.length <= 70
    )
    assert unrelated_matches == empty_matches == []


def test_traces_duplicate_passages_to_first_document(spark, many_partitions):
    records = [
        (n, f"{make_text(1000 + n, n)} {make_text(n % 3, 50)} {make_text(2000 + n, 9)}")
        for n in range(60)
    ]
    records += [
        (100 + n, f"{make_text(3000 + n, 30)} {make_text(7, 40)}") for n in range(2)
    ]
    passages_df = find_duplicate_passages(make_documents_df(spark, records))
    assert "Python" not in physical_plan(passages_df)
    actual = rows(passages_df)
    words_by_doc = {doc_id: text.split() for doc_id, text in records}
    assert [(row[0], row[3]) for row in actual] == [(n, n % 3) for n in range(3, 60)]
    for doc_id, start, length, origin_id, origin_start, n_matched in actual:
        assert n_matched == length
        assert (
            doc_id <= start <= doc_id + 2
            and doc_id + 48 <= start + length <= doc_id + 50
        )
        assert (
            words_by_doc[doc_id][start : start + length]
            == words_by_doc[origin_id][origin_start : origin_start + length]
        )


def test_duplicate_passage_detection_handles_replaced_word_and_edge_case_rows(spark):
    passage_a = make_text(10, 60)
    passage_b = make_text(11, 60)
    records = [
        (20, f"{passage_a} old {passage_b}"),
        (21, f"{passage_a} new {passage_b}"),
        (22, f"{passage_b} {passage_a}"),
        (None, passage_a),
        (23, "one"),
    ]
    matches = rows(
        find_duplicate_passages(
            with_conflicting_columns(make_documents_df(spark, records + EDGE_CASE_ROWS))
        )
    )
    expected = [
        (None, 20, 0, 60),
        (6, 5, 0, 120),
        (21, 20, 0, 121),
        (22, 20, 61, 60),
        (22, 20, -60, 60),
    ]
    actual = [
        (doc_id, origin_id, origin_start - start, length)
        for doc_id, start, length, origin_id, origin_start, _ in matches
    ]
    assert actual == [
        (*passage, pytest.approx(length - 2, abs=2)) for *passage, length in expected
    ]


def test_reports_repetitive_duplicate_as_one_passage_and_ignores_scattered_phrases(
    spark,
):
    repetitive_text = " ".join([make_text(0, 12)] * 10)
    scattered_records = [
        (
            n,
            " ".join(
                f"{make_text(i, 7)} {make_text(100 * n + i, 10)}" for i in range(1, 6)
            ),
        )
        for n in (3, 4)
    ]
    [match] = find_duplicate_passages(
        make_documents_df(
            spark,
            [
                (1, repetitive_text),
                (2, repetitive_text),
                (2, repetitive_text),
                *scattered_records,
            ],
        )
    ).collect()
    assert (match.doc_id, match.origin_id, match.origin_start) == (2, 1, match.start)
    assert match.n_matched == match.length >= 116


def test_handles_empty_table_and_rejects_invalid_sizes(spark):
    assert (
        make_documents_df(spark, []).select(compute_fingerprint(col("text"))).isEmpty()
    )
    with pytest.raises(InputError):
        compute_fingerprint(col("text"), k=3, s=3)
    assert find_duplicate_passages(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(InputError):
        find_duplicate_passages(make_documents_df(spark, []), min_length=5)
