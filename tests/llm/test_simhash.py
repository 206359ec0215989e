"""Tests for SimHash near-duplicate grouping against a brute-force reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.helpers import assert_same_rows, data_dir, rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    connected_components,
    make_documents_df,
    load_test_table,
    make_text,
    with_conflicting_columns,
)
from txnsentry.llm import queries
from txnsentry.llm.simhash import (
    find_close_pairs,
    deletion_variants,
    drop_near_duplicates,
    group_near_duplicates,
)
from txnsentry.operators.frames import create_small_df


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_groups(records: list[tuple]) -> list[tuple]:
    records = sorted(records, key=lambda row: (row[0] is None, row[0]))
    fingerprints = [reference_simhash(row[1]) for row in records]
    edges = [
        (a, b)
        for a, b in combinations(range(len(records)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return [
        (row[0], fingerprint, records[root][0])
        for row, fingerprint, root in zip(
            records, fingerprints, connected_components(len(records), edges)
        )
    ]


def test_query_matches_brute_force(spark):
    expected = reference_groups(
        list(load_test_table("documents")[["doc_id", "text"]].itertuples(index=False))
    )
    actual = rows(queries.simhash_groups(spark, data_dir("sf0.01")))
    assert actual == [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    ]


def test_transitive_near_duplicates_and_hot_key_match_brute_force(spark):
    words = make_text(0, 1500).split()
    records = [(100 - step, " ".join(words[: 1500 - 4 * step])) for step in range(100)]
    records += [(200 + i, records[50][1].replace("a", "A")) for i in range(50)]
    expected = reference_groups(records)
    assert (
        1
        < len({group_id for _, _, group_id in expected})
        < len({fingerprint for _, fingerprint, _ in expected}) / 2
    )
    assert [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in rows(
            group_near_duplicates(make_documents_df(spark, records))
        )
    ] == expected


@pytest.mark.parametrize("distance", range(6))
def test_deletion_variants_cover_pairs_within_hamming_distance(distance):
    rng = random.Random(0)
    variants = deletion_variants(0, distance)
    for _ in range(2000):
        diff_bits = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, distance))
        )
        assert any(
            not diff_bits & mask and (not bit or diff_bits & bit)
            for mask, bit in variants
        )


@pytest.mark.parametrize(("distance", "max_bucket"), [(2, 1024), (2, 8), (3, 40)])
def test_close_pairs_are_exact_with_skewed_buckets(spark, distance, max_bucket):
    rng = random.Random(1)
    clustered = {
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 4)))
        for _ in range(300)
    }
    fingerprints = sorted(
        bits - 2**63 for bits in clustered | {rng.getrandbits(64) for _ in range(200)}
    )
    expected = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    assert (
        rows(
            find_close_pairs(
                create_small_df(spark, zip(fingerprints), "fingerprint bigint"),
                distance,
                max_bucket,
            )
        )
        == expected
    )


def test_groups_and_deduplicates_edge_case_rows_by_text(spark, many_partitions):
    docs_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    expected = reference_groups(EDGE_CASE_ROWS)
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in rows(group_near_duplicates(docs_df))
        ],
        expected,
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in rows(deduplicated_df, "doc_id")] == [
        None,
        None,
        -7,
        1,
        4,
        5,
        5,
        2**62,
    ]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_table_has_no_groups(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).isEmpty()
