"""Tests for source mixing: target sizes against an exact-arithmetic reference, and properties of pivotal rounding."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tests.helpers import data_dir, rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    load_test_table,
    with_conflicting_columns,
)
from txnsentry.llm import queries
from txnsentry.llm.mixing import apply_mix, pivotal_round, plan_mix, summarise_mix


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        budget_per_weight = Fraction(
            sum(sizes.values()) - sum(capped_targets.values()), sum(weights.values())
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 3 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: float(weight * budget_per_weight)
                for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def assert_valid_mix(actual: list, input_rows: list[tuple]) -> None:
    doc_sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in input_rows
    ]
    assert Counter((row.doc_id, row.size, row.source) for row in actual) == Counter(
        doc_sizes
    )
    sizes = {
        source: sum(size for _, size, doc_source in doc_sizes if doc_source == source)
        for source in {row[2] for row in input_rows}
    }
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in actual if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(
            abs(row.copies - target / sizes[source]) < 1 and row.copies <= 3
            for row in source_rows
            if row.size
        )


def test_query_meets_every_target_within_half_a_document(spark):
    input_rows = list(
        load_test_table("documents")[["doc_id", "text", "source"]].itertuples(
            index=False
        )
    )
    assert_valid_mix(
        queries.source_mix(spark, data_dir("sf0.01")).collect(), input_rows
    )


@pytest.mark.parametrize(
    ("fractions", "sizes"),
    [
        ([0.1, 0.5, 0, 0.9, 0.3, 0.7], [50, 1, 4, 7, 7, 20]),
        ([0.4, 0.4, 0.3, 0.5, 0.4, 0.4], [15, 9, 8, 8, 7, 6]),
    ],
)
def test_rounding_preserves_weighted_total_and_is_unbiased(fractions, sizes):
    rng, fractions, sizes = (
        np.random.default_rng(0),
        np.array(fractions),
        np.array(sizes),
    )
    results = np.array(
        [pivotal_round(fractions, sizes, rng.random(6)) for _ in range(8000)]
    )
    assert ((results % 1 > 0).sum(axis=1) <= 1).all()
    np.testing.assert_allclose(results @ sizes, fractions @ sizes)
    np.testing.assert_allclose(results.mean(axis=0), fractions, atol=0.02)


def test_long_document_among_short_ones_always_rounds_to_integer():
    rng = np.random.default_rng(0)
    sizes = np.array([3000] + [100] * 60)
    assert {
        pivotal_round(np.full(61, 0.5), sizes, rng.random(61))[0] for _ in range(50)
    } == {0, 1}


def test_skewed_mix_with_deep_tree_is_independent_of_partitioning(
    spark, many_partitions
):
    input_rows = [
        (n, "word " * (1 + n % 37), "hot" if n % 2 else "Zaé\U0001f600￮"[n % 5])
        for n in range(1500)
    ]
    single_partition, repartitioned = (
        summarise_mix(plan_mix(docs, fan_in=8))
        for docs in (
            make_documents_df(spark, input_rows).coalesce(1),
            make_documents_df(spark, input_rows[::-1]).repartition(7),
        )
    )
    assert rows(single_partition) == rows(repartitioned)
    assert_valid_mix(single_partition.collect(), input_rows)


def test_edge_case_rows_are_resampled_as_planned(spark):
    input_rows = EDGE_CASE_ROWS + [(9, "the same row " * 50, "b")] * 300
    docs = with_conflicting_columns(make_documents_df(spark, input_rows))
    plan = plan_mix(docs)
    summary = summarise_mix(plan).collect()
    mixed = apply_mix(docs, plan)
    assert_valid_mix(summary, input_rows)
    assert mixed.columns == docs.columns
    expected_counts = Counter(
        (row.doc_id, row.source) for row in summary for _ in range(row.copies)
    )
    assert Counter(rows(mixed, "doc_id", "source")) == expected_counts
    assert_conflicting_columns_preserved(mixed)


def test_custom_weights_with_budget_exceeding_all_caps(spark):
    docs = make_documents_df(
        spark, [(n, "two words", source) for n, source in enumerate(["a", "b", None])]
    )
    weights = spark.createDataFrame(
        [("a", 1.0), (None, 5.0), ("absent", 9.0)], "source string, weight double"
    )
    assert rows(plan_mix(docs, weights, budget=10), "doc_id", "target", "copies") == [
        (0, 6, 3),
        (1, 0, 0),
        (2, 6, 3),
    ]


@pytest.mark.parametrize("made", [[], EDGE_CASE_ROWS[:3]], ids=["no rows", "no words"])
def test_empty_or_blank_input_samples_nothing(spark, made):
    assert rows(
        summarise_mix(plan_mix(make_documents_df(spark, made))), "target", "taken"
    ) == [(0, 0)] * len(made)
