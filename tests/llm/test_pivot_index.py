"""Tests for near-duplicate vector detection against a brute-force reference. All vectors are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import INF, NAN, data_dir, rows
from tests.llm.corpora import (
    connected_components,
    load_test_table,
    with_conflicting_columns,
)
from txnsentry.llm import queries
from txnsentry.llm.pivot_index import (
    MIN_COSINE,
    PivotIndex,
    group_near_vectors,
    assign_tiles,
)

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def reference_adjacency(
    vectors: np.ndarray, labels: np.ndarray, min_cosine: float = 0.98
) -> np.ndarray:
    unit_vectors = normalize(vectors.astype(float))
    return (
        (unit_vectors @ unit_vectors.T >= min_cosine)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )


def run_vector_grouping(spark, vectors, labels, **options) -> np.ndarray:
    table = pa.table(
        {
            "vec_id": np.arange(len(labels)),
            "embedding": vectors.tolist(),
            "label": labels,
        }
    )
    return np.array(rows(group_near_vectors(spark.createDataFrame(table), **options)))


def test_query_matches_brute_force(spark):
    table = load_test_table("embeddings").sort_values("vec_id")
    adjacency = reference_adjacency(np.stack(table.embedding), table.label.to_numpy())
    component_ids = table.vec_id.to_numpy()[
        connected_components(len(table), zip(*np.nonzero(adjacency)))
    ]
    expected = zip(
        table.vec_id,
        adjacency.sum(axis=1),
        component_ids,
        table.vec_id == component_ids,
    )
    assert rows(queries.embedding_groups(spark, data_dir("sf0.01"))) == list(expected)


@pytest.mark.parametrize("offset", [0, 2], ids=["spread out", "in a narrow cone"])
def test_high_recall_and_no_false_positives_near_threshold(spark, offset):
    rng = np.random.default_rng(0)
    originals = normalize(rng.normal(size=(1500, 64)) + offset)
    noise = rng.normal(size=(1500, 64))
    orthogonal = normalize(
        noise - (noise * originals).sum(axis=1, keepdims=True) * originals
    )
    cosines = np.tile([0.980001, 0.979999], 750)[:, None]
    vectors = np.vstack(
        [originals, 7 * (cosines * originals + np.sqrt(1 - cosines**2) * orthogonal)]
    )
    labels = np.arange(3000) % 3
    degrees = run_vector_grouping(spark, vectors, labels)[:, 1]
    expected_degrees = reference_adjacency(vectors, labels).sum(axis=1)
    assert (
        expected_degrees.sum() == 1500
        and (degrees <= expected_degrees).all()
        and degrees.sum() >= 0.9 * expected_degrees.sum()
    )


def test_near_and_exact_duplicates_are_not_double_counted_across_tiles(
    spark, many_partitions
):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=64) + 0.12 * rng.normal(size=(200, 64))
    vectors = rng.permutation(
        np.vstack([cluster, cluster[:3].repeat(40, axis=0), rng.normal(size=(600, 64))])
    )
    labels = (np.arange(len(vectors)) % 10 == 0).astype(int)
    actual = run_vector_grouping(spark, vectors, labels, block_rows=50)
    adjacency = reference_adjacency(vectors, labels)
    assert (actual[:, 1] <= adjacency.sum(axis=1)).all() and actual[
        :, 1
    ].sum() >= 0.99 * adjacency.sum()
    assert list(actual[:, 2]) == connected_components(
        len(vectors), zip(*np.nonzero(adjacency))
    )


@pytest.mark.parametrize("min_cosine", [0.98, 0.8])
def test_clusters_with_core_and_border_points_match_brute_force(
    spark, many_partitions, min_cosine
):
    rng = np.random.default_rng(2)
    noise_scales = np.tile([0.02, 0.09, 0.11], 80)[:, None]
    clusters = np.vstack(
        [
            rng.normal(size=64) + noise_scales * rng.normal(size=(240, 64))
            for _ in range(2)
        ]
    )
    vectors = rng.permutation(
        np.vstack(
            [clusters, clusters[:3].repeat(20, axis=0), rng.normal(size=(600, 64))]
        )
    )
    labels = (np.arange(len(vectors)) % 10 == 0).astype(int)
    actual = run_vector_grouping(
        spark, vectors, labels, min_cosine=min_cosine, block_rows=40
    )
    adjacency = reference_adjacency(vectors, labels, min_cosine)
    assert (actual[:, 1] <= adjacency.sum(axis=1)).all() and actual[
        :, 1
    ].sum() >= 0.99 * adjacency.sum()
    assert list(actual[:, 2]) == connected_components(
        len(vectors), zip(*np.nonzero(adjacency))
    )


def test_dense_cluster_skips_pairwise_tiling(spark):
    rng = np.random.default_rng(3)
    nodes = np.arange(6000)
    vectors = np.vstack(
        [
            rng.normal(size=64) + 0.05 * rng.normal(size=(2000, 64)),
            rng.normal(size=(4000, 64)),
        ]
    )
    vectors_df = spark.createDataFrame(
        pa.table({"node": nodes, "label": 0 * nodes, "vector": vectors.tolist()})
    )

    def tiles_per_posting(min_cluster_size: int) -> float:
        index = PivotIndex.fit(vectors_df, MIN_COSINE, min_crowd=min_cluster_size)
        indexed_df = vectors_df.withColumn(
            "nearest", index.permutation(vectors_df.vector)
        ).select("*", "nearest.*")
        tiles = assign_tiles(indexed_df, index, block_rows=20)
        postings = index.postings(indexed_df)
        return (
            tiles.filter("node < 2000").count() / postings.filter("node < 2000").count()
        )

    assert (
        tiles_per_posting(min_cluster_size=500)
        <= 1
        < 10
        < tiles_per_posting(min_cluster_size=6000)
    )


def test_handles_edge_case_rows(spark):
    base_vector = [1.0, 2.0, 3.0]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 3.0],
        [1.0, NAN, 3.0],
        [1.0, INF, 3.0],
    ]
    singleton_rows = [
        (vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    singleton_rows += [
        (20, base_vector, None),
        (21, base_vector, None),
        (22, base_vector, 1),
        (23, [*base_vector, 0.0], 0),
    ]
    duplicate_rows = [
        (31, base_vector, 0),
        (31, base_vector, 0),
        (30, [1e300, 2e300, 3e300], 0),
        (None, [1e-300, 2e-300, 3e-300], 0),
    ]
    actual = group_near_vectors(
        with_conflicting_columns(
            spark.createDataFrame(singleton_rows + duplicate_rows, SCHEMA)
        )
    )
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in singleton_rows]
    assert rows(actual) == [
        (None, 3, 30, False),
        *expected_singletons,
        (30, 3, 30, True),
        (31, 3, 30, False),
        (31, 3, 30, False),
    ]


def test_empty_input_produces_no_groups(spark):
    assert group_near_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()
