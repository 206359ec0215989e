"""Tests for nearest neighbours and DBSCAN against brute force. Tiny cells force every step to be distributed."""

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, rows
from txnsentry.detectors.dbscan import Dbscan
from txnsentry.errors import InputError
from txnsentry.operators.cells import CellSizes, compare_in_rounds, compare_in_tiles
from txnsentry.operators.frames import create_small_df
from txnsentry.operators.neighbours import find_nearest_neighbours
from txnsentry.operators.scaling import Scaling
from txnsentry.workspace import materialize

TINY_CELL_SIZES = CellSizes(cell_points=16, tile_points=60, sample_points=400)
AXES = ("x", "y", "z")


def make_points_df(spark, points):
    records = [(point_id, *point) for point_id, point in enumerate(points)]
    return create_small_df(
        spark, records, "txn_id bigint, x double, y double, z double"
    )


@pytest.fixture(scope="module")
def points():
    """Build a sparse cloud, a dense cluster, a lattice with tied distances, a long chain and an outlier.

    A third of the rows are duplicates of a single point.
    """
    rng = np.random.default_rng(0)
    parts = [
        rng.normal(size=(500, 3)),
        np.tile([0.3, 0.2, 4.0], (650, 1)),
        rng.normal([6, 0, 0], 0.08, size=(300, 3)),
        rng.integers(0, 5, size=(200, 3)) / 2 + [-9, 0, 0],
        np.column_stack([6.2 + np.arange(300) * 0.09, np.zeros((300, 2))]),
        [[1e7, 0, 0]],
    ]
    return rng.permutation(np.concatenate(parts))


@pytest.fixture(scope="module")
def gaps(points):
    return np.sqrt(np.square(points[:, None] - points[None]).sum(axis=2))


def reference_neighbours(distances, k):
    nearest = np.argsort(
        distances + np.diag(np.full(len(distances), np.inf)), axis=1, kind="stable"
    )[:, :k]
    return [
        (point, rank + 1, neighbour, distances[point, neighbour])
        for (point, rank), neighbour in np.ndenumerate(nearest)
    ]


def reference_clusters(distances, radius, min_points):
    within_radius = distances <= radius
    is_core, cluster_by_point = within_radius.sum(axis=1) >= min_points, {}
    for start in np.flatnonzero(is_core):
        frontier = [] if start in cluster_by_point else [start]
        while frontier:
            reached = [
                point
                for point in np.flatnonzero(within_radius[frontier].any(axis=0))
                if point not in cluster_by_point
            ]
            cluster_by_point |= dict.fromkeys(reached, start)
            frontier = [point for point in reached if is_core[point]]
    kinds = [
        "core" if is_core[point] else "border" if point in cluster_by_point else "noise"
        for point in range(len(distances))
    ]
    return [
        (point, kind, cluster_by_point.get(point)) for point, kind in enumerate(kinds)
    ]


def test_neighbours_match_brute_force(spark, many_partitions, points, gaps):
    assert_same_rows(
        rows(
            find_nearest_neighbours(
                make_points_df(spark, points), AXES, sizes=TINY_CELL_SIZES
            )
        ),
        reference_neighbours(gaps, 5),
    )


def test_slack_bounds_neighbour_approximation_error(spark, points, gaps):
    approx_distances = np.array(
        rows(
            find_nearest_neighbours(
                make_points_df(spark, points), AXES, slack=1.0, sizes=TINY_CELL_SIZES
            )
        )
    )[:, 3]
    exact_distances = np.array(reference_neighbours(gaps, 5))[:, 3]
    assert (approx_distances <= 2 * exact_distances + 1e-12).all() and np.isclose(
        approx_distances, exact_distances
    ).mean() > 0.9


@pytest.mark.parametrize("n_points", [0, 1, 3])
def test_small_input_returns_fewer_than_k_neighbours(spark, n_points):
    assert find_nearest_neighbours(
        make_points_df(spark, np.eye(3)[:n_points]), AXES
    ).count() == n_points * (n_points - 1)


@pytest.mark.parametrize(
    "sizes", [TINY_CELL_SIZES, CellSizes()], ids=["tiny cells", "default cells"]
)
def test_clusters_match_brute_force(spark, many_partitions, points, gaps, sizes):
    expected = reference_clusters(gaps, 0.5, 10)
    assert {kind for _, kind, _ in expected} == {"core", "border", "noise"}
    assert (
        rows(
            Dbscan(Scaling.identity(AXES), sizes=sizes).cluster(
                make_points_df(spark, points)
            )
        )
        == expected
    )


def test_points_too_dense_to_partition_are_classified_exactly(spark):
    coords = np.random.default_rng(0).normal(scale=0.085, size=(700, 29))
    axes = [f"x{axis}" for axis in range(29)]
    df = spark.createDataFrame(
        pa.table({"txn_id": np.arange(700), **dict(zip(axes, coords.T))})
    )
    expected = reference_clusters(
        np.sqrt(np.square(coords[:, None] - coords[None]).sum(axis=2)), 0.5, 10
    )
    flags_df = Dbscan(Scaling.identity(axes), sizes=CellSizes(16, 120, 400)).flag(df)
    assert {kind for _, kind, _ in expected} == {"core", "border", "noise"}
    assert rows(flags_df, "txn_id", "point_kind") == [
        (point, kind) for point, kind, _ in expected
    ]


def test_radius_is_inclusive(spark):
    df = make_points_df(spark, [(x, 0, 0) for x in (0, 0.25, 0.5, 1, 5)])
    flags_df = Dbscan(Scaling.identity(AXES), min_points=3).flag(df)
    assert rows(flags_df) == [
        (0, "core", 0),
        (1, "core", 0),
        (2, "core", 0),
        (3, "border", 0),
        (4, "noise", 1),
    ]


def test_border_point_gets_lowest_cluster_id_without_merging_clusters(spark):
    df = make_points_df(spark, [(x, 0, 0) for x in (0, 1, 1, 0.5, -0.5, -1, -1)])
    clusters_df = Dbscan(Scaling.identity(AXES), min_points=4).cluster(df)
    assert [cluster_id for _, _, cluster_id in rows(clusters_df)] == [
        3,
        3,
        3,
        3,
        4,
        4,
        4,
    ]


@pytest.mark.parametrize("n_points", [0, 3])
def test_all_points_are_noise_without_core_points(spark, n_points):
    clusters_df = Dbscan(Scaling.identity(AXES)).cluster(
        make_points_df(spark, np.eye(3)[:n_points])
    )
    assert rows(clusters_df) == [(n, "noise", None) for n in range(n_points)]


def test_oversized_cell_is_compared_in_bounded_tiles(spark):
    role_exprs = ["id < 500 AS is_query", "id >= 200 AS is_candidate"]
    assignments_df = spark.range(2000).selectExpr(
        "1L AS cell", "id AS point", *role_exprs
    )

    def count_tile_points(queries, candidates):
        return pa.table(
            {"n_queries": [len(queries)], "n_candidates": [len(candidates)]}
        )

    tile_sizes = np.array(
        rows(
            compare_in_tiles(
                assignments_df,
                count_tile_points,
                "n_queries bigint, n_candidates bigint",
                TINY_CELL_SIZES,
            )
        )
    )
    assert (
        tile_sizes.prod(axis=1).sum() == 500 * 1800
        and tile_sizes.max() < 2 * TINY_CELL_SIZES.tile_points
    )


def test_rejects_invalid_parameters(spark):
    with pytest.raises(InputError):
        Dbscan(Scaling.identity(AXES), radius=0)
    with pytest.raises(InputError):
        find_nearest_neighbours(make_points_df(spark, np.eye(3)), AXES, k=0)


def test_shuffle_size_for_sparse_points_is_smaller_than_raw_coordinates(
    spark, monkeypatch
):
    coords = np.random.default_rng(0).normal(size=(20_000, 29))
    axes = [f"x{axis}" for axis in range(29)]
    df = spark.createDataFrame(
        pa.table({"txn_id": np.arange(len(coords)), **dict(zip(axes, coords.T))})
    )
    shuffled_bytes = []

    def record_size_and_compare(assignments_df, *args):
        shuffled_bytes.append(assignments_df.toArrow().nbytes)
        return compare_in_rounds(assignments_df, *args)

    monkeypatch.setattr(
        "txnsentry.detectors.dbscan.compare_in_rounds", record_size_and_compare
    )
    assert Dbscan(Scaling.identity(axes)).flag(df).filter(
        "point_kind = 'noise'"
    ).count() == len(coords)
    assert 0 < sum(shuffled_bytes) < coords.nbytes


def test_pairs_near_radius_boundary_use_exact_coordinates(spark):
    rng = np.random.default_rng(0)
    origins = rng.normal(size=(300, 3)) * np.repeat([4, 1e3, 1e7], 100)[:, None]
    offsets = rng.normal(size=origins.shape)
    offsets *= (0.5 + rng.choice([-1e-7, 0, 1e-7], (300, 1))) / np.linalg.norm(
        offsets, axis=1, keepdims=True
    )
    coords = np.concatenate([origins, origins + offsets])
    expected = reference_clusters(
        np.sqrt(np.square(coords[:, None] - coords[None]).sum(axis=2)), 0.5, 2
    )
    flags_df = Dbscan(
        Scaling.identity(AXES), min_points=2, sizes=CellSizes(2, 400, 400)
    ).flag(make_points_df(spark, coords))
    assert {kind for _, kind, _ in expected} == {"core", "noise"}
    assert rows(flags_df, "txn_id", "point_kind") == [
        (point, kind) for point, kind, _ in expected
    ]


@pytest.mark.parametrize(
    ("max_crowds", "n_sorted"),
    [(1000, 2), (10, 1)],
    ids=["all crowds", "the largest crowd"],
)
def test_only_dense_groups_are_sorted_and_other_duplicates_still_count(
    spark, monkeypatch, max_crowds, n_sorted
):
    duplicates = np.repeat(
        [[50, 0, 0], [60, 0, 0], [70.5, 0, 0], [70.7, 0, 0], [80, 0, 0]],
        [100, 12, 5, 5, 9],
        axis=0,
    )
    coords = np.concatenate(
        [np.random.default_rng(0).normal(scale=8, size=(400, 3)), duplicates]
    )
    original_method = Dbscan._settle_crowds
    row_counts = []

    def record_count_and_delegate(self, points):
        row_counts.append(points.count())
        return original_method(self, points)

    monkeypatch.setattr(Dbscan, "_settle_crowds", record_count_and_delegate)
    monkeypatch.setattr("txnsentry.detectors.dbscan._MAX_CROWDS", max_crowds)
    expected = reference_clusters(
        np.sqrt(np.square(coords[:, None] - coords[None]).sum(axis=2)), 0.5, 10
    )
    assert (
        rows(Dbscan(Scaling.identity(AXES)).cluster(make_points_df(spark, coords)))
        == expected
    )
    assert row_counts == [n_sorted]


def test_materialized_cell_assignments_are_smaller_than_raw_coordinates(
    spark, monkeypatch
):
    coords = np.random.default_rng(0).normal(size=(2000, 29))
    axes = [f"x{axis}" for axis in range(29)]
    df = spark.createDataFrame(
        pa.table({"txn_id": np.arange(len(coords)), **dict(zip(axes, coords.T))})
    )
    stored_bytes = []

    def record_size_and_materialize(assignments_df):
        stored_bytes.append(assignments_df.toArrow().nbytes)
        return materialize(assignments_df)

    monkeypatch.setattr(
        "txnsentry.operators.cells.materialize", record_size_and_materialize
    )
    flags_df = Dbscan(Scaling.identity(axes), sizes=CellSizes(200, 1000, 2000)).flag(df)
    assert flags_df.filter("point_kind = 'noise'").count() == len(coords)
    assert 0 < sum(stored_bytes) < coords.nbytes
