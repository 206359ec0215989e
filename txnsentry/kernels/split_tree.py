"""Spatial partitioning tree, fitted on a sample, that maps points to shuffle keys using axis-aligned splits."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LEAF = -1

# A cell ID encodes its path from the root, one bit per split, and must fit in an int64.
_MAX_DEPTH = 62

# Sample quantiles evaluated as split thresholds in each dimension.
_CANDIDATE_QUANTILES = np.linspace(0.05, 0.95, 19)

# A split must reduce the candidate pairs to this fraction to justify the replication it causes.
_MAX_SPLIT_COST_RATIO = 0.9

# Minimum sample size for splitting two children independently, and maximum sample size used to choose a split.
_FEW_POINTS = 128
_MANY_POINTS = 1024

# Maximum bisections per grid dimension, and the sample quantiles used to interpolate the bin edges.
_MAX_HALVINGS = 6
_GRID_QUANTILES = np.linspace(0, 1, 17)

# Number of points a task assigns to local cells per batch.
_CHUNK_SIZE = 8192


@dataclass(frozen=True)
class SplitTree:
    """Tree with one array entry per split, root last. ``floor`` and ``ceiling`` bound each node on its split axis."""

    dimension: np.ndarray
    cut: np.ndarray
    floor: np.ndarray
    ceiling: np.ndarray
    below: np.ndarray
    above: np.ndarray

    @staticmethod
    def grow(
        sample: np.ndarray, n_points: float, leaf_size: int, radius: float | None
    ) -> "SplitTree | None":
        """Fit a tree with about ``leaf_size`` points per cell, counting replicas within ``radius`` of a split.

        If the radius is unknown, split on the widest dimension. Return ``None`` if no split is worthwhile.
        """
        nodes = []

        def build_subtree(
            points: np.ndarray,
            load: float,
            lower: np.ndarray,
            upper: np.ndarray,
            depth: int,
        ) -> int:
            if load <= leaf_size or depth == _MAX_DEPTH or len(points) < 2:
                return _LEAF
            splits, fractions = _find_best_splits(points[:_MANY_POINTS], radius)
            cost = np.square(fractions).sum(axis=1)
            candidate_axes = [
                axis
                for axis in np.argsort(cost, kind="stable")
                if cost[axis] < _MAX_SPLIT_COST_RATIO
            ]
            if candidate_axes and len(points) >= _FEW_POINTS:
                axis = candidate_axes[0]
                is_left = points[:, axis] <= splits[axis]
                axis_mask = np.arange(len(splits)) == axis
                left_upper = np.where(axis_mask, splits, upper)
                right_lower = np.where(axis_mask, splits, lower)
                left = build_subtree(
                    points[is_left],
                    load * fractions[axis, 0],
                    lower,
                    left_upper,
                    depth + 1,
                )
                right = build_subtree(
                    points[~is_left],
                    load * fractions[axis, 1],
                    right_lower,
                    upper,
                    depth + 1,
                )
                nodes.append(
                    (axis, splits[axis], lower[axis], upper[axis], left, right)
                )
                return len(nodes) - 1
            # Fall back to a grid when the sample is too small. All bins of one dimension share the next dimension's
            # subtree, so a few hundred nodes describe millions of cells.
            subtree = _LEAF
            for axis, edges in _build_grid(
                points, load / leaf_size, _MAX_DEPTH - depth, radius, splits, fractions
            ).items():
                subtree = add_bins(axis, [lower[axis], *edges, upper[axis]], subtree)
            return subtree

        def add_bins(axis: int, edges: list[float], subtree: int) -> int:
            if len(edges) == 2:
                return subtree
            middle = len(edges) // 2
            left = add_bins(axis, edges[: middle + 1], subtree)
            right = add_bins(axis, edges[middle:], subtree)
            nodes.append((axis, edges[middle], edges[0], edges[-1], left, right))
            return len(nodes) - 1

        unbounded = np.full(sample.shape[1], np.inf)
        build_subtree(sample, n_points, -unbounded, unbounded, 0)
        return SplitTree(*map(np.array, zip(*nodes))) if nodes else None

    def cells(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell IDs within each point's radius, flattened in point order, and the cell count per point.

        A point with a negative radius is assigned only to the cell that contains it.
        """
        row = np.arange(len(points))
        node, cell = np.full(len(row), len(self.cut) - 1), np.ones(
            len(row), dtype=np.int64
        )
        # Squared radius minus the squared distance to the current node's region.
        remaining_sq = np.sign(radii) * np.square(radii * (1 + 1e-9))
        assignments = []
        while len(row):
            value = points[row, self.dimension[node]]
            threshold = self.cut[node]
            axis_distance_sq = np.square(
                value - np.clip(value, self.floor[node], self.ceiling[node])
            )
            far_remaining_sq = (
                remaining_sq + axis_distance_sq - np.square(value - threshold)
            )
            crosses = ~(far_remaining_sq < 0)
            is_right = np.concatenate(
                [value > threshold, ~(value > threshold)[crosses]]
            )
            row, node, cell = (
                np.concatenate([state, state[crosses]]) for state in (row, node, cell)
            )
            remaining_sq = np.concatenate([remaining_sq, far_remaining_sq[crosses]])
            node, cell = (
                np.where(is_right, self.above[node], self.below[node]),
                2 * cell + is_right,
            )
            is_leaf = node == _LEAF
            assignments.append((row[is_leaf], cell[is_leaf]))
            row, node, cell, remaining_sq = (
                row[~is_leaf],
                node[~is_leaf],
                cell[~is_leaf],
                remaining_sq[~is_leaf],
            )
        rows, cells = (np.concatenate(part) for part in zip(*assignments))
        return cells[np.argsort(rows, kind="stable")], np.bincount(rows)


def partition_into_cells(
    queries: np.ndarray, candidates: np.ndarray, radius: float, leaf_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Partition both arrays into cells and yield (query indices, candidate indices) for each shared cell."""
    sample = np.random.default_rng(0).permutation(
        queries[:: max(1, leaf_size // _FEW_POINTS)]
    )
    tree = SplitTree.grow(sample, len(queries), leaf_size, radius)
    if tree is None:
        yield np.arange(len(queries)), np.arange(len(candidates))
        return
    query_groups, candidate_groups = (
        _group_by_cell(tree, points, radius) for points in (queries, candidates)
    )
    yield from (
        (rows, candidate_groups[cell])
        for cell, rows in query_groups.items()
        if cell in candidate_groups
    )


def _group_by_cell(
    tree: SplitTree, points: np.ndarray, radius: float
) -> dict[int, np.ndarray]:
    batches = np.array_split(points, len(points) // _CHUNK_SIZE + 1)
    cells, counts = map(
        np.concatenate,
        zip(*[tree.cells(batch, np.full(len(batch), radius)) for batch in batches]),
    )
    cell_ids, sizes = np.unique(cells, return_counts=True)
    rows = np.repeat(np.arange(len(points)), counts)[cells.argsort()]
    return dict(zip(cell_ids.tolist(), np.split(rows, sizes.cumsum()[:-1])))


def _build_grid(
    points: np.ndarray,
    load_ratio: float,
    max_depth: int,
    radius: float | None,
    splits: np.ndarray,
    fractions: np.ndarray,
) -> dict[int, np.ndarray]:
    """Return grid edges per dimension that shrink cells by a factor of ``load_ratio``, where splitting is worthwhile.

    Greedily bisect the dimension that replicates the fewest points. For a known radius, ``splits`` and ``fractions``
    describe each dimension's first bisection; all other costs are estimated from the bin width.
    """
    quantiles = np.quantile(points, _GRID_QUANTILES, axis=0)
    widths = 2 * np.diff(np.quantile(points, [0.25, 0.75], axis=0), axis=0)[0]
    depths = np.zeros(len(splits), int)
    while load_ratio > 1 and depths.sum() < max_depth:
        can_split = (depths < _MAX_HALVINGS) & (widths > 0)
        margin = 0.02 * widths[can_split].max(initial=0) if radius is None else radius
        child_fractions = np.repeat(
            np.where(can_split, 0.5 + margin / np.where(can_split, widths, 1), 1)[
                :, None
            ],
            2,
            axis=1,
        )
        if radius is not None:
            child_fractions[depths == 0] = fractions[depths == 0]
        costs = np.square(np.minimum(child_fractions, 1)).sum(axis=1)
        axis = costs.argmin()
        if costs[axis] >= _MAX_SPLIT_COST_RATIO:
            break
        load_ratio *= child_fractions[axis].mean()
        depths[axis] += 1
        widths[axis] /= 2

    def compute_edges(axis: int) -> np.ndarray:
        if depths[axis] == 1 and radius is not None:
            return splits[axis, None]
        return np.unique(
            np.interp(
                np.linspace(0, 1, 2 ** depths[axis] + 1)[1:-1],
                _GRID_QUANTILES,
                quantiles[:, axis],
            )
        )

    return {axis: compute_edges(axis) for axis in np.flatnonzero(depths)}


def _find_best_splits(
    points: np.ndarray, radius: float | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each dimension's split with the fewest candidate pairs, and the fraction of points on each side."""
    sorted_values = np.sort(points.T)
    splits = sorted_values[:, (_CANDIDATE_QUANTILES * len(points)).astype(int)]
    if radius is None:
        radius = 0.02 * (splits[:, -1] - splits[:, 0]).max()
    n_left = np.array(
        [
            values.searchsorted(ends, "right")
            for values, ends in zip(sorted_values, splits + radius)
        ]
    )
    n_right = len(points) - np.array(
        [
            values.searchsorted(starts)
            for values, starts in zip(sorted_values, splits - radius)
        ]
    )
    best = np.arange(len(splits)), np.argmin(n_left**2 + n_right**2, axis=1)
    return splits[best], np.column_stack([n_left[best], n_right[best]]) / len(points)
