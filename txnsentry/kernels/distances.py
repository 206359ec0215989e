"""Exact radius and nearest-neighbour search between two bounded blocks of points.

A single matrix product gives fast but approximate squared distances, which serve only as bounds for pruning.
Ambiguous pairs are recomputed from their coordinates, so results do not depend on how points are split into blocks.
"""

from collections.abc import Iterator

import numpy as np

from txnsentry.kernels.blocks import rank_within_groups
from txnsentry.kernels.split_tree import partition_into_cells

# Well above the relative error of a double-precision matrix product.
_TOLERANCE = 1e-12

# Number of distances computed per chunk, sized to fit in the CPU cache.
_CHUNK_SIZE = 2**17

# Number of candidates scanned before first checking whether a query has reached its neighbour limit.
_INITIAL_CANDIDATES = 512


def pairs_within(
    queries: np.ndarray, candidates: np.ndarray, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of pairs at most ``radius`` apart, one chunk of queries at a time and in query order."""
    for start, lower_bounds, max_error in _lower_bounds(queries, candidates, radius):
        rows, columns = np.divmod(
            np.flatnonzero(~(lower_bounds > radius**2)), len(candidates)
        )
        in_radius = lower_bounds[rows, columns].astype(float) + max_error < radius**2
        in_radius[~in_radius] = (
            euclidean_distances(
                queries[start + rows[~in_radius]], candidates[columns[~in_radius]]
            )
            <= radius
        )
        yield start + rows[in_radius], columns[in_radius]


def limited_pairs_within(
    queries: np.ndarray, candidates: np.ndarray, radius: float, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of pairs at most ``radius`` apart, capped at ``limit`` pairs per query.

    Candidates are scanned in blocks of increasing size, most central first, because in high dimensions central
    points have the most neighbours. Queries that reach the limit skip the remaining blocks.
    """
    order = (
        np.square(candidates - np.median(queries[:: len(queries) // 256 + 1], axis=0))
        .sum(axis=1)
        .argsort()
    )
    blocks = np.split(
        order,
        _INITIAL_CANDIDATES
        << np.arange(((len(order) - 1) // _INITIAL_CANDIDATES).bit_length()),
    )
    n_remaining = np.full(len(queries), limit)
    matches = []
    for block in blocks:
        if not len(active_idx := np.flatnonzero(n_remaining)):
            break
        for rows, columns in pairs_within(
            queries[active_idx], candidates[block], radius
        ):
            within_limit = rank_within_groups(rows) < n_remaining[active_idx[rows]]
            matches.append(
                (active_idx[rows[within_limit]], block[columns[within_limit]])
            )
            np.subtract.at(n_remaining, matches[-1][0], 1)
    return tuple(np.concatenate(part) for part in zip(*matches))


def limited_pairs_within_bounds(
    queries: np.ndarray,
    candidates: np.ndarray,
    inner_radius: float,
    outer_radius: float,
    limit: int,
    cell_size: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find neighbour pairs when the search radius is only known to lie between two bounds.

    Returns query indices, candidate indices and a mask of pairs confirmed to be within ``inner_radius``. Each query
    gets ``limit`` candidates within ``inner_radius`` or, if it has fewer, all candidates within ``outer_radius``.
    Large blocks are partitioned into cells.
    """
    n_inner = np.zeros(len(queries), int)
    matches = [np.zeros((0, 3), int)]
    for active_idx, candidate_idx in partition_into_cells(
        queries, candidates, outer_radius / 2, cell_size
    ):
        if not len(active_idx := active_idx[n_inner[active_idx] < limit]):
            continue
        block = candidates[candidate_idx]
        # Most queries have few candidates within the outer radius, so this first search finds them all.
        rows, columns = limited_pairs_within(
            queries[active_idx], block, outer_radius, limit
        )
        is_inner = (
            euclidean_distances(queries[active_idx[rows]], block[columns])
            <= inner_radius
        )
        matches.append(
            np.column_stack([active_idx[rows], candidate_idx[columns], is_inner])
        )
        n_inner[active_idx] = np.bincount(rows[is_inner], minlength=len(active_idx))
        active_idx = active_idx[
            (np.bincount(rows, minlength=len(active_idx)) == limit)
            & (n_inner[active_idx] < limit)
        ]
        if len(active_idx):
            rows, columns = limited_pairs_within(
                queries[active_idx], block, inner_radius, limit
            )
            matches.append(
                np.column_stack(
                    [active_idx[rows], candidate_idx[columns], np.ones_like(rows)]
                )
            )
            n_inner[active_idx] = np.bincount(rows, minlength=len(active_idx))
        if len(active_idx := active_idx[n_inner[active_idx] < limit]):
            for rows, columns in pairs_within(queries[active_idx], block, outer_radius):
                matches.append(
                    np.column_stack(
                        [active_idx[rows], candidate_idx[columns], np.zeros_like(rows)]
                    )
                )
    rows, columns, is_inner = np.concatenate(matches).T
    is_needed = (is_inner == 1) | (n_inner[rows] < limit)
    return rows[is_needed], columns[is_needed], is_inner[is_needed] == 1


def nearest(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``k`` nearest candidates, including ties with the k-th."""
    k = min(k, len(candidates))
    matches = []
    for start, lower_bounds, _ in _lower_bounds(queries, candidates):
        approx_idx = np.argpartition(lower_bounds, k - 1, axis=1)[:, :k]
        cutoff = euclidean_distances(
            queries[start : start + len(lower_bounds), None], candidates[approx_idx]
        ).max(axis=1)
        rows, columns = np.divmod(
            np.flatnonzero(~(lower_bounds > cutoff[:, None] ** 2)), len(candidates)
        )
        matches.append(
            (
                start + rows,
                columns,
                euclidean_distances(queries[start + rows], candidates[columns]),
            )
        )
    return tuple(np.concatenate(part) for part in zip(*matches))


def euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances between paired points, summing in coordinate order so ties are deterministic."""
    return np.sqrt(np.square(left - right).cumsum(axis=-1)[..., -1])


def _lower_bounds(
    queries: np.ndarray, candidates: np.ndarray, radius: float = 0.0
) -> Iterator[tuple[int, np.ndarray, float]]:
    """Yield the start index, lower bounds on squared distances, and their maximum error for each chunk of queries."""
    origin = np.median(candidates[:: len(candidates) // 16 + 1], axis=0)
    queries, candidates = queries - origin, candidates - origin
    query_norms, candidate_norms = (
        np.einsum("ij,ij->i", points, points) for points in (queries, candidates)
    )
    extent = query_norms.max() + candidate_norms.max()
    dtype = np.float64
    tolerance = _TOLERANCE
    # float32 is twice as fast and leaves few ambiguous pairs for blocks spanning up to a few hundred radii.
    if 1e-20 < extent < min(1e5 * radius**2, 1e20):
        dtype = np.float32
        tolerance = 4 * (len(origin) + 4) * float(np.finfo(np.float32).eps)
    left = np.column_stack(
        [-2 * queries, (1 - tolerance) * query_norms, np.ones(len(queries))]
    ).astype(dtype)
    right = np.vstack(
        [candidates.T, np.ones(len(candidates)), (1 - tolerance) * candidate_norms],
        dtype=dtype,
    )
    max_error = 2 * tolerance * extent
    step = max(16, _CHUNK_SIZE // len(candidates))
    for start in range(0, len(queries), step):
        yield start, left[start : start + step] @ right, max_error
