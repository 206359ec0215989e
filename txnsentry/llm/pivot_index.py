"""Find near-duplicate embeddings with a pivot-permutation index (Chávez, Figueroa and Navarro, 2008).

Each vector is represented by its nearest reference points (*pivots*), ordered by distance. Similar vectors share most
of their pivots. Candidate pairs come from posting lists, must share enough pivots, and are then verified by exact
cosine similarity: there are no false positives, and recall is about 99% at the threshold itself.

A single pivot's posting list grows with the table, so lists are keyed by sets of three pivots, which is equivalent to
intersecting three single-pivot lists. To count each pair once, only the list of its three lowest shared pivots handles it.

A dense cluster of near-duplicates shares its posting lists and gets a pivot at its centroid. Its *core* consists of the
members within half the threshold angle of that pivot. By the triangle inequality, all members of a core are linked to
each other, so they are compared only with non-core vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from txnsentry.errors import InputError, require_columns
from txnsentry.kernels.blocks import as_list_array, as_matrix
from txnsentry.kernels.linking import merge_labels
from txnsentry.llm.rows import checkpoint_and_release
from txnsentry.operators.components import connected_components
from txnsentry.operators.groups import GroupFacts

MIN_COSINE = 0.98
# Pivots are picked from a sample of at most four times this many vectors. Nothing else is collected or broadcast.
MAX_PIVOTS = 8192
# Longer posting lists are split into blocks of about this size. Each pair of blocks (a *tile*) is verified separately.
BLOCK_ROWS = 512

_PIVOTS_PER_LIST = 3
_BATCH_ROWS = 512
_POSTING_LIST_KEY = ("label", "width", "pivot_set")
# Safety margin so that floating-point error cannot assign a vector to a core.
_CORE_MARGIN = 1e-9


@dataclass(frozen=True)
class PivotIndex:
    """Unit-length pivots, the number stored per vector, and the minimum number a candidate pair must share.

    The first ``n_crowds`` pivots are dense cluster centroids. ``core_cosine`` is the threshold for core membership.
    """

    pivots: np.ndarray
    n_nearest: int
    min_shared: int
    n_crowds: int = 0
    core_cosine: float = 1.0

    @classmethod
    def fit(
        cls,
        distinct_df: DataFrame,
        min_cosine: float,
        n_nearest: int = 8,
        min_shared: int = 4,
        min_crowd: int = BLOCK_ROWS,
    ) -> "PivotIndex":
        """Select about 8 * sqrt(n) pivots from the distinct, valid values of ``vector``.

        Pivots are spaced three threshold angles apart, because near-duplicates would rank closer pivots arbitrarily.
        A vector's near-duplicates form a dense cluster if the sample suggests there are at least ``min_crowd`` of them.
        """
        n_vectors = distinct_df.count()
        target_pivots = min(MAX_PIVOTS, 8 * math.isqrt(n_vectors))
        sample = (
            distinct_df.select("vector")
            .orderBy(xxhash64("vector"))
            .limit(4 * target_pivots)
            .toArrow()["vector"]
        )
        if not len(sample):
            return cls(np.ones((1, 1)), 1, 1)
        sample = sample.combine_chunks()
        candidates = _normalize_rows(
            _pad_vectors(sample, int(sample.value_lengths().to_numpy().max()))
        )
        centroids = _find_dense_centroids(
            candidates, min_cosine, min_crowd * len(candidates) / n_vectors
        )
        threshold_angle = math.acos(min_cosine)
        spacing = min(3 * threshold_angle, math.pi / 3)
        pivots = np.empty((target_pivots, candidates.shape[1]))
        n_pivots = 0
        n_clusters = 0
        for idx, candidate in enumerate([*centroids, *candidates]):
            if (
                n_pivots < target_pivots
                and (pivots[:n_pivots] @ candidate < math.cos(spacing)).all()
            ):
                pivots[n_pivots] = candidate
                n_pivots += 1
                n_clusters += idx < len(centroids)
        # This radius guarantees that members of the same core are linked and members of different cores are not.
        radius = max(0.0, min(threshold_angle, spacing - threshold_angle) / 2)
        n_nearest = min(n_nearest, n_pivots)
        min_shared = min(min_shared, n_pivots)
        return cls(
            pivots[:n_pivots],
            n_nearest,
            min_shared,
            n_clusters,
            math.cos(radius) + _CORE_MARGIN,
        )

    @property
    def per_list(self) -> int:
        """Number of pivots in a posting list key."""
        return min(_PIVOTS_PER_LIST, self.min_shared)

    def permutation(self, vector: Column) -> Column:
        """Return the ids of a vector's ``n_nearest`` ``pivots`` by distance, and whether it is ``in_core`` of the first."""

        @arrow_udf("struct<pivots: array<int>, in_core: boolean>")
        def find_nearest_pivots(vectors: pa.Array) -> pa.Array:
            pivot_ids = np.empty((len(vectors), self.n_nearest), np.int32)
            cosines = np.empty(len(vectors))
            for start in range(0, len(vectors), _BATCH_ROWS):
                rows = _normalize_rows(
                    _pad_vectors(
                        vectors.slice(start, _BATCH_ROWS), self.pivots.shape[1]
                    )
                )
                distances = -(rows @ self.pivots.T)
                top_k = np.argpartition(distances, self.n_nearest - 1, axis=1)[
                    :, : self.n_nearest
                ]
                order = np.take_along_axis(distances, top_k, axis=1).argsort(axis=1)
                pivot_ids[start : start + len(rows)] = np.take_along_axis(
                    top_k, order, axis=1
                )
                cosines[start : start + len(rows)] = -distances.min(axis=1)
            fits_width = vectors.value_lengths().to_numpy() <= self.pivots.shape[1]
            in_core = (
                fits_width
                & (pivot_ids[:, 0] < self.n_crowds)
                & (cosines >= self.core_cosine)
            )
            pivots = as_list_array(
                pivot_ids.ravel(), np.full(len(vectors), self.n_nearest)
            )
            return pa.StructArray.from_arrays(
                [pivots, pa.array(in_core)], ["pivots", "in_core"]
            )

        return find_nearest_pivots(vector)

    def postings(self, indexed_df: DataFrame) -> DataFrame:
        """Return one row per vector and posting list, with ``skipped``: the vector's lowest pivot that the key skips.

        A pair's lowest shared pivots cannot be among a vector's highest pivot ids, so those are never used in a key.
        """
        entries = []
        for indices in combinations(
            range(self.n_nearest - self.min_shared + self.per_list), self.per_list
        ):
            key_pivots = [col("ascending")[idx].cast("bigint") for idx in indices]
            skipped_idx = next(
                (idx for idx in range(indices[-1]) if idx not in indices), None
            )
            pivot_set = reduce(lambda acc, pivot: acc * MAX_PIVOTS + pivot, key_pivots)
            skipped = lit(-1) if skipped_idx is None else col("ascending")[skipped_idx]
            entries.append(
                struct(pivot_set.alias("pivot_set"), skipped.alias("skipped"))
            )
        sorted_pivots_df = indexed_df.selectExpr(
            "*", "size(vector) AS width", "sort_array(pivots) AS ascending"
        )
        return sorted_pivots_df.select(
            "node", "in_core", "label", "width", inline(array(*entries))
        )


def group_near_vectors(
    embeddings: DataFrame, min_cosine: float = MIN_COSINE, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` (minimum id in its connected component) and ``kept``.

    Rows are linked if they have the same ``label`` and the double-precision cosine similarity of their ``embedding`` is
    at least ``min_cosine``. Rows with a null label, or a vector that is null, empty, zero or has a null or non-finite
    component, are never linked; nor are vectors of different lengths. Identical vectors are indexed once and always
    linked, regardless of id. A row with a null id is never ``kept``. Other columns are ignored. Empty input gives an
    empty result.
    """
    require_columns(embeddings.columns, ["vec_id", "embedding", "label"])
    if not 0 < min_cosine < 1 or block_rows < 1:
        raise InputError(
            "min_cosine must lie strictly between 0 and 1, and block_rows must be positive"
        )
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    vector = expr(
        f"if(label IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0), embedding, NULL)"
    )
    vectors_df = embeddings.select(
        col("vec_id").cast("bigint"), "label", vector.alias("vector")
    )
    by_vector = vectors_df.filter("vector IS NOT NULL").groupBy("label", "vector")
    counts_df = by_vector.agg(
        count("*").alias("n_copies"), F.min("vec_id").alias("least_id")
    )
    distinct_df = checkpoint_and_release(
        counts_df.withColumn("node", monotonically_increasing_id())
    )

    index = PivotIndex.fit(distinct_df, min_cosine, min_crowd=block_rows)
    with_pivots_df = distinct_df.withColumn("nearest", index.permutation(col("vector")))
    indexed_df = checkpoint_and_release(
        with_pivots_df.select(*distinct_df.columns, "nearest.*")
    )
    tile_links_df = _search_tiles(indexed_df, index, min_cosine, block_rows)
    links_df = checkpoint_and_release(
        tile_links_df.union(_links_within_cores(indexed_df))
        if index.n_crowds
        else tile_links_df
    )
    degrees_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components_df = connected_components(
        links_df.filter("node != other").select("node", "other").distinct()
    )
    linked_df = distinct_df.join(degrees_df.join(components_df, "node"), "node", "left")
    nodes_df = checkpoint_and_release(
        linked_df.withColumn("component", coalesce("component", "node"))
    )
    component_ids_df = checkpoint_and_release(
        nodes_df.groupBy("component").agg(F.min("least_id").alias("component_id"))
    )

    result_df = vectors_df.join(
        checkpoint_and_release(nodes_df.join(component_ids_df, "component")),
        ["label", "vector"],
        "left",
    )
    return result_df.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) + coalesce(n_copies - 1, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "vec_id IS NOT NULL AND vec_id = coalesce(component_id, vec_id) AS kept",
    )


def assign_tiles(
    indexed_df: DataFrame, index: PivotIndex, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return one row per vector and posting list ``tile`` in which it is verified, with the vector's ``block``.

    If a posting list has many core members, they are placed in separate blocks, which are never paired with each other.
    """
    postings_df = index.postings(indexed_df)
    list_stats_df = postings_df.groupBy(*_POSTING_LIST_KEY).agg(
        count("*").alias("size"),
        count_if("in_core").alias("n_in_core"),
        expr("min(skipped) >= 0 AND min(skipped) = max(skipped) AS share_lower_pivot"),
    )
    n_separated = f"if(n_in_core > {block_rows}, n_in_core, 0)"
    block_counts_df = list_stats_df.filter(
        "size > 1 AND size > n_in_core AND NOT share_lower_pivot"
    ).selectExpr(
        *_POSTING_LIST_KEY,
        f"ceil((size - {n_separated}) / {block_rows}) AS n",
        f"ceil({n_separated} / {block_rows}) AS n_apart",
    )
    assigned_df = postings_df.join(
        checkpoint_and_release(block_counts_df), list(_POSTING_LIST_KEY)
    ).selectExpr(
        "*",
        "if(in_core AND n_apart > 0, n + pmod(xxhash64(node), n_apart), pmod(xxhash64(node), n)) AS block",
        "explode(sequence(0, n - 1 + if(in_core, 0, n_apart))) AS partner",
    )
    return assigned_df.selectExpr(
        *_POSTING_LIST_KEY, "node", "block", "array_sort(array(block, partner)) AS tile"
    )


def _links_within_cores(indexed_df: DataFrame) -> DataFrame:
    """Return each core ``node`` with its ``n_links`` within the core, and the core's minimum node id as ``other``."""
    core_key = struct(
        "label", size("vector").alias("width"), col("pivots")[0].alias("pivot")
    ).alias("core")
    members_df = indexed_df.filter("in_core").select(core_key, "node", "n_copies")
    core_stats_df = members_df.groupBy("core").agg(
        count("*").alias("size"),
        F.sum("n_copies").alias("n_rows"),
        F.min("node").alias("other"),
    )
    linked_df = GroupFacts.of(core_stats_df.filter("size > 1"), "core", "size").attach(
        members_df
    )
    return linked_df.selectExpr("node", "n_rows - n_copies AS n_links", "other")


def _search_tiles(
    indexed_df: DataFrame, index: PivotIndex, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return one row per tile and linked ``node``, with its ``n_links`` and component representative (``other``) there.

    Pairs are never emitted, so near-duplicates cost matrix multiplications but produce few rows. Links within cores
    are excluded.
    """
    fields = ("node", "n_copies", "pivots", "in_core", "vector")
    member = struct(*fields, expr("block = tile[0] AS is_left"))
    members_df = assign_tiles(indexed_df, index, block_rows).join(
        indexed_df.select(*fields), "node"
    )
    tiles_df = (
        members_df.repartition(*_POSTING_LIST_KEY, "tile")
        .groupBy(*_POSTING_LIST_KEY, "tile")
        .agg(collect_list(member).alias("members"))
    )
    tile_inputs_df = tiles_df.selectExpr(
        "members",
        f"pivot_set % {MAX_PIVOTS} AS last",
        "tile[0] = tile[1] AS is_diagonal",
    )
    min_shared = index.min_shared
    per_list = index.per_list

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for tile, last_pivot, is_diagonal in zip(
                batch["members"], *[batch[n].to_pylist() for n in (1, 2)]
            ):
                is_left = tile.values.field("is_left").to_numpy(zero_copy_only=False)
                left = np.flatnonzero(is_left)
                right = np.flatnonzero(is_left == is_diagonal)
                n_shared, n_up_to_last = _count_shared_pivots(
                    as_matrix(tile.values.field("pivots")), left, right, last_pivot
                )
                in_core = tile.values.field("in_core").to_numpy(zero_copy_only=False)
                needs_check = ~np.outer(in_core[left], in_core[right])
                is_candidate = (
                    needs_check & (n_shared >= min_shared) & (n_up_to_last == per_list)
                )
                is_candidate = np.triu(is_candidate, 1) if is_diagonal else is_candidate
                if is_candidate.any():
                    vectors = _normalize_rows(as_matrix(tile.values.field("vector")))
                    src, dst = np.nonzero(
                        is_candidate & (vectors[left] @ vectors[right].T >= min_cosine)
                    )
                    results.append(_summarise_links(tile.values, left[src], right[dst]))
            if results:
                yield pa.record_batch(
                    list(np.hstack(results)), names=["node", "n_links", "other"]
                )

    return tile_inputs_df.mapInArrow(
        verify_candidates, "node bigint, n_links bigint, other bigint"
    )


def _find_dense_centroids(
    sample: np.ndarray, min_cosine: float, min_neighbours: float
) -> np.ndarray:
    """Return the neighbourhood centroid of each sampled vector with at least ``min_neighbours`` links, largest first."""
    centroids, sizes = [], []
    for start in range(0, len(sample), _BATCH_ROWS):
        is_near = sample[start : start + _BATCH_ROWS] @ sample.T >= min_cosine
        cluster_masks = is_near[is_near.sum(axis=1) - 1 >= min_neighbours]
        centroids.append(_normalize_rows(cluster_masks @ sample))
        sizes.append(cluster_masks.sum(axis=1))
    return np.vstack(centroids)[np.argsort(-np.concatenate(sizes), kind="stable")]


def _count_shared_pivots(
    pivots: np.ndarray, left: np.ndarray, right: np.ndarray, last_pivot: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the pivots shared by each left/right pair, both in total and with ids up to ``last_pivot``."""
    pivot_ids, columns = np.unique(pivots, return_inverse=True)
    incidence = np.zeros((len(pivots), len(pivot_ids)), np.float32)
    np.put_along_axis(incidence, columns.reshape(pivots.shape), 1, axis=1)
    prefix = incidence[:, pivot_ids <= last_pivot]
    return incidence[left] @ incidence[right].T, prefix[left] @ prefix[right].T


def _summarise_links(
    members: pa.StructArray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    nodes = members.field("node").to_numpy()
    n_copies = members.field("n_copies").to_numpy()
    n_links = np.bincount(src, n_copies[dst], len(nodes)) + np.bincount(
        dst, n_copies[src], len(nodes)
    )
    roots = merge_labels(np.arange(len(nodes)), src, dst)
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    return np.stack([nodes, n_links.astype(np.int64), min_nodes[roots]])[:, n_links > 0]


def _pad_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert variable-length vectors to a matrix, truncating or zero-padding each row to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(vectors)), lengths)
    columns = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    matrix = np.zeros((len(vectors), width))
    in_bounds = columns < width
    matrix[rows[in_bounds], columns[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    return matrix


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    # Scale by the largest component first to avoid overflow when squaring extreme values.
    max_abs = np.abs(matrix).max(axis=1, keepdims=True).astype(np.float64)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
