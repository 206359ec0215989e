"""Exact distributed DBSCAN (Ester, Kriegel, Sander and Xu, 1996), implemented as a sequence of shuffles.

A row is *core* if it has enough neighbours, *border* if it only neighbours a core row, and *noise* otherwise.
Enumerating all neighbour pairs would be quadratic in dense regions, so those are handled first:

1. Count rows per bucket of a coarse grid. In dense buckets, deduplicate identical rows into one weighted point.
2. Sort only those points, so that nearby ones are adjacent. A point with enough neighbours in its own block is core.
3. Run an exact distance join for the unresolved points, which lie in sparse regions. A search stops early once the
   point is known to be core; otherwise it returns all neighbours, which also separates border from noise. The join
   shuffles quantized points to large regions, and rechecks ambiguous pairs using exact coordinates.
4. To assign clusters, link core points within each cell, then merge across cells using connected components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, expr, lit, xxhash64

from txnsentry.errors import InputError
from txnsentry.functions import sql
from txnsentry.kernels.blocks import as_matrix
from txnsentry.kernels.distances import pairs_within, limited_pairs_within_bounds
from txnsentry.kernels.linking import merge_labels
from txnsentry.kernels.rounding import quantize, dequantize
from txnsentry.operators.cells import (
    CELL,
    POINT,
    Cells,
    CellSizes,
    compare_in_rounds,
    compare_in_tiles,
)
from txnsentry.operators.components import connected_components
from txnsentry.operators.groups import GroupFacts, repartition_and_group, filter_by_keys
from txnsentry.operators.scaling import Scaling
from txnsentry.schema import ID, VECTOR, PREDICTION
from txnsentry.workspace import materialize

# Neighbourhood radius (eps, inclusive), and the number of neighbours a core row needs, counting itself (minPts).
RADIUS = 0.5
MIN_POINTS = 10

# Maximum points per side in one join task, about 120 MB of coordinates.
REGION_POINTS = 2**19

# Cap on the number of dense buckets, since their ids are broadcast. Smaller buckets fall back to the exact join.
_MAX_CROWDS = 1_000_000

# Maximum quantization error per point, as a fraction of the radius.
_ROUNDING_TOLERANCE = 1 / 256

_EDGE_SCHEMA = "node bigint, other bigint"


@dataclass(frozen=True)
class Dbscan:
    """DBSCAN over the features of ``scaling``. Rows must have finite features and unique ids."""

    scaling: Scaling
    radius: float = RADIUS
    min_points: int = MIN_POINTS
    sizes: CellSizes = CellSizes(region_points=REGION_POINTS)

    def __post_init__(self) -> None:
        if self.radius <= 0 or self.min_points < 1:
            raise InputError(
                f"radius and min_points must be positive: {self.radius}, {self.min_points}"
            )

    def flag(self, df: DataFrame) -> DataFrame:
        """Return ``txn_id``, ``point_kind`` and ``is_anomaly``, which is 1 for noise."""
        classified_df = self._judge(df, with_clusters=False)
        return classified_df.selectExpr(
            ID, "point_kind", f"int(point_kind = 'noise') AS {PREDICTION}"
        )

    def cluster(self, df: DataFrame) -> DataFrame:
        """Return ``txn_id``, ``point_kind`` and ``cluster_id``, which is null for noise.

        A cluster's id is the minimum id of its core rows. A border row gets the lowest neighbouring cluster id.
        """
        return self._judge(df, with_clusters=True)

    def _judge(self, df: DataFrame, with_clusters: bool) -> DataFrame:
        dense_df, sparse_df = self._split_by_crowding(df)
        deduped_points = dense_df.groupBy("crowd", VECTOR).agg(
            F.min(ID).alias(POINT), count("*").alias("weight")
        )
        sparse_points = sparse_df.selectExpr(
            f"{ID} AS {POINT}", VECTOR, "1L AS weight", "crowd", "false AS is_dense"
        )
        points = sparse_points.unionByName(self._settle_crowds(deduped_points))
        pairs = self._neighbours_of_undecided(points)
        core_points = (
            points.filter("is_dense").select(POINT).union(self._cores_among(pairs))
        )
        if with_clusters:
            core_points = self._link(
                materialize(
                    filter_by_keys(points, core_points, POINT).select(
                        POINT, VECTOR, "crowd"
                    )
                )
            )
        else:
            core_points = core_points.selectExpr(POINT, "bigint(NULL) AS cluster_id")

        core_neighbour_pairs = pairs.join(
            core_points.withColumnRenamed(POINT, "neighbour"), "neighbour"
        )
        members = (
            core_points.selectExpr(POINT, "cluster_id", "true AS is_core")
            .union(
                core_neighbour_pairs.selectExpr(POINT, "cluster_id", "false AS is_core")
            )
            .groupBy(POINT)
            .agg(
                expr("if(any(is_core), 'core', 'border') AS point_kind"),
                expr("min(cluster_id) AS cluster_id"),
            )
        )
        classified_df = points.join(materialize(members), POINT, "left").fillna(
            "noise", ["point_kind"]
        )
        result_columns = ["point_kind", "cluster_id"]
        unique_df = classified_df.filter("weight = 1").select(
            col(POINT).alias(ID), *result_columns
        )
        duplicate_lookup = GroupFacts.of(
            classified_df.filter("weight > 1").select(
                VECTOR, "weight", *result_columns
            ),
            VECTOR,
            "weight",
        )
        return unique_df.union(
            duplicate_lookup.attach(dense_df).select(ID, *result_columns)
        )

    def _split_by_crowding(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split scaled rows into (dense, sparse) by their grid bucket, ``crowd``, without shuffling coordinates."""
        # Offset the grid so that boundaries avoid zero and other round numbers, where values tend to cluster.
        grid_exprs = (
            f"floor({VECTOR}[{axis}] / {2 * self.radius} + 0.37)"
            for axis in range(len(self.scaling.features))
        )
        scaled_df = df.select(ID, self.scaling.vector().alias(VECTOR))
        bucketed_df = materialize(
            scaled_df.withColumn("crowd", xxhash64(expr(sql.chunked_array(grid_exprs))))
        )
        min_count = max(self.min_points, bucketed_df.count() / _MAX_CROWDS)
        dense_buckets = broadcast(
            materialize(
                bucketed_df.groupBy("crowd")
                .count()
                .filter(col("count") >= min_count)
                .select("crowd")
            )
        )
        return bucketed_df.join(dense_buckets, "crowd", "left_semi"), bucketed_df.join(
            dense_buckets, "crowd", "left_anti"
        )

    def _cores_among(self, pairs: DataFrame) -> DataFrame:
        neighbour_counts = pairs.groupBy(POINT, "weight").agg(
            F.sum("neighbour_weight").alias("n_others")
        )
        return neighbour_counts.filter(
            f"weight + n_others >= {self.min_points}"
        ).select(POINT)

    def _settle_crowds(self, points: DataFrame) -> DataFrame:
        """Add ``is_dense``, true for points with enough neighbours in their own block to be core."""
        radius = self.radius
        min_points = self.min_points
        block_size = max(1, self.sizes.cell_points // 2)

        def flag_dense_points(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = as_matrix(batch[VECTOR])
                weights = batch["weight"].to_numpy()
                n_neighbours = np.zeros(len(batch))
                for start in range(0, len(batch), block_size):
                    block = vectors[start : start + block_size]
                    for query_idx, candidate_idx in pairs_within(block, block, radius):
                        n_neighbours[start : start + len(block)] += np.bincount(
                            query_idx, weights[start + candidate_idx], len(block)
                        )
                yield batch.append_column(
                    "is_dense", pa.array(n_neighbours >= min_points)
                )

        sorted_df = points.repartitionByRange("crowd", POINT).sortWithinPartitions(
            "crowd", POINT
        )
        return materialize(
            sorted_df.mapInArrow(
                flag_dense_points, points.withColumn("is_dense", lit(True)).schema
            )
        )

    def _neighbours_of_undecided(self, points: DataFrame) -> DataFrame:
        """Find each unresolved point's neighbours, excluding itself, stopping early once it has enough to be core."""
        neighbour_limit = self.min_points
        cell_points = self.sizes.cell_points
        region_sizes = self.sizes.for_regions(
            points.count() // points.sparkSession.sparkContext.defaultParallelism
        )
        origin = self._middle_of(points)
        tolerance = _ROUNDING_TOLERANCE * self.radius
        # Quantization can shift both points of a pair. The remaining margin covers floating-point error.
        inner_radius = self.radius - 2.001 * tolerance
        outer_radius = self.radius + 2.001 * tolerance

        @arrow_udf("binary")
        def quantize_vectors(vectors: pa.Array) -> pa.Array:
            return quantize(as_matrix(vectors), origin, tolerance)

        def find_tile_neighbours(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            query_ids = queries[POINT].to_numpy()
            candidate_ids = candidates[POINT].to_numpy()
            blocks = dequantize(queries["rounded"], origin), dequantize(
                candidates["rounded"], origin
            )
            query_idx, candidate_idx, is_certain = limited_pairs_within_bounds(
                *blocks, inner_radius, outer_radius, neighbour_limit, cell_points
            )
            is_distinct = query_ids[query_idx] != candidate_ids[candidate_idx]
            query_idx = query_idx[is_distinct]
            candidate_idx = candidate_idx[is_distinct]
            return pa.table(
                {
                    POINT: query_ids[query_idx],
                    "weight": queries["weight"].take(query_idx),
                    "neighbour": candidate_ids[candidate_idx],
                    "neighbour_weight": candidates["weight"].take(candidate_idx),
                    "is_sure": is_certain[is_distinct],
                }
            )

        # Two neighbours are both within half the radius of their midpoint, so both are assigned to its cell.
        cells = Cells.fit(points.filter("NOT is_dense"), region_sizes, self.radius / 2)
        search_df = points.selectExpr(
            POINT, VECTOR, "weight", "NOT is_dense AS is_query", "true AS is_candidate"
        )
        schema = f"{POINT} bigint, weight bigint, neighbour bigint, neighbour_weight bigint, is_sure boolean"
        assigned_df = cells.place(
            search_df.withColumn("rounded", quantize_vectors(VECTOR)),
            self.radius / 2,
            keep_features=False,
        )
        pairs = compare_in_rounds(
            assigned_df,
            find_tile_neighbours,
            schema,
            region_sizes,
            lambda matches: self._cores_among(matches.filter("is_sure")),
        )
        return self._truly_near(pairs, points)

    def _middle_of(self, points: DataFrame) -> np.ndarray:
        """Return the median of up to 1,000 sampled points. Offsets from it are small, so they quantize accurately."""
        sample = points.orderBy(xxhash64(POINT)).limit(1000).select(VECTOR).toArrow()
        return (
            np.median(as_matrix(sample[VECTOR]), axis=0)
            if len(sample)
            else np.zeros(len(self.scaling.features))
        )

    def _truly_near(self, pairs: DataFrame, points: DataFrame) -> DataFrame:
        """Return the pairs within the radius, rechecking ambiguous ones against their exact coordinates."""
        certain_pairs, ambiguous_pairs = (
            pairs.filter(condition).drop("is_sure")
            for condition in ("is_sure", "NOT is_sure")
        )
        if ambiguous_pairs.isEmpty():
            return certain_pairs
        endpoint_ids = ambiguous_pairs.selectExpr(
            f"explode(array({POINT}, neighbour)) AS {POINT}"
        )
        endpoints = materialize(
            filter_by_keys(points, endpoint_ids, POINT).select(POINT, VECTOR)
        )
        joined_df = ambiguous_pairs.join(endpoints.toDF(POINT, "one"), POINT).join(
            endpoints.toDF("neighbour", "other"), "neighbour"
        )
        squared_distance = "aggregate(zip_with(one, other, (x, y) -> (x - y) * (x - y)), 0D, (total, term) -> total + term)"
        verified_pairs = joined_df.filter(
            f"sqrt({squared_distance}) <= {sql.double(self.radius)}"
        ).select(*certain_pairs.columns)
        return materialize(certain_pairs.union(verified_pairs).distinct())

    def _link(self, core_points: DataFrame) -> DataFrame:
        """Return ``point`` and ``cluster_id`` for every core point."""
        radius = self.radius
        block_size = self.sizes.cell_points
        assigned_df = Cells.fit(core_points, self.sizes, radius / 2, "crowd").place(
            core_points.drop("crowd"), radius / 2
        )
        cell_counts = GroupFacts.of(
            assigned_df.groupBy(CELL).agg(count("*").alias("n_points")),
            CELL,
            "n_points",
        )
        assigned_df = cell_counts.attach(assigned_df)
        max_cell_size = 4 * block_size
        is_oversized = f"n_points > {max_cell_size}"

        # A normal cell is processed as one block. An oversized cell is hashed into blocks twice with different salts.
        # The two partitionings overlap throughout, so its dense part becomes one component in linear time.
        blocks = assigned_df.selectExpr(
            "*", f"explode(if({is_oversized}, array(1, 2), array(0))) AS deal"
        ).selectExpr(
            "*",
            f"if(deal = 0, 0, pmod(xxhash64(deal, {POINT}), n_points DIV {block_size})) AS block",
        )
        by_block = repartition_and_group(blocks, CELL, "deal", "block")
        labels = connected_components(
            by_block.applyInArrow(
                lambda block: _build_component_edges(block, block, radius), _EDGE_SCHEMA
            )
        )
        if cell_counts.largest > max_cell_size:
            missing_edges = self._links_missed_by_blocks(
                assigned_df.filter(is_oversized).drop("n_points"), labels
            )
            labels = connected_components(
                labels.union(missing_edges).toDF("node", "other")
            )
        return labels.toDF(POINT, "cluster_id")

    def _links_missed_by_blocks(
        self, oversized_cells_df: DataFrame, labels: DataFrame
    ) -> DataFrame:
        """Find missed edges. Each has an endpoint outside its cell's largest component, so query only those points."""
        labelled_df = materialize(
            oversized_cells_df.join(labels.withColumnRenamed("node", POINT), POINT)
        )
        largest_components = (
            labelled_df.groupBy(CELL, "component")
            .count()
            .groupBy(CELL)
            .agg(
                expr("max(struct(count, component)).component AS largest"),
                expr("sum(count) AS size"),
            )
        )
        search_df = (
            GroupFacts.of(largest_components, CELL, "size")
            .attach(labelled_df)
            .selectExpr(
                CELL,
                POINT,
                VECTOR,
                "component != largest AS is_query",
                "true AS is_candidate",
            )
        )
        return compare_in_tiles(
            search_df,
            partial(_build_component_edges, radius=self.radius),
            _EDGE_SCHEMA,
            self.sizes,
        )


def _build_component_edges(
    queries: pa.Table, candidates: pa.Table, radius: float
) -> pa.Table:
    """Return one edge per point, linking it to the minimum id of its connected component within the block."""
    ids, positions = np.unique(
        np.concatenate([queries[POINT], candidates[POINT]]), return_inverse=True
    )
    labels = np.arange(len(ids))
    for query_idx, candidate_idx in pairs_within(
        as_matrix(queries[VECTOR]), as_matrix(candidates[VECTOR]), radius
    ):
        labels = merge_labels(
            labels, positions[query_idx], positions[len(queries) + candidate_idx]
        )
    return pa.table({"node": ids, "other": ids[labels]})
