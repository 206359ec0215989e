"""K-nearest-neighbour search that uses spatial partitioning to avoid comparing all pairs.

Each query point searches its own cell first. The distance to the k-th neighbour found there sets the search radius,
and only other cells within that radius are searched next. For most points there are none.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, row_number

from txnsentry.errors import InputError
from txnsentry.functions.vectors import vector
from txnsentry.kernels.blocks import as_matrix, rank_within_groups
from txnsentry.kernels.distances import nearest
from txnsentry.operators.cells import CELL, POINT, Cells, CellSizes, compare_in_tiles
from txnsentry.schema import ID, MEASURES, VECTOR
from txnsentry.workspace import materialize

N_NEIGHBOURS = 5

_PAIR_SCHEMA = f"{POINT} bigint, neighbour_id bigint, distance double, neighbour_features array<double>"


def find_nearest_neighbours(
    df: DataFrame,
    columns: Sequence[str] = MEASURES,
    k: int = N_NEIGHBOURS,
    slack: float = 0.0,
    sizes: CellSizes = CellSizes(),
) -> DataFrame:
    """Return each row's neighbours as ``txn_id``, ``place`` (rank), ``neighbour_id`` and Euclidean ``distance``.

    Rows must have finite values and unique ids. Ties are broken by the smaller id. The search is exact unless
    ``slack`` is positive, in which case fewer cells are searched and the distance at each rank is at most
    ``1 + slack`` times the true distance (Arya and Mount, 1993).
    """
    points_df = as_points(df, columns)
    return find_neighbour_pairs(points_df, k, slack, sizes).select(
        col(POINT).alias(ID), "place", "neighbour_id", "distance"
    )


def as_points(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the id as ``point`` and the columns as ``features``, materialized because the search rereads them."""
    return materialize(df.select(col(ID).alias(POINT), vector(columns).alias(VECTOR)))


def find_neighbour_pairs(
    points_df: DataFrame, k: int, slack: float = 0.0, sizes: CellSizes = CellSizes()
) -> DataFrame:
    """Run the ``find_nearest_neighbours`` search on ``as_points`` output, also returning ``neighbour_features``."""
    if k < 1 or slack < 0:
        raise InputError(
            f"k must be positive and the slack not negative: k={k}, slack={slack}"
        )
    # Ties are broken by the smaller id, so only the first k + 1 rows with identical features can be neighbours.
    duplicate_rank = row_number().over(Window.partitionBy(VECTOR).orderBy(POINT))
    candidates_df = materialize(
        points_df.withColumn("place", duplicate_rank)
        .filter(col("place") <= k + 1)
        .drop("place")
    )
    cells = Cells.fit(candidates_df, sizes)
    assigned_df = cells.place(
        _with_search_role(points_df, is_query=True).unionByName(
            _with_search_role(candidates_df, is_query=False)
        )
    )
    same_cell_pairs_df = _keep_k_nearest(_search_tiles(assigned_df, k, sizes), k)
    if cells.tree is None:
        return same_cell_pairs_df

    same_cell_pairs_df = materialize(same_cell_pairs_df)
    radius_df = same_cell_pairs_df.filter(col("place") == k).select(
        POINT, (col("distance") / (1 + slack)).alias("reach")
    )
    queries_df = (
        assigned_df.filter("is_query")
        .withColumnRenamed(CELL, "home")
        .join(radius_df, POINT, "left")
    )
    cross_cell_queries_df = (
        cells.place(queries_df, coalesce("reach", lit(np.inf)))
        .filter(f"{CELL} != home")
        .drop("home", "reach")
    )
    cross_cell_pairs_df = _search_tiles(
        cross_cell_queries_df.unionByName(assigned_df.filter("is_candidate")), k, sizes
    )
    return _keep_k_nearest(
        same_cell_pairs_df.drop("place").unionByName(cross_cell_pairs_df), k
    )


def _with_search_role(points_df: DataFrame, is_query: bool) -> DataFrame:
    return points_df.withColumns(
        {"is_query": lit(is_query), "is_candidate": lit(not is_query)}
    )


def _search_tiles(assigned_df: DataFrame, k: int, sizes: CellSizes) -> DataFrame:
    def find_nearest_in_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        query_ids = queries[POINT].to_numpy()
        candidate_ids = candidates[POINT].to_numpy()
        query_indices, candidate_indices, distances = nearest(
            as_matrix(queries[VECTOR]), as_matrix(candidates[VECTOR]), k + 1
        )
        order = np.lexsort((candidate_ids[candidate_indices], distances, query_indices))
        order = order[
            query_ids[query_indices[order]] != candidate_ids[candidate_indices[order]]
        ]
        order = order[rank_within_groups(query_indices[order]) < k]
        return pa.table(
            {
                POINT: query_ids[query_indices[order]],
                "neighbour_id": candidate_ids[candidate_indices[order]],
                "distance": distances[order],
                "neighbour_features": candidates[VECTOR]
                .take(candidate_indices[order])
                .cast(pa.list_(pa.float64())),
            }
        )

    return compare_in_tiles(assigned_df, find_nearest_in_tile, _PAIR_SCHEMA, sizes)


def _keep_k_nearest(pairs_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(POINT).orderBy("distance", "neighbour_id")
    )
    return pairs_df.withColumn("place", rank).filter(col("place") <= k)
