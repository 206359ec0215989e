"""Spatial partitioning for distance joins, which need nearby points colocated in the same task.

Space is partitioned into cells of about a thousand points. Each point is replicated to every cell within its search
radius and compared only there. Cells that cannot be split small enough are divided into tiles to bound task input.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    row_number,
    xxhash64,
)

from txnsentry.functions.draws import uniform
from txnsentry.kernels.blocks import as_list_array, as_matrix
from txnsentry.kernels.split_tree import SplitTree
from txnsentry.operators.groups import GroupFacts, repartition_and_group
from txnsentry.schema import MODEL_SEED, VECTOR
from txnsentry.workspace import materialize

POINT = "point"
CELL = "cell"

_SAMPLE_PER_CELL = 128

# For large cells, 128 sampled points per cell are too few to choose good splits.
_MIN_SAMPLE_FRACTION = 1 / 128


@dataclass(frozen=True)
class CellSizes:
    """Partition size settings. They control how work is distributed and do not affect results.

    ``cell_points`` is the target cell size, ``tile_points`` bounds each side of a task's comparison, and
    ``sample_points`` bounds the sample used to fit the splits. ``region_points``, if set, is the per-side limit for
    tasks that partition their points into cells locally instead of comparing all pairs.
    """

    cell_points: int = 1024
    tile_points: int = 16384
    sample_points: int = 131072
    region_points: int | None = None

    def for_regions(self, points_per_core: int) -> "CellSizes":
        """Return sizes for a join whose tasks subpartition locally. Fewer splits up front reduce shuffle replication."""
        max_points = self.region_points or self.tile_points
        target_points = min(max_points // 2, max(self.tile_points, points_per_core))
        return replace(self, cell_points=max(1, target_points), tile_points=max_points)


@dataclass(frozen=True)
class Cells:
    """Spatial partitioner for a table of ``point`` and ``features``. Without a tree, all points share one cell."""

    tree: SplitTree | None

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        sizes: CellSizes,
        radius: float | None = None,
        group_column: str | None = None,
    ) -> "Cells":
        """Fit the split tree on a bounded sample.

        Points with the same value of ``group_column`` are too close to separate. The sample is capped per group so
        that one very large group cannot dominate the choice of splits.
        """
        n_points = points.count()
        if n_points <= sizes.cell_points:
            return cls(None)
        fraction = min(
            1.0,
            max(_SAMPLE_PER_CELL / sizes.cell_points, _MIN_SAMPLE_FRACTION),
            sizes.sample_points / n_points,
        )
        sampled_df = points.withColumn(
            "draw", uniform(POINT, seed=MODEL_SEED, purpose="cells")
        ).filter(col("draw") < fraction)
        if group_column:
            rank = row_number().over(
                Window.partitionBy(group_column).orderBy(xxhash64(POINT))
            )
            sampled_df = sampled_df.withColumn("place", rank).filter(
                col("place") <= max(1, int(fraction * sizes.cell_points / 4))
            )
        sample = sampled_df.select("draw", VECTOR).toArrow().sort_by("draw")
        if not sample.num_rows:
            return cls(None)
        return cls(
            SplitTree.grow(
                as_matrix(sample[VECTOR]),
                len(sample) / fraction,
                sizes.cell_points,
                radius,
            )
        )

    def place(
        self,
        points: DataFrame,
        radius: Column | float | None = None,
        keep_features: bool = True,
    ) -> DataFrame:
        """Assign each row to every ``cell`` within ``radius``, or only to its containing cell if no radius is given.

        The assignments are materialized, so drop ``features`` unless they are needed downstream.
        """
        tree = self.tree
        columns_to_drop = [] if keep_features else [VECTOR]
        if tree is None:
            # A plain literal would be constant-folded into joins on the cell, leaving them without a join key.
            return points.withColumn(CELL, expr("explode(array(1L))")).drop(
                *columns_to_drop
            )

        @arrow_udf("array<bigint>")
        def find_cells(vectors: pa.Array, radii: pa.Array) -> pa.Array:
            return as_list_array(*tree.cells(as_matrix(vectors), radii.to_numpy()))

        cells = find_cells(VECTOR, lit(-1 if radius is None else radius).cast("double"))
        assignments = materialize(points.withColumn(CELL, cells).drop(*columns_to_drop))
        return assignments.withColumn(CELL, explode(CELL))


def compare_in_tiles(
    assignments: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    sizes: CellSizes,
) -> DataFrame:
    """Call ``compare(queries, candidates)`` so that each query-candidate pair in a cell is compared exactly once.

    The ``is_query`` and ``is_candidate`` flags give each row's roles. Both sides of a cell are hash-partitioned into
    blocks of bounded size, and a tile pairs one block from each side; a typical cell is a single tile.
    """
    return _compare_blocks(
        _block_counts(assignments, sizes).attach(assignments), compare, schema
    )


def compare_in_rounds(
    assignments: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    sizes: CellSizes,
    select_completed: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compare like ``compare_in_tiles``, with early stopping per query, and return distinct, materialized results.

    An oversized cell's candidate blocks are processed in rounds of 1, 2, 4 and so on. Given the results so far,
    ``select_completed`` returns each query ``point`` that can skip later rounds. Without oversized cells, one round runs.
    """
    block_counts = _block_counts(assignments, sizes)
    round_df = block_counts.attach(assignments)
    results = None
    first_block = 0
    while True:
        is_round_candidate = expr(
            f"is_candidate AND pmod(xxhash64({POINT}), n_down) BETWEEN {first_block} AND {2 * first_block}"
        )
        round_results = _compare_blocks(
            round_df.withColumn("is_candidate", is_round_candidate),
            compare,
            schema,
            range(first_block, 2 * first_block + 1),
        )
        results = materialize(
            (
                round_results if results is None else results.union(round_results)
            ).distinct()
        )
        first_block = 2 * first_block + 1
        if first_block * sizes.tile_points >= block_counts.largest:
            return results
        completed = select_completed(results).select(
            POINT, lit(True).alias("is_retired")
        )
        oversized_df = (
            block_counts.attach(assignments)
            .filter(f"n_down > {first_block}")
            .select(*assignments.columns)
            .join(completed, POINT, "left")
        )
        updated_df = oversized_df.withColumn(
            "is_query", expr("is_query AND is_retired IS NULL")
        ).drop("is_retired")
        remaining = materialize(updated_df)
        round_df = _block_counts(remaining, sizes).attach(remaining)


def _block_counts(assignments: DataFrame, sizes: CellSizes) -> GroupFacts:
    """Compute the number of query and candidate blocks for each cell that has both queries and candidates."""
    counts = assignments.groupBy(CELL).agg(
        expr("count(*) AS n_rows"),
        expr(f"ceil(count_if(is_query) / {sizes.tile_points}) AS n_across"),
        expr(f"ceil(count_if(is_candidate) / {sizes.tile_points}) AS n_down"),
    )
    return GroupFacts.of(counts.filter("n_across > 0 AND n_down > 0"), CELL, "n_rows")


def _compare_blocks(
    with_block_counts: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    candidate_range: range = range(2**31),
) -> DataFrame:
    """Compare every query block with the candidate blocks whose indices are in ``candidate_range``."""
    query_block = f"pmod(xxhash64({POINT}), n_across)"
    candidate_block = f"pmod(xxhash64({POINT}), n_down)"
    first_tile = f"{query_block} * n_down + {candidate_range.start}"
    last_tile = f"{query_block} * n_down + least(n_down, {candidate_range.stop}) - 1"
    query_tiles = f"if(is_query, sequence({first_tile}, {last_tile}), array())"
    candidate_tiles = f"if(is_candidate, sequence({candidate_block}, n_across * n_down - 1, n_down), array())"
    tiled = with_block_counts.withColumn(
        "tile", expr(f"explode(array_union({query_tiles}, {candidate_tiles}))")
    ).withColumns(
        {
            "is_query": expr(f"is_query AND tile DIV n_down = {query_block}"),
            "is_candidate": expr(f"is_candidate AND tile % n_down = {candidate_block}"),
        }
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        queries = tile.filter(tile["is_query"])
        candidates = tile.filter(tile["is_candidate"])
        return (
            compare(queries, candidates)
            if len(queries) and len(candidates)
            else pa.table({})
        )

    return repartition_and_group(
        tiled.drop("n_rows", "n_across", "n_down"), CELL, "tile"
    ).applyInArrow(compare_tile, schema)
