"""Per-group operations that are robust to data skew."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from txnsentry.functions import sql
from txnsentry.operators.frames import create_small_df
from txnsentry.schema import ID
from txnsentry.workspace import materialize

# Maximum number of groups to broadcast. At this limit the widest statistics (batch feature ranges) take about 25 MB.
MAX_BROADCAST_GROUPS = 50_000

# Number of copies of a single row that a task generates at a time.
COPIES_PER_BLOCK = 50_000

# Maximum size of the broadcast key bitmap, in 64-bit words.
_BITMAP_WORDS = 2**19


@dataclass(frozen=True)
class GroupFacts:
    """Statistics with one row per group, prepared for a skew-resistant join back to the input rows.

    With at most ``max_broadcast`` groups, all statistics are broadcast. Otherwise only the hot keys are: those with
    more than 1 / ``max_broadcast`` of all rows, of which there are always fewer than ``max_broadcast``. The
    remaining groups use a shuffle join, and none is large enough to overload a task.
    """

    key: str
    to_broadcast: DataFrame
    to_shuffle: DataFrame | None
    largest: int
    n_rows: int

    @classmethod
    def of(
        cls,
        stats_df: DataFrame,
        key: str,
        count_column: str,
        expect_few: bool = False,
        max_broadcast: int = MAX_BROADCAST_GROUPS,
    ) -> "GroupFacts":
        """Evaluate the statistics. ``count_column`` holds each group's row count, used for ``largest`` and ``n_rows``.

        ``expect_few`` skips a checkpoint, but evaluates the statistics twice if they exceed ``max_broadcast`` groups.
        """
        stats_df = stats_df if expect_few else materialize(stats_df)
        head_table = stats_df.limit(max_broadcast + 1).toArrow()
        if head_table.num_rows <= max_broadcast:
            local_df = stats_df.sparkSession.createDataFrame(
                head_table, stats_df.schema
            )
            group_sizes = head_table[count_column].to_pylist()
            return cls(
                key, local_df, None, max(group_sizes, default=0), sum(group_sizes)
            )
        stats_df = materialize(stats_df) if expect_few else stats_df
        n_rows, max_group_size = stats_df.agg(
            F.sum(count_column), F.max(count_column)
        ).first()
        is_hot_key = col(count_column) > n_rows / max_broadcast
        return cls(
            key,
            stats_df.filter(is_hot_key),
            stats_df.filter(~is_hot_key),
            max_group_size,
            n_rows,
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Join each row to its group's statistics, dropping rows with no match."""
        joined_df = df.join(broadcast(self.to_broadcast), self.key)
        if self.to_shuffle is None:
            return joined_df
        unmatched_df = df.join(
            broadcast(self.to_broadcast.select(self.key)), self.key, "left_anti"
        )
        return joined_df.unionByName(unmatched_df.join(self.to_shuffle, self.key))


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``. A bounded-size bitmap drops most other rows before the shuffle."""
    word_index = pmod(xxhash64(key), _BITMAP_WORDS)
    bit_mask = expr(f"shiftleft(1L, pmod(hash({sql.name(key)}), 64))")
    distinct_keys_df = materialize(keys_df.select(key).distinct())
    bitmap_df = distinct_keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    candidates_df = df.withColumn("_word", word_index).join(
        broadcast(bitmap_df), "_word"
    )
    # Use an inner join because Catalyst would push a semi-join below the bitmap filter.
    return (
        candidates_df.filter(col("_bits").bitwiseAND(bit_mask) != 0)
        .join(distinct_keys_df, key)
        .select(*df.columns)
    )


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Repartition and group by a key and its salt, so that the subgroups are spread across tasks.

    A plain ``groupBy`` would skip the shuffle if an upstream join had already partitioned the rows by the key alone.
    """
    return df.repartition(*keys).groupBy(*keys)


def with_row_index(
    df: DataFrame, order_by: Sequence[str], output_column: str = "ordinal"
) -> DataFrame:
    """Add a consecutive 0-based row index in the given order, without moving all rows to a single partition.

    The data is range-partitioned, sorted and materialized. A row's index is its position within its partition plus
    the row count of all preceding partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_columns = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(position_columns))
    offsets, n_preceding = [], 0
    for partition_id, min_id, n_rows in sorted(
        indexed_df.groupBy("_range").agg(F.min("_place"), count("*")).collect()
    ):
        offsets.append((partition_id, n_preceding - min_id))
        n_preceding += n_rows
    joined_df = indexed_df.join(
        broadcast(
            create_small_df(df.sparkSession, offsets, "_range int, _shift bigint")
        ),
        "_range",
    )
    return joined_df.withColumn(output_column, expr("_place + _shift")).drop(
        "_range", "_place", "_shift"
    )


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``txn_id`` to each row. The result is materialized so that ids are stable across task retries."""
    return materialize(df.withColumn(ID, monotonically_increasing_id()))


def repeat_rows(
    df: DataFrame,
    count_column: str,
    copy_number_column: str,
    spread_over: Sequence[str] = (),
    block_size: int = COPIES_PER_BLOCK,
) -> DataFrame:
    """Replicate each row the number of times given in ``count_column``, numbering the copies from 1.

    If a single row can have a very large count, set ``spread_over`` to columns that uniquely identify a row.
    Copies beyond the row's first block are then generated across multiple tasks.
    """
    n_copies = f"bigint({sql.name(count_column)})"
    blocks_df = df.filter(f"{n_copies} > 0").withColumn("_start", expr("bigint(1)"))
    if not spread_over:
        return blocks_df.withColumn(
            copy_number_column, expr(f"explode(sequence(_start, {n_copies}))")
        ).drop("_start", count_column)
    extra_blocks_df = df.filter(f"{n_copies} > {block_size}").withColumn(
        "_start",
        expr(f"explode(sequence(bigint({block_size + 1}), {n_copies}, {block_size}))"),
    )
    n_tasks = df.sparkSession.sparkContext.defaultParallelism
    blocks_df = blocks_df.unionByName(
        extra_blocks_df.repartition(n_tasks, *spread_over, "_start")
    )
    copy_number_expr = (
        f"explode(sequence(_start, least(_start + {block_size - 1}, {n_copies})))"
    )
    return blocks_df.withColumn(copy_number_column, expr(copy_number_expr)).drop(
        "_start", count_column
    )


def with_value_ranges(
    distinct_values_df: DataFrame, by: Sequence[str], value_column: str
) -> DataFrame:
    """Add ``value_range``, a range partition id that increases with the value within each group.

    Each range fits in one task, so running totals can be computed per range for groups of any size. Range
    boundaries are resampled on every evaluation, so use the result only once or materialize it.
    """
    return distinct_values_df.repartitionByRange(*by, value_column).withColumn(
        "value_range", spark_partition_id()
    )


def quantile_per_group(
    df: DataFrame, key: str, value_column: str, probability: float, output_column: str
) -> DataFrame:
    """Compute each group's row count (``n_values``) and the exact interpolated quantile of ``value_column``.

    There is no limit on the number of groups or their size.
    """
    counts_df = df.groupBy(key, value_column).agg(count("*").alias("size"))
    partitioned_df = materialize(with_value_ranges(counts_df, [key], value_column))
    group_window = Window.partitionBy(key)
    offsets_df = (
        partitioned_df.groupBy(key, "value_range")
        .agg(F.sum("size").alias("size"))
        .select(
            key,
            "value_range",
            (
                F.sum("size").over(group_window.orderBy("value_range")) - col("size")
            ).alias("n_earlier"),
            F.sum("size").over(group_window).alias("n_values"),
        )
    )
    range_window = Window.partitionBy(key, "value_range").orderBy(value_column)
    cumulative_df = partitioned_df.join(offsets_df, [key, "value_range"]).withColumn(
        "n_through", col("n_earlier") + F.sum("size").over(range_window)
    )

    # Compute the 0-based position, probability * (n - 1), with integer arithmetic to avoid floating-point error.
    numerator, denominator = Fraction(str(probability)).as_integer_ratio()
    scaled_position = f"(cast(n_values - 1 AS decimal(20)) * {numerator})"
    quoted_column = sql.name(value_column)
    bounds_df = cumulative_df.groupBy(key, "n_values").agg(
        expr(
            f"min(if(n_through > {scaled_position} DIV {denominator}, {quoted_column}, NULL)) AS below"
        ),
        expr(
            f"min(if(n_through > {scaled_position} DIV {denominator} + 1, {quoted_column}, NULL)) AS above"
        ),
    )
    interpolation_expr = f"below + double({scaled_position} % {denominator}) / {denominator} * (coalesce(above, below) - below)"
    return bounds_df.select(
        key, "n_values", expr(interpolation_expr).alias(output_column)
    )
