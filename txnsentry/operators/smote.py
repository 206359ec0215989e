"""Synthetic minority oversampling (Chawla, Bowyer, Hall and Kegelmeyer, 2002)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from txnsentry.functions import sql
from txnsentry.functions.draws import uniform_int, uniform
from txnsentry.operators.cells import POINT
from txnsentry.operators.cleaning import keep_class, filter_finite, filter_labelled
from txnsentry.operators.frames import estimate_task_count
from txnsentry.operators.groups import MAX_BROADCAST_GROUPS, with_row_index
from txnsentry.operators.neighbours import N_NEIGHBOURS, as_points, find_neighbour_pairs
from txnsentry.operators.sampling import ClassCounts
from txnsentry.schema import FRAUD, ID, LABEL, MEASURES, SAMPLING_SEED, VECTOR

SYNTHETIC = "is_synthetic"


def smote(
    df: DataFrame,
    columns: Sequence[str] = MEASURES,
    k: int = N_NEIGHBOURS,
    slack: float = 0.0,
    seed: int = SAMPLING_SEED,
) -> DataFrame:
    """Return the finite, labelled rows of ``df`` plus enough synthetic fraud rows to balance the classes exactly.

    Each synthetic row is interpolated at fraction ``gap`` from a random fraud row (``base_id``) to one of its ``k``
    nearest fraud neighbours (``neighbour_id``). Synthetic IDs start after the maximum ID in ``df``. No rows are
    added if there are fewer than two fraud rows. ``slack`` allows approximate neighbours, as in
    ``find_nearest_neighbours``.
    """
    valid_df = filter_labelled(filter_finite(df, columns))
    original_df = valid_df.selectExpr(
        ID,
        f"false AS {SYNTHETIC}",
        "bigint(NULL) AS base_id",
        "bigint(NULL) AS neighbour_id",
        "double(NULL) AS gap",
        *map(sql.name, columns),
        f"int({LABEL}) AS {LABEL}",
    )
    counts = ClassCounts.of(valid_df)
    if counts.n_fraud < 2 or not counts.deficit:
        return original_df

    fraud_df = as_points(keep_class(valid_df, FRAUD), columns)
    pairs_df = find_neighbour_pairs(fraud_df, k, slack).join(
        with_row_index(fraud_df, [POINT], "base_no"), POINT
    )
    if counts.n_fraud * k <= MAX_BROADCAST_GROUPS:
        pairs_df = broadcast(pairs_df)

    # Sampling is uniform, which avoids skew: above the broadcast limit, rows spread over at least that many join keys.
    spark = df.sparkSession
    samples_df = spark.range(
        counts.deficit, numPartitions=estimate_task_count(spark, counts.deficit)
    ).select(
        (col("id") + df.agg(F.max(ID)).first()[0] + 1).alias(ID),
        uniform_int(counts.n_fraud, "id", seed=seed, purpose="base").alias("base_no"),
        (
            uniform_int(
                min(k, counts.n_fraud - 1), "id", seed=seed, purpose="neighbour"
            )
            + 1
        )
        .cast("int")
        .alias("place"),
        uniform("id", seed=seed, purpose="gap").alias("gap"),
    )
    interpolation_exprs = [
        f"{VECTOR}[{i}] + gap * (neighbour_features[{i}] - {VECTOR}[{i}]) AS {sql.name(column)}"
        for i, column in enumerate(columns)
    ]
    synthetic_df = samples_df.join(pairs_df, ["base_no", "place"]).selectExpr(
        ID,
        f"true AS {SYNTHETIC}",
        f"{POINT} AS base_id",
        "neighbour_id",
        "gap",
        *interpolation_exprs,
        f"{FRAUD} AS {LABEL}",
    )
    return original_df.unionByName(synthetic_df)
