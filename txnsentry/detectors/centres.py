"""Detect outliers by distance to the nearest centroid, using k-means or predefined centroids."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, expr

from txnsentry.errors import InputError
from txnsentry.functions import sql
from txnsentry.functions.vectors import squared_distance, vector
from txnsentry.operators.cleaning import filter_labelled
from txnsentry.operators.frames import (
    cached,
    repartition_for_fit,
    create_small_df,
    with_columns_evaluated_once,
)
from txnsentry.operators.profiling import describe_by_group, histogram_by_group
from txnsentry.operators.quantiles import compute_column_quantiles
from txnsentry.schema import FRAUD, ID, LABEL, LEGIT, MEASURES, MODEL_SEED, PREDICTION

CLUSTER = "cluster_id"
DISTANCE = "distance"

# Rows at or above this distance quantile are flagged as outliers.
OUTLIER_QUANTILE = 0.99


@dataclass(frozen=True)
class Centres:
    """Centroids in the space of ``features``, indexed by cluster ID. ``None`` marks a missing centroid."""

    features: tuple[str, ...]
    points: tuple[tuple[float, ...] | None, ...]

    @classmethod
    def fit_kmeans(
        cls,
        df: DataFrame,
        features: Sequence[str] = MEASURES,
        k: int = 2,
        max_iterations: int = 20,
        seed: int = MODEL_SEED,
    ) -> "Centres":
        """Fit k-means centroids, sorted ascending by the first feature. Rows must have finite values and unique IDs."""
        n_rows = df.count()
        if not n_rows:
            raise InputError("k-means needs at least one finite row")
        repartitioned_df = repartition_for_fit(df, n_rows, ID)
        with cached(
            repartitioned_df.select(array_to_vector(vector(features)).alias("features"))
        ) as features_df:
            model = KMeans(k=k, maxIter=max_iterations, seed=seed).fit(features_df)
        return cls(
            tuple(features),
            tuple(
                sorted(tuple(centroid.tolist()) for centroid in model.clusterCenters())
            ),
        )

    @classmethod
    def class_means(
        cls, df: DataFrame, features: Sequence[str] = MEASURES
    ) -> "Centres":
        """Compute per-class mean centroids: index 0 for legitimate rows and index 1 for fraud rows."""
        mean_expr = expr(sql.array(f"avg({sql.name(feature)})" for feature in features))
        means = {
            label: tuple(centroid)
            for label, centroid in filter_labelled(df)
            .groupBy(LABEL)
            .agg(mean_expr)
            .collect()
        }
        return cls(tuple(features), (means.get(LEGIT), means.get(FRAUD)))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the squared distance to each centroid, their minimum, and the nearest ``cluster_id`` (lowest on ties)."""
        distance_columns = {
            f"{DISTANCE}_{cluster_id}": (
                squared_distance(self.features, centroid)
                if centroid
                else expr(sql.NULL_DOUBLE)
            )
            for cluster_id, centroid in enumerate(self.points)
        }
        nearest_cluster_sql = (
            f"int(array_position({sql.array(distance_columns)}, {DISTANCE}) - 1)"
        )
        distances_df = with_columns_evaluated_once(df, distance_columns).withColumn(
            DISTANCE, array_min(array(*distance_columns))
        )
        return distances_df.withColumn(CLUSTER, expr(nearest_cluster_sql))

    def flag(
        self,
        df: DataFrame,
        quantile: float = OUTLIER_QUANTILE,
        relative_error: float = 0.0,
    ) -> DataFrame:
        """Assign clusters and set ``is_anomaly`` where distance >= ``threshold``, the distance quantile over ``df``."""
        assigned_df = self.assign(df)
        [threshold] = compute_column_quantiles(
            assigned_df, [DISTANCE], [quantile], relative_error
        )[DISTANCE].values
        with_threshold_df = assigned_df.withColumn(
            "threshold", expr(sql.double(threshold))
        )
        return with_threshold_df.withColumn(
            PREDICTION, expr(f"int({DISTANCE} >= threshold)")
        )

    def describe(self, df: DataFrame) -> DataFrame:
        """Return the centroid coordinate and summary statistics for each feature of each non-empty cluster."""
        rows = [
            (cluster_id, feature, value)
            for cluster_id, centroid in enumerate(self.points)
            for feature, value in zip(self.features, centroid or ())
        ]
        centroids_df = create_small_df(
            df.sparkSession, rows, f"{CLUSTER} int, column_name string, centre double"
        )
        summary_df = describe_by_group(
            self.assign(df), self.features, CLUSTER, range(len(self.points))
        )
        non_empty_df = summary_df.withColumnRenamed("n_values", "n_rows").filter(
            "n_rows > 0"
        )
        return centroids_df.join(non_empty_df, [CLUSTER, "column_name"])

    def distance_histogram(self, df: DataFrame) -> DataFrame:
        """Return a histogram of squared distances to the centroid for each cluster."""
        return histogram_by_group(self.assign(df), DISTANCE, CLUSTER)
