"""Queries for the unsupervised detectors: centroid distance, isolation forests and DBSCAN."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnsentry.detectors.adaptive import flag_per_batch
from txnsentry.detectors.centres import CLUSTER, DISTANCE, Centres
from txnsentry.detectors.dbscan import Dbscan
from txnsentry.detectors.isolation import IsolationForest
from txnsentry.jobs import drift, studies
from txnsentry.operators.cleaning import filter_finite, keep_trainable
from txnsentry.operators.quantiles import build_quantile_table
from txnsentry.operators.scaling import ScaledBatches, Scaling
from txnsentry.operators.training import TrainingSet
from txnsentry.plans import sql_parts as part
from txnsentry.schema import (
    BATCH,
    FEATURES,
    ID,
    LABEL,
    MEASURES,
    SCORE,
    PREDICTION,
    MONITORED_COLUMNS,
)
from txnsentry.sources.tables import read_feed, read_history
from txnsentry.workspace import new_scratch_path


def centroid_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each historical transaction's squared distance to both class centroids and flag the farthest 1%."""
    history_df = keep_trainable(read_history(spark, data_dir))
    flagged_df = Centres.class_means(history_df).flag(history_df)
    return flagged_df.select(
        ID,
        "distance_0",
        "distance_1",
        DISTANCE,
        col(CLUSTER).alias("nearest"),
        PREDICTION,
    )


CENTROID_DISTANCES_SQL = f"""
    WITH kept AS (SELECT * FROM {part.FINITE_HISTORY} WHERE {part.IS_LABELLED}),
    centres AS (SELECT class_label AS centre, {part.format_per_column("avg({c}) AS {c}", MEASURES)} FROM kept GROUP BY 1),
    gaps AS (SELECT txn_id, centre, {part.squared_distance(MEASURES)} AS gap FROM kept a, centres b),
    measured AS (
        SELECT txn_id, min(gap) FILTER (WHERE centre = 0) AS distance_0,
               min(gap) FILTER (WHERE centre = 1) AS distance_1,
               min(gap) AS distance, first(centre ORDER BY gap, centre) AS nearest
        FROM gaps GROUP BY txn_id)
    SELECT *, (100 * count(*) OVER (ORDER BY distance) >= 99 * count(*) OVER ())::INT AS is_anomaly FROM measured"""


def kmeans_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two k-means clusters on the history and return each cluster's centroid and summary statistics."""
    history_df = filter_finite(read_history(spark, data_dir))
    return Centres.fit_kmeans(history_df).describe(history_df)


def kmeans_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign historical transactions to k-means clusters and flag the 1% farthest from their centroid."""
    history_df = filter_finite(read_history(spark, data_dir))
    return (
        Centres.fit_kmeans(history_df)
        .flag(history_df)
        .select(ID, LABEL, CLUSTER, DISTANCE, "threshold", PREDICTION)
    )


def kmeans_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of centroid distances for each k-means cluster."""
    history_df = filter_finite(read_history(spark, data_dir))
    return Centres.fit_kmeans(history_df).distance_histogram(history_df)


def kmeans_distance_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate upper percentiles of the k-means distance in one pass, as candidate alert thresholds."""
    history_df = filter_finite(read_history(spark, data_dir))
    return build_quantile_table(
        Centres.fit_kmeans(history_df).assign(history_df),
        [DISTANCE],
        (90, 95, 99),
        relative_error=0.01,
    )


def iforest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the start-up isolation forest, save it with its scaling ranges and threshold, and return its trees."""
    forest = IsolationForest.fit(
        TrainingSet.prepare(keep_trainable(read_history(spark, data_dir)))
    )
    forest.save(spark, new_scratch_path(spark, "models"))
    return forest.to_frame(spark)


def iforest_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score historical transactions with an isolation forest and flag the most anomalous 1%."""
    history_df = filter_finite(read_history(spark, data_dir))
    return IsolationForest.fit_and_flag(history_df, Scaling.unit_deviation(history_df))


def iforest_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored feed with a separate isolation forest fitted on each batch."""
    batches = ScaledBatches.of(filter_finite(read_feed(spark, data_dir)))
    return flag_per_batch(batches).select(ID, BATCH, LABEL, SCORE, PREDICTION)


def iforest_frozen_vs_adaptive(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each batch, compare an isolation forest fitted once on the history with one refitted on that batch."""
    return drift.frozen_versus_adaptive(
        read_history(spark, data_dir), read_feed(spark, data_dir)
    )


def dbscan_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag historical transactions that DBSCAN classifies as noise using all 29 features."""
    history_df = filter_finite(read_history(spark, data_dir))
    return Dbscan(Scaling.unit_deviation(history_df)).flag(history_df)


def dbscan_noise_monitored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag DBSCAN noise using only the four monitored columns, where the data is dense and noise is rare."""
    history_df = filter_finite(read_history(spark, data_dir))
    return Dbscan(Scaling.unit_deviation(history_df, MONITORED_COLUMNS)).flag(
        history_df
    )


def dbscan_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign historical transactions to DBSCAN clusters to identify groups of similar payments."""
    history_df = filter_finite(read_history(spark, data_dir))
    return Dbscan(Scaling.unit_deviation(history_df)).cluster(history_df)


def _dbscan_ctes(features: Sequence[str]) -> str:
    return f"""
        points AS MATERIALIZED ({part.unit_deviation(features)}),
        near AS MATERIALIZED (
            SELECT a.txn_id, b.txn_id AS other FROM points a JOIN points b
            ON b.v2 BETWEEN a.v2 - 0.51 AND a.v2 + 0.51 AND sqrt({part.squared_distance(features)}) <= 0.5),
        cores AS (SELECT txn_id FROM near GROUP BY txn_id HAVING count(*) >= 10),
        kinds AS (
            SELECT txn_id, CASE WHEN txn_id IN (FROM cores) THEN 'core'
                                WHEN txn_id IN (SELECT txn_id FROM near WHERE other IN (FROM cores)) THEN 'border'
                                ELSE 'noise' END AS point_kind
            FROM points)"""


_SELECT_NOISE_SQL = (
    "SELECT txn_id, point_kind, (point_kind = 'noise')::INT AS is_anomaly FROM kinds"
)
DBSCAN_NOISE_SQL = f"WITH {_dbscan_ctes(FEATURES)} {_SELECT_NOISE_SQL}"
MONITORED_DBSCAN_NOISE_SQL = (
    f"WITH {_dbscan_ctes(MONITORED_COLUMNS)} {_SELECT_NOISE_SQL}"
)

DBSCAN_CLUSTERS_SQL = f"""
    WITH RECURSIVE {_dbscan_ctes(FEATURES)},
    links AS MATERIALIZED (SELECT * FROM near WHERE txn_id IN (FROM cores) AND other IN (FROM cores)),
    reached(start, other) AS (
        SELECT txn_id, txn_id FROM links GROUP BY txn_id HAVING min(other) = txn_id
        UNION SELECT start, links.txn_id FROM reached JOIN links USING (other))
    SELECT txn_id, point_kind, min(start) AS cluster_id
    FROM kinds JOIN near USING (txn_id) LEFT JOIN reached USING (other)
    GROUP BY txn_id, point_kind"""


def anomaly_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the unsupervised job on the history and return a comparison of its three detectors."""
    return studies.anomaly_study(
        spark, read_history(spark, data_dir), new_scratch_path(spark, "reports")
    )
