"""Queries that prepare transactions for training: sampling, balancing, splitting and scaling."""

from pyspark.sql import DataFrame, SparkSession

from txnsentry.jobs.train import oversample_history
from txnsentry.operators import cleaning, sampling
from txnsentry.operators.cleaning import (
    keep_class,
    filter_finite,
    keep_trainable,
    unpack_features,
)
from txnsentry.operators.neighbours import find_nearest_neighbours
from txnsentry.operators.sampling import COPY_NUMBER, SPLIT
from txnsentry.operators.scaling import ScaledBatches, Scaling
from txnsentry.operators.smote import smote
from txnsentry.operators.training import TrainingSet
from txnsentry.plans import sql_parts as part
from txnsentry.schema import (
    BATCH,
    COLUMNS,
    FEATURES,
    FRAUD,
    ID,
    LABEL,
    MEASURES,
    VECTOR,
)
from txnsentry.sources.tables import read_feed, read_history
from txnsentry.workspace import new_scratch_path


def sample_with_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the history with replacement to about 1.5 times its original size."""
    return sampling.sample_with_replacement(read_history(spark, data_dir), 1.5).select(
        ID, COPY_NUMBER, *COLUMNS
    )


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly oversample fraud rows in the labelled history to roughly balance the classes."""
    return oversample_history(
        spark, read_history(spark, data_dir), new_scratch_path(spark, "reports")
    )


def fraud_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fraud row's five nearest fraud neighbours, as used by SMOTE."""
    return find_nearest_neighbours(
        keep_class(filter_finite(read_history(spark, data_dir)), FRAUD)
    )


FRAUD_NEIGHBOURS_SQL = f"""
    WITH frauds AS (SELECT * FROM {part.FINITE_HISTORY} WHERE class_label = 1)
    SELECT txn_id, (row_number() OVER (PARTITION BY txn_id ORDER BY distance, neighbour_id))::INT AS place,
           neighbour_id, distance
    FROM (SELECT a.txn_id, b.txn_id AS neighbour_id, sqrt({part.squared_distance(MEASURES)}) AS distance
          FROM frauds a JOIN frauds b ON a.txn_id != b.txn_id)
    QUALIFY place <= 5"""


def approx_fraud_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each fraud row's five nearest fraud neighbours, within twice the exact distance at each rank."""
    return find_nearest_neighbours(
        keep_class(filter_finite(read_history(spark, data_dir)), FRAUD), slack=1.0
    )


def with_synthetic_frauds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the history exactly with SMOTE, interpolating between neighbouring fraud rows."""
    return smote(read_history(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign historical transactions to a deterministic train/test split of about 80/20."""
    return sampling.train_test_split(read_history(spark, data_dir)).select(
        ID, LABEL, SPLIT
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the 29 features into an ordered vector for each historical transaction with no missing features."""
    complete_df = cleaning.drop_incomplete(read_history(spark, data_dir), FEATURES)
    return cleaning.assemble_features(complete_df).select(ID, LABEL, VECTOR)


FEATURE_VECTORS_SQL = f"""
    SELECT txn_id, class_label, [{part.ALL_FEATURES}] AS features
    FROM txn_history WHERE {part.format_per_column("NOT isnan({c})", FEATURES, " AND ")}"""


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the feed's features using ranges fitted on the history."""
    scaling = Scaling.min_max(filter_finite(read_history(spark, data_dir)))
    return scaling.apply(filter_finite(read_feed(spark, data_dir))).select(
        ID, BATCH, *FEATURES
    )


_FEATURE_RANGES = part.format_per_column(
    "min({c}) AS {c}_low, max({c}) AS {c}_high", FEATURES
)
_MINMAX_SCALED_FEATURES = part.format_per_column(
    "if({c}_low = {c}_high, 0.5, ({c} - {c}_low) / ({c}_high - {c}_low)) AS {c}",
    FEATURES,
)
SCALED_FEED_SQL = f"""
    SELECT txn_id, batch_id, {_MINMAX_SCALED_FEATURES} FROM {part.FINITE_FEED}, (SELECT {_FEATURE_RANGES} FROM {part.FINITE_HISTORY})"""


def minmax_scale_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the feed's features to [0, 1] per batch, matching the input to the streaming forests."""
    scaled_df = ScaledBatches.of(filter_finite(read_feed(spark, data_dir))).rows
    return unpack_features(scaled_df.select(ID, BATCH, VECTOR))


BATCH_SCALED_FEED_SQL = f"""
    SELECT txn_id, batch_id, {_MINMAX_SCALED_FEATURES}
    FROM {part.FINITE_FEED} JOIN (SELECT batch_id, {_FEATURE_RANGES} FROM {part.FINITE_FEED} GROUP BY 1) USING (batch_id)"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the history's features to unit standard deviation, without centring."""
    history_df = filter_finite(read_history(spark, data_dir))
    return Scaling.unit_deviation(history_df).apply(history_df).select(ID, *FEATURES)


STANDARD_SCALED_SQL = part.unit_deviation(FEATURES)


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the oversampled, min-max scaled training set for the forests and save the ranges for scoring."""
    training_set = TrainingSet.prepare(keep_trainable(read_history(spark, data_dir)))
    training_set.scaling.save(spark, new_scratch_path(spark, "ranges"))
    return training_set.rows().select(ID, COPY_NUMBER, LABEL, *FEATURES)
