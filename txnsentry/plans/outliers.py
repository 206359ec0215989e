"""Queries for the statistical detectors (IQR and z-score) and for evaluating simple fraud scores."""

from itertools import combinations, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnsentry.detectors.fences import Fences
from txnsentry.detectors.zscore import LOOSE_THRESHOLD, ZScore
from txnsentry.jobs import drift, studies
from txnsentry.operators import evaluation, profiling
from txnsentry.operators.cleaning import drop_incomplete, filter_finite, filter_labelled
from txnsentry.operators.frames import unpivot_expressions, fill_missing_keys
from txnsentry.plans import sql_parts as part
from txnsentry.schema import AMOUNT, ID, LABEL, SCORE, PREDICTION, MONITORED_COLUMNS
from txnsentry.sources.tables import read_feed, read_history
from txnsentry.workspace import new_scratch_path

_HISTORY_PREDICTIONS = part.flag_iqr_outliers("txn_history")
_FLAGGED_HISTORY = f"(SELECT t.*, {part.IS_OUTLIER}::INT AS is_anomaly FROM txn_history t, {part.IQR_BOUNDS_WIDE})"


def _flagged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    history_df = read_history(spark, data_dir)
    return Fences.fit(history_df).flag(history_df)


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and IQR bounds for the four monitored columns."""
    return Fences.fit(read_history(spark, data_dir)).to_frame(spark)


IQR_BOUNDS_SQL = f"SELECT * FROM {part.IQR_BOUNDS}"


def approx_iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate IQR bounds in one pass and return them with exact counts of out-of-bounds values."""
    history_df = read_history(spark, data_dir)
    return Fences.fit(history_df, relative_error=0.001).count_outside(history_df)


def iqr_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IQR prediction for each historical transaction."""
    return _flagged_history(spark, data_dir).select(ID, LABEL, PREDICTION)


IQR_PREDICTIONS_SQL = f"SELECT txn_id, class_label, is_anomaly FROM {_FLAGGED_HISTORY}"


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical transactions outside the IQR bounds for analyst review."""
    history_df = read_history(spark, data_dir)
    return Fences.fit(history_df).outliers(history_df)


OUTLIERS_SQL = f"SELECT txn_id, {part.ALL_COLUMNS} FROM {_HISTORY_PREDICTIONS} WHERE is_anomaly = 1"


def describe_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the monitored columns for the IQR outliers."""
    return profiling.describe(iqr_outliers(spark, data_dir), MONITORED_COLUMNS)


OUTLIER_SUMMARY_SQL = part.summary(f"({OUTLIERS_SQL})", MONITORED_COLUMNS)


def describe_by_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and quartiles of the monitored columns, grouped by IQR prediction."""
    return profiling.describe_by_group(
        _flagged_history(spark, data_dir), MONITORED_COLUMNS, PREDICTION, quartiles=True
    )


PREDICTION_SUMMARY_SQL = part.summary_by_group(
    _FLAGGED_HISTORY, MONITORED_COLUMNS, "is_anomaly"
)


def histogram_by_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of transaction amounts, grouped by IQR prediction."""
    return profiling.histogram_by_group(
        _flagged_history(spark, data_dir), AMOUNT, PREDICTION
    )


PREDICTION_HISTOGRAM_SQL = part.histogram(_FLAGGED_HISTORY, "amount", "is_anomaly")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each IQR prediction and label value in the history, most frequent first."""
    return profiling.value_counts(
        _flagged_history(spark, data_dir), [PREDICTION, LABEL]
    )


VALUE_COUNTS_SQL = part.value_counts(_FLAGGED_HISTORY)


def fraud_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known fraud with its monitored columns and whether the IQR detector flags it."""
    return evaluation.get_fraud_detections(_flagged_history(spark, data_dir))


FRAUD_DETECTIONS_SQL = f"""
    SELECT txn_id, amount, v11, v4, v2, is_anomaly = 1 AS caught FROM {_HISTORY_PREDICTIONS} WHERE class_label = 1"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the IQR detector's confusion matrix on rows with no missing values."""
    return evaluation.confusion_matrix(
        drop_incomplete(_flagged_history(spark, data_dir))
    )


CONFUSION_MATRIX_SQL = f"""
    SELECT class_label, is_anomaly, count(txn_id) AS n_rows
    FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(class_label, is_anomaly)
    LEFT JOIN (SELECT * FROM {_HISTORY_PREDICTIONS} WHERE {part.IS_COMPLETE}) USING (class_label, is_anomaly)
    GROUP BY class_label, is_anomaly"""


def iqr_feature_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the IQR detector's precision and recall for each combination of monitored columns."""
    history_df = read_history(spark, data_dir)
    return Fences.fit(history_df).compare_subsets(history_df)


_SUBSET_PREDICTIONS = ", ".join(
    f"{{features: '{'+'.join(subset)}', is_anomaly: ({part.format_per_column(part.IS_OUT_OF_BOUNDS, subset, ' OR ')})::INT}}"
    for size in range(1, len(MONITORED_COLUMNS) + 1)
    for subset in combinations(MONITORED_COLUMNS, size)
)
FEATURE_SUBSETS_SQL = f"""
    SELECT features, {part.N_FLAGGED}, {part.N_CAUGHT}, n_caught / nullif(n_flagged, 0) AS hit_rate,
           n_caught / nullif({part.count_where("class_label = 1")}, 0) AS recall
    FROM (SELECT class_label, unnest([{_SUBSET_PREDICTIONS}], recursive := true)
          FROM txn_history, {part.IQR_BOUNDS_WIDE} WHERE {part.IS_LABELLED})
    GROUP BY features"""


def iqr_shift_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-batch alerts under upward drift in the monitored columns, using IQR bounds fitted on the history."""
    return drift.fence_response(
        read_history(spark, data_dir), read_feed(spark, data_dir)
    )


_SHIFTED_FEED = f"""(
    SELECT scenario, batch_id, class_label, {part.format_per_column("if(batch_id >= start, {c} * factor, {c}) AS {c}", MONITORED_COLUMNS)}
    FROM {part.COMPLETE_FEED},
         (VALUES ('none', 0, 1e0), ('mild', 20, 1.25e0), ('strong', 21, 1.7e0)) scenarios(scenario, start, factor))"""
SHIFT_RESPONSE_SQL = f"SELECT scenario, batch_id, {part.DETECTION_METRICS} FROM {part.flag_iqr_outliers(_SHIFTED_FEED)} GROUP BY 1, 2"


def zscore_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each historical amount, with predictions at the strict and loose thresholds."""
    history_df = read_history(spark, data_dir)
    zscore = ZScore.fit(history_df)
    return zscore.flag(history_df).select(
        ID,
        "zscore",
        PREDICTION,
        zscore.verdict(LOOSE_THRESHOLD).alias("is_anomaly_loose"),
    )


AMOUNT_ZSCORES_SQL = f"""
    SELECT txn_id, {part.AMOUNT_ZSCORE} AS zscore, coalesce(abs(zscore) > 3, false)::INT AS is_anomaly,
           coalesce(abs(zscore) > 0.35, false)::INT AS is_anomaly_loose
    FROM txn_history, {part.AMOUNT_MOMENTS}"""


def detection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections in complete feed rows for the IQR bounds and both z-score thresholds, fitted on the history."""
    history_df = read_history(spark, data_dir)
    zscore = ZScore.fit(history_df)
    predictions = {
        "iqr": Fences.fit(history_df).verdict(),
        "zscore": zscore.verdict(),
        "zscore_loose": zscore.verdict(LOOSE_THRESHOLD),
    }
    flagged_df = unpivot_expressions(
        drop_incomplete(read_feed(spark, data_dir)), predictions, "detector", PREDICTION
    )
    return evaluation.count_detections(flagged_df, ["detector"])


FEED_DETECTION_COUNTS_SQL = f"""
    SELECT detector, {part.DETECTION_METRICS}
    FROM (SELECT class_label, unnest(['iqr', 'zscore', 'zscore_loose']) AS detector,
                 unnest([is_anomaly, (abs({part.AMOUNT_ZSCORE}) > 3)::INT, (abs({part.AMOUNT_ZSCORE}) > 0.35)::INT])
                     AS is_anomaly
          FROM {part.flag_iqr_outliers(part.COMPLETE_FEED)}, {part.AMOUNT_MOMENTS})
    GROUP BY detector"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each monitored column and of the IQR prediction as fraud scores."""
    history_df = read_history(spark, data_dir)
    scores = {column: col(column) for column in MONITORED_COLUMNS} | {
        "iqr_flag": Fences.fit(history_df).verdict().cast("double")
    }
    scored_df = filter_finite(
        unpivot_expressions(filter_labelled(history_df), scores, "score_name", SCORE),
        [SCORE],
    )
    metrics_df = evaluation.compute_metrics(
        scored_df, ["score_name"], ("n_fraud", "n_legit")
    )
    return fill_missing_keys(metrics_df, product(scores), "score_name string")


ROC_AREAS_SQL = f"""
    SELECT column_name AS score_name, {part.N_FRAUD}, {part.count_where("class_label = 0")} AS n_legit,
           (sum(mid_rank * class_label) - n_fraud * (n_fraud + 1) / 2) / nullif(n_fraud * n_legit, 0) AS auc
    FROM {part.names((*MONITORED_COLUMNS, "iqr_flag"))} LEFT JOIN (
        SELECT *, rank() OVER (PARTITION BY column_name ORDER BY x)
                  + (count(*) OVER (PARTITION BY column_name, x) - 1) / 2 AS mid_rank
        FROM {part.unpivot_finite_values(f"(SELECT *, is_anomaly AS iqr_flag FROM {_HISTORY_PREDICTIONS})", (*MONITORED_COLUMNS, "iqr_flag"))}
        WHERE {part.IS_LABELLED}) USING (column_name)
    GROUP BY column_name"""


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve of v11 at 1000 candidate thresholds."""
    return evaluation.roc_curve(read_history(spark, data_dir), "v11")


def outlier_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job on the history and return detection counts for the IQR and z-score detectors."""
    return studies.outlier_study(
        spark, read_history(spark, data_dir), new_scratch_path(spark, "reports")
    )


OUTLIER_STUDY_SQL = f"""
    SELECT detector, count(*) AS n_rows, {part.count_where("class_label = 0")} AS n_legit,
           {part.N_FRAUD}, {part.N_FLAGGED}, {part.N_CAUGHT}
    FROM (SELECT class_label, unnest(['iqr', 'zscore']) AS detector,
                 unnest([is_anomaly, (abs({part.AMOUNT_ZSCORE}) > 0.35)::INT]) AS is_anomaly
          FROM {_HISTORY_PREDICTIONS}, {part.AMOUNT_MOMENTS})
    GROUP BY detector"""
