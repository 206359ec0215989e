"""Supervised detectors: logistic regression, random forest, and an IQR filter followed by a random forest.

Each adds ``score`` (the fraud probability) and ``is_anomaly`` to a batch or streaming DataFrame with finite features.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.ml.classification import (
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from txnsentry.detectors.block_scoring import (
    PROBABILITIES,
    make_block_scorer,
    with_probabilities,
)
from txnsentry.detectors.fences import Fences
from txnsentry.functions import sql
from txnsentry.operators.cleaning import keep_trainable
from txnsentry.operators.evaluation import (
    CONFUSION_METRICS,
    confusion_matrix,
    compute_metrics,
)
from txnsentry.operators.frames import (
    cached,
    unpivot_expressions,
    with_columns_evaluated_once,
)
from txnsentry.operators.sampling import (
    COPY_COUNT,
    TEST,
    TRAIN,
    filter_by_split,
    train_test_split,
)
from txnsentry.operators.scaling import Scaling
from txnsentry.operators.training import MAX_TRAINING_ROWS, TrainingSet
from txnsentry.schema import FEATURES, FRAUD, LABEL, SAMPLING_SEED, SCORE, PREDICTION
from txnsentry.session import run_concurrently
from txnsentry.sources import files
from txnsentry.workspace import materialize, get_shared_dir

log = logging.getLogger(__name__)

# A row is classified as fraud if its probability is strictly above this threshold.
FRAUD_THRESHOLD = 0.5

# Each training task builds and shuffles a histogram per tree node. Node count grows with the data, so cap the tasks.
_TASKS_PER_FOREST = 12

# Forests up to this size are cheap to send to every task and fit in the CPU cache without conversion.
_SMALL_FOREST_NODES = 30_000


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression weights and intercept. Scoring is a plain SQL expression, so it runs within codegen."""

    scaling: Scaling
    weights: tuple[float, ...]
    intercept: float

    @classmethod
    def fit(
        cls, training_set: TrainingSet, max_iterations: int = 100
    ) -> "LogisticModel":
        """Fit an unregularized logistic regression with MLlib."""
        with cached(training_set.weighted_examples()) as train_df:
            model = LogisticRegression(
                weightCol=COPY_COUNT, maxIter=max_iterations, family="binomial"
            ).fit(train_df)
        return cls(
            training_set.scaling,
            tuple(model.coefficients.toArray().tolist()),
            model.intercept,
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score`` and ``is_anomaly`` to every row."""
        terms = [
            f"{sql.double(weight)} * ({value})"
            for weight, value in zip(self.weights, self.scaling.expressions())
        ]
        log_odds = " + ".join([sql.double(self.intercept), *terms])
        return _with_prediction(df, expr(f"1 / (1 + exp(-({log_odds})))"))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the weights and scaling to ``model_dir``, overwriting any existing model."""
        self.scaling.save(spark, model_dir)
        files.write_json(
            spark,
            f"{model_dir}/{files.MODEL_FILE}",
            {"weights": self.weights, "intercept": self.intercept},
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LogisticModel":
        """Load the model from ``model_dir``."""
        params = files.read_json(spark, f"{model_dir}/{files.MODEL_FILE}")
        return cls(
            Scaling.load(spark, model_dir),
            tuple(params["weights"]),
            params["intercept"],
        )


@dataclass(frozen=True, order=True)
class ForestParams:
    """Random forest hyperparameters. The defaults are used by the model that scores the live stream."""

    num_trees: int = 20
    max_depth: int = 20
    max_bins: int = 32


# Untuned baseline that studies compare the tuned forest against.
SHALLOW_FOREST = ForestParams(max_depth=5)


@dataclass(frozen=True)
class RandomForest:
    """An MLlib random forest with the feature order and scaling used to train it."""

    scaling: Scaling
    model: RandomForestClassificationModel

    @classmethod
    def fit(
        cls,
        training_set: TrainingSet,
        params: ForestParams = ForestParams(),
        seed: int = SAMPLING_SEED,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> "RandomForest":
        """Fit on the oversampled training set, downsampled to about ``max_training_rows`` rows if it is larger."""
        with cached(
            training_set.examples(max_training_rows, _TASKS_PER_FOREST)
        ) as train_df:
            return cls.grow(train_df, training_set.scaling, params, seed)

    @classmethod
    def grow(
        cls, train_df: DataFrame, scaling: Scaling, params: ForestParams, seed: int
    ) -> "RandomForest":
        """Fit on ``TrainingSet.examples`` output that the caller has cached for reuse across fits."""
        # Caching node ids avoids sending ever deeper trees to the tasks at every level. The cache is
        # checkpointed to the shared directory whenever a fit takes more passes than the trees have levels.
        get_shared_dir(train_df.sparkSession)
        estimator = RandomForestClassifier(
            numTrees=params.num_trees,
            maxDepth=params.max_depth,
            maxBins=params.max_bins,
            seed=seed,
            cacheNodeIds=True,
            checkpointInterval=params.max_depth + 2,
        )
        return cls(scaling, estimator.fit(train_df))

    def score(self, df: DataFrame, scaled: Column | None = None) -> DataFrame:
        """Score every row, applying the training scaling unless ``scaled`` provides a pre-scaled feature array."""
        if not self.lay_out():
            return self.score_row_by_row(df, scaled)
        return _with_prediction(
            df, self._block_scorer(self.scaling.vector() if scaled is None else scaled)
        )

    def score_row_by_row(
        self, df: DataFrame, scaled: Column | None = None
    ) -> DataFrame:
        """Like ``score``, but skip building the block scorer, which is not worth the cost for only a few rows."""
        scored_df = with_probabilities(
            df, self.model, self.scaling.vector() if scaled is None else scaled
        )
        return _with_prediction(scored_df, col(PROBABILITIES)[FRAUD]).drop(
            PROBABILITIES
        )

    def lay_out(self) -> bool:
        """Build a large forest's block scorer, a one-time cost of a few seconds. Return False for a small forest."""
        return self._block_scorer is not None

    @cached_property
    def _block_scorer(self) -> Callable[[Column], Column] | None:
        is_large = self.model.totalNumNodes > _SMALL_FOREST_NODES
        return (
            make_block_scorer(SparkSession.active(), self.model) if is_large else None
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the trees and scaling to ``model_dir``, overwriting any existing model."""
        self.model.write().overwrite().save(
            files.reserve_output_dir(spark, model_dir, "trees")
        )
        self.scaling.save(spark, model_dir)
        files.write_json(
            spark,
            f"{model_dir}/{files.MODEL_FILE}",
            {"n_nodes": self.model.totalNumNodes},
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "RandomForest":
        """Load the forest from ``model_dir``."""
        return cls(
            Scaling.load(spark, model_dir),
            RandomForestClassificationModel.load(f"{model_dir}/trees"),
        )


def _with_prediction(df: DataFrame, probability: Column) -> DataFrame:
    scored_df = with_columns_evaluated_once(df, {SCORE: probability})
    return scored_df.withColumn(PREDICTION, expr(f"int({SCORE} > {FRAUD_THRESHOLD})"))


@dataclass(frozen=True)
class HoldOut:
    """A train/test split of the trainable historical rows, recorded in the ``side`` column.

    The split happens before oversampling and scaling to prevent test data from leaking into the model.
    """

    rows: DataFrame
    features: tuple[str, ...] = FEATURES

    @classmethod
    def of(cls, history: DataFrame, features: Sequence[str] = FEATURES) -> "HoldOut":
        """Drop unlabelled rows and rows with non-finite values, then hold out a random 20% for testing."""
        numeric_columns = dict.fromkeys(
            [
                *features,
                *(column for column, dtype in history.dtypes if dtype == "double"),
            ]
        )
        return cls(
            train_test_split(keep_trainable(history, list(numeric_columns))),
            tuple(features),
        )

    def training(self, scaled: bool = True) -> TrainingSet:
        """Return the rebalanced training split."""
        return TrainingSet.prepare(
            filter_by_split(self.rows, TRAIN), self.features, scaled
        )

    def test(self, model: LogisticModel | RandomForest) -> dict:
        """Log and return the confusion counts and ROC AUC on the test split."""
        return report_metrics("hold-out", model.score(filter_by_split(self.rows, TEST)))


def fit_startup_forest(history: DataFrame) -> RandomForest:
    """Fit the forest that scores the stream, using 80% of the history, rebalanced and min-max scaled."""
    return RandomForest.fit(HoldOut.of(history).training())


def report_metrics(title: str, scored_df: DataFrame) -> dict:
    """Log and return the confusion counts and ROC AUC of labelled, scored rows."""
    # Materialize first: ranking takes several stages, and each would otherwise send the model to its tasks.
    scores = materialize(scored_df.select(LABEL, SCORE, PREDICTION))
    metric_rows = (
        compute_metrics(
            unpivot_expressions(scores, {title: col(SCORE)}, "title", SCORE), ["title"]
        )
        .drop("title")
        .collect()
    )
    metrics = (
        metric_rows[0].asDict()
        if metric_rows
        else {**dict.fromkeys(CONFUSION_METRICS, 0), "auc": None}
    )
    log.info("%s: %s", title, metrics)
    return metrics


@dataclass(frozen=True)
class Cascade:
    """Two-stage detector: a cheap IQR filter selects candidates, and the random forest scores only those."""

    fences: Fences
    forest: RandomForest

    @classmethod
    def fit(cls, history: DataFrame) -> "Cascade":
        """Fit the IQR fences on all rows, and the startup forest on both outliers and inliers."""
        fit_jobs = [partial(Fences.fit, history), partial(fit_startup_forest, history)]
        return cls(*run_concurrently(history.sparkSession, fit_jobs))

    def score(self, df: DataFrame) -> DataFrame:
        """Return only the IQR outliers, with the same scores the standalone forest would give them."""
        return self.forest.score(self.fences.outliers(df))

    def confusion(self, df: DataFrame) -> DataFrame:
        """Count labelled rows by ``iqr_flag`` and final ``prediction`` to attribute errors to each stage."""
        inliers_df = df.filter(self.fences.verdict() == 0).selectExpr(
            LABEL, "0 AS iqr_flag", "0 AS prediction"
        )
        outliers_df = self.score(df).selectExpr(
            LABEL, "1 AS iqr_flag", f"{PREDICTION} AS prediction"
        )
        return confusion_matrix(
            inliers_df.union(outliers_df),
            ["iqr_flag", "prediction"],
            [(0, 0), (1, 0), (1, 1)],
        )
