"""Tune random forest hyperparameters with an exhaustive, cross-validated grid search."""

import logging
from contextlib import ExitStack
from dataclasses import astuple, dataclass
from functools import partial
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from txnsentry.detectors.classifiers import ForestParams, RandomForest
from txnsentry.functions.draws import uniform_int
from txnsentry.functions.vectors import vector
from txnsentry.operators.evaluation import compute_metrics
from txnsentry.operators.frames import cached, estimate_fit_parallelism, create_small_df
from txnsentry.operators.scaling import Scaling
from txnsentry.operators.training import MAX_TRAINING_ROWS, TrainingSet
from txnsentry.schema import (
    FEATURES,
    FRAUD,
    LABEL,
    LEGIT,
    SAMPLING_SEED,
    SCORE,
    VECTOR,
    build_ddl,
)
from txnsentry.session import run_concurrently
from txnsentry.workspace import materialize

log = logging.getLogger(__name__)

N_FOLDS = 3
FOLD = "fold"

# Each training task builds and shuffles a histogram per tree node. Concurrent fits already saturate the cluster,
# so each needs only a few tasks.
_TASKS_PER_FIT = 3

PARAMS_SCHEMA = "num_trees int, max_depth int, max_bins int"


@dataclass(frozen=True)
class ParamGrid:
    """Hyperparameter values to search. Every combination is a candidate."""

    num_trees: tuple[int, ...] = (20, 50, 100)
    max_depth: tuple[int, ...] = (10, 15, 20)
    max_bins: tuple[int, ...] = (32, 64, 128)


@dataclass(frozen=True)
class GridSearch:
    """ROC AUC per candidate and fold, or ``None`` where the training or validation split was missing a class."""

    areas: dict[ForestParams, tuple[float | None, ...]]

    @classmethod
    def run(
        cls,
        rows: DataFrame,
        grid: ParamGrid = ParamGrid(),
        n_folds: int = N_FOLDS,
        seed: int = SAMPLING_SEED,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> "GridSearch":
        """Cross-validate on labelled rows with finite features and unique ids.

        Rebalancing happens after fold assignment, so validation rows never leak into training. Each fold's training
        and validation splits are cached once and shared by as many concurrent fits as the cluster can run.
        """
        spark = rows.sparkSession
        folds_df = with_folds(rows, n_folds, seed)
        class_counts = {
            (fold, label): count
            for fold, label, count in folds_df.groupBy(FOLD, LABEL).count().collect()
        }
        parallelism = estimate_fit_parallelism(
            spark, min(sum(class_counts.values()), max_training_rows), _TASKS_PER_FIT
        )
        # Schedule the largest forests first so that smaller ones fill idle slots at the end.
        candidates = sorted(
            (ForestParams(*values) for values in product(*astuple(grid))), reverse=True
        )
        required_split_labels = set(product((True, False), (LEGIT, FRAUD)))
        usable_folds = [
            fold
            for fold in range(n_folds)
            if {(other_fold == fold, label) for other_fold, label in class_counts}
            == required_split_labels
        ]

        def fit_and_evaluate(
            train_df: DataFrame,
            validation_df: DataFrame,
            scaling: Scaling,
            params: ForestParams,
        ) -> float:
            forest = RandomForest.grow(train_df, scaling, params, seed)
            # Materialize first: ranking reads the scores twice, and each stage would send the forest to its tasks.
            scored_df = materialize(
                forest.score_row_by_row(validation_df, validation_df[VECTOR]).select(
                    FOLD, LABEL, SCORE
                )
            )
            [metrics] = compute_metrics(scored_df, [FOLD], figures=()).collect()
            return metrics["auc"]

        with ExitStack() as cache_stack:
            splits = {}
            for fold in usable_folds:
                training_set = TrainingSet.prepare(
                    folds_df.filter(f"{FOLD} != {fold}"), scaled=False
                )
                train_df = cache_stack.enter_context(
                    cached(training_set.examples(max_training_rows, _TASKS_PER_FIT))
                )
                validation_df = folds_df.filter(f"{FOLD} = {fold}").select(
                    FOLD, LABEL, training_set.scaling.vector().alias(VECTOR)
                )
                splits[fold] = (
                    train_df,
                    cache_stack.enter_context(cached(validation_df)),
                    training_set.scaling,
                )
            fit_jobs = {
                (params, fold): partial(fit_and_evaluate, *splits[fold], params)
                for fold in usable_folds
                for params in candidates
            }
            aucs = dict(
                zip(fit_jobs, run_concurrently(spark, fit_jobs.values(), parallelism))
            )
        return cls(
            {
                params: tuple(aucs.get((params, fold)) for fold in range(n_folds))
                for params in sorted(candidates)
            }
        )

    def mean_area(self, params: ForestParams) -> float | None:
        """Return the mean ROC AUC, ignoring folds without one."""
        aucs = [auc for auc in self.areas[params] if auc is not None]
        return fmean(aucs) if aucs else None

    @property
    def best(self) -> ForestParams:
        """The candidate with the highest mean AUC. Ties go to fewer trees, then lower depth, then fewer bins."""
        return min(
            self.areas, key=lambda params: (-(self.mean_area(params) or 0), params)
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate with its per-fold AUCs, mean AUC and ``is_best``."""
        best_params = self.best
        rows = [
            (*astuple(params), *aucs, self.mean_area(params), params == best_params)
            for params, aucs in self.areas.items()
        ]
        auc_ddl = build_ddl(
            (f"auc_{fold + 1}" for fold in range(len(self.areas[best_params]))),
            "double",
        )
        return create_small_df(
            spark, rows, f"{PARAMS_SCHEMA}, {auc_ddl}, mean_auc double, is_best boolean"
        )


def with_folds(
    rows: DataFrame, n_folds: int = N_FOLDS, seed: int = SAMPLING_SEED
) -> DataFrame:
    """Add ``fold``, derived from the feature values so that duplicate rows land in the same fold."""
    return rows.withColumn(
        FOLD, uniform_int(n_folds, vector(FEATURES), seed=seed, purpose="fold")
    )


def tune_forest(
    rows: DataFrame,
    grid: ParamGrid = ParamGrid(),
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> tuple[GridSearch, RandomForest]:
    """Run the grid search, then refit the best candidate on all folds. Scaling is skipped, as trees do not need it."""
    training_set = TrainingSet.prepare(rows, scaled=False)
    search = GridSearch.run(rows, grid, max_training_rows=max_training_rows)
    log.info(
        "best forest: %s with a mean ROC area of %s",
        search.best,
        search.mean_area(search.best),
    )
    return search, RandomForest.fit(
        training_set, search.best, max_training_rows=max_training_rows
    )
