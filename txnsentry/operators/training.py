"""Training set preparation for the classifiers and the start-up isolation forest."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, when

from txnsentry.errors import InputError
from txnsentry.functions import sql
from txnsentry.functions.draws import uniform
from txnsentry.operators.frames import SMALL_FIT_TASKS, repartition_for_fit
from txnsentry.operators.groups import repeat_rows
from txnsentry.operators.sampling import (
    COPY_COUNT,
    COPY_NUMBER,
    OversampledDataset,
    oversample_minority,
)
from txnsentry.operators.scaling import Scaling
from txnsentry.schema import (
    FEATURES,
    FRAUD,
    LABEL,
    SAMPLING_SEED,
    VECTOR,
    MONITORED_COLUMNS,
)

# Approximate cap on random forest training rows, including copies. Model size grows with the row count, and MLlib
# holds the model in one process. The cap applies to training only: every row is still scaled, scored and counted.
MAX_TRAINING_ROWS = 2_000_000


@dataclass(frozen=True)
class FitOptions:
    """Training options for a job's detectors. ``features`` defaults to all columns except IDs, time and label."""

    features: Sequence[str] | None = None
    fenced: Sequence[str] = MONITORED_COLUMNS
    max_training_rows: int = MAX_TRAINING_ROWS


@dataclass(frozen=True)
class TrainingSet:
    """Rebalanced training rows and the scaling that must be reused at scoring time."""

    balanced: OversampledDataset
    scaling: Scaling

    @classmethod
    def prepare(
        cls, df: DataFrame, features: Sequence[str] = FEATURES, scaled: bool = True
    ) -> "TrainingSet":
        """Oversample the fraud class and, if ``scaled``, fit min-max scaling on the result. Expects finite features."""
        balanced = oversample_minority(df)
        return cls(
            balanced,
            (
                Scaling.min_max(balanced.weighted, features)
                if scaled
                else Scaling.identity(features)
            ),
        )

    def rows(self) -> DataFrame:
        """Return one scaled row per copy."""
        return self.scaling.apply(self.balanced.rows())

    def examples(
        self, max_rows: int = MAX_TRAINING_ROWS, n_small_tasks: int = SMALL_FIT_TASKS
    ) -> DataFrame:
        """Return ``features`` and ``label`` for MLlib, with one row per copy.

        A class that exceeds half of ``max_rows`` is downsampled to about that size using a hash of the row key.
        Once there are ``n_small_tasks`` partitions, partition size grows before the partition count does.
        """
        if max_rows < 2:
            raise InputError(f"training needs at least two rows, not {max_rows}")
        counts = self.balanced.before
        key = self.balanced.key
        n_legit = max(1, counts.n_legit)
        n_fraud = counts.deficit or counts.n_fraud
        target_legit = min(n_legit, max_rows // 2)
        target_fraud = min(n_fraud, max_rows // 2)
        fraction = when(col(LABEL) == FRAUD, target_fraud / n_fraud).otherwise(
            target_legit / n_legit
        )
        expected_copies = col(COPY_COUNT) * fraction
        n_copies = floor(expected_copies) + (
            uniform(key, seed=SAMPLING_SEED, purpose="training") < expected_copies % 1
        ).cast("int")
        downsampled_df = self.balanced.weighted.withColumn(COPY_COUNT, n_copies).filter(
            f"{COPY_COUNT} > 0"
        )
        examples_df = self._for_mllib(
            downsampled_df, target_legit + target_fraud, n_small_tasks
        )
        return repeat_rows(examples_df, COPY_COUNT, COPY_NUMBER).drop(COPY_NUMBER)

    def weighted_examples(self) -> DataFrame:
        """Return ``features``, ``label`` and ``n_copies`` for all rows, for models that treat weights like repeated rows."""
        return self._for_mllib(self.balanced.weighted, self.balanced.before.n_rows)

    def _for_mllib(
        self, weighted_df: DataFrame, n_rows: int, n_small_tasks: int = SMALL_FIT_TASKS
    ) -> DataFrame:
        scaled_features = expr(sql.chunked_array(self.scaling.expressions()))
        projected_df = weighted_df.select(
            self.balanced.key, LABEL, COPY_COUNT, scaled_features.alias(VECTOR)
        )
        partitioned_df = repartition_for_fit(
            projected_df, n_rows, self.balanced.key, n_small_tasks
        )
        features = array_to_vector(col(VECTOR))
        label = col(LABEL).cast("double")
        return partitioned_df.select(
            features.alias("features"), label.alias("label"), COPY_COUNT
        )
