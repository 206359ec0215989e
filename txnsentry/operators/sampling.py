"""Sampling, splitting and rebalancing.

Random values are derived from the seed and the row key, so results are deterministic regardless of row order,
partitioning or task retries. Rows with the same key get the same random values.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from txnsentry.errors import InputError, NoFraudError
from txnsentry.functions.draws import uniform
from txnsentry.operators.cleaning import filter_labelled
from txnsentry.operators.frames import create_small_df
from txnsentry.operators.groups import COPIES_PER_BLOCK, repeat_rows
from txnsentry.schema import FRAUD, ID, LABEL, LEGIT, SAMPLING_SEED

log = logging.getLogger(__name__)

COPY_COUNT = "n_copies"
COPY_NUMBER = "copy_no"

SPLIT = "side"
TRAIN = "train"
TEST = "test"
TEST_FRACTION = 0.2


@dataclass(frozen=True)
class ClassCounts:
    """Row counts for the legitimate and fraud classes."""

    n_legit: int
    n_fraud: int

    @classmethod
    def of(cls, df: DataFrame, weight_col: str | None = None) -> "ClassCounts":
        """Count both classes in one pass, weighting rows by ``weight_col`` if given."""
        counts = dict(
            filter_labelled(df)
            .groupBy(LABEL)
            .agg(F.sum(weight_col) if weight_col else F.count("*"))
            .collect()
        )
        return cls(counts.get(LEGIT, 0), counts.get(FRAUD, 0))

    @property
    def n_rows(self) -> int:
        """Total row count across both classes."""
        return self.n_legit + self.n_fraud

    @property
    def deficit(self) -> int:
        """Number of additional fraud rows needed to balance the classes."""
        return max(self.n_legit - self.n_fraud, 0)


@dataclass(frozen=True)
class OversampledDataset:
    """Labelled rows with the fraud class oversampled.

    ``weighted`` holds each sampled row once, with its copy count in ``n_copies``. Models train on this
    representation, which is half the size of the exploded one.
    """

    weighted: DataFrame
    before: ClassCounts
    key: str = ID

    def rows(self) -> DataFrame:
        """Explode to one row per copy, with ``copy_no`` starting at 1."""
        return _explode_copies(
            self.weighted, self.before.deficit / self.before.n_fraud, self.key
        )

    def report(self) -> DataFrame:
        """Log and return the class counts before and after oversampling."""
        after = ClassCounts.of(self.weighted, COPY_COUNT)
        log.info("rebalanced %s to %s", self.before, after)
        rows = [
            (stage, counts.n_legit, counts.n_fraud)
            for stage, counts in (("before", self.before), ("after", after))
        ]
        return create_small_df(
            self.weighted.sparkSession,
            rows,
            "stage string, n_legit bigint, n_fraud bigint",
        )


def oversample_minority(
    df: DataFrame,
    keep_originals: bool = False,
    key: str = ID,
    seed: int = SAMPLING_SEED,
) -> OversampledDataset:
    """Keep each legitimate row once and sample fraud rows with replacement to cover the class deficit.

    The samples replace the original fraud rows unless ``keep_originals`` is set. Sampling is skipped if fraud is
    not the minority class. Rows with any other label are dropped.
    """
    labelled_df = filter_labelled(df)
    counts = ClassCounts.of(labelled_df)
    if not counts.n_fraud:
        raise NoFraudError(
            f"cannot rebalance {counts.n_legit} legitimate rows: there is no fraud ({LABEL} = {FRAUD})"
        )
    if not counts.deficit:
        return OversampledDataset(
            labelled_df.withColumn(COPY_COUNT, lit(1).cast("bigint")), counts, key
        )
    sampled_df = _with_poisson_draws(
        labelled_df, counts.deficit / counts.n_fraud, key, seed
    )
    copy_count = expr(f"if({LABEL} = {FRAUD}, {COPY_COUNT} + {int(keep_originals)}, 1)")
    return OversampledDataset(
        sampled_df.withColumn(COPY_COUNT, copy_count).filter(f"{COPY_COUNT} > 0"),
        counts,
        key,
    )


def sample_with_replacement(
    df: DataFrame, fraction: float, key: str = ID, seed: int = SAMPLING_SEED
) -> DataFrame:
    """Poisson-sample rows and add ``copy_no``. ``fraction`` is the mean number of copies per row and may exceed 1."""
    if fraction < 0:
        raise InputError(f"the fraction cannot be negative: {fraction}")
    return _explode_copies(_with_poisson_draws(df, fraction, key, seed), fraction, key)


def train_test_split(
    df: DataFrame,
    test_share: float = TEST_FRACTION,
    key: str = ID,
    seed: int = SAMPLING_SEED,
) -> DataFrame:
    """Add a ``side`` column that is 'test' with probability ``test_share`` and 'train' otherwise."""
    return df.withColumn(
        SPLIT,
        when(uniform(key, seed=seed, purpose="split") < test_share, TEST).otherwise(
            TRAIN
        ),
    )


def filter_by_split(df: DataFrame, split_name: str) -> DataFrame:
    """Filter the output of ``train_test_split`` to the given split."""
    return df.filter(col(SPLIT) == split_name)


def _explode_copies(weighted_df: DataFrame, mean_copies: float, key: str) -> DataFrame:
    exploded_df = repeat_rows(
        weighted_df,
        COPY_COUNT,
        COPY_NUMBER,
        spread_over=[key] if mean_copies > COPIES_PER_BLOCK else (),
    )
    return exploded_df.withColumn(COPY_NUMBER, col(COPY_NUMBER).cast("int"))


def _with_poisson_draws(df: DataFrame, mean: float, key: str, seed: int) -> DataFrame:
    """Add a Poisson-distributed ``n_copies`` column using inverse transform sampling."""
    min_count, cdf = _poisson_cdf(mean)
    bucketizer = Bucketizer(
        splits=[-math.inf, *cdf, math.inf], inputCol="_draw", outputCol="_step"
    )
    binned_df = bucketizer.transform(
        df.withColumn("_draw", uniform(key, seed=seed, purpose="copies"))
    )
    return binned_df.withColumn(COPY_COUNT, expr(f"bigint(_step) + {min_count}")).drop(
        "_draw", "_step"
    )


def _poisson_cdf(mean: float) -> tuple[int, list[float]]:
    """Return the smallest count that can be sampled in double precision, and the CDF from that count onwards."""
    if mean == 0:
        return 0, [1.0]
    margin = 10 * math.sqrt(mean) + 20
    counts = np.arange(max(0, math.floor(mean - margin)), math.ceil(mean + margin))
    pmf = np.exp(
        [count * math.log(mean) - mean - math.lgamma(count + 1) for count in counts]
    )
    support_mask = pmf > 1e-15
    return (
        int(counts[support_mask][0]),
        (pmf[support_mask].cumsum() / pmf[support_mask].sum()).tolist(),
    )
