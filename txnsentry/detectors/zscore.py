"""Z-score outlier detection: flag values that are many standard deviations from the mean."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from txnsentry.functions import sql
from txnsentry.operators.cleaning import filter_finite
from txnsentry.schema import AMOUNT, PREDICTION

# Absolute z-score thresholds: the conventional cutoff, and a lower one that favours recall.
STRICT_THRESHOLD = 3.0
LOOSE_THRESHOLD = 0.35


@dataclass(frozen=True)
class ZScore:
    """The mean and sample standard deviation of one column's finite values."""

    feature: str
    mean: float | None
    deviation: float | None

    @classmethod
    def fit(cls, df: DataFrame, feature: str = AMOUNT) -> "ZScore":
        """Compute the mean and standard deviation in a single pass."""
        stats_df = filter_finite(df, [feature]).selectExpr(
            f"avg({sql.name(feature)})", sql.deviation(feature)
        )
        return cls(feature, *stats_df.first())

    def score(self) -> Column:
        """Return the signed z-score, or null for a non-finite value or a zero or undefined standard deviation."""
        stddev = sql.double(self.deviation or None)
        return expr(
            f"({sql.finite_or_null(self.feature)} - {sql.double(self.mean)}) / {stddev}"
        )

    def verdict(self, threshold: float = STRICT_THRESHOLD) -> Column:
        """Return 1 if the absolute z-score is strictly above ``threshold``, otherwise 0."""
        return when(F.abs(self.score()) > threshold, 1).otherwise(0)

    def flag(self, df: DataFrame, threshold: float = STRICT_THRESHOLD) -> DataFrame:
        """Add ``zscore`` and ``is_anomaly``."""
        return df.withColumns(
            {"zscore": self.score(), PREDICTION: self.verdict(threshold)}
        )
