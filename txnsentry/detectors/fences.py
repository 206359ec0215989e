"""IQR outlier detection (Tukey, 1977): a row is an outlier if any monitored column is outside its fences."""

from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, expr, lit, struct, when

from txnsentry.errors import InputError, require_columns
from txnsentry.functions import sql
from txnsentry.operators.cleaning import filter_labelled
from txnsentry.operators.frames import create_small_df
from txnsentry.operators.quantiles import compute_column_quantiles
from txnsentry.schema import FRAUD, LABEL, PREDICTION, MONITORED_COLUMNS
from txnsentry.sources import files

# Distance from each quartile to its fence, in interquartile ranges.
IQR_MULTIPLIER = 1.5

FENCE_SCHEMA = "feature string, n_values bigint, q1 double, q3 double, lower_fence double, upper_fence double"


@dataclass(frozen=True)
class Fence:
    """IQR bounds for one column. They are ``None`` if the column had no finite values when fitted."""

    feature: str
    n_values: int
    q1: float | None = None
    q3: float | None = None
    lower: float | None = None
    upper: float | None = None

    def outside(self) -> str:
        """Return a SQL predicate for values strictly out of bounds, including NaN and infinities. Null yields null."""
        column = sql.name(self.feature)
        if not self.n_values:
            return f"if({column} IS NULL, NULL, false)"
        # The explicit NaN check also stops Parquet pushdown from skipping NaN, which row group min/max stats omit.
        out_of_bounds = f"{column} < {sql.double(self.lower)} OR {column} > {sql.double(self.upper)}"
        return f"({out_of_bounds} OR NOT {sql.is_finite(self.feature)})"


@dataclass(frozen=True)
class Fences:
    """Fitted IQR fences. Detection compares against literals, so it needs no join or state and works on streams."""

    fences: tuple[Fence, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str] = MONITORED_COLUMNS,
        iqr_multiplier: float = IQR_MULTIPLIER,
        relative_error: float = 0.0,
    ) -> "Fences":
        """Compute each column's bounds from its finite values, independently of the other columns.

        Quartiles are exact by default at any size. A non-zero ``relative_error`` approximates them in a single pass.
        """
        if not features:
            raise InputError("fences need at least one feature")
        require_columns(df.columns, features)
        fences = []
        for feature, quartiles in compute_column_quantiles(
            df, features, (0.25, 0.75), relative_error
        ).items():
            if quartiles.n_values:
                q1, q3 = quartiles.values
                margin = iqr_multiplier * (q3 - q1)
                fences.append(
                    Fence(feature, quartiles.n_values, q1, q3, q1 - margin, q3 + margin)
                )
            else:
                fences.append(Fence(feature, 0))
        return cls(tuple(fences))

    @property
    def features(self) -> list[str]:
        """The names of the monitored columns."""
        return [fence.feature for fence in self.fences]

    def is_outlier(self) -> Column:
        """Return true if any column is out of bounds, otherwise null if any is null, otherwise false."""
        return expr(" OR ".join(fence.outside() for fence in self.fences))

    def verdict(self) -> Column:
        """Return 1 for outliers and 0 otherwise, including rows where ``is_outlier`` is null."""
        return when(self.is_outlier(), 1).otherwise(0)

    def flag(self, df: DataFrame) -> DataFrame:
        """Add ``is_anomaly``, which is null when a missing value makes the result unknown."""
        return df.withColumn(PREDICTION, self.is_outlier().cast("int"))

    def outliers(self, df: DataFrame) -> DataFrame:
        """Return only the rows outside the fences."""
        return df.filter(self.is_outlier())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per monitored column with its quartiles and bounds."""
        return create_small_df(spark, map(astuple, self.fences), FENCE_SCHEMA)

    def count_outside(self, df: DataFrame) -> DataFrame:
        """Return ``to_frame`` plus ``n_outside``, the count of finite out-of-bounds values per column."""
        count_exprs = [
            f"count_if({sql.is_finite(fence.feature)} AND {fence.outside()}) AS {sql.name(fence.feature)}"
            for fence in self.fences
        ]
        counts_df = df.selectExpr(*count_exprs).unpivot(
            [], None, "feature", "n_outside"
        )
        return broadcast(self.to_frame(df.sparkSession)).join(counts_df, "feature")

    def compare_subsets(self, df: DataFrame) -> DataFrame:
        """Compute detection counts, precision and recall on labelled rows for each non-empty feature subset.

        Rows are first aggregated by a bitmask of the fences they violate, so one scan covers all subsets.
        """
        fence_bits = {
            fence: 1 << position for position, fence in enumerate(self.fences)
        }
        subset_masks = {
            "+".join(fence.feature for fence in subset): sum(
                fence_bits[fence] for fence in subset
            )
            for size in range(1, len(self.fences) + 1)
            for subset in combinations(self.fences, size)
        }
        violation_mask = " + ".join(
            f"if({fence.outside()}, {bit}, 0)" for fence, bit in fence_bits.items()
        )
        mask_counts = (
            filter_labelled(df)
            .groupBy(expr(violation_mask).alias("crossed"), LABEL)
            .count()
        )

        def count_where(condition: str) -> Column:
            return expr(f"coalesce(sum(count) FILTER (WHERE {condition}), 0)")

        subset_metrics = [
            struct(
                lit(features).alias("features"),
                count_where(f"crossed & {mask} > 0").alias("n_flagged"),
                count_where(f"crossed & {mask} > 0 AND {LABEL} = {FRAUD}").alias(
                    "n_caught"
                ),
            )
            for features, mask in subset_masks.items()
        ]
        totals = mask_counts.agg(
            array(*subset_metrics).alias("subsets"),
            count_where(f"{LABEL} = {FRAUD}").alias("n_fraud"),
        )
        return totals.selectExpr("inline(subsets)", "n_fraud").selectExpr(
            "features",
            "n_flagged",
            "n_caught",
            "try_divide(n_caught, n_flagged) AS hit_rate",
            "try_divide(n_caught, n_fraud) AS recall",
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the fences to ``model_dir``, overwriting any existing model."""
        files.write_json(
            spark,
            f"{model_dir}/{files.MODEL_FILE}",
            [asdict(fence) for fence in self.fences],
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Fences":
        """Load the fences from ``model_dir``."""
        return cls(
            tuple(
                Fence(**fence)
                for fence in files.read_json(spark, f"{model_dir}/{files.MODEL_FILE}")
            )
        )
