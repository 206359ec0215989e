"""Feature scaling with statistics that are either fitted once or computed per batch."""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.functions import sql
from txnsentry.operators.frames import estimate_task_count
from txnsentry.operators.groups import GroupFacts
from txnsentry.operators.quantiles import unpivot_finite_values
from txnsentry.schema import BATCH, FEATURES, VECTOR
from txnsentry.sources import files

# Output of min-max scaling for a constant column.
MID_RANGE = 0.5

BATCH_SIZE = "batch_size"

_SCALING_FILE = "scaling.json"

# Up to this row count, Spark's file open cost outweighs the size in bytes of a batch's file.
_SMALL_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class Scaling:
    """Per-feature linear scaling that maps ``low`` to 0 and ``high`` to 1. Out-of-range values are not clipped."""

    features: tuple[str, ...]
    low: tuple[float | None, ...]
    high: tuple[float | None, ...]
    if_constant: float

    @classmethod
    def min_max(cls, df: DataFrame, features: Sequence[str] = FEATURES) -> "Scaling":
        """Fit min-max scaling on rows with finite features. If ``df`` is empty, every scaled value is null."""
        low, high = df.selectExpr(
            _feature_array_sql("min({0})", features),
            _feature_array_sql("max({0})", features),
        ).first()
        return cls(tuple(features), tuple(low), tuple(high), MID_RANGE)

    @classmethod
    def unit_deviation(
        cls, df: DataFrame, features: Sequence[str] = FEATURES
    ) -> "Scaling":
        """Fit scaling to unit sample standard deviation, without centring. Constant features scale to 0."""
        stddevs = dict(
            unpivot_finite_values(df, features)
            .groupBy("series")
            .agg(F.expr(sql.deviation("value")))
            .collect()
        )
        high = tuple(stddevs.get(i) or 0.0 for i in range(len(features)))
        return cls(tuple(features), (0.0,) * len(features), high, 0.0)

    @classmethod
    def identity(cls, features: Sequence[str] = FEATURES) -> "Scaling":
        """Return a no-op scaling for models that train on unscaled features."""
        return cls(tuple(features), (0.0,) * len(features), (1.0,) * len(features), 0.0)

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each feature column with its scaled value."""
        return df.withColumns(
            {
                name: F.expr(expr)
                for name, expr in zip(self.features, self.expressions())
            }
        )

    def vector(self) -> Column:
        """Return the scaled features, in order, as an array column."""
        return F.expr(sql.array(self.expressions()))

    def expressions(self) -> Iterator[str]:
        """Yield the SQL expression for each scaled feature, in order."""
        for name, low, high in zip(self.features, self.low, self.high):
            if low is None:
                yield sql.NULL_DOUBLE
            elif low == high:
                yield sql.double(self.if_constant)
            elif (low, high) == (0, 1):
                yield f"double({sql.name(name)})"
            else:
                yield f"({sql.name(name)} - {sql.double(low)}) / {sql.double(high - low)}"

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the feature order and ranges to ``model_dir``."""
        files.write_json(spark, f"{model_dir}/{_SCALING_FILE}", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Scaling":
        """Load a saved scaling from ``model_dir``."""
        params = files.read_json(spark, f"{model_dir}/{_SCALING_FILE}")
        return cls(
            tuple(params["features"]),
            tuple(params["low"]),
            tuple(params["high"]),
            params["if_constant"],
        )


@dataclass(frozen=True)
class ScaledBatches:
    """Rows with a ``features`` array that is min-max scaled per batch, and a ``batch_size`` column."""

    rows: DataFrame
    largest_batch: int
    n_rows: int

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str] = FEATURES, expect_few: bool = False
    ) -> "ScaledBatches":
        """Scale finite features per batch. Ranges are aggregated and joined back, so large batches stay distributed.

        ``expect_few`` is faster for a small number of batches, as in a micro-batch, and creates no checkpoint.
        """
        ranges_df = df.groupBy(BATCH).agg(
            F.expr(f"count(*) AS {BATCH_SIZE}"),
            F.expr(f"{_feature_array_sql('min({0})', features)} AS _low"),
            F.expr(f"{_feature_array_sql('max({0}) - min({0})', features)} AS _span"),
        )
        batch_stats = GroupFacts.of(ranges_df, BATCH, BATCH_SIZE, expect_few)
        scaled_sql = sql.chunked_array(
            f"coalesce(try_divide({sql.name(name)} - get(_low, {i}), get(_span, {i})), {sql.double(MID_RANGE)})"
            for i, name in enumerate(features)
        )
        scaled_df = batch_stats.attach(df).selectExpr(
            "* EXCEPT (_low, _span)", f"{scaled_sql} AS {VECTOR}"
        )
        return cls(scaled_df, batch_stats.largest, batch_stats.n_rows)

    @property
    def is_one_small_batch(self) -> bool:
        """Whether all rows belong to a single batch that is too small to benefit from parallelism."""
        return self.n_rows == self.largest_batch <= _SMALL_BATCH_ROWS

    def in_few_tasks(self) -> DataFrame:
        """Coalesce small-file partitions based on the row count, since each task has to load the forest.

        Skipped if any batch is large: its input splits are full and adjacent, so they would be merged into one task.
        """
        if self.largest_batch > _SMALL_BATCH_ROWS:
            return self.rows
        return self.rows.coalesce(
            estimate_task_count(self.rows.sparkSession, self.n_rows)
        )


def _feature_array_sql(template: str, features: Sequence[str]) -> str:
    return sql.array(template.format(sql.name(feature)) for feature in features)
