"""Convert predictions to time-series points with a measurement, an approach tag, three float fields and a timestamp."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    count,
    desc,
    expr,
    lit,
    pmod,
    regexp_replace,
    row_number,
)

from txnsentry.functions.clock import event_time, unix_microseconds
from txnsentry.functions.numbers import format_decimal
from txnsentry.operators.evaluation import build_count_aggregates
from txnsentry.schema import AMOUNT, APPROACH, BATCH, ID, LABEL, PREDICTION

POINT_TIME = "point_time"

# Dashboards depend on these names: the measurement, its tag values and its fields (keyed by source column).
MEASUREMENT = "fraud_detection"
IQR = "IQR"
Z_SCORE = "ZScore"
RANDOM_FOREST = "RandomForest"
ISOLATION_FOREST = "IsolationForest"
FIELDS = {AMOUNT: "Amount", LABEL: "Class", PREDICTION: "is_anomaly"}

POINT_SCHEMA = (
    f"{ID} bigint, {BATCH} bigint, measurement string, {APPROACH} string, {POINT_TIME} timestamp_ntz, "
    f"{AMOUNT} double, {LABEL} double, {PREDICTION} double"
)

# Offset colliding timestamps by up to this many nanoseconds, since the store keeps only one point per timestamp.
_TIE_BREAK_NANOSECONDS = 1_000_000


def to_points(predictions_df: DataFrame, anchor: datetime) -> DataFrame:
    """Convert each row with an ``approach`` and prediction, flagged or not, to a point at ``anchor`` plus its offset."""
    return predictions_df.select(
        ID,
        BATCH,
        lit(MEASUREMENT).alias("measurement"),
        APPROACH,
        event_time(anchor).alias(POINT_TIME),
        *[expr(f"double({column}) AS {column}") for column in FIELDS],
    )


def to_line_protocol() -> Column:
    """Serialize a point to line protocol with a nanosecond timestamp, omitting null fields."""
    escaped_tag = regexp_replace(APPROACH, "[, =]", r"\\$0")
    fields = concat_ws(
        ",",
        *[
            concat(lit(f"{name}="), format_decimal(column))
            for column, name in FIELDS.items()
        ],
    )
    timestamp_ns = unix_microseconds(POINT_TIME) * 1000 + pmod(
        ID, lit(_TIE_BREAK_NANOSECONDS)
    )
    return concat_ws(
        " ",
        concat("measurement", lit(f",{APPROACH}="), escaped_tag),
        fields,
        timestamp_ns.cast("string"),
    )


def get_latest_points(points_df: DataFrame) -> DataFrame:
    """Keep the latest write per approach and timestamp. Writes are totally ordered, so batching has no effect."""
    latest_first = [desc(column) for column in (BATCH, ID, *FIELDS)]
    # Spark also applies this limit map-side, so a hot timestamp shuffles only one row per task.
    rank = row_number().over(
        Window.partitionBy(APPROACH, POINT_TIME).orderBy(*latest_first)
    )
    return points_df.withColumn("_place", rank).filter("_place = 1").drop("_place")


def summarise_points(
    points_df: DataFrame, by: Sequence[str] = (BATCH, APPROACH)
) -> DataFrame:
    """Compute the point, flagged and fraud counts, total amount and time range for each group."""
    return points_df.groupBy(*by).agg(
        count("*").alias("n_points"),
        *build_count_aggregates("n_flagged", "n_fraud"),
        F.sum(AMOUNT).alias("amount_sum"),
        F.min(POINT_TIME).alias("first_time"),
        F.max(POINT_TIME).alias("last_time"),
    )
