"""Detect data drift without labels, using each feature's Kolmogorov-Smirnov (KS) distance from the history.

The history is summarized as about 2,000 quantiles per feature (the *knots*), with exact counts at and between them.
The distance is exact at the knots, and the historical mass between adjacent knots is small enough to bound the error
by ``MAX_ERROR``. Batches of any size are pre-aggregated into bucket counts before the shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr, posexplode

from txnsentry.functions import sql
from txnsentry.functions.vectors import vector
from txnsentry.kernels.blocks import as_list_array
from txnsentry.operators.frames import create_small_df
from txnsentry.operators.quantiles import compute_column_quantiles
from txnsentry.schema import BATCH, FEATURES

MAX_ERROR = 0.001
# Kolmogorov-Smirnov critical value at a significance level of 0.001.
CRITICAL_VALUE = 1.95

FINDINGS_SCHEMA = (
    f"{BATCH} bigint, column_name string, n_values bigint, n_history bigint, distance double, threshold double, "
    "is_shifted boolean"
)

_HISTOGRAM_SCHEMA = (
    f"{BATCH} bigint, feature_no int, buckets array<smallint>, sizes array<int>"
)
_DISTANCE_SCHEMA = f"{BATCH} bigint, feature_no int, n_values bigint, distance double"


@dataclass(frozen=True)
class Baseline:
    """Reference distribution per feature: its knots, the cumulative count before each bucket, and the total count.

    Bucket 2k + 1 holds values equal to knot k. Even buckets hold the values between knots.
    """

    features: list[str]
    knots: list[list[float]]
    n_before: list[list[int]]

    @classmethod
    def fit(cls, history: DataFrame, features: Sequence[str] = FEATURES) -> "Baseline":
        """Estimate each feature's distribution from its finite values, independently of the other columns."""
        n_knots = round(2 / MAX_ERROR)
        quantiles = compute_column_quantiles(
            history,
            features,
            [k / n_knots for k in range(1, n_knots + 1)],
            MAX_ERROR / 5,
        )
        knots = [
            sorted(set(quantiles[name].values)) if quantiles[name].n_values else []
            for name in features
        ]
        histograms = [
            np.zeros(2 * len(feature_knots) + 2, np.int64) for feature_knots in knots
        ]
        bucketed_df = history.select(
            posexplode(_bucketize(features, knots)).alias("feature_no", "bucket")
        ).dropna()
        bucket_counts = bucketed_df.groupBy("feature_no", "bucket").count().toArrow()
        for feature_idx, bucket, count in zip(*bucket_counts.to_pydict().values()):
            histograms[feature_idx][bucket + 1] = count
        return cls(
            list(features),
            knots,
            [histogram.cumsum().tolist() for histogram in histograms],
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Return each row's batch id and feature ``buckets`` (null for non-finite values). Supports streaming."""
        return df.select(BATCH, _bucketize(self.features, self.knots).alias("buckets"))

    def compare(self, bucketed_df: DataFrame) -> DataFrame:
        """Return one ``FINDINGS_SCHEMA`` row per batch and feature, given complete batches from ``place``.

        ``distance``, ``threshold`` and ``is_shifted`` are null if the batch or the history has no finite values.
        """
        histograms_df = bucketed_df.mapInArrow(
            partial(_build_histograms, widths=list(map(len, self.n_before))),
            _HISTOGRAM_SCHEMA,
        )
        sorted_df = histograms_df.repartition(BATCH, "feature_no").sortWithinPartitions(
            BATCH, "feature_no"
        )
        ks_df = sorted_df.mapInArrow(
            partial(_compute_ks_distances, n_before=list(map(np.array, self.n_before))),
            _DISTANCE_SCHEMA,
        )

        rows = [
            (feature_idx, name, cum_counts[-1])
            for feature_idx, (name, cum_counts) in enumerate(
                zip(self.features, self.n_before)
            )
        ]
        feature_lookup = create_small_df(
            bucketed_df.sparkSession,
            rows,
            "feature_no int, column_name string, n_history bigint",
        )
        joined_df = ks_df.join(broadcast(feature_lookup), "feature_no")
        distances_df = joined_df.select(
            BATCH, "column_name", "n_values", "n_history", "distance"
        )
        critical_distance = f"{sql.double(CRITICAL_VALUE)} * sqrt(try_divide(1, n_values) + try_divide(1, n_history))"
        result_df = distances_df.withColumn(
            "threshold", expr(f"{sql.double(MAX_ERROR)} + {critical_distance}")
        )
        return result_df.withColumn("is_shifted", expr("distance > threshold"))


def _build_histograms(
    blocks: Iterator[pa.RecordBatch], widths: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Yield a sparse histogram (``buckets``, ``sizes``) per block, batch and feature. Keeps no state across blocks."""
    n_features, width = len(widths), max(widths)
    for block in blocks:
        batch_ids = block[BATCH].dictionary_encode(null_encoding="encode")
        buckets = (
            block["buckets"]
            .flatten()
            .fill_null(-1)
            .to_numpy()
            .reshape(len(block), n_features)
        )
        histogram_idx = batch_ids.indices.to_numpy().astype(np.int64)[
            :, None
        ] * n_features + np.arange(n_features)
        flat_idx, counts = np.unique(
            (histogram_idx * width + buckets)[buckets >= 0], return_counts=True
        )
        batch_idx, feature_idx = np.divmod(
            np.arange(len(batch_ids.dictionary) * n_features, dtype=np.int32),
            n_features,
        )
        lengths = np.bincount(flat_idx // width, minlength=len(batch_idx))
        yield pa.record_batch(
            {
                BATCH: batch_ids.dictionary.take(batch_idx),
                "feature_no": feature_idx,
                "buckets": as_list_array((flat_idx % width).astype(np.int16), lengths),
                "sizes": as_list_array(counts.astype(np.int32), lengths),
            }
        )


def _compute_ks_distances(
    blocks: Iterator[pa.RecordBatch], n_before: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Merge partial histograms sorted by batch and feature, and compare each empirical CDF with the baseline's."""

    def iter_histograms() -> Iterator[tuple]:
        for block in blocks:
            keys = zip(block[BATCH].to_pylist(), block["feature_no"].to_pylist())
            yield from zip(
                keys,
                *(
                    block[name].to_numpy(zero_copy_only=False)
                    for name in ("buckets", "sizes")
                ),
            )

    def iter_distances() -> Iterator[tuple]:
        for (batch_id, feature_idx), histograms in groupby(
            iter_histograms(), itemgetter(0)
        ):
            baseline_cum_counts = n_before[feature_idx]
            counts = np.zeros_like(n_before[feature_idx])
            for _, buckets, partial_counts in histograms:
                counts[buckets + 1] += partial_counts
            cum_counts = counts.cumsum()
            distance = (
                np.abs(
                    cum_counts / cum_counts[-1]
                    - baseline_cum_counts / baseline_cum_counts[-1]
                ).max()
                if cum_counts[-1] and baseline_cum_counts[-1]
                else None
            )
            yield batch_id, feature_idx, cum_counts[-1], distance

    row_type = pa.struct(
        {
            BATCH: pa.int64(),
            "feature_no": pa.int32(),
            "n_values": pa.int64(),
            "distance": pa.float64(),
        }
    )
    for rows in batched(iter_distances(), 10_000):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _bucketize(features: Sequence[str], knots: list[list[float]]) -> Column:
    edges = [
        np.column_stack([feature_knots, np.nextafter(feature_knots, np.inf)]).ravel()
        for feature_knots in map(np.array, knots)
    ]

    @arrow_udf("array<int>")
    def find_buckets(vectors: pa.Array) -> pa.Array:
        values = (
            vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(edges))
        )
        bucket_idx = np.column_stack(
            [
                feature_edges.searchsorted(column, "right")
                for feature_edges, column in zip(edges, values.T)
            ]
        )
        buckets = pa.array(
            bucket_idx.ravel(), pa.int32(), mask=~np.isfinite(values).ravel()
        )
        return as_list_array(buckets, np.full(len(values), len(edges)))

    return find_buckets(vector(features))
