"""Replay a stored feed through a streaming job, to backfill its tables or test it on historical traffic."""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from txnsentry.operators.quantiles import compute_column_quantiles
from txnsentry.schema import BATCH
from txnsentry.session import run_concurrently
from txnsentry.sources import files
from txnsentry.sources.chunks import with_csv_headers
from txnsentry.sources.csv_files import read_feed_stream
from txnsentry.streaming.setup import StreamJob

# A replay has no latency requirement, so it delivers many batches at a time to reduce micro-batch overhead.
N_DELIVERIES = 3

# A delivery may span only a few input partitions. Cap the file size, as one large row group is scored on one core.
_ROWS_PER_FILE = 50_000


class FeedReplay:
    """Delivers a stored feed to the ``landing`` directory in complete batches, in ascending batch order."""

    def __init__(self, feed: DataFrame, folder: str, as_csv: bool = False) -> None:
        self.spark = feed.sparkSession
        self.feed = feed
        self.as_csv = as_csv
        self.prepared = f"{folder}/prepared"
        self.landing = f"{folder}/landing"
        self.layout = [column for column in feed.columns if column != BATCH]
        files.make_dirs(self.spark, self.landing)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the landing directory."""
        if self.as_csv:
            return read_feed_stream(
                self.spark, self.landing, self.layout, files_per_trigger=None
            )
        return self.spark.readStream.schema(self.feed.schema).parquet(
            self.landing, recursiveFileLookup=True
        )

    def prepare(self, upper_bounds: Sequence[int]) -> None:
        """Stage one delivery per inclusive batch ID bound in ``upper_bounds``, plus one for the remaining batches."""
        delivery_id = expr(
            " + ".join(["0", *[f"int({BATCH} > {bound})" for bound in upper_bounds]])
        )
        if self.as_csv:
            df = with_csv_headers(
                self.feed.withColumn("delivery", delivery_id).hint("rebalance", BATCH)
            )
            df.write.partitionBy("delivery", BATCH).csv(self.prepared, header=True)
            return
        # Write each batch range separately to avoid the in-memory sort of a partitioned write.
        # A range may span only a few input partitions, so run the writes concurrently to use all cores.
        ranges = enumerate(pairwise([None, *sorted(upper_bounds), None]))
        run_concurrently(
            self.spark,
            [partial(self._write_delivery, index, *bounds) for index, bounds in ranges],
        )

    def _write_delivery(
        self, delivery_id: int, lower_bound: int | None, upper_bound: int | None
    ) -> None:
        df = (
            self.feed
            if lower_bound is None
            else self.feed.filter(col(BATCH) > lower_bound)
        )
        df = df if upper_bound is None else df.filter(col(BATCH) <= upper_bound)
        if not df.isEmpty():
            df.write.option("maxRecordsPerFile", _ROWS_PER_FILE).parquet(
                f"{self.prepared}/delivery={delivery_id}"
            )

    def deliver(self, delivery_id: int) -> None:
        """Move a staged delivery into the landing directory. The stream must be stopped during the move."""
        staging_dir = f"{self.prepared}/delivery={delivery_id}"
        if files.exists(self.spark, staging_dir):
            files.move(self.spark, staging_dir, f"{self.landing}/{delivery_id}")

    def run(
        self, build_job: Callable[[], StreamJob], n_deliveries: int = N_DELIVERIES
    ) -> DataFrame:
        """Build a job that watches ``landing``, run it to completion after each delivery, and return its result."""
        job, _ = run_concurrently(
            self.spark, [build_job, lambda: self.prepare(self._even_cuts(n_deliveries))]
        )
        for delivery_id in range(n_deliveries):
            self.deliver(delivery_id)
            job.catch_up()
        return job.result()

    def _even_cuts(self, n_deliveries: int) -> list[int]:
        probabilities = [index / n_deliveries for index in range(1, n_deliveries)]
        quantiles = compute_column_quantiles(
            self.feed, [BATCH], probabilities, relative_error=0.1
        )[BATCH]
        return (
            [int(quantile) for quantile in quantiles.values]
            if quantiles.n_values
            else []
        )
