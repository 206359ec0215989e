"""Shared setup for streaming jobs: output locations and the persistent state needed to resume after a restart."""

import logging
import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from txnsentry.detectors.classifiers import HoldOut, RandomForest
from txnsentry.detectors.fences import Fences
from txnsentry.detectors.shift_monitor import Baseline
from txnsentry.errors import InputError
from txnsentry.functions.clock import to_naive_utc
from txnsentry.operators.training import FitOptions
from txnsentry.schema import FEATURES
from txnsentry.session import run_concurrently
from txnsentry.sources import files
from txnsentry.sources.stream_tables import read_current
from txnsentry.sources.transactions import layout_of, load_history

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming job that can be run repeatedly. ``result`` reads the output written so far."""

    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, trigger_interval: str = "1 second") -> StreamingQuery:
        """Start a background query that runs until stopped."""
        return self.writer.trigger(processingTime=trigger_interval).start()

    def start_bounded(self) -> StreamingQuery:
        """Start a background query that stops after processing all currently available data."""
        return self.writer.trigger(availableNow=True).start()

    def catch_up(self) -> None:
        """Process all currently available data, blocking until the query terminates."""
        self.start_bounded().awaitTermination()


class StreamSetup:
    """Manages a stream's ``output`` and ``state`` directories and the historical data used to fit its models.

    Models and settings from the first run are saved in ``state`` alongside the checkpoint. Later runs load them
    from there without reading the historical data.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state: str,
        history: str | DataFrame | None = None,
        options: FitOptions = FitOptions(FEATURES),
    ) -> None:
        self.spark = spark
        self.output = output
        self.state = state
        self._history_source = history
        self._options = options
        self._opening = threading.Lock()
        # Check output ownership: micro-batch IDs restart at 0 with new state and would overwrite another stream's data.
        owner_path = f"{output}/_stream.json"
        stream_id = self.decide_once("identity", lambda: uuid.uuid4().hex)
        if not files.exists(spark, owner_path):
            files.write_json(spark, owner_path, {"identity": stream_id, "state": state})
        elif (owner := files.read_json(spark, owner_path))["identity"] != stream_id:
            raise InputError(
                f"{output} belongs to the stream with its state in {owner['state']}"
            )

    @property
    def _progress(self) -> str:
        return f"{self.state}/progress"

    @property
    def _history(self) -> tuple[DataFrame, list[str]]:
        """The historical transactions and their feature names, loaded once and shared by concurrent fits."""
        with self._opening:
            return self._opened_history

    @cached_property
    def _opened_history(self) -> tuple[DataFrame, list[str]]:
        if self._history_source is None:
            raise InputError(
                f"no models are saved in {self.state}, so a history to fit them on is needed"
            )
        return load_history(
            self.spark,
            self._history_source,
            self._options.features,
            self._options.fenced,
        )

    def fences(self) -> Fences:
        """Load the stream's IQR fences, fitting and saving them on the first run."""
        model_dir = f"{self.state}/fences"
        if not self._is_saved(model_dir):
            transactions, _ = self._history
            Fences.fit(transactions, self._options.fenced).save(self.spark, model_dir)
        return Fences.load(self.spark, model_dir)

    def forest(self) -> RandomForest:
        """Load the stream's random forest. On the first run, train it and save it with its holdout metrics."""
        model_dir = f"{self.state}/random_forest"
        if self._is_saved(model_dir):
            forest = RandomForest.load(self.spark, model_dir)
            forest.lay_out()
            return forest
        holdout = HoldOut.of(*self._history)
        forest = RandomForest.fit(
            holdout.training(), max_training_rows=self._options.max_training_rows
        )
        tasks = [
            partial(holdout.test, forest),
            partial(forest.save, self.spark, model_dir),
        ]
        metrics, _ = run_concurrently(self.spark, tasks)
        files.write_json(self.spark, f"{model_dir}/hold_out.json", metrics)
        return forest

    def fences_and_forest(self) -> tuple[Fences, RandomForest]:
        """Load or fit both models concurrently, so fitting the fences uses idle time during forest training."""
        return tuple(run_concurrently(self.spark, [self.fences, self.forest]))

    def baseline(self) -> Baseline:
        """Return the baseline feature distributions, computed from the historical data on the first run."""
        return Baseline(
            **self.decide_once("baseline", lambda: vars(Baseline.fit(*self._history)))
        )

    def anchor(self, default: datetime) -> datetime:
        """Return the timestamp of offset zero. The first run saves ``default``, so restarts never shift timestamps."""
        return datetime.fromisoformat(
            self.decide_once("anchor", to_naive_utc(default).isoformat)
        )

    def history_layout(self) -> list[str]:
        """Return the historical data's column names in order, which are also the default columns for feed files."""
        return self.decide_once(
            "layout", partial(layout_of, self.spark, self._history_source)
        )

    def decide_once(self, name: str, compute_value: Callable[[], Any]) -> Any:
        """Return the value saved under ``name``, computing and saving it on the first run."""
        path = f"{self.state}/{name}.json"
        if not files.exists(self.spark, path):
            files.write_json(self.spark, path, compute_value())
        return files.read_json(self.spark, path)

    def _is_saved(self, model_dir: str) -> bool:
        model_exists = files.exists(self.spark, f"{model_dir}/{files.MODEL_FILE}")
        log.info("%s %s", "resuming with" if model_exists else "fitting", model_dir)
        return model_exists

    def table(self, name: str) -> str:
        """Return the path of the named output table."""
        return f"{self.output}/{name}"

    def reader(self, name: str, schema: str | StructType) -> Callable[[], DataFrame]:
        """Return a function that reads the current snapshot of the named output table."""
        return partial(read_current, self.spark, self.table(name), schema)

    def append(self, df: DataFrame, name: str) -> StreamJob:
        """Build a job that appends ``df`` to a table. Spark's file sink provides exactly-once semantics."""
        writer = df.writeStream.format("parquet").options(
            path=self.table(name), checkpointLocation=self._progress
        )
        return StreamJob(writer, self.reader(name, df.schema))

    def for_each(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        read_result: Callable[[], DataFrame],
        mode: str = "append",
    ) -> StreamJob:
        """Build a job that passes each micro-batch and its ID to ``process_batch``, which must be idempotent."""
        writer = (
            df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", self._progress)
        )
        return StreamJob(writer, read_result)
