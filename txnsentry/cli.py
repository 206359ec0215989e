"""Command-line interface: ``python -m txnsentry <command> ...``."""

import argparse
import logging
import signal
import sys
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import fields
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnsentry.detectors.live import BATCH_SCALING, SCALINGS
from txnsentry.errors import InputError
from txnsentry.jobs.drift import drift_study
from txnsentry.jobs.export import export_balanced_chunks, export_points
from txnsentry.jobs.fit import fit_detectors
from txnsentry.jobs.load_csv import load_csv
from txnsentry.jobs.score import hits_per_detector, score_live_feed, score_table
from txnsentry.jobs.streams import STREAM_KINDS, open_stream
from txnsentry.jobs.studies import anomaly_study, classifier_study, outlier_study
from txnsentry.jobs.train import search_forests, train_forest, train_logistic
from txnsentry.operators.shifts import MILD_SHIFT, Shift
from txnsentry.operators.training import MAX_TRAINING_ROWS, FitOptions
from txnsentry.schema import COLUMNS, MONITORED_COLUMNS
from txnsentry.session import create_session
from txnsentry.sources.chunks import CHUNK_ROWS
from txnsentry.sources.csv_files import BATCH_PREFIX
from txnsentry.sources.stream_tables import TARGET_FILE_BYTES, compact
from txnsentry.streaming.latency import latency_report, time_micro_batches
from txnsentry.streaming.setup import StreamJob

_SOURCE_HELP = "headed CSV file or folder, Parquet table, or name of a catalog table"

_GRACE_SECONDS = 20


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job, print its summary and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    job = options.pop("job")
    if "fenced" in options:
        options["options"] = FitOptions(
            *[options.pop(field.name) for field in fields(FitOptions)]
        )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("txnsentry").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or create_session(f"txnsentry {command}")
    try:
        job(spark, **options).show(100, truncate=False)
    except InputError as error:
        print(f"txnsentry {command}: {error}", file=sys.stderr)
        return 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="txnsentry", description="Find fraudulent card transactions with Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Callable[..., DataFrame], summary: str, **positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for arg_name, help_text in positionals.items():
            subparser.add_argument(arg_name, help=help_text)
        return subparser

    fit_parser = add_command(
        "fit",
        fit_detectors,
        "fit and save the detectors",
        history=_SOURCE_HELP,
        model_folder="their folder",
    )
    _add_fit_arguments(fit_parser)
    score_parser = add_command(
        "score",
        lambda spark, **kwargs: hits_per_detector(score_table(spark, **kwargs)),
        "judge stored transactions with saved detectors",
        model_folder="folder written by 'fit'",
        transactions=_SOURCE_HELP,
        output="folder for the table of verdicts",
    )
    score_parser.add_argument(
        "--keep-unlabelled",
        action="store_true",
        help="also judge rows whose label is empty",
    )

    watch_parser = add_command(
        "watch",
        partial(_run_stream, score_live_feed),
        "judge every arriving CSV file with three detectors",
    )
    _add_stream_arguments(watch_parser)
    _add_fit_arguments(watch_parser)
    watch_parser.add_argument(
        "--forest-scaling",
        choices=SCALINGS,
        default=BATCH_SCALING,
        help="ranges of the forest's input",
    )
    watch_parser.add_argument(
        "--keep-unlabelled",
        action="store_true",
        help="also judge rows whose label is empty",
    )
    watch_parser.add_argument(
        "--shift",
        type=_parse_shift,
        metavar="BATCH:FACTOR",
        help="multiply watched columns from BATCH on",
    )

    stream_parser = add_command(
        "stream",
        partial(_run_stream, open_stream),
        "run one detector or monitor on arriving CSV files",
    )
    stream_parser.add_argument("kind", choices=STREAM_KINDS)
    _add_stream_arguments(stream_parser)

    export_parser = add_command(
        "export",
        export_balanced_chunks,
        "clean a raw export, balance it with synthetic frauds and write numbered CSV chunks",
        source=_SOURCE_HELP,
        output="folder for the chunks",
    )
    export_parser.add_argument(
        "--chunk-rows",
        type=int,
        default=CHUNK_ROWS,
        help="rows per file (default: %(default)s)",
    )
    export_parser.add_argument(
        "--first-rescaled-chunk",
        type=int,
        default=MILD_SHIFT.start,
        help="(default: %(default)s)",
    )
    export_parser.add_argument(
        "--factor", type=float, default=MILD_SHIFT.factor, help="(default: %(default)s)"
    )

    add_command(
        "export-points",
        export_points,
        "write stored points as line-protocol files for a time-series store",
        points_table="table of points that a stream wrote",
        output="folder for the files",
    )
    add_command(
        "load",
        load_csv,
        "load new CSV files into a clean table and set incomplete lines aside",
        folder="folder of headed CSV files",
        output="folder for both tables",
    )
    compact_parser = add_command(
        "compact",
        compact,
        "merge a stream's small files",
        table="table with a folder per micro-batch",
    )
    compact_parser.add_argument(
        "--target-file-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="(default: %(default)s)",
    )
    for name, study, summary in (
        (
            "train-logistic",
            train_logistic,
            "train a logistic model and report how it does",
        ),
        (
            "train-forest",
            train_forest,
            "train the random forest and report how it does",
        ),
        (
            "tune-forest",
            search_forests,
            "cross-validate 27 sizes of the random forest and refit the best",
        ),
        (
            "outlier-study",
            outlier_study,
            "profile the history and try fences and a z-score",
        ),
        (
            "classifier-study",
            classifier_study,
            "compare a logistic model, two forests and the cascade",
        ),
        (
            "anomaly-study",
            anomaly_study,
            "compare k-means distance, isolation forest and DBSCAN",
        ),
    ):
        add_command(
            name,
            study,
            summary,
            history=_SOURCE_HELP,
            report_folder="folder for the report tables",
        )
    add_command(
        "drift-study",
        drift_study,
        "show how detectors fitted on the history hold up on a later feed",
        history=_SOURCE_HELP,
        feed="folder with one headed CSV file per batch, or table with txn_id and batch_id",
        report_folder="folder for the report tables",
    )
    return parser


def _add_fit_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--features",
        type=_parse_columns,
        metavar="A,B",
        help="(default: all but ids, time and label)",
    )
    parser.add_argument(
        "--fenced",
        type=_parse_columns,
        default=MONITORED_COLUMNS,
        metavar="A,B",
        help="(default: %(default)s)",
    )
    parser.add_argument(
        "--max-training-rows",
        type=int,
        default=MAX_TRAINING_ROWS,
        help="for the random forest (default: %(default)s)",
    )


def _add_stream_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("history", help=_SOURCE_HELP)
    parser.add_argument("feed_folder", help="folder to watch; move each file in whole")
    parser.add_argument("output", help="folder for the stream's tables")
    parser.add_argument(
        "state", help="folder for progress, models and time anchor; reuse it to resume"
    )
    parser.add_argument(
        "--once",
        action="store_true",
        help="process what has arrived, report the latency and stop",
    )
    parser.add_argument(
        "--files-per-trigger",
        type=int,
        default=1,
        help="files per micro-batch (default: 1)",
    )
    parser.add_argument(
        "--anchor",
        type=datetime.fromisoformat,
        help="moment of offset zero (default: 3 days ago)",
    )
    parser.add_argument(
        "--no-feed-ids",
        dest="feed_layout",
        action="store_const",
        const=COLUMNS,
        help="files have just the 31 columns",
    )
    parser.add_argument(
        "--feed-columns",
        dest="feed_layout",
        type=_parse_columns,
        metavar="A,B",
        help="a file's columns",
    )
    parser.add_argument(
        "--batch-prefix",
        default=BATCH_PREFIX,
        help="PREFIX12.csv is batch 12 (default: %(default)s)",
    )


def _parse_columns(text: str) -> list[str]:
    return [name for part in text.split(",") if (name := part.strip().lower())]


def _parse_shift(text: str) -> Shift:
    try:
        start, factor = text.split(":")
        return Shift(int(start), float(factor))
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"expected a batch and a factor, as in 21:1.7, not {text!r}"
        ) from None


def _run_stream(
    open_job: Callable[..., StreamJob], spark: SparkSession, once: bool, **options
) -> DataFrame:
    job = open_job(spark, **options)
    query = job.start_bounded() if once else job.start()
    with _stop_on_signal(query):
        return latency_report(spark, time_micro_batches(query))


@contextmanager
def _stop_on_signal(query: StreamingQuery) -> Iterator[None]:
    """Stop the query on SIGINT or SIGTERM, between micro-batches if possible. An interrupted batch reruns on restart."""

    def stop_when_idle() -> None:
        deadline = time.monotonic() + _GRACE_SECONDS
        while query.status["isTriggerActive"] and time.monotonic() < deadline:
            time.sleep(0.1)
        query.stop()

    # Signal handlers run on the main thread, which may be blocked in a JVM call and unable to make another.
    def handle_signal(*_) -> None:
        threading.Thread(target=stop_when_idle).start()

    previous_handlers = {
        signum: signal.signal(signum, handle_signal)
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
