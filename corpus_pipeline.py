"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents`` and
``labels`` tables. All stages except the last preserve the columns of ``docs``, including any extra columns. Texts are
read without truncation, and empty input produces empty output.

Run it with ``spark-submit corpus_pipeline.py TABLES OUTPUT``, and add ``--work-folder`` to make the run resumable.
"""

import argparse
import uuid
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length
from pyspark.sql.types import StructType

from txnsentry.errors import InputError
from txnsentry.llm.line_chunks import remove_repeated_chunks
from txnsentry.llm.mixing import apply_mix, plan_mix
from txnsentry.llm.packing import assemble_sequences, pack_pieces
from txnsentry.llm.quality import QualityModel, compute_document_statistics
from txnsentry.llm.queries import is_held_out, read_table, training_labels
from txnsentry.llm.simhash import drop_near_duplicates
from txnsentry.llm.tokens import tokenize_and_chunk
from txnsentry.session import create_session
from txnsentry.sources import files
from txnsentry.workspace import new_scratch_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def _with_small_arrow_batches(stage: Stage) -> Stage:
    """Cap Arrow batches sent to Python at a few MB, unless the session already sets a limit. Results are unaffected."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
            spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_arrow_batches
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in ``sf_dir``.

    Null text is scored as an empty string, and duplicate rows are either all kept or all dropped.
    """
    training_docs = read_table(spark, sf_dir, "documents").filter(~is_held_out())
    return QualityModel.fit(
        compute_document_statistics(training_docs), training_labels(spark, sf_dir)
    ).keep_good(docs)


@_with_small_arrow_batches
def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus. No rows are dropped, and ``n_chars`` is recomputed.

    Null text stays null, later copies of a multi-line text become empty, and duplicate rows get the same result.
    """
    cleaned = remove_repeated_chunks(docs)
    return (
        cleaned.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else cleaned
    )


@_with_small_arrow_batches
def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents connected by a SimHash Hamming distance of at most 2, and keep the lowest id per cluster.

    Null and empty texts form one cluster, null ids sort last, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented sources and upsample underrepresented ones, to at most three copies with the same id.

    Source weights cycle through 1, 2, 3 in sort order, nulls last. Texts with no words are dropped; none is truncated.
    """
    return apply_mix(docs, plan_mix(docs))


@_with_small_arrow_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per token chunk, with its token ids, their checksum and its position in a 2048-token sequence.

    Null or empty text yields only the EOS token, and duplicate rows are each packed. Other input columns are dropped.
    """
    return pack_pieces(tokenize_and_chunk(docs)).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each output as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, work_folder: str
) -> DataFrame:
    """Like ``run``, but checkpoint each stage in ``work_folder`` and skip stages completed by an earlier call.

    A stage is complete once its ``<stage>.json`` manifest records the output table and row count. Output from an
    interrupted attempt is ignored but not deleted. Raises ``InputError`` if the checkpoints were created from input
    tables with a different path or size.
    """
    input_paths = [f"{sf_dir}/{name}.parquet" for name in ("documents", "labels")]
    input_fingerprint = {
        files.qualify_path(spark, path): files.get_size_bytes(spark, path)
        for path in input_paths
    }
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        manifest_path = f"{work_folder}/{name}.json"
        if not files.exists(spark, manifest_path):
            result = stage(spark, docs, sf_dir)
            table = f"{name}-{uuid.uuid4().hex[:12]}"
            result.write.parquet(f"{work_folder}/{table}")
            n_rows = (
                spark.read.schema(result.schema)
                .parquet(f"{work_folder}/{table}")
                .count()
            )
            new_manifest = {
                "table": table,
                "n_rows": n_rows,
                "made_from": input_fingerprint,
                "schema": result.schema.jsonValue(),
            }
            files.write_json(spark, manifest_path, new_manifest)
        manifest = files.read_json(spark, manifest_path)
        if manifest["made_from"] != input_fingerprint:
            raise InputError(
                f"{manifest_path} was made from other input; choose another work folder"
            )
        docs = spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            f"{work_folder}/{manifest['table']}"
        )
        input_fingerprint = manifest["table"]
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one row of padded token ids per sequence."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack documents for training."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the table of sequences")
    parser.add_argument(
        "--work-folder",
        help="shared folder for the stages' results; name it again to resume a run",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or create_session("corpus pipeline")
    pieces = (
        run_with_checkpoints(spark, args.tables, args.work_folder)
        if args.work_folder
        else run(spark, args.tables)
    )
    assemble_sequences(pieces).write.parquet(args.output)


if __name__ == "__main__":
    main()
