"""End-to-end tests for the corpus pipeline, from documents to packed sequences."""

import json

import pandas as pd
import pytest

import corpus_pipeline
from tests.helpers import data_dir, rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    load_test_table,
    with_conflicting_columns,
)
from tests.test_lost_executors import assert_survives_lost_executors
from txnsentry.errors import InputError
from txnsentry.llm import queries
from txnsentry.llm.packing import assemble_sequences


def read_stage_outputs(spark, docs, output_dir):
    """Run each stage in order, write its output to Parquet and yield the reloaded DataFrame."""
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir("sf0.01")).write.parquet(str(output_dir / name))
        yield (docs := spark.read.parquet(str(output_dir / name)))


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    source = load_test_table("documents")
    docs = queries.read_table(spark, data_dir("sf0.01"), "documents")
    results = list(read_stage_outputs(spark, docs, tmp_path))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    filtered, line_deduped, near_deduped, mixed, pieces = (
        result.toPandas() for result in results
    )

    labels = load_test_table("labels")
    assert (
        labels.doc_id.isin(filtered.doc_id) == labels.quality
    ).mean() > 0.98 and len(filtered.merge(source)) == len(filtered)
    assert (
        sorted(line_deduped.doc_id) == sorted(filtered.doc_id)
        and line_deduped.n_chars.sum() < filtered.n_chars.sum()
    )
    assert (line_deduped.n_chars == line_deduped.text.str.len()).all()
    assert near_deduped.text.is_unique and 0.85 * len(filtered) < len(
        near_deduped.merge(line_deduped)
    ) == len(near_deduped) < len(filtered)
    assert len(mixed.merge(near_deduped)) == len(mixed) and set(
        mixed.doc_id.value_counts()
    ) <= {1, 2, 3}
    assert mixed.n_chars.sum() == pytest.approx(near_deduped.n_chars.sum(), rel=0.03)
    pd.testing.assert_series_equal(
        pieces.query("start == 0").groupby("doc_id").size(),
        mixed.groupby("doc_id").size(),
    )

    corpus_pipeline.main([data_dir("sf0.01"), str(tmp_path / "sequences")])
    assert rows(spark.read.parquet(str(tmp_path / "sequences"))) == rows(
        assemble_sequences(results[-1])
    )


def test_full_run_packs_all_tokens_without_gaps(spark):
    pieces = (
        corpus_pipeline.run(spark, data_dir("sf0.001"))
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    source = load_test_table("documents", "sf0.001")
    end_offsets = pieces.groupby("sequence_id").length.cumsum()
    assert (
        set(pieces.doc_id) < set(source.doc_id)
        and pieces.doc_id.nunique() > len(source) / 3
    )
    assert (
        pieces.offset + pieces.length == end_offsets
    ).all() and end_offsets.max() <= 2048
    expected_token_counts = (
        pieces.query("start == 0").groupby("doc_id").doc_tokens.sum()
    )
    assert (
        pieces.groupby("doc_id").length.sum().to_dict()
        == expected_token_counts.to_dict()
    )


def test_interrupted_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    calls = []
    work_dir = tmp_path / "work"
    input_dir = data_dir("sf0.001")

    def keep_short_documents(spark, docs, sf_dir):
        calls.append("short")
        return docs.where("n_chars < 500")

    def fail_once_then_pack(spark, docs, sf_dir):
        calls.append("packing")
        if len(calls) == 2:
            return docs.selectExpr(
                "string(raise_error('stopped while writing')) AS text"
            )
        return corpus_pipeline.pack_sequences(spark, docs, sf_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("short", keep_short_documents), ("packing", fail_once_then_pack)],
    )
    argv = [input_dir, str(tmp_path / "sequences"), "--work-folder", str(work_dir)]
    with pytest.raises(Exception, match="stopped while writing"):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)

    short_docs = load_test_table("documents", "sf0.001").query("n_chars < 500")
    assert sorted(pd.read_parquet(tmp_path / "sequences").doc_ids.explode()) == sorted(
        short_docs.doc_id
    )
    assert json.loads((work_dir / "short.json").read_text())["n_rows"] == len(
        short_docs
    )
    with pytest.raises(InputError, match="other input"):
        corpus_pipeline.run_with_checkpoints(spark, data_dir("sf0.01"), str(work_dir))
    assert calls == ["short", "packing", "packing"]


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    *_, mixed, pieces = read_stage_outputs(
        spark,
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS)),
        tmp_path,
    )
    assert_conflicting_columns_preserved(mixed)
    assert rows(pieces.where("start = 0"), "doc_id") == rows(mixed, "doc_id")


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert all(
        result.isEmpty()
        for result in read_stage_outputs(spark, make_documents_df(spark, []), tmp_path)
    )


@pytest.mark.parametrize(
    "query", [queries.repeat_removal, queries.source_mix, queries.packed_pieces]
)
def test_query_survives_lost_executors(spark, many_partitions, query):
    assert_survives_lost_executors(spark, query)
