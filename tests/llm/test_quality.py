"""Tests for the quality classifier: held-out accuracy and the reference formula. Low-quality documents are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, data_dir, roc_auc, rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    load_test_table,
    make_text,
    with_conflicting_columns,
)
from txnsentry.errors import InputError
from txnsentry.llm import queries
from txnsentry.llm.quality import QualityModel, compute_document_statistics

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, tmp_path
):
    scored_df = queries.quality_scores(spark, data_dir("sf0.01"))
    actual = scored_df.toPandas()
    labels = load_test_table("labels")
    assert sorted(actual.doc_id) == sorted(load_test_table("documents").doc_id)
    assert list(actual.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in actual.doc_id
    ]
    assert (
        actual.score.between(0, 1).all()
        and (actual.predicted == (actual.score >= 0.3)).all()
    )
    held_out = actual[actual.held_out].merge(labels)
    assert (held_out.predicted == held_out.quality).mean() >= 0.97 and roc_auc(
        held_out.quality, held_out.score
    ) >= 0.99

    load_test_table("documents").assign(lang="x", source="y").to_parquet(
        tmp_path / "documents.parquet"
    )
    flipped_labels = labels.assign(
        quality=labels.quality ^ labels.doc_id.isin(held_out.doc_id)
    )
    flipped_labels.astype(int).to_parquet(tmp_path / "labels.parquet")
    assert_same_rows(
        rows(queries.quality_scores(spark, str(tmp_path))), rows(scored_df)
    )


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(0)
    labels = np.arange(300) % 3 > 0
    features = (
        rng.normal(size=(300, 10)) @ rng.normal(size=(10, 10)) * (2 - labels[:, None])
        + labels[:, None]
    )
    table = pa.table(
        {
            "doc_id": np.arange(300),
            "statistics": features.tolist(),
            "quality": labels.astype(int),
        }
    )
    labeled_df = spark.createDataFrame(table)
    model = QualityModel.fit(labeled_df, labeled_df, pooling=0.2, shrinkage=0.3)

    samples_by_class = [features[~labels], features[labels]]
    pooled_covariance = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in samples_by_class)
        / 300
    )
    densities = []
    for samples in samples_by_class:
        covariance = 0.7 * (
            0.8 * np.cov(samples.T, bias=True) + 0.2 * pooled_covariance
        ) + 0.3 * np.diag(features.var(axis=0))
        centered = features - samples.mean(axis=0)
        squared_distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        densities.append(
            (len(samples) + 1)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    np.testing.assert_allclose(
        model.probabilities(features), densities[1] / sum(densities), rtol=1e-8
    )


def test_handles_edge_case_rows_and_invalid_labels(spark):
    high_quality = [(100 + seed, make_text(seed, 40 + 9 * seed)) for seed in range(20)]
    low_quality = [
        (200 + seed, make_text(seed, 60).upper().replace(" ", "!! "))
        for seed in range(5)
    ]
    clean_labels = [
        (doc_id, int(doc_id < 200)) for doc_id, _ in high_quality + low_quality
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, high_quality + low_quality + EDGE_CASE_ROWS)
    )
    dirty_labels = [
        *clean_labels,
        *clean_labels,
        (None, 0),
        (1, None),
        (2, 5),
        (4, 0),
        (4, 1),
        (999, 0),
    ]
    model, dirty_label_model = (
        QualityModel.fit(
            compute_document_statistics(docs_df),
            spark.createDataFrame(labels, LABEL_SCHEMA),
        )
        for labels in (clean_labels, dirty_labels)
    )
    np.testing.assert_allclose(model.whiteners, dirty_label_model.whiteners, atol=1e-8)
    stats_df = compute_document_statistics(docs_df)
    assert all(
        0 <= score <= 1
        for (score,) in rows(stats_df.select(model.score(stats_df.statistics)))
    )
    filtered_df = model.keep_good(docs_df)
    assert (
        rows(filtered_df.where("doc_id BETWEEN 100 AND 300"), "doc_id", "text")
        == high_quality
    )
    assert_conflicting_columns_preserved(filtered_df)


def test_save_load_round_trip_preserves_scores(spark, tmp_path):
    stats_df = compute_document_statistics(
        queries.read_table(spark, data_dir("sf0.001"), "documents")
    )
    fitted = QualityModel.fit(
        stats_df, queries.training_labels(spark, data_dir("sf0.001"))
    )
    fitted.save(spark, str(tmp_path / "quality"))
    loaded = QualityModel.load(spark, str(tmp_path / "quality"))
    statistics = np.array(stats_df.toArrow()["statistics"].to_pylist())
    np.testing.assert_array_equal(
        loaded.probabilities(statistics), fitted.probabilities(statistics)
    )

    (tmp_path / "model.json").write_text('{"statistics": ["words"]}')
    with pytest.raises(InputError, match="no quality model"):
        QualityModel.load(spark, str(tmp_path))


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([(4, 1)], 2 / 3)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, marks, score):
    model = QualityModel.fit(
        compute_document_statistics(make_documents_df(spark, EDGE_CASE_ROWS[:4])),
        spark.createDataFrame(marks, LABEL_SCHEMA),
    )
    assert model.probabilities(np.eye(10)) == pytest.approx(score)
    assert model.keep_good(make_documents_df(spark, [])).isEmpty()
