"""Tests for the corpus pipeline. All credentials in this file are fake."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carelines.llm.queries import read_table
from carelines.operators.staging import materialise
from tests.building import rows
from tests.conftest import sample_folder
from tests.llm.corpus import make_documents, sort_rows, edge_case_rows, generate_text


def run_pipeline_stages(spark, docs, data_dir):
    return {
        name: (docs := materialise(stage(spark, docs, data_dir)))
        for name, stage in corpus_pipeline.STAGES
    }


def test_each_stage_processes_previous_stage_output(spark):
    data_dir = sample_folder("sf0.01")
    docs = read_table(spark, data_dir, "documents")
    *stage_outputs, pieces = (
        result.toPandas()
        for result in run_pipeline_stages(spark, docs, data_dir).values()
    )
    accepted, deduplicated, redacted, mixed = stage_outputs
    assert all(list(output.columns) == docs.columns for output in stage_outputs)

    labels = read_table(spark, data_dir, "labels").toPandas()
    assert (labels.doc_id.isin(accepted.doc_id) == (labels.quality == 1)).mean() > 0.98
    assert (
        set(deduplicated.doc_id) < set(accepted.doc_id)
        and deduplicated.text.is_unique
        and not accepted.text.is_unique
    )

    joined = deduplicated.merge(
        redacted, on="doc_id", suffixes=("", "_after"), how="outer"
    )
    had_secret = joined.text.str.contains("password=|token = |AKIA")
    assert had_secret.any() and list(joined.text != joined.text_after) == list(
        had_secret
    )
    assert not redacted.text.str.contains("password=|token = |AKIA").any()
    assert (redacted.n_chars == redacted.text.str.len()).all()

    assert (
        set(mixed.text) < set(redacted.text)
        and 1 < mixed.doc_id.value_counts().max() <= 3
    )
    assert sorted(pieces.query("piece == 0").doc_id) == sorted(mixed.doc_id)
    assert not pieces.duplicated(["sequence_id", "doc_id", "piece"]).any()
    assert (
        pieces.groupby("sequence_id").length.sum().max() == 4096
        and (pieces.ids.map(len) == 4 * pieces.length).all()
    )


@pytest.mark.parametrize(
    "given",
    [[], [*edge_case_rows(), (1, generate_text(95)), (2, "password=made-up")]],
    ids=["empty", "odd"],
)
def test_pipeline_handles_empty_and_edge_case_input(spark, tmp_path, given):
    spark.range(0).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = make_documents(spark, given).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert set(rows(pieces, "doc_id")) == {(doc_id,) for doc_id, _ in given} - {(8999,)}


def test_deduplication_keeps_one_copy_of_duplicated_group_representative(spark):
    docs = make_documents(
        spark, [*edge_case_rows(), (None, generate_text(98)), (9500, generate_text(95))]
    )
    deduplicated = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id", "text") == sort_rows(
        [*set(edge_case_rows()), (None, generate_text(98))]
    )


def test_redaction_works_without_n_chars_and_preserves_edge_case_rows(spark):
    docs = make_documents(spark, [*edge_case_rows(), (2, "a password=made-up b")])
    redacted = corpus_pipeline.redact_secrets(spark, docs, "")
    assert redacted.columns == docs.columns
    texts = rows(redacted, "doc_id", "text")
    assert [row for row in texts if row[0] != 2] == sort_rows(
        edge_case_rows()
    ) and "made-up" not in dict(texts)[2]
