"""Every stage of the corpus pipeline on odd and on empty tables."""

from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def labels_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("labels"))
    rows = [(3, 1, 0), (4, 0, 0), (5, None, None), (None, 1, 1)]
    spark.createDataFrame(rows, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda stage: stage[0])
def test_stage_keeps_columns_of_odd_and_empty_tables(spark, labels_dir, odd_documents, no_documents, stage):
    name, apply = stage
    kept = apply(spark, odd_documents, labels_dir)
    ids = [r["doc_id"] for r in kept.select("doc_id").collect()]
    assert set(ids) <= {None, *range(10)} and len(set(ids)) >= 8
    last = stage == corpus_pipeline.STAGES[-1]
    assert kept.columns == (["doc_id", "ids", "n_tokens"] if last else odd_documents.columns)
    assert apply(spark, no_documents, labels_dir).count() == 0
