"""The cleaning pipeline over a small data folder."""

from __future__ import annotations

import os

import corpus_pipeline


def test_each_stage_keeps_the_columns(spark, small_dir):
    documents = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    kept = corpus_pipeline.run(spark, small_dir)
    assert set(documents.columns) <= set(kept.columns)
    assert 0 < kept.count() < documents.count()
    assert {r["doc_id"] for r in kept.collect()} <= {r["doc_id"] for r in documents.collect()}
    assert kept.where("text != decoded").count() == 0


def test_stages_take_an_empty_table(spark, small_dir):
    nothing = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, small_dir).count() == 0
