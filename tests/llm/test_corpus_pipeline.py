"""The pipeline from raw documents to tokens, stage by stage."""

from __future__ import annotations

import os

import corpus_pipeline
from hirebook.llm.common import written


def test_each_stage_keeps_clean_documents_and_their_columns(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = written(stage(spark, docs, sf0001), "test-stage")
        assert kept.columns == columns and ids(kept) <= ids(docs), name
        assert len(ids(kept)) >= 0.5 * len(ids(docs)), name
        if name == "toxicity":
            toxic = ids(spark.read.parquet(os.path.join(sf0001, "labels.parquet")).filter("toxic = 1"))
            clean = ids(docs) - toxic
            assert len(ids(kept) & clean) >= 0.95 * len(clean)
        docs = kept
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert tokens.count() == docs.count() and tokens.filter("n_tokens > 0").count() > 0
