"""The stages of the pipeline on a small folder of documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_drop_documents(spark, sf001):
    docs = corpus_pipeline.read_corpus(spark, sf001)
    left = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, sf001), "test")
        assert kept.columns == docs.columns
        assert 0.7 * left < kept.count() <= left
        docs, left = kept, kept.count()
    packed = corpus_pipeline.pack_into_sequences(spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == left
