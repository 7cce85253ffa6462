from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_every_stage_keeps_the_columns_and_most_documents(spark, sample, monkeypatch):
    documents, labels = sample
    monkeypatch.setattr(corpus_pipeline.queries, "read", lambda *_: labels)
    docs = documents.withColumn("n_lines", F.lit("an extra column"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, "").checkpoint()
        assert result.columns == docs.columns, name
        assert 0.8 * docs.count() < result.count() < 3 * docs.count(), name
        assert result.where("n_chars != length(text)").isEmpty(), name
        docs = result
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert tokens.count() == docs.count()


def test_stages_on_odd_and_empty_tables(spark, documents, monkeypatch):
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id bigint, quality int")
    monkeypatch.setattr(corpus_pipeline.queries, "read", lambda *_: labels)
    for rows in ([], [(1, None), (None, "a text"), (None, None), (3, ""), (3, ""), (4, "long " * 50_000, None)]):
        docs = documents(rows)
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, "").checkpoint()
        assert docs.columns == ["doc_id", "source", "ids"]
