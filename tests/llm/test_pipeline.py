"""The pipeline keeps clean documents, and each stage's decisions take effect."""

from __future__ import annotations

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages(spark, data_root):
    tables = f"{data_root}/odd"
    docs = corpus_pipeline.read_documents(spark, tables)
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, tables), "stage")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.8 * counts[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_one_of_many_copies_is_kept(spark):
    rows = [(k, f"text {k} has\nlines {k} of its own", "a") for k in range(40)] + [(100 + k, "the same text\nin every copy", "a") for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for stage in (corpus_pipeline.drop_boilerplate, corpus_pipeline.keep_one_of_each_class):
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
    assert {r.doc_id for r in docs.collect()} == {*range(40), 100}
