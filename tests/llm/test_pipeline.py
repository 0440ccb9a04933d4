"""The pipeline on the small tables: each stage takes effect and keeps the rest."""

from __future__ import annotations

import os

import corpus_pipeline as pipeline

from tachyard.llm.tables import read, stored


def test_stages(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = read(spark, root, "documents")
    labels = {r["doc_id"]: r["quality"] for r in read(spark, root, "labels").collect()}
    before = {r["doc_id"] for r in docs.collect()}
    for name, stage in pipeline.STAGES[:-1]:
        out = stored(stage(spark, docs, root), "test-stage")
        assert out.schema == docs.schema, name
        ids = {r["doc_id"] for r in out.collect()}
        assert ids <= before and len(ids) > 0.6 * len(before), name
        if name == "quality":
            lost = [labels[i] for i in before - ids if i in labels]
            assert lost.count(0) > 0.8 * list(labels.values()).count(0) and lost.count(1) <= 0.03 * len(labels)
        if name == "lines":
            assert ids == before
        docs, before = out, ids
    packed = pipeline.STAGES[-1][1](spark, docs, root).collect()
    assert {r["doc_id"] for r in packed} == before


def test_repeated_rows_stay_once(spark):
    one, other, third = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    rows = [(1, one), (1, one), (2, one + " more"), (3, other), (3, other), (4, None), (4, None), (None, third), (None, "d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = pipeline.distinct_documents(spark, docs, "")
    assert out.schema == docs.schema
    assert sorted(map(str, map(tuple, out.collect()))) == sorted(
        map(str, [(1, one), (3, other), (4, None), (None, third), (None, "d e f")]))
