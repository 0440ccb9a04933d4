"""Held-out accuracy, calibration and odd inputs of the quality classifier."""

from __future__ import annotations

import os

import numpy as np

from tachyard.llm import quality as Q
from tachyard.llm.tables import read


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = (Q.quality_scores(spark, root).filter("held_out")
            .join(read(spark, root, "labels"), "doc_id").select("quality", "predicted", "score").collect())
    y, p = (np.array([r[i] for r in rows]) for i in (0, 1))
    assert len(y) > 300
    assert (y == p).mean() > 0.97
    assert p[y == 1].mean() > 0.98 and p[y == 0].mean() < 0.1
    score = np.array([r["score"] for r in rows])
    assert score.min() >= 0 and score.max() <= 1 and abs(score.mean() - y.mean()) < 0.03


def test_isotonic_is_monotone_and_keeps_the_mean():
    values, weights = np.array([0.1, 0.5, 0.3, 0.2, 0.9, 0.8]), np.array([1, 2, 1, 1, 3, 1])
    out = Q.isotonic(values, weights)
    assert (np.diff(out) >= 0).all() and np.isclose(out @ weights, values @ weights)
    assert np.allclose(out[1:4], 0.375)


def test_statistics_treat_each_text_alone():
    texts = [b"", b"Same same SAME", b"one two", b"", b"a"]
    offsets = np.cumsum([0, *map(len, texts)])
    together = Q.statistics(np.frombuffer(b"".join(texts), np.uint8), offsets)
    for row, text in zip(together, texts):
        assert np.allclose(row, Q.statistics(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0])


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 1), (3, "a b " * 40_000, 0), (4, "same", 1), (5, "same", 1)],
                                 "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(i, q, None) for i, q in ((1, 0), (2, None), (3, 0), (4, 1), (99, 1))],
                                   "doc_id long, quality int, x string")
    for known in (labels, labels.limit(0)):
        rows = {r["doc_id"]: r for r in Q.score_documents(docs, known).collect()}
        assert rows.keys() == {1, 2, 3, 4, 5} and all(0 <= r["score"] <= 1 for r in rows.values())
        assert rows[4]["score"] == rows[5]["score"]
    assert Q.score_documents(docs.limit(0), labels).count() == 0
