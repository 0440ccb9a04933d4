"""Pruned search against scoring every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tachyard.llm import vector_search as V


@pytest.mark.parametrize(("rows", "spread"), [(4, 3), (900, 2), (900, 300)])
def test_equals_all_pairs(spark, monkeypatch, rows, spread):
    monkeypatch.setattr(V, "SHARD_ROWS", 250)
    monkeypatch.setattr(V, "QUERY_ROWS", 10)
    monkeypatch.setattr(V, "BLOCK_ROWS", 20)
    rng = np.random.default_rng(rows + spread)
    x = rng.integers(-spread, spread, (rows, 12))
    x[rows // 2:] = x[0]  # many equal vectors
    vectors = spark.createDataFrame([(i, v.tolist()[:12 - i % 3], 1) for i, v in enumerate(x)],
                                    "vec_id long, vector array<long>, score int")
    for i in range(rows):
        x[i, 12 - i % 3:] = 0
    expected = set()
    for q in range(0, rows, 30):
        scores = sorted((-int(x[q] @ x[i]), i) for i in range(rows) if i != q)[:5]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in V.nearest(vectors.filter("vec_id % 30 = 0"), vectors).collect()} == expected
    assert V.nearest(vectors.limit(0), vectors).count() == 0


def test_rows_without_whole_vectors_take_no_part(spark):
    rows = [(1, [2, 1]), (1, [2, 1]), (2, [1, 1]), (2, [1, 1]), (3, None), (4, [None, 9]), (None, [9, 9]), (5, [])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    assert sorted(tuple(r) for r in V.nearest(df.filter("vec_id in (1, 3, 4)"), df).collect()) == [
        (1, 1, 2, 3), (1, 2, 2, 3), (1, 3, 5, 0)]


def test_scores_beyond_exact_doubles(spark):
    big = 2 ** 30
    df = spark.createDataFrame([(1, [big, 1]), (2, [big, 0]), (3, [big, 1]), (4, [big, 2])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in V.nearest(df.filter("vec_id = 1"), df, k=2).orderBy("rank").collect()] == [
        (1, 1, 4, big * big + 2), (1, 2, 3, big * big + 1)]


def test_whole_numbers(spark):
    odd = [[0.5, -0.001], None, [None, 1.0], [math.nan], [math.inf], []]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(odd)], "i int, v array<float>")
    assert [r[0] for r in df.orderBy("i").select(V.whole_numbers(F.col("v"))).collect()] == [[128, -1], None, None, None, None, []]
