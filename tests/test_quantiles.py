"""Exact percentiles and distribution distances against plain Python.

All rows in this module are made up for the tests.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tachyard.operators import trimming
from tachyard.operators.drift import distribution_distance
from tachyard.operators.quantiles import Bins, percentiles

FRACTIONS = [0.0, 0.25, 0.5, 0.75, 1.0]


@pytest.fixture(scope="module")
def columns():
    draw = random.Random(5)
    n = 30_001
    return {
        "spread": [draw.gauss(0, 1) for _ in range(n)],
        "tied": [float(draw.random() < 0.25) for _ in range(n)],
        "edge": [0.0] * (n // 4 + 1) + [1.0] * (n - n // 4 - 1),  # the quartile is the last 0
        "sparse": [draw.random() if i < 2 else None for i in range(n)],
        "empty": [None] * n,
    }


def test_search_finds_exact_percentiles(spark, columns):
    rows = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns)).repartition(7)
    searched = percentiles(rows, list(columns), FRACTIONS, single_pass_rows=0)
    assert searched == percentiles(rows, list(columns), FRACTIONS)
    for c, values in columns.items():
        present = [v for v in values if v is not None]
        if present:
            assert np.allclose(searched[c], np.quantile(present, FRACTIONS), rtol=1e-12, atol=1e-12), c
        else:
            assert searched[c] is None


def test_trimming_is_the_same_by_search(spark, columns, monkeypatch):
    rows = spark.createDataFrame([(v, w) for v, w in zip(columns["spread"], columns["tied"])][:3000], "a double, b double")
    kept, log = trimming.trim_outliers(rows, ["a", "b"])
    monkeypatch.setattr(trimming, "SINGLE_PASS_ROWS", 0)
    monkeypatch.setattr("tachyard.operators.quantiles.percentiles.__defaults__", (None, 0))
    again, same_log = trimming.trim_outliers(rows, ["a", "b"])
    assert log and log == same_log
    assert sorted(kept.collect()) == sorted(again.collect())


def test_a_visit_looks_at_its_own_column_only(spark, columns, monkeypatch):
    rows = spark.createDataFrame([(v, v * v, w, None if i % 9 else v) for i, (v, w) in enumerate(zip(columns["spread"], columns["tied"]))][:3000],
                                 "a double, b double, c double, d double")
    kept, log = trimming.trim_outliers(rows, ["a", "b", "c", "d"], passes=2)
    looked, found = [], Bins.percentiles
    monkeypatch.setattr(trimming, "SINGLE_PASS_ROWS", 0)
    monkeypatch.setattr(Bins, "percentiles", lambda self, df, cols, fractions: looked.append(cols) or found(self, df, cols, fractions))
    again, same_log = trimming.trim_outliers(rows, ["a", "b", "c", "d"], passes=2)
    assert log and log == same_log and all(len(cols) == 1 for cols in looked)
    assert sorted(kept.collect()) == sorted(again.collect())


def _distance(a, b):
    return max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in {*a, *b})


def test_distance_equals_plain_version(spark):
    draw = random.Random(6)
    sides = []
    for shift in (0.0, 0.4):
        rows = [(draw.choice([1, 1, 1, 1, 2, None]), round(draw.gauss(shift, 1), 1), draw.choice([0.0, 1.0, None, math.nan]))
                for _ in range(600)]
        sides.append(rows)
    sides[0].append((3, 1.0, None))  # known on one side only
    before, after = (spark.createDataFrame(s, "asset long, x double, y double") for s in sides)
    got = {(r.asset, r.signal): r for r in distribution_distance(before, after, "asset", ["x", "y"]).collect()}
    assert set(got) == {(a, s) for a in (1, 2, 3, None) for s in "xy"}
    for (asset, signal), r in got.items():
        a, b = ([v for row in s if row[0] == asset and (v := row["xy".index(signal) + 1]) is not None and not math.isnan(v)]
                for s in sides)
        assert (r.before_values, r.after_values) == (len(a), len(b))
        if a and b:
            assert math.isclose(r.distance, _distance(a, b), abs_tol=1e-12)
        else:
            assert r.distance is None
    back = {(r.asset, r.signal): r.distance for r in distribution_distance(after, before, "asset", ["x", "y"]).collect()}
    assert back == {k: r.distance for k, r in got.items()}


def test_distance_of_the_upper_half(spark):
    rows = spark.createDataFrame([(1, float(v)) for v in (1, 2, 3, 4)], "asset long, x double")
    assert distribution_distance(rows, rows.filter("x > 2"), "asset", ["x"]).first().distance == 0.5
    assert distribution_distance(rows, rows, "asset", ["x"]).first().distance == 0.0
