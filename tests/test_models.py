"""Models, attributions, sampling and the noise expansion.

Rows built in this module are made up for the tests; the quality floors run
on the small fleet tables.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from tachyard.models import treeshap
from tachyard.models.treeshap import Explainer, TreeArrays, ensemble_shap, read_trees, tree_predict
from tachyard.models.training import fit_partitions
from tachyard.operators import sampling
from tachyard.operators.sampling import split_train_test, undersample
from tachyard.plans import models as MO
from tachyard.session import scratch_path


def _cond_expectation(t: TreeArrays, x: np.ndarray, subset: set[int], node: int = 0) -> float:
    """Path-dependent expectation of a tree given the features in ``subset``
    (features outside follow both children by training cover)."""
    if t.left[node] < 0:
        return float(t.value[node])
    f = int(t.feature[node])
    lc, rc = int(t.left[node]), int(t.right[node])
    if f in subset:
        nxt = lc if x[f] <= t.threshold[node] else rc
        return _cond_expectation(t, x, subset, nxt)
    w = t.cover[node]
    return (t.cover[lc] * _cond_expectation(t, x, subset, lc) + t.cover[rc] * _cond_expectation(t, x, subset, rc)) / w


def _brute_shapley(trees: list[TreeArrays], x: np.ndarray) -> np.ndarray:
    m = len(x)
    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for size in range(m):
            for sub in itertools.combinations(others, size):
                s = set(sub)
                w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                gain = sum(t.weight * (_cond_expectation(t, x, s | {i}) - _cond_expectation(t, x, s)) for t in trees)
                phi[i] += w * gain
    return 2.0 * phi


def test_explaining_more_rows_runs_no_more_recursions(monkeypatch):
    # A made-up tree: x0 <= 0, then x1 <= 0 on the left.
    tree = TreeArrays(*(np.array(v) for v in ([1, 2, -1, -1, -1], [4, 3, -1, -1, -1], [0, 1, -1, -1, -1],
                                              [0.0, 0.0, 0.0, 0.0, 0.0], [0.0, 0.0, 1.0, 2.0, 4.0], [8.0, 4.0, 1.0, 3.0, 4.0])), 1.0)
    explainer = Explainer.of([tree], 2)
    monkeypatch.setattr(treeshap, "tree_shap", None)
    X = np.array([[-1.0, -1.0], [-1.0, 1.0], [1.0, -1.0], [1.0, 1.0]] * 500)
    phi, margin, base = explainer.explain(X)
    assert np.allclose(margin, [2.0, 4.0, 8.0, 8.0] * 500)
    assert np.allclose(phi[:4], [_brute_shapley([tree], x) for x in X[:4]])
    assert np.allclose(phi.sum(axis=1), margin - base)


def test_treeshap_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    # Made-up training rows: 4 features, the label depends on two of them.
    X = rng.normal(size=(300, 4))
    y = ((X[:, 0] + 0.5 * X[:, 2] + 0.3 * rng.normal(size=300)) > 0).astype(float)
    df = spark.createDataFrame([(float(a), Vectors.dense(r.tolist())) for a, r in zip(y, X)], ["label", "features"])
    model = GBTClassifier(maxIter=5, maxDepth=3, seed=1).fit(df)
    path = scratch_path(spark, "test-gbt")
    model.write().overwrite().save(path)
    trees = read_trees(spark, path)
    probe = rng.normal(size=(6, 4))
    phi, margin, base = ensemble_shap(trees, probe)
    for k in range(len(probe)):
        assert np.allclose(phi[k], _brute_shapley(trees, probe[k]), atol=1e-9)
        assert math.isclose(phi[k].sum(), margin[k] - base, abs_tol=1e-9)
    raw = model.transform(spark.createDataFrame([(Vectors.dense(p.tolist()),) for p in probe], ["features"]))
    mllib_margin = [2 * r.rawPrediction[1] for r in raw.select("rawPrediction").collect()]
    assert np.allclose(mllib_margin, margin, atol=1e-9)
    assert np.allclose(sum(t.weight * tree_predict(t, probe) for t in trees) * 2, margin)


def test_undersample_exact_and_partition_independent(spark):
    # Made-up labelled rows with repeated copies.
    rows = [(i, i % 3, 1 if i % 10 == 0 else 0) for i in range(500)] + [(10, 1, 1), (11, 2, 0)]
    df = spark.createDataFrame(rows, "row_index long, asset_id long, status int")
    a = undersample(df, "status", ["row_index"], seed=42)
    b = undersample(df.repartition(7), "status", ["row_index"], seed=42)
    ca = sorted((r.row_index, r._copy, r.status) for r in a.collect())
    cb = sorted((r.row_index, r._copy, r.status) for r in b.collect())
    assert ca == cb
    pos = sum(1 for r in ca if r[2] == 1)
    assert pos == 51 and len(ca) == 2 * pos
    with pytest.raises(ValueError):
        undersample(df.filter("status = 1 or row_index < 3"), "status", ["row_index"])


def test_split_counts_and_validation(spark):
    rows = [(i, i % 2) for i in range(1003)]
    df = spark.createDataFrame(rows, "row_index long, status int")
    s = split_train_test(df, ["row_index"], 0.2, 42).groupBy("split").count().collect()
    counts = {r.split: r["count"] for r in s}
    assert counts == {"test": math.ceil(0.2 * 1003), "train": 1003 - math.ceil(0.2 * 1003)}
    v = split_train_test(df, ["row_index"], 0.2, 42, validation=0.2)
    vc = {r.split: r["count"] for r in v.groupBy("split").count().collect()}
    m = 1003 - 201
    assert vc == {"test": 201, "train": math.floor(0.8 * m), "validation": m - math.floor(0.8 * m)}
    t1 = {r.row_index for r in split_train_test(df, ["row_index"], 0.2, 42).filter("split = 'test'").collect()}
    t2 = {r.row_index for r in v.filter("split = 'test'").collect()}
    assert t1 == t2


def test_boosted_model_floors_and_round_trip(spark, sf01):
    rep = MO.train_boosted_trees(spark, sf01).collect()[0]
    assert rep.accuracy >= 0.95
    assert rep.n_test == math.ceil(0.2 * (rep.n_train + rep.n_test))
    rt = MO.save_load_model(spark, sf01)
    bad = rt.filter((F.col("probability") != F.col("reloaded_probability"))
                    | (F.col("prediction") != F.col("reloaded_prediction"))).count()
    assert bad == 0 and rt.count() == rep.n_test
    scored = MO.score_live_feed(spark, sf01)
    assert scored.count() > 0


def test_explanations_sum_to_margin(spark, sf01):
    ex = MO.explain_predictions(spark, sf01)
    per = ex.groupBy("event_id").agg(F.sum("attribution").alias("s"), F.first("margin").alias("m"),
                                     F.first("base_value").alias("b"), F.count(F.lit(1)).alias("n"))
    worst = per.select(F.max(F.abs(F.col("s") - (F.col("m") - F.col("b")))).alias("w")).collect()[0].w
    assert worst < 1e-6
    assert per.filter("n != 16").count() == 0
    assert ex.select("base_value").distinct().count() == 1


def test_balancing_groups_only_rows_that_can_be_drawn(spark, monkeypatch):
    rows = spark.range(40_000).selectExpr("id as row_index", "int(id % 100 = 0) as status")
    grouped, itemize = [], sampling.itemize
    monkeypatch.setattr(sampling, "itemize", lambda df: grouped.append(df.count()) or itemize(df))
    drawn = undersample(rows, "status", ["row_index"])
    assert {r["status"]: r["count"] for r in drawn.groupBy("status").count().collect()} == {0: 400, 1: 400}
    assert grouped and max(grouped) < 1000


def test_fitting_uses_all_cores():
    assert fit_partitions(14_000, 12) == 1
    assert fit_partitions(560_000, 12) == 12
    assert fit_partitions(3_400_000, 12) == 24
