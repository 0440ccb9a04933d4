"""Boosted trees by leaf masks give what walking down each tree gives."""

from __future__ import annotations

import numpy as np
import pytest

from tachyard.models import training as TR
from tachyard.models.artifact import save_artifact
from tachyard.models.leafmasks import LeafMasks
from tachyard.models.treeshap import TreeArrays, tree_predict
from tachyard.schemas import MODEL_FEATURES


def _tree(rng: np.random.Generator, depth: int) -> TreeArrays:
    """A tree with nodes at random, numbered as they are visited."""
    left, right, feature, threshold = [], [], [], []

    def grow(level: int) -> int:
        j = len(left)
        for column, value in ((left, -1), (right, -1), (feature, -1), (threshold, 0.0)):
            column.append(value)
        if level < depth and (level < 2 or rng.random() < 0.8):
            feature[j], threshold[j] = int(rng.integers(4)), float(rng.integers(1, 8)) / 8
            left[j], right[j] = grow(level + 1), grow(level + 1)
        return j

    grow(0)
    return TreeArrays(np.array(left), np.array(right), np.array(feature), np.array(threshold), rng.normal(size=len(left)),
                      np.ones(len(left)), 0.1)


def test_margins_equal_those_of_the_walk():
    rng = np.random.default_rng(5)
    trees = [_tree(rng, 6) for _ in range(20)]
    # Many values lie exactly on a threshold, where a row goes left.
    X = rng.integers(0, 17, (3000, 4)) / 16
    expected = sum(t.weight * tree_predict(t, X) for t in trees)
    masks = LeafMasks.of(trees)
    np.testing.assert_allclose(masks.margins(list(X.T)), expected, atol=1e-12)
    assert [len(group) for group, _ in masks.masks] == [3, 1]  # three features of eight intervals share a table


def test_trees_with_more_leaves_than_bits_are_left_to_the_model():
    large = next(t for t in (_tree(np.random.default_rng(i), 9) for i in range(100)) if (t.left < 0).sum() > 64)
    assert LeafMasks.of([large]) is None


def test_classes_of_a_saved_model(spark, tmp_path):
    rng = np.random.default_rng(3)
    X = rng.normal(size=(600, len(MODEL_FEATURES)))
    rows = spark.createDataFrame([(i, *map(float, x), int(x[1] + x[2] * x[3] > 0.3)) for i, x in enumerate(X)],
                                 ["id", *MODEL_FEATURES, "status"])
    art = TR.fit_model(rows, "boosted_trees", 0)
    save_artifact(spark, art, str(tmp_path))
    expected = {r["id"]: r["prediction"] for r in TR.score(rows, art, ["id"]).collect()}
    assert {r["id"]: r["prediction"] for r in TR.predict_class(rows, art, ["id"]).collect()} == expected
    assert art.masks is not None
    with pytest.raises(Exception, match="a feature has no value"):
        TR.predict_class(rows.withColumn("TP2", rows["TP2"] * float("nan")), art, ["id"]).collect()
