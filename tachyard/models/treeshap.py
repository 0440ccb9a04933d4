"""Exact tree Shapley attributions for the boosted-tree model.

Path-dependent TreeSHAP (Lundberg, Erion and Lee, "Consistent
Individualized Feature Attribution for Tree Ensembles", 2018): a feature
absent from the coalition follows both children in proportion to their
training cover. The recursion visits the same nodes for every row; only
the "one fractions" (whether the row itself goes down a branch) differ. So
it runs once per model, over all ways that a row can go through a branch of
a tree, and gives a table of what each way adds. A row's attributions are then
sums of table entries.

The tables (a few megabytes for a hundred trees of depth 6, bounded by the
model, not the data) are broadcast, and ``mapInPandas`` looks the rows up on the
executors.

Scale: MLlib's boosted-tree probability is ``1 / (1 + exp(-2F))`` with
``F = sum(weight_t * tree_t(x))``, so the log-odds margin is ``2F``;
attributions and the base value are reported on that scale and satisfy
``sum(attributions) = margin - base_value``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class TreeArrays:
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    weight: float


def read_trees(spark: SparkSession, model_path: str) -> list[TreeArrays]:
    """Node arrays of every tree of a saved GBT model."""
    nodes = spark.read.parquet(f"{model_path}/data").select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.rawCount").alias("cover"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.try_element_at(F.col("nodeData.split.leftCategoriesOrThreshold"), F.lit(1)).alias("threshold"),
    ).toPandas()
    meta = spark.read.parquet(f"{model_path}/treesMetadata").toPandas()
    weights = dict(zip(meta.iloc[:, 0].astype(int), meta.iloc[:, 2].astype(float)))
    trees = []
    for tid, g in nodes.groupby("treeID"):
        g = g.sort_values("id")
        size = int(g["id"].max()) + 1
        arr = {k: np.full(size, -1, dtype=np.int64) for k in ("left", "right", "feature")}
        thr = np.zeros(size)
        val = np.zeros(size)
        cov = np.zeros(size)
        ids = g["id"].to_numpy()
        arr["left"][ids] = g["left"].to_numpy()
        arr["right"][ids] = g["right"].to_numpy()
        arr["feature"][ids] = g["feature"].fillna(-1).to_numpy()
        thr[ids] = g["threshold"].fillna(0.0).to_numpy()
        val[ids] = g["prediction"].to_numpy()
        cov[ids] = g["cover"].to_numpy().astype(float)
        trees.append(TreeArrays(arr["left"], arr["right"], arr["feature"], thr, val, cov, weights[int(tid)]))
    return trees


def tree_predict(t: TreeArrays, X: np.ndarray) -> np.ndarray:
    node = np.zeros(X.shape[0], dtype=np.int64)
    for _ in range(64):
        leaf = t.left[node] < 0
        if leaf.all():
            break
        f = np.where(leaf, 0, t.feature[node])
        go_left = X[np.arange(X.shape[0]), f] <= t.threshold[node]
        nxt = np.where(go_left, t.left[node], t.right[node])
        node = np.where(leaf, node, nxt)
    return t.value[node]


def tree_expectation(t: TreeArrays) -> float:
    leaves = t.left < 0
    reach = t.cover > 0
    mask = leaves & reach
    return float(np.sum(t.cover[mask] * t.value[mask]) / t.cover[0])


def _extend(d, z, o, w, pz, po, pi, n):
    d, z, o, w = d + [pi], z + [pz], o + [po], list(w)
    ell = len(w)
    w.append(np.ones(n) if ell == 0 else np.zeros(n))
    for i in range(ell - 1, -1, -1):
        w[i + 1] = w[i + 1] + po * w[i] * ((i + 1) / (ell + 1))
        w[i] = pz * w[i] * ((ell - i) / (ell + 1))
    return d, z, o, w


def _unwound_weights(z, o, w, i):
    """Weights of the path with element ``i`` removed."""
    ell = len(w) - 1
    o_i, z_i = o[i], z[i]
    nz = o_i != 0
    o_safe = np.where(nz, o_i, 1.0)
    nxt = w[ell]
    out = [None] * ell
    for j in range(ell - 1, -1, -1):
        a = nxt * (ell + 1) / ((j + 1) * o_safe)
        b = w[j] * (ell + 1) / (z_i * (ell - j))
        new_j = np.where(nz, a, b)
        nxt = np.where(nz, w[j] - new_j * z_i * (ell - j) / (ell + 1), nxt)
        out[j] = new_j
    return out


def _unwind(d, z, o, w, i):
    nw = _unwound_weights(z, o, w, i)
    return d[:i] + d[i + 1:], z[:i] + z[i + 1:], o[:i] + o[i + 1:], nw


def tree_shap(t: TreeArrays, go_left: np.ndarray, phi: np.ndarray, visit: set[int] | None = None) -> None:
    """Add one tree's attributions to ``phi`` (features by rows), where ``go_left``
    (nodes by rows) tells with 1 or 0 which way each row goes at each node.
    ``visit`` are the nodes to go through, if not all."""
    n = go_left.shape[1]

    def recurse(j, d, z, o, w, pz, po, pi):
        if visit is not None and j not in visit:
            return
        d, z, o, w = _extend(d, z, o, w, pz, po, pi, n)
        if t.left[j] < 0:
            for i in range(1, len(d)):
                phi[d[i]] += sum(_unwound_weights(z, o, w, i)) * (o[i] - z[i]) * t.value[j]
            return
        fj = int(t.feature[j])
        iz, io = 1.0, np.ones(n)
        k = next((idx for idx in range(1, len(d)) if d[idx] == fj), None)
        if k is not None:
            iz, io = z[k], o[k]
            d, z, o, w = _unwind(d, z, o, w, k)
        lc, rc = int(t.left[j]), int(t.right[j])
        cj = t.cover[j]
        recurse(lc, d, z, o, w, iz * t.cover[lc] / cj, io * go_left[j], fj)
        recurse(rc, d, z, o, w, iz * t.cover[rc] / cj, io * (1.0 - go_left[j]), fj)

    recurse(0, [], [], [], [], 1.0, np.ones(n), -1)


@dataclass
class Branch:
    """What the leaves below one node add, for every way that a row can go at the
    nodes above and below it: bit ``i`` of a row's pattern tells whether it goes left
    at ``nodes[i]``. ``added`` has a line for each of ``features``, then the margin's."""

    nodes: list[int]
    features: list[int]
    added: np.ndarray


def _branches(t: TreeArrays, width: int) -> list[Branch]:
    """The tree in branches of two levels. A row's attributions depend only on the ways
    it goes, so the recursion runs once per way and not once per row. There are twice as
    many ways for every further level of depth."""
    found = []

    def below(j: int) -> list[int]:
        return [] if t.left[j] < 0 else [j, *below(int(t.left[j])), *below(int(t.right[j]))]

    def add(j: int, above: list[int]) -> None:
        inner = below(j)
        if len(inner) > 3:
            for child in (int(t.left[j]), int(t.right[j])):
                add(child, [*above, j])
            return
        nodes = above + inner
        ways = np.arange(2 ** len(nodes))
        go_left = np.zeros((len(t.left), len(ways)))
        for i, node in enumerate(nodes):
            go_left[node] = ways >> i & 1
        leaves = [int(c) for i in inner for c in (t.left[i], t.right[i]) if t.left[c] < 0] or [j]
        phi = np.zeros((width, len(ways)))
        tree_shap(t, go_left, phi, {*nodes, *leaves})
        at = np.zeros(len(ways), np.int64)
        # A way that leads elsewhere ends at a node without a bit; its leaf is another branch's.
        while (inside := np.isin(at, nodes)).any():
            at = np.where(inside, np.where(go_left[at, ways] > 0, t.left[at], t.right[at]), at)
        features = sorted({int(t.feature[i]) for i in nodes})
        found.append(Branch(nodes, features, np.vstack([phi[features], np.where(np.isin(at, leaves), t.value[at], 0.0)]) * t.weight))

    add(0, [])
    return found


@dataclass
class Explainer:
    """The trees of an ensemble with what each way through them adds."""

    trees: list[tuple[np.ndarray, np.ndarray, list[Branch]]]
    base: float

    @classmethod
    def of(cls, trees: list[TreeArrays], width: int) -> Explainer:
        return cls([(t.feature, t.threshold, _branches(t, width)) for t in trees], sum(t.weight * tree_expectation(t) for t in trees))

    def explain(self, X: np.ndarray, scale: float = 2.0):
        """(attributions n x f, margin n, base value) on the log-odds scale."""
        columns = np.ascontiguousarray(X.T)
        total = np.zeros((X.shape[1] + 1, X.shape[0]))
        for feature, threshold, branches in self.trees:
            left: dict[int, np.ndarray] = {}
            for branch in branches:
                way = np.zeros(X.shape[0], np.int64)
                for i, node in enumerate(branch.nodes):
                    if node not in left:
                        left[node] = (columns[feature[node]] <= threshold[node]).astype(np.int64)
                    way += left[node] << i
                for f, added in zip([*branch.features, -1], branch.added):
                    total[f] += added[way]
        return scale * total[:-1].T, scale * total[-1], scale * self.base


def ensemble_shap(trees: list[TreeArrays], X: np.ndarray, scale: float = 2.0):
    """(attributions n x f, margin n, base value) on the log-odds scale."""
    return Explainer.of(trees, X.shape[1]).explain(X, scale)


def explain(df: DataFrame, trees: list[TreeArrays] | Explainer, features: list[str], key: str,
            long: bool = True) -> DataFrame:
    """Attributions of the model's margin for every row of ``df`` (which
    holds ``key`` and the *model-ready* feature columns, in model order).

    ``long`` gives one row per (key, feature) with ``attribution``,
    ``base_value`` and ``margin``; otherwise one row per key with
    ``responsible_feature`` (largest signed attribution, first wins ties),
    ``margin`` and ``base_value``.
    """
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast(trees if isinstance(trees, Explainer) else Explainer.of(trees, len(features)))
    key_type = df.schema[key].dataType
    names = list(features)
    if long:
        schema = T.StructType([
            T.StructField(key, key_type), T.StructField("feature", T.StringType()),
            T.StructField("attribution", T.DoubleType()), T.StructField("base_value", T.DoubleType()),
            T.StructField("margin", T.DoubleType()),
        ])
    else:
        schema = T.StructType([
            T.StructField(key, key_type), T.StructField("responsible_feature", T.StringType()),
            T.StructField("margin", T.DoubleType()), T.StructField("base_value", T.DoubleType()),
        ])

    def kernel(batches):
        explainer = bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            X = pdf[names].to_numpy(dtype=float)
            phi, margin, base = explainer.explain(X)
            if long:
                m = len(names)
                yield pd.DataFrame({
                    key: np.repeat(pdf[key].to_numpy(), m),
                    "feature": np.tile(np.array(names, dtype=object), len(pdf)),
                    "attribution": phi.reshape(-1),
                    "base_value": np.full(len(pdf) * m, base),
                    "margin": np.repeat(margin, m),
                })
            else:
                top = np.argmax(phi, axis=1)
                yield pd.DataFrame({
                    key: pdf[key].to_numpy(),
                    "responsible_feature": np.array(names, dtype=object)[top],
                    "margin": margin,
                    "base_value": np.full(len(pdf), base),
                })

    # One recursion per tree and Arrow batch: spread the rows over the
    # configured shuffle partitions so every core runs the kernel (hashing
    # the key keeps this exchange from being merged into an upstream shuffle
    # on the key that adaptive execution may have coalesced).
    nparts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = df.select(key, *names).repartition(nparts, F.xxhash64(F.col(key)))
    return spread.mapInPandas(kernel, schema)


def top_feature(values, names: list[str]):
    """Name of the position with the largest signed value (first wins ties),
    as a column expression over an array column."""
    arr = values
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.array_position(arr, F.array_max(arr)).cast("int"))
