"""Connected components of a graph whose edges lie in a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tachyard.llm.tables import stored


class Forest:
    """Union-find over any integers; a tree's root is its smallest member."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def find(self, x: int) -> int:
        root = x
        while (up := self.parent.get(root, root)) != root:
            root = up
        while x != root:
            self.parent[x], x = root, self.parent.get(x, x)
        return root

    def union(self, a: int, b: int) -> bool:
        a, b = self.find(a), self.find(b)
        if a == b:
            return False
        self.parent[max(a, b)] = min(a, b)
        return True


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of each batch by links from every node to its root there."""
    for batch in batches:
        forest = Forest()
        for a, b in zip(batch.column("node").to_pylist(), batch.column("near").to_pylist()):
            forest.union(a, b)
        nodes = list(forest.parent)
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes, pa.int64()), pa.array([forest.find(x) for x in nodes], pa.int64())], ["node", "near"])


def components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has an edge.

    Takes columns ``node`` and ``near``; returns ``node`` and ``component``,
    without the nodes that are the smallest of their component. Union-find
    shortens the edges within each batch. Then every node's neighbours are
    tied to the smallest of them, first the larger ones, then the smaller
    ones, until only links to the smallest node remain. Each step aggregates
    before it shuffles and joins on the node, so a node with very many edges
    is split like any skewed key.
    """
    links = stored(edges.select("node", "near").filter("node <> near").mapInArrow(_joined, "node long, near long")
                   .distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root"))
        large = (both.filter("near > node").join(least, "node")
                 .select(F.col("near").alias("node"), F.col("root").alias("near")).distinct())
        large = stored(large, "links")
        least = large.groupBy("node").agg(F.min("near").alias("root"))
        small = large.join(least, "node").select(
            F.explode(F.array(F.struct("node", F.col("root").alias("near")),
                              F.struct(F.col("near").alias("node"), F.col("root").alias("near")))).alias("e"))
        links = stored(small.select("e.*").filter("node <> near").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == state:
            return links.withColumnRenamed("near", "component")
        state = now
