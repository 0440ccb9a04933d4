"""Exact percentiles of columns of any size.

``percentile`` keeps every distinct value of a column in one task. That is the
quickest way for a table of bounded size. Beyond it, quantiles of the parts divide each
column into about a thousand bins, and each task counts its values per bin. The
counts tell in which bin a rank lies, so only the values of that bin, a few in a
thousand, are counted one by one. A value that makes up a bin of its own needs no
second look.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Up to this many rows, one task can hold all distinct values of the columns.
SINGLE_PASS_ROWS = 1_000_000
BINS = 1_000
MARKS = 500
CHUNK = 500_000


def _edges(df: DataFrame, cols: list[str]) -> dict[str, np.ndarray]:
    """Values that divide each column into about ``BINS`` parts: every task sorts its
    values, some hundred thousand at a time, and tells every so manyth of them."""
    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def told() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            values = [np.sort(c.drop_null().to_numpy()) for c in table.columns]
            picked = [x[np.linspace(0, len(x) - 1, MARKS).astype(int)] if len(x) else x for x in values]
            held.clear()
            return pa.RecordBatch.from_pydict({"col": range(len(values)), "n": [len(x) for x in values], "marks": picked})

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= CHUNK:
                yield told()
        if held:
            yield told()

    found: list[list[tuple]] = [[] for _ in cols]
    columns = df.select(*(F.col(c).cast("double").alias(c) for c in cols))
    for col, n, values in columns.mapInArrow(marks, "col long, n long, marks array<double>").collect():
        if n:
            found[col].append((np.array(values), np.full(len(values), n / len(values))))
    edges = {}
    for c, parts in zip(cols, found):
        x, weight = map(np.concatenate, zip(*parts)) if parts else (np.zeros(1), np.ones(1))
        order = np.argsort(x)
        share = weight[order].cumsum() / weight.sum()
        e = np.unique(x[order][np.searchsorted(share, np.arange(BINS + 1) / BINS).clip(max=len(x) - 1)])
        edges[c] = e[~np.isnan(e)] if len(e) > 1 else np.nan_to_num(e)
    return edges


class Bins:
    """How many values of each column lie in each of its bins. Bin ``2i + 1`` holds
    the values equal to edge ``i``, bin ``2i`` those between it and the edge before."""

    def __init__(self, df: DataFrame, cols: list[str]):
        self.edges = _edges(df, cols)
        self.counts = self._count(df)

    def _count(self, df: DataFrame) -> dict[str, np.ndarray]:
        edges = list(self.edges.values())

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = [np.zeros(2 * len(e) + 1, np.int64) for e in edges]
            for batch in batches:
                for total, e, column in zip(totals, edges, batch.columns):
                    x = column.drop_null().to_numpy(zero_copy_only=False)
                    at = np.searchsorted(e, x)
                    total += np.bincount(2 * at + (e[np.minimum(at, len(e) - 1)] == x), minlength=len(total))
            for i, total in enumerate(totals):
                some = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), i)), pa.array(some), pa.array(total[some])],
                                                 ["col", "bin", "n"])

        counts = [np.zeros(2 * len(e) + 1, np.int64) for e in edges]
        columns = df.select(*(F.col(c).cast("double").alias(c) for c in self.edges))
        for r in columns.mapInArrow(count, "col long, bin long, n long").groupBy("col", "bin").agg(F.sum("n")).collect():
            counts[r[0]][r[1]] = r[2]
        return dict(zip(self.edges, counts))

    def remove(self, df: DataFrame) -> None:
        """Take the rows of ``df`` out of the counts."""
        for c, gone in self._count(df).items():
            self.counts[c] = self.counts[c] - gone

    def bounds(self, col: str) -> tuple[np.ndarray, np.ndarray]:
        """The lower and upper bounds of the bins that hold values."""
        twice, some = np.repeat(self.edges[col], 2), self.counts[col] > 0
        return np.append(-np.inf, twice)[some], np.append(twice, np.inf)[some]

    def percentiles(self, df: DataFrame, cols: list[str], fractions: list[float]) -> dict[str, list[float] | None]:
        """As the function below, for the rows that are counted, which ``df`` holds."""
        places = {c: [(n - 1) * f for f in fractions] for c in cols if (n := int(self.counts[c].sum()))}
        values, within = {}, {}
        for c, ps in places.items():
            ends = self.counts[c].cumsum()
            for rank in {r for p in ps for r in (math.floor(p), math.ceil(p))}:
                b = int(np.searchsorted(ends, rank, "right"))
                if b % 2:
                    values[c, rank] = float(self.edges[c][b // 2])
                else:
                    within.setdefault((c, b), []).append((rank, rank - int(ends[b] - self.counts[c][b])))
        for (c, b), (x, n) in self._inside(df, list(within)).items():
            for rank, place in within[c, b]:
                values[c, rank] = float(x[np.searchsorted(n.cumsum(), place, "right")])

        def value(c: str, place: float) -> float:
            low, high = math.floor(place), math.ceil(place)
            a, b = values[c, low], values[c, high]
            return a if a == b else (high - place) * a + (place - low) * b

        return {c: [value(c, p) for p in places[c]] if c in places else None for c in cols}

    def _inside(self, df: DataFrame, bins: list[tuple[str, int]]) -> dict[tuple, tuple[np.ndarray, np.ndarray]]:
        """The distinct values of some bins between edges in ascending order, and their counts."""
        if not bins:
            return {}

        def holds(c: str, b: int) -> Column:
            x, e = F.col(c).cast("double"), self.edges[c]
            inside = x.isNotNull()
            if b:
                inside = inside & (x > F.lit(float(e[b // 2 - 1])))
            return inside & (x < F.lit(float(e[b // 2]))) if b // 2 < len(e) else inside

        tests = [holds(*b) for b in bins]
        pairs = F.array(*(F.when(t, F.struct(F.lit(i).alias("i"), F.col(c).cast("double").alias("x")))
                          for i, (t, (c, _)) in enumerate(zip(tests, bins))))
        found = df.filter(reduce(Column.__or__, tests)).select(F.explode(F.array_compact(pairs)).alias("v")).groupBy(
            "v.i", "v.x").agg(F.count("*").alias("n")).toPandas().sort_values(["i", "x"])
        return {bins[i]: (own["x"].to_numpy(), own["n"].to_numpy()) for i, own in found.groupby("i")}


def percentiles(df: DataFrame, cols: list[str], fractions: list[float], rows: int | None = None,
                single_pass_rows: int = SINGLE_PASS_ROWS) -> dict[str, list[float] | None]:
    """``{col: values}``: the exact percentiles of each column, interpolated
    linearly between neighbours; None for a column without values. NULLs are left
    out, and NaN counts as the largest value. ``rows`` is an upper bound of the row
    count, where the caller knows one."""
    if rows is None:
        rows = df.count()
    if rows <= single_pass_rows:
        found = df.agg(*(F.percentile(F.col(c), F.array(*map(F.lit, fractions))) for c in cols)).first()
        return {c: None if q is None else [float(v) for v in q] for c, q in zip(cols, found)}
    return Bins(df, cols).percentiles(df, cols, fractions)
