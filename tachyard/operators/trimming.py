"""Iterative outlier trimming by quartile fences.

Each pass visits the columns in order; at each visit the quartiles of the
rows still kept decide a strict ``ll < x < ul`` filter, applied only when
the column has an outlier and ``q1 != q3``. Column order changes the
result, so a visit must see the rows that the visits before it kept. The
input is written once to the work folder and re-read under one range per
column, so the plan stays flat and the ranges reach the Parquet scan.

In a table of bounded size, one aggregation (exact quartiles, minimum and
maximum) serves all columns still ahead in the pass, until one of them removes
rows. In a larger one, the values of every column are counted in bins once.
Each filter then takes the rows that it removes out of the counts, and a visit
looks only at the values of the bins that hold its quartiles.

A pass that removes nothing ends the loop early: later passes would see the
same rows and decide the same.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tachyard.operators.materialize import materialize
from tachyard.operators.profile import fences
from tachyard.operators.quantiles import SINGLE_PASS_ROWS, Bins


def _between(ranges: dict[str, tuple[float, float]]) -> Column:
    return reduce(Column.__and__, ((F.col(c) > F.lit(ll)) & (F.col(c) < F.lit(ul)) for c, (ll, ul) in ranges.items()), F.lit(True))


class _Aggregated:
    """Column statistics of the kept rows by one aggregation for all columns still ahead."""

    def __init__(self, base: DataFrame, cols: list[str], approx: bool):
        self.base, self.cols, self.approx = base, cols, approx
        self.keep, self.stats = F.lit(True), {}

    def quartiles(self, col: str) -> list[float] | None:
        if col not in self.stats:
            ahead, aggs = self.cols[self.cols.index(col):], []
            for c in ahead:
                x = F.col(c)
                aggs += [F.percentile_approx(x, [0.25, 0.75], 10000) if self.approx else
                         F.percentile(x, F.array(F.lit(0.25), F.lit(0.75))), F.min(x), F.max(x)]
            row = self.base.filter(self.keep).agg(*aggs).first()
            self.stats |= {c: row[3 * i:3 * i + 3] for i, c in enumerate(ahead)}
        return self.stats[col][0]

    def has_outlier(self, col: str, ll: float, ul: float) -> bool:
        _, lo, hi = self.stats[col]
        return lo < ll or hi > ul

    def narrow(self, keep: Column) -> None:
        self.keep, self.stats = keep, {}


class _Counted:
    """Column statistics of the kept rows by the counts of their values."""

    def __init__(self, base: DataFrame, cols: list[str]):
        self.base, self.keep, self.bins, self.found = base, F.lit(True), Bins(base, cols), {}

    def quartiles(self, col: str) -> list[float] | None:
        if col not in self.found:
            self.found |= self.bins.percentiles(self.base.filter(self.keep), [col], [0.25, 0.75])
        return self.found[col]

    def has_outlier(self, col: str, ll: float, ul: float) -> bool:
        lower, upper = self.bins.bounds(col)
        if not ((lower < ll) | (upper > ul)).any():
            return False
        if ((upper < ll) | ((lower > ul) & (upper < float("inf")))).any():
            return True
        lo, hi = self.base.filter(self.keep).agg(F.min(col), F.max(col)).first()
        return lo < ll or hi > ul

    def narrow(self, keep: Column) -> None:
        self.bins.remove(self.base.filter(self.keep & ~F.coalesce(keep, F.lit(False))))
        self.keep, self.found = keep, {}


def trim_outliers(df: DataFrame, cols: list[str], k: float = 1.5, passes: int = 5,
                  approx: bool = False, write_input: bool = True) -> tuple[DataFrame, list[dict]]:
    """Return (kept rows, log of the filters applied)."""
    base = materialize(df, "trim-input") if write_input else df
    kept = _Aggregated(base, cols, approx) if approx or base.count() <= SINGLE_PASS_ROWS else _Counted(base, cols)
    ranges: dict[str, tuple[float, float]] = {}
    log: list[dict] = []
    for p in range(passes):
        changed = False
        for c in cols:
            q = kept.quartiles(c)
            if q is None:
                continue
            q1, q3 = float(q[0]), float(q[1])
            ll, ul = fences(q1, q3, k)
            if q1 != q3 and kept.has_outlier(c, ll, ul):
                low, high = ranges.get(c, (ll, ul))
                ranges[c] = max(low, ll), min(high, ul)
                kept.narrow(_between(ranges))
                changed = True
                log.append({"pass": p, "col": c, "q1": q1, "q3": q3, "ll": ll, "ul": ul})
        if not changed:
            break
    return base.filter(_between(ranges)), log
