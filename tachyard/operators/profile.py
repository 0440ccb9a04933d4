"""Profiling aggregates: counts, summary statistics, quartile fences,
correlations and binned distributions.

Each statistic is one wide aggregation over the table (a single pass with
map-side partial aggregation), and the one-row result is turned into long
form JVM-side with ``explode`` of an array of structs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tachyard.operators.quantiles import percentiles


def _long(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    return one_row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def profile(df: DataFrame) -> DataFrame:
    """Row count, and each column's type and number of non-null values."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(f"`{c}`")).alias(f"nn_{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            F.lit(t).alias("data_type"),
            F.col(f"nn_{i}").alias("non_null"),
            F.col("_rows").alias("rows"),
        )
        for i, (c, t) in enumerate(df.dtypes)
    ]
    return _long(one, structs)


def describe(df: DataFrame, cols: list[str], approx: bool = False) -> DataFrame:
    """count, mean, sample deviation, min, linear quartiles and max per column."""
    exact = {} if approx else percentiles(df, cols, [0.25, 0.5, 0.75])
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c)
        q = (F.percentile_approx(x, [0.25, 0.5, 0.75], 10000) if approx
             else F.array(*(F.lit(v).cast("double") for v in exact[c] or [None] * 3)))
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"),
            q.alias(f"q{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"n{i}").alias("count"),
            F.col(f"mean{i}").cast("double").alias("mean"),
            F.when(F.col(f"n{i}") >= 2, F.col(f"sd{i}")).cast("double").alias("std"),
            F.col(f"min{i}").cast("double").alias("min"),
            F.col(f"q{i}")[0].cast("double").alias("q25"),
            F.col(f"q{i}")[1].cast("double").alias("q50"),
            F.col(f"q{i}")[2].cast("double").alias("q75"),
            F.col(f"max{i}").cast("double").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return _long(one, structs)


def extremes(df: DataFrame, cols: list[str]) -> DataFrame:
    """Minimum and maximum of every column, as text (numbers in their
    shortest round-trip form, strings by binary order)."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(F.col(c)).alias(f"lo{i}"), F.max(F.col(c)).alias(f"hi{i}")]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"lo{i}").cast("string").alias("min_value"),
            F.col(f"hi{i}").cast("string").alias("max_value"),
        )
        for i, c in enumerate(cols)
    ]
    return _long(one, structs)


def class_counts(df: DataFrame, label: str = "status") -> DataFrame:
    """Rows per class, largest first (ties by class)."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), F.asc(label))


def quartiles(df: DataFrame, cols: list[str], approx: bool = False,
              accuracy: int = 10000) -> dict[str, tuple[float | None, float | None]]:
    """``{col: (q1, q3)}``: exact linear quartiles, or ``percentile_approx``
    values that occur in the column."""
    if approx:
        row = df.agg(*(F.percentile_approx(F.col(c), [0.25, 0.75], accuracy) for c in cols)).first()
        found = dict(zip(cols, row))
    else:
        found = percentiles(df, cols, [0.25, 0.75])
    return {c: (None, None) if q is None else (float(q[0]), float(q[1])) for c, q in found.items()}


def fences(q1: float | None, q3: float | None, k: float = 1.5) -> tuple[float | None, float | None]:
    if q1 is None or q3 is None:
        return None, None
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def outlier_report(df: DataFrame, cols: list[str], k: float = 1.5, approx: bool = False) -> DataFrame:
    """Per column: ``col, n_outliers, ll, ul, q1, q3``; outliers are strictly
    beyond a fence. Two passes: quartiles, then counts against the fences."""
    qs = quartiles(df, cols, approx=approx)
    aggs, structs = [], []
    for i, c in enumerate(cols):
        q1, q3 = qs[c]
        ll, ul = fences(q1, q3, k)
        x = F.col(c)
        if ll is None:
            aggs.append(F.lit(0).cast("long").alias(f"o{i}"))
        else:
            aggs.append(F.count_if((x < F.lit(ll)) | (x > F.lit(ul))).alias(f"o{i}"))
        structs.append(
            F.struct(
                F.lit(c).alias("col"),
                F.col(f"o{i}").cast("long").alias("n_outliers"),
                F.lit(ll).cast("double").alias("ll"),
                F.lit(ul).cast("double").alias("ul"),
                F.lit(q1).cast("double").alias("q1"),
                F.lit(q3).cast("double").alias("q3"),
            )
        )
    return _long(df.agg(*aggs), structs)


def correlation(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation for every ordered pair over pairwise-complete
    rows; NULL with fewer than two rows or a constant side.

    Two passes: the column means, then one ``mapInPandas`` pass in which
    every task reduces its rows to pairwise co-moment matrices (counts and
    sums of the mean-centred values and their products, masked to rows
    where both columns are present; ``k x k`` numbers per task). The
    matrices are summed cell by cell and the correlations are formed from the
    totals.
    """
    import numpy as np
    import pandas as pd
    from pyspark.sql import types as T

    k = len(cols)
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).collect()[0]
    centre = np.array([means[f"m{i}"] if means[f"m{i}"] is not None else 0.0 for i in range(k)], dtype=float)
    names = ["n", "sa", "sb", "saa", "sbb", "sab"]
    schema = T.StructType([T.StructField(n, T.ArrayType(T.DoubleType())) for n in names])

    def moments(batches):
        acc = {n: np.zeros((k, k)) for n in names}
        for pdf in batches:
            x = pdf.to_numpy(dtype=float) - centre
            present = ~np.isnan(x)
            m = present.astype(float)
            x0 = np.where(present, x, 0.0)
            acc["n"] += m.T @ m
            acc["sa"] += x0.T @ m
            acc["sb"] += m.T @ x0
            acc["saa"] += (x0 * x0).T @ m
            acc["sbb"] += m.T @ (x0 * x0)
            acc["sab"] += x0.T @ x0
        yield pd.DataFrame({n: [acc[n].reshape(-1).tolist()] for n in names})

    staged = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    parts = staged.mapInPandas(moments, schema)
    # Summed cell by cell, so that no task gathers the matrices of all others.
    cells = parts.select(F.posexplode(F.arrays_zip(*names)).alias("cell", "part"))
    tot = {n: np.zeros((k, k)) for n in names}
    for r in cells.groupBy("cell").agg(*[F.sum(f"part.{n}").alias(n) for n in names]).collect():
        for n in names:
            tot[n].flat[r["cell"]] = r[n]
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            n = tot["n"][i, j]
            r = None
            if n >= 2:
                cov = tot["sab"][i, j] - tot["sa"][i, j] * tot["sb"][i, j] / n
                va = tot["saa"][i, j] - tot["sa"][i, j] ** 2 / n
                vb = tot["sbb"][i, j] - tot["sb"][i, j] ** 2 / n
                scale_a = max(tot["saa"][i, j], 1e-300)
                scale_b = max(tot["sbb"][i, j], 1e-300)
                if va > 1e-12 * scale_a and vb > 1e-12 * scale_b:
                    r = 1.0 if i == j else float(min(max(cov / np.sqrt(va * vb), -1.0), 1.0))
            rows.append((a, b, r))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, corr double")


def feature_by_label(df: DataFrame, cols: list[str], label: str = "status", bins: int = 20) -> DataFrame:
    """Binned counts per (column, label, bin) on equal-width bins between
    each column's minimum and maximum. The long form is built before the
    shuffle, but partial aggregation shrinks it to at most
    ``len(cols) * classes * bins`` rows per task."""
    lims = df.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)],
                  *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)]).collect()[0]
    entries = []
    for i, c in enumerate(cols):
        lo, hi = lims[f"lo{i}"], lims[f"hi{i}"]
        x = F.col(c).cast("double")
        if lo is None:
            continue
        if hi == lo:
            b = F.lit(1)
        else:
            raw = F.floor(F.lit(float(bins)) * (x - F.lit(float(lo))) / F.lit(float(hi) - float(lo))) + 1
            b = F.least(raw, F.lit(bins))
        entries.append(F.struct(F.lit(c).alias("col"), F.when(x.isNotNull(), b).cast("int").alias("bin")))
    long = df.select(F.col(label).cast("int").alias(label), F.explode(F.array(*entries)).alias("e")).select(
        "e.col", label, "e.bin"
    )
    return (
        long.filter(F.col("bin").isNotNull())
        .groupBy("col", label, "bin")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
