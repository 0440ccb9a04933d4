"""Classification metrics as single-pass aggregations.

Every metric is one aggregation of conditional counts (map-side partial
aggregation, a one-row result) turned into long form JVM-side, so scoring
any number of rows moves only a handful of counters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _safe_div(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def confusion_matrix(df: DataFrame, label: str = "label", pred: str = "prediction",
                     groups: list[str] | None = None) -> DataFrame:
    """Counts for every (label, prediction) in {0, 1}²; empty cells are 0."""
    groups = groups or []
    cells = [(a, b) for a in (0, 1) for b in (0, 1)]
    aggs = [F.count_if((_c(label) == a) & (_c(pred) == b)).alias(f"c{a}{b}") for a, b in cells]
    one = df.groupBy(*groups).agg(*aggs) if groups else df.agg(*aggs)
    structs = [F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"), F.col(f"c{a}{b}").alias("rows"))
               for a, b in cells]
    return one.select(*groups, F.explode(F.array(*structs)).alias("s")).select(*groups, "s.*")


def _counts(df: DataFrame, label, pred, groups):
    aggs = [
        F.count_if((_c(label) == 1) & (_c(pred) == 1)).alias("tp"),
        F.count_if((_c(label) == 0) & (_c(pred) == 1)).alias("fp"),
        F.count_if((_c(label) == 1) & (_c(pred) == 0)).alias("fn"),
        F.count_if((_c(label) == 0) & (_c(pred) == 0)).alias("tn"),
    ]
    return df.groupBy(*groups).agg(*aggs) if groups else df.agg(*aggs)


def accuracy(df: DataFrame, label: str = "label", pred: str = "prediction") -> DataFrame:
    """``n``, ``correct`` and their ratio (NULL when there are no rows)."""
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_c(label) == _c(pred)).alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("n").cast("double")))


def _per_class(tp, fp, fn, tn):
    """precision, recall, f1, support for class 1 and class 0."""
    out = {}
    for cls, (t, f_p, f_n) in {1: (tp, fp, fn), 0: (tn, fn, fp)}.items():
        p = _safe_div(t, t + f_p)
        r = _safe_div(t, t + f_n)
        f1 = _safe_div(F.lit(2.0) * p * r, p + r)
        out[cls] = (p, r, f1, (t + f_n).cast("long"))
    return out


def classification_report(df: DataFrame, label: str = "label", pred: str = "prediction",
                          groups: list[str] | None = None, averages: bool = True) -> DataFrame:
    """Per-class precision, recall, F1 and support (0 on an empty
    denominator), with macro and weighted averages."""
    groups = groups or []
    one = _counts(df, label, pred, groups)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    pc = _per_class(tp, fp, fn, tn)
    total = (tp + fp + fn + tn).cast("long")
    rows = []
    for cls in (0, 1):
        p, r, f1, s = pc[cls]
        rows.append(F.struct(F.lit(str(cls)).alias("label"), p.alias("precision"), r.alias("recall"),
                             f1.alias("f1"), s.alias("support")))
    if averages:
        for name, weight in (("macro avg", None), ("weighted avg", "support")):
            vals = []
            for i in range(3):
                if weight is None:
                    vals.append((pc[0][i] + pc[1][i]) / F.lit(2.0))
                else:
                    vals.append(_safe_div(pc[0][i] * pc[0][3] + pc[1][i] * pc[1][3], total))
            rows.append(F.struct(F.lit(name).alias("label"), vals[0].alias("precision"), vals[1].alias("recall"),
                                 vals[2].alias("f1"), total.alias("support")))
    return one.select(*groups, F.explode(F.array(*rows)).alias("s")).select(*groups, "s.*")


def binary_summary(df: DataFrame, label: str = "label", pred: str = "prediction",
                   groups: list[str] | None = None) -> DataFrame:
    """accuracy, and precision and recall of class 1, per group."""
    groups = groups or []
    one = _counts(df, label, pred, groups)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    return one.select(
        *groups,
        _safe_div(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        _safe_div(tp, tp + fp).alias("failure_precision"),
        _safe_div(tp, tp + fn).alias("failure_recall"),
    )


def threshold_roc(df: DataFrame, label: str = "label", prob: str = "probability",
                  thresholds=(0.2, 0.4, 0.6, 0.8)) -> DataFrame:
    """One operating point per threshold (predict 1 when prob > t):
    ``threshold, tpr, fpr, auc`` with ``auc = (1 + tpr - fpr) / 2``."""
    aggs = []
    for i, t in enumerate(thresholds):
        hit = _c(prob) > F.lit(float(t))
        aggs += [
            F.count_if((_c(label) == 1) & hit).alias(f"tp{i}"),
            F.count_if((_c(label) == 1) & ~hit).alias(f"fn{i}"),
            F.count_if((_c(label) == 0) & hit).alias(f"fp{i}"),
            F.count_if((_c(label) == 0) & ~hit).alias(f"tn{i}"),
        ]
    one = df.agg(*aggs)
    rows = []
    for i, t in enumerate(thresholds):
        tpr = _safe_div(F.col(f"tp{i}"), F.col(f"tp{i}") + F.col(f"fn{i}"))
        fpr = _safe_div(F.col(f"fp{i}"), F.col(f"fp{i}") + F.col(f"tn{i}"))
        rows.append(F.struct(F.lit(float(t)).alias("threshold"), tpr.alias("tpr"), fpr.alias("fpr"),
                             ((F.lit(1.0) + tpr - fpr) / F.lit(2.0)).alias("auc")))
    return one.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def log_loss(df: DataFrame, label: str = "label", prob: str = "probability", eps: float = 1e-7) -> DataFrame:
    """Mean binary cross-entropy with probabilities clipped to [eps, 1-eps]."""
    p = F.least(F.greatest(_c(prob).cast("double"), F.lit(eps)), F.lit(1.0 - eps))
    y = _c(label).cast("double")
    term = -(y * F.ln(p) + (F.lit(1.0) - y) * F.ln(F.lit(1.0) - p))
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(term).alias("log_loss"))
