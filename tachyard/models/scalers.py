"""Feature scalers fitted with one aggregation and applied as column
expressions (JVM-side, no Python per row).

* standard: ``(x - mean) / scale`` with the *population* deviation, and
  scale 1 for a constant feature;
* min-max: ``(x - min) / (max - min)`` without clipping, 0 for a constant
  feature; ``clip_low`` raises negative results to 0 for models that reject
  negative inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_standard(df: DataFrame, cols: list[str]) -> dict:
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(F.col(c)).alias(f"m{i}"), F.stddev_pop(F.col(c)).alias(f"s{i}")]
    row = df.agg(*aggs).collect()[0]
    params = {}
    for i, c in enumerate(cols):
        mean, std = row[f"m{i}"], row[f"s{i}"]
        mean = float(mean) if mean is not None else 0.0
        std = float(std) if std is not None else 0.0
        params[c] = {"mean": mean, "std": std, "scale": std if std != 0 else 1.0}
    return {"kind": "standard", "cols": list(cols), "params": params}


def fit_minmax(df: DataFrame, cols: list[str]) -> dict:
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(F.col(c)).alias(f"lo{i}"), F.max(F.col(c)).alias(f"hi{i}")]
    row = df.agg(*aggs).collect()[0]
    params = {}
    for i, c in enumerate(cols):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        params[c] = {"min": float(lo) if lo is not None else 0.0, "max": float(hi) if hi is not None else 0.0}
    return {"kind": "minmax", "cols": list(cols), "params": params}


def scaled_column(scaler: dict | None, c: str, clip_low: bool = False) -> Column:
    x = F.col(c).cast("double")
    if not scaler or c not in scaler["params"]:
        out = x
    elif scaler["kind"] == "standard":
        p = scaler["params"][c]
        out = (x - F.lit(p["mean"])) / F.lit(p["scale"])
    elif scaler["kind"] == "minmax":
        p = scaler["params"][c]
        rng = p["max"] - p["min"]
        out = F.lit(0.0) if rng == 0 else (x - F.lit(p["min"])) / F.lit(rng)
    else:
        raise ValueError(f"unknown scaler {scaler['kind']}")
    if clip_low:
        out = F.greatest(out, F.lit(0.0))
    return out


def scaler_rows(scaler: dict) -> list[tuple]:
    """The fitted parameters as rows, for reports."""
    rows = []
    for c in scaler["cols"]:
        p = scaler["params"][c]
        if scaler["kind"] == "standard":
            rows.append((c, p["mean"], p["std"], p["scale"]))
        else:
            rows.append((c, p["min"], p["max"]))
    return rows
