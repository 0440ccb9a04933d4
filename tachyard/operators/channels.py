"""Channel-level health reports over raw per-sensor messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _range_violation(sensor: Column, value: Column, ranges: dict[str, tuple[float, float]]) -> Column:
    """Value strictly outside the range of its (exact) sensor name; False
    for names without a range. The ranges come from the small sensor
    catalog and are inlined as a CASE expression."""
    expr = None
    for name, (lo, hi) in ranges.items():
        if lo is None or hi is None:
            continue
        cond = (value < F.lit(lo).cast("float")) | (value > F.lit(hi).cast("float"))
        expr = F.when(sensor == name, cond) if expr is None else expr.when(sensor == name, cond)
    if expr is None:
        return F.lit(False)
    return F.coalesce(expr.otherwise(F.lit(False)), F.lit(False))


def channel_health(readings: DataFrame, ranges: dict[str, tuple[float, float]], known: list[str],
                   late_after_seconds: int = 60) -> DataFrame:
    """Per (asset, sensor as given): readings, distinct readings, NULL
    values, faults, late deliveries, whether the name is known, and the
    first and last device time."""
    v = F.col("value")
    fault = v.isNotNull() & _range_violation(F.col("sensor"), v, ranges)
    late = (F.unix_micros("received_at") - F.unix_micros("ts")) > F.lit(late_after_seconds * 1_000_000)
    return readings.groupBy("asset_id", "sensor").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("reading_id").alias("distinct_readings"),
        F.count_if(v.isNull()).alias("null_values"),
        F.count_if(fault).alias("faults"),
        F.count_if(late).alias("late"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ).select(
        "asset_id", "sensor", "readings", "distinct_readings", "null_values", "faults", "late",
        F.coalesce(F.col("sensor").isin(known), F.lit(False)).alias("known"), "first_ts", "last_ts",
    )


def lateness_quantiles(readings: DataFrame, probs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Per asset: row count and approximate delivery-delay percentiles
    (seconds); each percentile is a delay that occurs."""
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")).cast("double") / F.lit(1e6)
    q = F.percentile_approx(delay, list(probs), accuracy)
    out = readings.groupBy("asset_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = [f"p{int(round(p * 100))}" for p in probs]
    return out.select("asset_id", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
