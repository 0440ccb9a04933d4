"""How far two sets of readings have moved apart, per group and signal.

The distance of two distributions is the largest difference between their
cumulative shares. Equal values are counted together first. The counts are then
cut into ranges of (group, signal, value) of about equal size, and each range
starts from the counts of the ranges before it, so that no task holds all values
of a busy group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tachyard.operators.materialize import materialize


def _values(rows: DataFrame, key: str, signals: list[str], side: str) -> DataFrame:
    """One row per reading and signal; a missing value stays, and counts nothing."""
    long = rows.select(key, F.explode(F.array(*(
        F.struct(F.lit(s).alias("signal"), F.nanvl(F.col(s).cast("double"), F.lit(None)).alias("value")) for s in signals
    ))).alias("r")).select(key, "r.*")
    count = F.col("value").isNotNull().cast("long")
    return long.select(key, "signal", "value", *((count if s == side else F.lit(0).cast("long")).alias(s)
                                                 for s in ("before", "after")))


def distribution_distance(before: DataFrame, after: DataFrame, key: str, signals: list[str]) -> DataFrame:
    """One row per ``key`` found on either side and signal: ``before_values`` and
    ``after_values``, the numbers of values, and ``distance``, the largest absolute
    difference over all x between the shares of values up to x; NULL when a side has
    no values. NULL and NaN are no values."""
    group = [key, "signal"]
    counts = (_values(before, key, signals, "before").unionByName(_values(after, key, signals, "after"))
              .groupBy(*group, "value").agg(F.sum("before").alias("before"), F.sum("after").alias("after")))
    ranged = materialize(counts.repartitionByRange(*group, "value").withColumn("range", F.spark_partition_id()),
                         "value-counts")

    earlier = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    starts = ranged.groupBy(*group, "range").agg(F.sum("before").alias("b"), F.sum("after").alias("a")).select(
        *group, "range",
        F.coalesce(F.sum("b").over(earlier), F.lit(0)).alias("before_start"), F.sum("b").over(whole).alias("before_values"),
        F.coalesce(F.sum("a").over(earlier), F.lit(0)).alias("after_start"), F.sum("a").over(whole).alias("after_values"))

    so_far = Window.partitionBy(*group, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = ranged.select(*group, "range", F.sum("before").over(so_far).alias("b"), F.sum("after").over(so_far).alias("a"))
    # Null-safe, since readings without a key are a group as well.
    starts = starts.withColumnsRenamed({c: f"_{c}" for c in (*group, "range")})
    same = F.col(key).eqNullSafe(F.col(f"_{key}")) & (F.col("signal") == F.col("_signal")) & (F.col("range") == F.col("_range"))
    apart = F.abs(F.try_divide(F.col("before_start") + F.col("b"), "before_values")
                  - F.try_divide(F.col("after_start") + F.col("a"), "after_values"))
    return (running.join(starts, same)
            .groupBy(*group).agg(F.first("before_values").alias("before_values"), F.first("after_values").alias("after_values"),
                                 F.max(apart).alias("distance")))
