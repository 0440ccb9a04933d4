"""Interval joins: match timestamped rows to per-key time intervals.

The join is an equi-join on (key, day), with the intervals repeated once per
day they touch, so a busy key is spread over its days. Spark broadcasts the
intervals where they are small enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def valid_intervals(windows: DataFrame, start: str = "start_ts", end: str = "end_ts") -> DataFrame:
    """Intervals that can match anything: an end is known and start <= end."""
    return windows.filter(F.col(end).isNotNull() & F.col(start).isNotNull() & (F.col(start) <= F.col(end)))


def merge_overlaps(windows: DataFrame, keys: list[str], start: str = "start_ts", end: str = "end_ts") -> DataFrame:
    """Union of overlapping or touching intervals per key.

    Runs on the (small) interval table: a window over each key ordered by
    start marks where a new, disjoint run begins.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(start), F.col(end))
    prev_max_end = F.max(F.col(end)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    run_start = F.when(prev_max_end.isNull() | (F.col(start) > prev_max_end), 1).otherwise(0)
    runs = windows.select(*keys, start, end).withColumn("_new", run_start).withColumn(
        "_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return runs.groupBy(*keys, "_run").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_run")


def _day(c: Column) -> Column:
    return F.floor(F.unix_seconds(c) / F.lit(86400)).cast("long")


def interval_join(rows: DataFrame, intervals: DataFrame, keys: list[str], ts: str,
                  start: str = "start_ts", end: str = "end_ts", how: str = "inner") -> DataFrame:
    """Join rows to every interval of the same key that contains ``ts``
    (both ends inclusive). ``how`` is ``inner`` or ``left``.

    ``intervals`` should carry only the columns needed downstream.
    """
    days = intervals.withColumn("_day", F.explode(F.sequence(_day(F.col(start)), _day(F.col(end)))))
    cond = ((F.col(f"r.{ts}") >= F.col(f"i.{start}")) & (F.col(f"r.{ts}") <= F.col(f"i.{end}"))
            & (F.col("r._day") == F.col("i._day")))
    for k in keys:
        cond = cond & (F.col(f"r.{k}") == F.col(f"i.{k}"))
    joined = rows.withColumn("_day", _day(F.col(ts))).alias("r").join(days.alias("i"), cond, how)
    out_cols = [F.col(f"r.{c}") for c in rows.columns] + [
        F.col(f"i.{c}") for c in intervals.columns if c not in keys
    ]
    return joined.select(*out_cols)


def label_intervals(rows: DataFrame, windows: DataFrame, keys: list[str], ts: str = "timestamp",
                    label: str = "status", start: str = "start_ts", end: str = "end_ts") -> DataFrame:
    """``label`` = 1 when ``ts`` lies in some valid interval of the row's
    key (both ends inclusive), else 0. Overlapping and repeated intervals
    never duplicate rows: they are merged first, so each row matches at most
    one merged interval."""
    merged = merge_overlaps(valid_intervals(windows, start, end), keys, start, end)
    hit = merged.withColumn("_hit", F.lit(1))
    j = interval_join(rows, hit, keys, ts, start, end, how="left")
    return j.withColumn(label, F.coalesce(F.col("_hit"), F.lit(0)).cast("int")).drop("_hit", start, end)
