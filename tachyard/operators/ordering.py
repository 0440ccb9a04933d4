"""A dense 0..n-1 index in a global sort order, without a one-partition
window.

The rows are range-partitioned and sorted on the order columns; each row's
position inside its partition comes from ``monotonically_increasing_id``
(partition index in the upper bits, position in the lower 33 bits). The
per-partition counts (one row per partition) give the offsets. The sorted
rows are written to the work folder first, so the ids are fixed even if a
task is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tachyard.operators.materialize import materialize

_POS_MASK = (1 << 33) - 1


def global_index(df: DataFrame, order: list[str], out: str = "index", partitions: int | None = None) -> DataFrame:
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    tagged = materialize(sorted_df.withColumn("_mid", F.monotonically_increasing_id()), "global-index")
    parts = tagged.select(F.shiftright("_mid", 33).alias("_pid")).groupBy("_pid").count().collect()
    offsets, acc = [], 0
    for r in sorted(parts, key=lambda r: r["_pid"]):
        offsets.append((int(r["_pid"]), acc))
        acc += int(r["count"])
    off_df = spark.createDataFrame(offsets, "_pid long, _off long")
    return (
        tagged.withColumn("_pid", F.shiftright("_mid", 33))
        .join(F.broadcast(off_df), "_pid")
        .withColumn(out, F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_POS_MASK)))
        .drop("_pid", "_off", "_mid")
    )
