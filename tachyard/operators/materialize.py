"""Cutting lineage: write an intermediate table to the shared work folder.

Iterative jobs (outlier trimming, model fitting) reuse one input many times.
Writing it once as Parquet under ``spark.checkpoint.dir`` keeps each later
plan flat, lets filters push down into the scan, and survives lost
executors (unlike caching or local checkpoints). The tables written by a
program are removed when it ends.
"""

from __future__ import annotations

import atexit

from py4j.protocol import Py4JNetworkError
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tachyard.session import scratch_path

_WRITTEN: list[str] = []


@atexit.register
def _remove_written() -> None:
    jvm = SparkContext._jvm
    if jvm is None:
        return
    try:
        conf = jvm.org.apache.hadoop.conf.Configuration()
        for path in _WRITTEN:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)
    except Py4JNetworkError:  # Spark has ended before; nothing can be removed through it
        return


def materialize(df: DataFrame, name: str, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the work folder and read it back."""
    spark = spark or df.sparkSession
    path = scratch_path(spark, "tables", name)
    df.write.parquet(path)
    _WRITTEN.append(path)
    return spark.read.parquet(path)
