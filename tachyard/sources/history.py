"""The history export as CSV, ad hoc record tables, and matrix export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tachyard import schemas as S
from tachyard.functions.timeparse import format_utc
from tachyard.operators.ordering import global_index


def read_history_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
                     infer: bool = False) -> DataFrame:
    """Read the history export (header row, leading index column). The fixed
    schema is the default; ``infer`` samples the file instead."""
    r = spark.read.option("header", "true").option("mode", "PERMISSIVE")
    if infer:
        return r.option("inferSchema", "true").csv(path)
    return r.schema(schema or S.history_schema()).csv(path)


def from_records(spark: SparkSession, columns: dict[str, list], schema: T.StructType | str | None = None) -> DataFrame:
    """A small table from a dict of equal-length columns, for ad hoc scoring
    of a handful of readings."""
    names = list(columns)
    lengths = {len(v) for v in columns.values()}
    if len(lengths) > 1:
        raise ValueError("columns differ in length")
    rows = list(zip(*[columns[n] for n in names]))
    if schema is None:
        return spark.createDataFrame(rows, names)
    return spark.createDataFrame(rows, schema)


def write_history_csv(df: DataFrame, path: str, order: list[str], ts: str = "timestamp",
                      cols: list[str] | None = None) -> None:
    """Write rows as CSV with a header and a leading 0..n-1 index in
    ``order``; the time is written as ``yyyy-MM-dd HH:mm:ss`` (UTC)."""
    cols = cols or [c for c in df.columns if c != ts]
    indexed = global_index(df, order, out="index")
    indexed.select("index", format_utc(F.col(ts), "yyyy-MM-dd HH:mm:ss").alias(ts), *cols).write.mode(
        "overwrite").option("header", "true").csv(path)


def write_matrix(df: DataFrame, cols: list[str], path: str, keep: list[str] | None = None) -> None:
    """Export rows as a numeric matrix: one Parquet array column ``values``
    in the given column order."""
    df.select(*(keep or []), F.array(*[F.col(c).cast("double") for c in cols]).alias("values")).write.mode(
        "overwrite").parquet(path)
