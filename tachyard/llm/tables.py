"""Small helpers that the operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tachyard.operators.materialize import materialize


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of a folder, a Parquet file or a folder of part files."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read again, so that what
    follows neither repeats its work nor loses it with an executor."""
    return materialize(df, f"llm/{name}")
