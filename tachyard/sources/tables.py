"""Readers for the fleet tables and the sensor catalog.

Every table is a Parquet file (or a set of part files) under a root folder,
named after the table. Readers return lazy DataFrames, so column pruning and filters reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tachyard import schemas as S


def table_file_pattern(name: str) -> str:
    """File-name pattern of a table: ``name.parquet`` or split parts named
    ``name-<part>.parquet``."""
    return f"{name}{{,-*}}.parquet"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{table_file_pattern(name)}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one fleet table by name from a root folder."""
    return spark.read.parquet(table_path(root, name))


def frame_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "frame_messages")


def channel_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "channel_readings")


def compressor_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "compressor_history")


def failure_windows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "failure_windows")


def live_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "live_feed")


def sensor_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_catalog")


def preset_ranges(catalog: DataFrame, preset: str, kind: str = "analog") -> dict[str, tuple[float, float]]:
    """Inclusive valid ranges ``{sensor: (min, max)}`` of one preset.

    The catalog is a configuration table of a few dozen rows; only the rows
    of one preset and kind reach the driver.
    """
    rows = (
        catalog.filter((F.col("preset") == preset) & (F.col("kind") == kind))
        .select("sensor", "valid_min", "valid_max", "position")
        .orderBy("position")
        .collect()
    )
    return {r["sensor"]: (r["valid_min"], r["valid_max"]) for r in rows}


def preset_sensors(catalog: DataFrame, preset: str) -> list[tuple[str, str]]:
    """``[(sensor, kind)]`` of a preset in position order."""
    rows = (
        catalog.filter(F.col("preset") == preset)
        .select("sensor", "kind", "position")
        .orderBy("position")
        .collect()
    )
    return [(r["sensor"], r["kind"]) for r in rows]


def full_ranges(spark: SparkSession, root: str) -> dict[str, tuple[float, float]]:
    return preset_ranges(sensor_catalog(spark, root), S.PRESET_FULL)


def compact_ranges(spark: SparkSession, root: str) -> dict[str, tuple[float, float]]:
    return preset_ranges(sensor_catalog(spark, root), S.PRESET_COMPACT)
