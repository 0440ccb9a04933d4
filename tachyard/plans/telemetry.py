"""Batch jobs over the bus records (``frame_messages``).

Each job takes ``(spark, root)``, where ``root`` is the folder holding the
fleet tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tachyard import schemas as S
from tachyard.functions.timeparse import to_epoch_nanos, to_iso_utc
from tachyard.operators import frames as FR
from tachyard.session import scratch_path
from tachyard.sources import tables as TB


def _topic(spark: SparkSession, root: str, topic: str) -> DataFrame:
    return TB.frame_messages(spark, root).filter(F.col("topic") == topic)


def decode_full_frames(spark: SparkSession, root: str) -> DataFrame:
    """Every `fulldata` record as a typed row, unreadable and re-sent ones
    included; nothing filtered or filled."""
    return FR.decode_frames(_topic(spark, root, S.TOPIC_FULL))


def readable_full_frames(spark: SparkSession, root: str) -> DataFrame:
    d = FR.decode_frames(_topic(spark, root, S.TOPIC_FULL), with_readable=True)
    return d.filter("readable").drop("readable")


def encode_full_frames(spark: SparkSession, root: str) -> DataFrame:
    """Readable `fulldata` records re-packed as one JSON text each."""
    return FR.encode_frames(readable_full_frames(spark, root), S.FULL_SENSORS)


def valid_range_messages(spark: SparkSession, root: str) -> DataFrame:
    """Records of both topics whose checked sensors all lie in their preset's
    inclusive ranges."""
    cat = TB.sensor_catalog(spark, root)
    full_r = TB.preset_ranges(cat, S.PRESET_FULL)
    compact_r = TB.preset_ranges(cat, S.PRESET_COMPACT)
    fm = TB.frame_messages(spark, root)
    full = FR.filter_ranges(
        FR.decode_frames(fm.filter(F.col("topic") == S.TOPIC_FULL), keep=("msg_id", "asset_id", "topic")), full_r
    )
    compact = FR.filter_ranges(
        FR.decode_frames(fm.filter(F.col("topic") == S.TOPIC_COMPACT), topic=S.TOPIC_COMPACT,
                         keep=("msg_id", "asset_id", "topic")),
        compact_r,
    )
    return full.select("msg_id", "asset_id", "topic").unionByName(compact.select("msg_id", "asset_id", "topic"))


def out_of_range_flags(spark: SparkSession, root: str) -> DataFrame:
    """Readable `fulldata` records with ``out_of_range`` and ``n_missing``."""
    full_r = TB.full_ranges(spark, root)
    return FR.flag_out_of_range(readable_full_frames(spark, root), full_r).select(
        "msg_id", "asset_id", "out_of_range", "n_missing"
    )


def quarantined_messages(spark: SparkSession, root: str) -> DataFrame:
    """Set aside the records that cannot be prepared, with the reason, and
    pass the others on; both are written to the work folder."""
    base = scratch_path(spark, "quarantine", "frame-messages")
    quarantine_job(spark, root, f"{base}/passed", f"{base}/rejected")
    return spark.read.parquet(f"{base}/rejected").select("msg_id", "asset_id", "topic", "reason")


def quarantine_job(spark: SparkSession, root: str, passed_path: str, rejected_path: str) -> dict:
    """Write rejected records with their reason to a quarantine table and
    pass the other records on unchanged; returns both row counts."""
    good, bad = FR.split_quarantine(TB.frame_messages(spark, root))
    bad.write.mode("overwrite").parquet(rejected_path)
    good.write.mode("overwrite").parquet(passed_path)
    return {"passed": spark.read.parquet(passed_path).count(), "rejected": spark.read.parquet(rejected_path).count()}


def frame_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per asset and topic: messages, unreadable, no_time, out_of_range, kept."""
    cat = TB.sensor_catalog(spark, root)
    return FR.quality_counts(
        TB.frame_messages(spark, root),
        TB.preset_ranges(cat, S.PRESET_FULL),
        TB.preset_ranges(cat, S.PRESET_COMPACT),
    )


def frame_time_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Sink encodings of each decoded snapshot time."""
    d = decode_full_frames(spark, root).filter(F.col("timestamp").isNotNull())
    return d.select(
        "msg_id",
        to_epoch_nanos("timestamp", truncate=True).alias("nanos_whole"),
        to_epoch_nanos("timestamp").alias("nanos"),
        to_iso_utc("timestamp").alias("iso_utc"),
    )


def cleaned_full_rows(spark: SparkSession, root: str, fill_time: bool = True) -> DataFrame:
    """Batch form of the 15-sensor cleaning: decode, optionally fill missing
    times, keep rows with every analog sensor in range."""
    full_r = TB.full_ranges(spark, root)
    d = FR.filter_ranges(decode_full_frames(spark, root), full_r)
    return FR.fill_timestamp(d) if fill_time else d


def full_frame_points(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows with a payload time, shaped as time-series points."""
    kept = cleaned_full_rows(spark, root, fill_time=False).filter(F.col("timestamp").isNotNull())
    return FR.to_points(kept, S.FULL_ANALOG)


# ---------------------------------------------------------------- result SQL (DuckDB)

_NUMBER_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT')"

DECODED_TIME_EXPR = (
    "CASE WHEN json_type(j->'timestamp') IN " + _NUMBER_TYPES + " THEN "
    "make_timestamp(CAST(round(try_cast(j->>'timestamp' AS DECIMAL(38, 9)) * 1000000) AS BIGINT)) "
    "WHEN json_type(j->'timestamp') = 'VARCHAR' AND regexp_full_match(j->>'timestamp', "
    r"'\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') "
    "THEN timezone('UTC', try_cast(j->>'timestamp' AS TIMESTAMPTZ)) END"
)


def _float_field(name: str) -> str:
    return (f"CASE WHEN json_type(j->'{name}') IN {_NUMBER_TYPES} AND NOT isnan(CAST(j->>'{name}' AS DOUBLE)) "
            f"THEN CAST(CAST(j->>'{name}' AS DOUBLE) AS FLOAT) END AS {name}")


def _bool_field(name: str) -> str:
    return f"CASE WHEN json_type(j->'{name}') = 'BOOLEAN' THEN CAST(j->>'{name}' AS BOOLEAN) END AS {name}"


DECODE_FRAMES_SQL = (
    "WITH m AS (SELECT msg_id, asset_id, CASE WHEN json_type(try_cast(value AS JSON)) = 'OBJECT' "
    "THEN try_cast(value AS JSON) END AS j FROM frame_messages WHERE topic = 'fulldata') "
    "SELECT msg_id, asset_id, " + DECODED_TIME_EXPR + " AS \"timestamp\", "
    + ", ".join([_float_field(c) for c in S.FULL_ANALOG] + [_bool_field(c) for c in S.FULL_DIGITAL])
    + " FROM m"
)
