"""Maintenance-monitor jobs in batch.

The rule-based monitors flag readings with a fixed rule (an analog value out
of range, or a hot oil temperature) and track each asset's anomaly rate
against an adaptive threshold. The model-driven monitors score readings
with the saved boosted-tree model (see :mod:`tachyard.plans.models`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tachyard import schemas as S
from tachyard.functions.scalar import maintenance_flag
from tachyard.operators import frames as FR
from tachyard.operators import live as LV
from tachyard.operators import windows as W
from tachyard.sources import tables as TB

HOT_OIL = 70.0


def live_rows_with_time(spark: SparkSession, root: str) -> DataFrame:
    """Live rows with a parsed device time, repeats included."""
    a = LV.align_live_features(TB.live_feed(spark, root))
    return a.filter(F.col("event_time").isNotNull())


def hot_oil_flags(spark: SparkSession, root: str) -> DataFrame:
    """The stand-in anomaly rule: oil temperature above 70 (NULL or NaN give 0)."""
    rows = live_rows_with_time(spark, root)
    return rows.select(
        "event_id", "asset_id", "event_time",
        F.coalesce(F.col("Oil_temperature") > F.lit(HOT_OIL), F.lit(False)).cast("int").alias("anomaly"),
    )


def trailing_anomaly_rate(spark: SparkSession, root: str) -> DataFrame:
    f = hot_oil_flags(spark, root)
    return W.trailing_rate(f, "anomaly", ["asset_id"], "event_time", "event_id").select(
        "event_id", "asset_id", "event_time", "anomaly", "anomaly_rate"
    )


def expanding_threshold(spark: SparkSession, root: str) -> DataFrame:
    f = hot_oil_flags(spark, root)
    r = W.trailing_rate(f, "anomaly", ["asset_id"], "event_time", "event_id", count_out="in_span")
    return W.expanding_threshold(r, "anomaly_rate", ["asset_id"], "event_time", ["event_id", "in_span"]).select(
        "event_id", "asset_id", "event_time", "anomaly", "anomaly_rate", "dynamic_threshold"
    )


def recent_anomaly_rate(spark: SparkSession, root: str) -> DataFrame:
    f = hot_oil_flags(spark, root)
    return W.recent_rate(f, "anomaly", ["asset_id"], "event_time", "event_id").select(
        "event_id", "asset_id", "event_time", "anomaly", "anomaly_rate_last_cache"
    )


def recent_flag_threshold(spark: SparkSession, root: str) -> DataFrame:
    f = hot_oil_flags(spark, root)
    return W.recent_threshold(f, "anomaly", ["asset_id"], "event_time", "event_id").select(
        "event_id", "asset_id", "event_time", "anomaly", "dynamic_threshold"
    )


def rolling_alarm(flags: DataFrame, keys: list[str], ts: str, seq: str, flag: str = "anomaly") -> DataFrame:
    """Trailing 8-hour rate, expanding threshold and maintenance flag."""
    r = W.trailing_rate(flags, flag, keys, ts, seq, count_out="in_span")
    t = W.expanding_threshold(r, "anomaly_rate", keys, ts, [seq, "in_span"]).drop("in_span")
    return t.withColumn("maintenance_flag", maintenance_flag("anomaly_rate", "dynamic_threshold"))


def range_alarm_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based monitor on the snapshot messages: an out-of-range analog
    value is an anomaly."""
    full_r = TB.full_ranges(spark, root)
    fm = TB.frame_messages(spark, root).filter(F.col("topic") == S.TOPIC_FULL)
    d = FR.decode_frames(fm, with_readable=True).filter(F.col("readable") & F.col("timestamp").isNotNull())
    flags = FR.flag_out_of_range(d, full_r).select(
        "msg_id", "asset_id", "timestamp", F.col("out_of_range").cast("int").alias("anomaly")
    )
    return rolling_alarm(flags, ["asset_id"], "timestamp", "msg_id").select(
        "msg_id", "asset_id", "timestamp", "anomaly", "anomaly_rate", "dynamic_threshold", "maintenance_flag"
    )


def fleet_maintenance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per asset: readings, anomalies, flags, first and last flag time and
    the highest anomaly rate of the range monitor."""
    m = range_alarm_monitor(spark, root)
    flagged = F.col("maintenance_flag") == 1
    return m.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.col("anomaly")).cast("long").alias("anomalies"),
        F.count_if(flagged).alias("flags"),
        F.min(F.when(flagged, F.col("timestamp"))).alias("first_flag_at"),
        F.max(F.when(flagged, F.col("timestamp"))).alias("last_flag_at"),
        F.max("anomaly_rate").alias("max_anomaly_rate"),
    )


def live_feed_quality(spark: SparkSession, root: str) -> DataFrame:
    return LV.live_quality(TB.live_feed(spark, root))


def align_live_features(spark: SparkSession, root: str) -> DataFrame:
    return LV.align_live_features(TB.live_feed(spark, root))


# ---------------------------------------------------------------- result SQL (DuckDB)

_SIGNALS = list(S.MODEL_SIGNALS)

LIVE_TIME_EXPR = r"""CASE WHEN regexp_full_match(sent_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}:\d{2})')
                          THEN timezone('UTC', try_cast(sent_at AS TIMESTAMPTZ)) END"""

ALIGN_LIVE_FEATURES_SQL = (
    "SELECT event_id, asset_id, t AS event_time, "
    "CAST(epoch_us(t) - epoch_us(TIMESTAMP '2024-01-01 00:00:00') AS DOUBLE) / 86400000000.0 AS days, "
    + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _SIGNALS)
    + " FROM (SELECT *, " + LIVE_TIME_EXPR + " AS t FROM live_feed)"
)

LIVE_FEED_QUALITY_SQL = (
    "WITH l AS (SELECT *, " + LIVE_TIME_EXPR + " AS t, ("
    + " AND ".join(f"({c} IS NOT NULL AND NOT isnan({c}))" for c in _SIGNALS)
    + ") AS complete FROM live_feed) "
    "SELECT asset_id, count(*) AS \"rows\", count(DISTINCT event_id) AS distinct_events, "
    "count(*) FILTER (WHERE t IS NULL) AS bad_time, "
    "count(*) FILTER (WHERE t IS NOT NULL AND NOT complete) AS incomplete, "
    "count(*) FILTER (WHERE t IS NOT NULL AND complete) AS scorable, "
    "count(*) FILTER (WHERE t IS NOT NULL AND epoch_us(timezone('UTC', arrived_at)) - epoch_us(t) > 3600000000) AS late "
    "FROM l GROUP BY asset_id"
)

_HOT_OIL_SQL = (
    "SELECT event_id, asset_id, t AS event_time, "
    "CAST(COALESCE(NOT isnan(Oil_temperature) AND Oil_temperature > 70, false) AS INTEGER) AS anomaly "
    "FROM (SELECT *, " + LIVE_TIME_EXPR + " AS t FROM live_feed) WHERE t IS NOT NULL"
)

_TRAILING_SQL = (
    "WITH f AS (" + _HOT_OIL_SQL + "), w AS (SELECT *, "
    "count(*) OVER (PARTITION BY asset_id ORDER BY event_time, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c_all, "
    "sum(anomaly) OVER (PARTITION BY asset_id ORDER BY event_time, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s_all, "
    "count(*) OVER (PARTITION BY asset_id ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 8 HOUR PRECEDING) AS c_old, "
    "COALESCE(sum(anomaly) OVER (PARTITION BY asset_id ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 8 HOUR PRECEDING), 0) AS s_old "
    "FROM f) SELECT event_id, asset_id, event_time, anomaly, "
    "CAST(s_all - s_old AS DOUBLE) / (c_all - c_old) AS anomaly_rate FROM w"
)

TRAILING_ANOMALY_RATE_SQL = _TRAILING_SQL

EXPANDING_THRESHOLD_SQL = (
    "WITH r AS (" + _TRAILING_SQL + "), q AS (SELECT *, "
    "row_number() OVER (PARTITION BY asset_id ORDER BY event_time, event_id) AS rn, "
    "quantile_cont(anomaly_rate, 0.25) OVER (PARTITION BY asset_id ORDER BY event_time, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS q1, "
    "quantile_cont(anomaly_rate, 0.75) OVER (PARTITION BY asset_id ORDER BY event_time, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS q3 "
    "FROM r) SELECT event_id, asset_id, event_time, anomaly, anomaly_rate, "
    "CASE WHEN rn <= 10 THEN 0.3 ELSE q3 + 3 * (q3 - q1) END AS dynamic_threshold FROM q"
)

RECENT_ANOMALY_RATE_SQL = (
    "WITH f AS (" + _HOT_OIL_SQL + ") SELECT event_id, asset_id, event_time, anomaly, "
    "avg(anomaly) OVER (PARTITION BY asset_id ORDER BY event_time, event_id ROWS BETWEEN 999 PRECEDING AND CURRENT ROW) "
    "AS anomaly_rate_last_cache FROM f"
)

RECENT_FLAG_THRESHOLD_SQL = (
    "WITH f AS (" + _HOT_OIL_SQL + "), q AS (SELECT *, "
    "quantile_cont(anomaly, 0.25) OVER (PARTITION BY asset_id ORDER BY event_time, event_id ROWS BETWEEN 999 PRECEDING AND CURRENT ROW) AS q1, "
    "quantile_cont(anomaly, 0.75) OVER (PARTITION BY asset_id ORDER BY event_time, event_id ROWS BETWEEN 999 PRECEDING AND CURRENT ROW) AS q3 "
    "FROM f) SELECT event_id, asset_id, event_time, anomaly, q3 + 1.5 * (q3 - q1) AS dynamic_threshold FROM q"
)
