"""Sensor metrics beside predictions, lined up in time for the fleet dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tachyard import schemas as S

FORECAST_MESSAGE = "asset_id long, timestamp timestamp, current_anomaly int, future_anomaly_rate double, maintenance_flag int"


def forecast_messages(records: DataFrame) -> DataFrame:
    """The typed content of the topic records that the forecast monitor publishes."""
    return records.filter(F.col("topic") == S.TOPIC_FUTURE_ANOMALY).select(
        F.from_json("value", FORECAST_MESSAGE).alias("m")).select("m.*")


def fleet_intervals(points: DataFrame, forecasts: DataFrame, length: str = "10 minutes") -> DataFrame:
    """One row per asset and UTC interval with any stored point or forecast message:
    how many there are of each, the mean of every analog sensor over the points that
    carry it, and what the forecasts say. Counts are 0 and means NULL where a side has
    nothing. Both sides go through one aggregation, so nothing is joined."""
    sides = (points.select("asset_id", "time", *S.FULL_ANALOG, F.lit(1).alias("point"))
             .unionByName(forecasts.withColumnRenamed("timestamp", "time").withColumn("message", F.lit(1)),
                          allowMissingColumns=True))

    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    return sides.groupBy("asset_id", F.window("time", length).alias("interval")).agg(
        total("point").alias("points"), *(F.avg(c).alias(c) for c in S.FULL_ANALOG), total("message").alias("predictions"),
        total("current_anomaly").alias("anomalies"), F.avg("future_anomaly_rate").alias("future_anomaly_rate"),
        total("maintenance_flag").alias("maintenance_flags"),
    ).withColumn("interval", F.col("interval.start")).withColumnRenamed("interval", "interval_start")
