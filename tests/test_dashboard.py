"""The dashboard's rows against plain Python, and against what the jobs stored and published."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tachyard import schemas as S
from tachyard.operators.dashboard import fleet_intervals
from tachyard.plans import streams as ST


def test_intervals_line_up(spark):
    # Made-up points and forecasts; the interval's end belongs to the next one.
    at = dt.datetime(2024, 1, 5, 10, 0)
    points = spark.createDataFrame(
        [(1, at, 4.0, *[None] * 6), (1, at + dt.timedelta(minutes=9, seconds=59), None, *[2.0] * 6),
         (1, at + dt.timedelta(minutes=10), 6.0, *[1.0] * 6)],
        "asset_id long, time timestamp, " + ", ".join(f"{c} double" for c in S.FULL_ANALOG))
    forecasts = spark.createDataFrame(
        [(1, at, 1, 0.5, 1), (1, at, 1, 0.5, 1), (1, at, 0, 0.2, 0), (2, at, 0, 0.0, 0)],
        "asset_id long, timestamp timestamp, current_anomaly int, future_anomaly_rate double, maintenance_flag int")
    got = {(r.asset_id, r.interval_start): r for r in fleet_intervals(points, forecasts).collect()}
    later = at + dt.timedelta(minutes=10)
    assert set(got) == {(1, at), (1, later), (2, at)}
    first = got[1, at]
    assert (first.points, first[S.FULL_ANALOG[0]], first[S.FULL_ANALOG[1]]) == (2, 4.0, 2.0)
    assert (first.predictions, first.anomalies, first.maintenance_flags) == (3, 2, 2)
    assert abs(first.future_anomaly_rate - 0.4) < 1e-12
    assert (got[1, later].predictions, got[1, later].future_anomaly_rate) == (0, None)
    assert (got[2, at].points, got[2, at][S.FULL_ANALOG[0]], got[2, at].predictions) == (0, None, 1)


def test_dashboard_sums_to_its_sources(spark, sf001):
    folder = tempfile.mkdtemp(prefix="tachyard-dashboard-")
    rows = ST.fleet_dashboard(spark, sf001, folder)
    sums = rows.agg(*(F.sum(c).alias(c) for c in ("points", "predictions", "anomalies", "maintenance_flags"))).first()
    scored = spark.read.parquet(os.path.join(folder, "forecast", "scored"))
    want = scored.agg(F.count("*"), F.sum("anomaly"), F.sum("maintenance_flag")).first()
    assert (sums.predictions, sums.anomalies, sums.maintenance_flags) == tuple(want) and want[0] > 0
    stored = spark.read.parquet(os.path.join(folder, "cleaning", "points"))
    assert sums.points == stored.select("tags.asset_id", "time").distinct().count() > 0
    assert rows.groupBy("asset_id", "interval_start").count().filter("count > 1").count() == 0
