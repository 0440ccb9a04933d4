"""Laws the jobs promise, checked on the small fleet tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from tachyard.plans import history as HI
from tachyard.plans import models as MO
from tachyard.plans import monitors as MN
from tachyard.plans import telemetry as TE
from tachyard.sources import tables as TB


def test_ingest_counts_add_up(spark, sf001):
    out = tempfile.mkdtemp(prefix="tachyard-ingest-")
    counts = HI.ingest_history_job(spark, sf001, os.path.join(out, "typed"), os.path.join(out, "quarantine"))
    assert counts["rows"] + counts["quarantined"] == TB.compressor_history(spark, sf001).count()
    q = spark.read.parquet(os.path.join(out, "quarantine"))
    assert "raw_timestamp" in q.columns


def test_frame_quality_law(spark, odd):
    q = TE.frame_quality(spark, odd)
    assert q.filter(F.col("kept") + F.col("out_of_range") + F.col("unreadable") != F.col("messages")).count() == 0
    fm = TB.frame_messages(spark, odd)
    assert q.agg(F.sum("messages")).collect()[0][0] == fm.count()


def test_live_quality_law(spark, odd):
    q = MN.live_feed_quality(spark, odd)
    assert q.filter(F.col("scorable") + F.col("incomplete") + F.col("bad_time") != F.col("rows")).count() == 0


def test_clean_history_csv_index(spark, sf001):
    out = tempfile.mkdtemp(prefix="tachyard-export-")
    csv, matrix = os.path.join(out, "csv"), os.path.join(out, "matrix")
    HI.write_clean_history(spark, sf001, csv, matrix)
    rows = spark.read.option("header", "true").csv(csv).select(F.col("index").cast("long").alias("i"), "timestamp")
    n = rows.count()
    assert n == spark.read.parquet(matrix).count()
    ordered = [r.i for r in rows.orderBy("i").collect()]
    assert ordered == list(range(n))
    times = [r.timestamp for r in rows.orderBy("i").collect()]
    assert times == sorted(times)


def _rank_ok(values, q, p, tol):
    n = len(values)
    below = sum(1 for v in values if v < q)
    at_or_below = sum(1 for v in values if v <= q)
    return below <= p * n + tol * n and at_or_below >= p * n - tol * n


def test_alert_report_laws(spark, sf01):
    a = MO.alert_vs_failure_report(spark, sf01)
    assert a.filter((F.col("flagged_in_window") > F.col("flagged_rows")) | (F.col("flagged_rows") > F.col("scored_rows"))
                    | (F.col("windows_flagged") > F.col("windows"))).count() == 0
    tot = a.agg(F.sum("windows").alias("w"), F.sum("windows_flagged").alias("f")).collect()[0]
    assert tot.f * 2 >= tot.w


def test_forecast_monitor_flags_follow_fence(spark, sf01):
    m = MO.forecast_monitor(spark, sf01)
    ones = F.round(F.col("future_anomaly_rate") * 48).cast("int")
    allowed = (ones >= 1) & (ones <= 11)
    assert m.filter((F.col("maintenance_flag") == 1) & ~allowed).count() == 0
    assert m.filter((F.col("maintenance_flag") == 0) & allowed).count() == 0


def test_training_set_summary_steps(spark, sf001):
    rows = {(r.step, r.status): r.rows for r in HI.training_set_summary(spark, sf001).collect()}
    classes = {r.status: r.rows for r in HI.class_counts(spark, sf001).collect()}
    assert rows[("labelled", 0)] == classes[0] and rows[("labelled", 1)] == classes[1]
    assert rows[("balanced", 0)] == rows[("balanced", 1)] == rows[("complete", 1)]
    for s in (0, 1):
        assert rows.get(("trimmed", s), 0) <= rows[("balanced", s)] <= rows[("complete", s)] <= rows[("labelled", s)]


def test_monitor_lead_time_against_brute_force(spark, sf01):
    import datetime as dt

    got = {r.window_id: r for r in MO.monitor_lead_time(spark, sf01).collect()}
    flags = MO.rolling_monitor(spark, sf01).filter("maintenance_flag = 1").select("asset_id", "timestamp").toPandas()
    fw = TB.failure_windows(spark, sf01).dropDuplicates(["window_id"]).toPandas()
    fw = fw[fw.end_ts.notna() & (fw.start_ts <= fw.end_ts)]
    assert set(got) == set(fw.window_id)
    for w in fw.itertuples():
        f = flags[flags.asset_id == w.asset_id]["timestamp"]
        start = w.start_ts.tz_localize(None) if w.start_ts.tzinfo else w.start_ts
        end = w.end_ts.tz_localize(None) if w.end_ts.tzinfo else w.end_ts
        before = f[(f >= start - dt.timedelta(hours=24)) & (f <= start)]
        inside = f[(f >= start) & (f <= end)]
        r = got[w.window_id]
        if len(before):
            assert r.first_warning_at == before.min().to_pydatetime()
            assert abs(r.lead_hours - (start - before.min()).total_seconds() / 3600) < 1e-9
        else:
            assert r.first_warning_at is None and r.lead_hours is None
        assert r.flagged_in_window == (len(inside) > 0)
