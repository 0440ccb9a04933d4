"""Boundary cases of the operators on small rows built here.

All rows in this module are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tachyard import schemas as S
from tachyard.functions.scalar import flag_quartile_fence, maintenance_flag
from tachyard.functions.timeparse import parse_history_time, parse_live_time, to_iso_utc
from tachyard.models.treeshap import top_feature
from tachyard.operators import frames as FR
from tachyard.operators import metrics as MT
from tachyard.operators import profile as P
from tachyard.operators.history import round_binary
from tachyard.operators.intervals import label_intervals
from tachyard.operators.trimming import trim_outliers

UTC = dt.timezone.utc


def _utc(*a):
    return dt.datetime(*a, tzinfo=UTC)


def test_decode_times(spark):
    rows = [
        (1, 1, '{"timestamp": 1701523200, "pressure": 5}'),
        (2, 1, '{"timestamp": 1701523200.25, "pressure": NaN}'),
        (3, 1, '{"timestamp": "2023-12-02T14:20:00.000+01:00"}'),
        (4, 1, '{"timestamp": "x"}'),
        (5, 1, '{"timestamp": "1701523200"}'),
        (6, 1, '{"timestamp": 17'),
        (7, 1, None),
    ]
    df = spark.createDataFrame(rows, "msg_id long, asset_id long, value string")
    got = {r.msg_id: r for r in FR.decode_frames(df).collect()}
    assert got[1].timestamp == dt.datetime(2023, 12, 2, 13, 20, 0)
    assert got[1].pressure == 5.0
    assert got[2].timestamp == dt.datetime(2023, 12, 2, 13, 20, 0, 250000)
    assert got[2].pressure is None
    assert got[3].timestamp == dt.datetime(2023, 12, 2, 13, 20, 0)
    assert got[4].timestamp is None
    assert got[5].timestamp is None  # a string of digits is not ISO text
    assert got[6].timestamp is None and got[6].pressure is None
    assert got[7].timestamp is None


def test_quarantine_reasons(spark):
    rows = [(1, 1, "fulldata", None), (2, 1, "fulldata", "[1, 2]"), (3, 1, "fulldata", '{"timestamp": "yesterday"}'),
            (4, 1, "fulldata", '{"timestamp": 1701523200}'), (5, 1, "fulldata", '{"timestamp": "2024-13-01T00:00:00Z"}')]
    df = spark.createDataFrame(rows, "msg_id long, asset_id long, topic string, value string")
    good, bad = FR.split_quarantine(df)
    reasons = {r.msg_id: r.reason for r in bad.collect()}
    assert reasons == {1: "empty", 2: "invalid_json", 3: "no_time", 5: "no_time"}
    assert [r.msg_id for r in good.collect()] == [4]


def test_range_filter_inclusive_at_float_precision(spark):
    rows = [(1, 1.0), (2, 10.0), (3, 0.99), (4, None), (5, float("nan"))]
    df = spark.createDataFrame(rows, "id long, pressure float")
    kept = sorted(r.id for r in FR.filter_ranges(df, {"pressure": (1.0, 10.0)}).collect())
    assert kept == [1, 2]
    # A FLOAT 0.1 sits just above the DOUBLE 0.1 bound and must pass.
    v = spark.createDataFrame([(1, 0.1)], "id long, vibration float")
    assert FR.filter_ranges(v, {"vibration": (0.1, 2.0)}).count() == 1


def test_out_of_range_flag_and_missing_count(spark):
    rows = [(1, 0.5, 5.0), (2, 1.0, None), (3, None, None), (4, 11.0, float("nan"))]
    df = spark.createDataFrame(rows, "msg_id long, pressure float, humidity float")
    out = {r.msg_id: (r.out_of_range, r.n_missing)
           for r in FR.flag_out_of_range(df, {"pressure": (1.0, 10.0), "humidity": (1.0, 90.0)}).collect()}
    assert out == {1: (True, 0), 2: (False, 1), 3: (False, 2), 4: (True, 1)}


def test_history_and_live_time_parsing(spark):
    df = spark.createDataFrame([("2023-03-01 00:08:09",), (" 2023-03-01 00:08:09",), ("2023-03-01T00:08:09",),
                                ("2023-02-30 00:00:00",), ("2023-03-01 00:08:09.000",), ("NaT",)], "s string")
    got = [r.t for r in df.select(parse_history_time("s").alias("t")).collect()]
    assert got == [dt.datetime(2023, 3, 1, 0, 8, 9)] + [None] * 5
    live = spark.createDataFrame([("2024-01-02T13:00:00.000+01:00",), ("2024-01-02T12:00:00.000Z",),
                                  ("2024-01-02T07:00:00.000-05:00",), ("2024-01-02T12:00:00+01:00",),
                                  ("2024-01-02 12:00:00",), ("1704615300",), ("x",)], "s string")
    got = [r.t for r in live.select(parse_live_time("s").alias("t")).collect()]
    assert got[:3] == [dt.datetime(2024, 1, 2, 12, 0)] * 3
    assert got[3:] == [None] * 4


def test_iso_encoding(spark):
    df = spark.createDataFrame([(_utc(2023, 12, 2, 13, 20),), (_utc(2023, 12, 2, 13, 20, 0, 250000),)], "t timestamp")
    assert [r.s for r in df.select(to_iso_utc("t").alias("s")).collect()] == [
        "2023-12-02T13:20:00Z", "2023-12-02T13:20:00.250000Z"]


def test_outlier_report_and_trimming(spark):
    vals = [-4, 1, 2, 3, 4, 5, 6, 7, 100]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "row_index long, x double")
    rep = P.outlier_report(df, ["x"]).collect()[0]
    assert (rep.q1, rep.q3, rep.ll, rep.ul, rep.n_outliers) == (2.0, 6.0, -4.0, 12.0, 1)
    kept, _ = trim_outliers(df, ["x"])
    assert sorted(r.x for r in kept.collect()) == [1, 2, 3, 4, 5, 6, 7]
    flat = spark.createDataFrame([(i, float(v)) for i, v in enumerate([0, 0, 0, 0, 9])], "row_index long, x double")
    kept, _ = trim_outliers(flat, ["x"])
    assert kept.count() == 5


def test_interval_labels(spark):
    windows = spark.createDataFrame([
        (1, _utc(2020, 4, 18, 0, 0), _utc(2020, 4, 18, 23, 59)),
        (1, _utc(2020, 5, 1, 0, 0), _utc(2020, 5, 3, 0, 0)),
        (1, _utc(2020, 5, 2, 0, 0), _utc(2020, 5, 4, 0, 0)),
        (1, _utc(2020, 6, 1, 0, 0), None),
        (1, _utc(2020, 7, 2, 0, 0), _utc(2020, 7, 1, 0, 0)),
    ], "asset_id long, start_ts timestamp, end_ts timestamp")
    rows = spark.createDataFrame([
        (1, 1, _utc(2020, 4, 18, 0, 0)), (2, 1, _utc(2020, 4, 18, 23, 59)), (3, 1, _utc(2020, 4, 18, 23, 59, 1)),
        (4, 1, _utc(2020, 5, 2, 12, 0)), (5, 1, _utc(2020, 6, 2, 0, 0)), (6, 1, _utc(2020, 7, 1, 12, 0)),
        (7, 2, _utc(2020, 4, 18, 12, 0)),
    ], "row_index long, asset_id long, timestamp timestamp")
    for limit in ("10MB", "-1"):  # with and without a broadcast of the windows
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        try:
            out = label_intervals(rows, windows, ["asset_id"]).collect()
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        assert len(out) == 7
        assert {r.row_index: r.status for r in out} == {1: 1, 2: 1, 3: 0, 4: 1, 5: 0, 6: 0, 7: 0}


def _channel_rows(spark):
    base = _utc(2024, 1, 10, 6, 0, 0)
    rows = [(1, 1, "a", base + dt.timedelta(seconds=0.2), 21.0), (2, 1, "a", base + dt.timedelta(seconds=0.7), 22.0),
            (3, 1, "b", base + dt.timedelta(seconds=1.5), 3.0), (4, 1, "a", base + dt.timedelta(seconds=3.1), 25.0),
            (5, 1, "A ", base + dt.timedelta(seconds=1.0), 99.0), (6, 1, "b", base + dt.timedelta(seconds=2.0), None)]
    return spark.createDataFrame(rows, "reading_id long, asset_id long, sensor string, ts timestamp, value double"), base


def test_correlation_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (None, 1.0)], "a double, b double")
    out = {(r.col_a, r.col_b): r.corr for r in P.correlation(df, ["a", "b"]).collect()}
    assert out[("a", "a")] == 1.0 and out[("a", "b")] is None and out[("b", "a")] is None


def test_correlation_equals_pandas(spark):
    rng = np.random.default_rng(3)
    a, noise = rng.normal(size=(2, 300))
    frame = pd.DataFrame({"a": a, "b": 1e6 - 3 * a + noise, "c": rng.normal(size=300)})
    frame = frame.mask(rng.random(frame.shape) < 0.2)
    rows = [tuple(None if math.isnan(x) else x for x in r) for r in frame.to_numpy().tolist()]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(7)
    want = frame.corr()
    got = {(r.col_a, r.col_b): r.corr for r in P.correlation(df, ["a", "b", "c"]).collect()}
    assert got == {(x, y): pytest.approx(want.loc[x, y], abs=1e-9) for x in want for y in want}


def test_extremes_as_text(spark):
    df = spark.createDataFrame([(1, 2.5, "b", None), (3, None, "a", None), (None, 0.1, None, None)],
                               "n long, x double, s string, none double")
    got = {r.column: (r.min_value, r.max_value) for r in P.extremes(df, ["n", "x", "s", "none"]).collect()}
    assert got == {"n": ("1", "3"), "x": ("0.1", "2.5"), "s": ("a", "b"), "none": (None, None)}


def test_threshold_roc_point(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.9)], "label int, probability double")
    r = {x.threshold: x for x in MT.threshold_roc(df, thresholds=(0.4,)).collect()}[0.4]
    assert (r.tpr, r.fpr, r.auc) == (0.5, 0.0, 0.75)


def test_classification_report_zero_denominators(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "label int, prediction int")
    rep = {r.label: r for r in MT.classification_report(df).collect()}
    assert rep["1"].precision == 0.0 and rep["1"].recall == 0.0 and rep["1"].support == 0
    assert rep["0"].f1 == 1.0 and rep["weighted avg"].support == 2
    cm = {(r.label, r.prediction): r.rows for r in MT.confusion_matrix(df).collect()}
    assert cm == {(0, 0): 2, (0, 1): 0, (1, 0): 0, (1, 1): 0}


@pytest.mark.parametrize("ones,expected", [(249, 0.0), (250, 0.625), (251, 2.5), (750, 1.375), (751, 1.0)])
def test_recent_flag_fence(spark, ones, expected):
    df = spark.createDataFrame([(ones, 1000)], "ones long, n long")
    assert df.select(flag_quartile_fence("ones", "n", 1.5).alias("f")).collect()[0].f == pytest.approx(expected)


def test_forecast_fence_and_flag(spark):
    cases = [(0, 0.0, 0), (1, 0.0, 1), (11, 0.0, 1), (12, 1.0, 0), (13, 4.0, 0), (36, 1.75, 0), (48, 1.0, 0)]
    df = spark.createDataFrame([(o,) for o, _, _ in cases], "ones long").withColumn("n", F.lit(48))
    df = df.withColumn("thr", flag_quartile_fence("ones", "n", 3.0)).withColumn(
        "rate", F.col("ones") / F.lit(48.0)).withColumn("flag", maintenance_flag("rate", "thr"))
    got = {r.ones: (r.thr, r.flag) for r in df.collect()}
    for o, thr, flag in cases:
        assert got[o][0] == pytest.approx(thr) and got[o][1] == flag


def test_top_feature_first_wins(spark):
    df = spark.createDataFrame([([-9.0, 2.0, 2.0],)], "v array<double>")
    assert df.select(top_feature(F.col("v"), ["x", "y", "z"]).alias("t")).collect()[0].t == "y"


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.5, 0.51, 1.5, 1.04)], "LPS double, Pressure_switch double, Oil_level double, "
                                                          "Caudal_impulses double")
    r = round_binary(df).collect()[0]
    assert (r.LPS, r.Pressure_switch, r.Oil_level, r.Caudal_impulses) == (0.0, 1.0, 2.0, 1.0)


def test_encode_round_trip(spark):
    rows = [(1, 1, '{"timestamp": 1701523200.25, "pressure": 8.5, "valve_intake": true, "humidity": null}')]
    df = spark.createDataFrame(rows, "msg_id long, asset_id long, value string")
    dec = FR.decode_frames(df)
    enc = FR.encode_frames(dec, S.FULL_SENSORS)
    again = FR.decode_frames(enc).collect()[0]
    first = dec.collect()[0]
    assert again.timestamp == first.timestamp and again.pressure == first.pressure
    assert again.valve_intake is True and again.humidity is None
    assert "humidity" not in enc.collect()[0].value


def test_points_shape(spark):
    df = spark.createDataFrame([(1, 7, dt.datetime(2023, 12, 2, 13, 20, 0, 750000), 8.5, None)],
                               "msg_id long, asset_id long, timestamp timestamp, pressure float, humidity float")
    p = FR.to_points(df, ["pressure", "humidity"]).collect()[0]
    assert p.time == 1701523200000000000
    assert p.tags == {"source": "spark", "asset_id": "7"} and p.fields == {"pressure": 8.5}
    assert math.isclose(p.fields["pressure"], 8.5)
