"""What the jobs write besides their result, how they resume, and how they
read tables of other layouts.

Some payloads here are cut off or damaged on purpose, for the tests.
"""

from __future__ import annotations

import json
import os
import shutil
import tempfile
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tachyard import schemas as S
from tachyard.operators import frames as FR
from tachyard.plans import history as HI
from tachyard.plans import models as MO
from tachyard.plans import streams as ST
from tachyard.plans import telemetry as TE
from tachyard.session import work_dir
from tests.compare import rows_of


def write_table(root, name, source, parts):
    """Copy a table as a folder of the given part files."""
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    os.makedirs(os.path.join(root, f"{name}.parquet"), exist_ok=True)
    step = -(-table.num_rows // 3)
    for i in parts:
        pq.write_table(table.slice(i * step, step), os.path.join(root, f"{name}.parquet", f"part-{i:04d}.parquet"))


@pytest.fixture()
def folders(sf001):
    root = tempfile.mkdtemp(prefix="tachyard-folders-")
    for name in ("sensor_catalog", "channel_readings", "frame_messages"):
        write_table(root, name, sf001, range(3))
    return root


def same(a, b, cols):
    assert rows_of(a.select(*cols).toPandas(), cols) == rows_of(b.select(*cols).toPandas(), cols)


def outputs(spark, *parts):
    """The newest folder that a job wrote below the work folder."""
    base = os.path.join(work_dir(spark).removeprefix("file:"), "tachyard", *parts)
    return max((os.path.join(base, d) for d in os.listdir(base)), key=os.path.getmtime)


def test_cleaning_resumes_in_its_folder(spark, sf001):
    root = tempfile.mkdtemp(prefix="tachyard-resume-")
    write_table(root, "sensor_catalog", sf001, range(3))
    write_table(root, "frame_messages", sf001, [0])
    folder = f"{work_dir(spark)}/resume-{uuid.uuid4().hex}"
    first = ST.relay_compact_frames(spark, root, folder).count()
    write_table(root, "frame_messages", sf001, [1, 2])
    again = ST.relay_compact_frames(spark, root, folder)
    assert 0 < first < again.count()
    same(again, ST.relay_compact_frames(spark, sf001), ["msg_id", "value"])


def test_cut_off_payloads_are_unreadable(spark):
    good = '{"timestamp": 1704067200.5, "pressure": NaN, "door_sensor": true, "note": "{"}'
    bad = [good[:n] for n in (1, 8, 20, 30, len(good) - 1)] + ["[1]", "7", "", "nonsense", '"{}"']
    df = spark.createDataFrame([(i, v) for i, v in enumerate([good, "{}", *bad, None])], "msg_id long, value string")
    reasons = [r[0] for r in df.orderBy("msg_id").select(
        FR.quarantine_reason(F.col("value"), S.compact_payload_schema())).collect()]
    assert reasons == [None, "no_time", *["invalid_json"] * len(bad), "empty"]


def test_points_have_only_times_of_the_payload(spark, sf001):
    stored = ST.point_store_upsert(spark, sf001).select("asset_id", F.unix_seconds("time").alias("t"))
    points = TE.full_frame_points(spark, sf001).select(
        F.col("tags")["asset_id"].cast("long").alias("asset_id"), (F.col("time") / 1_000_000_000).cast("long").alias("t"))
    same(stored, points.distinct(), ["asset_id", "t"])


def test_history_jobs_write_their_tables(spark, sf001):
    source = spark.read.parquet(f"{sf001}/compressor_history.parquet").count()
    typed = HI.ingest_history(spark, sf001).count()
    assert typed + spark.read.parquet(outputs(spark, "history") + "/quarantine").count() == source
    rows = HI.export_clean_history(spark, sf001).count()
    base = outputs(spark, "exports", "clean-history")
    index = [int(r["index"]) for r in spark.read.option("header", "true").csv(f"{base}/csv").select("index").collect()]
    assert sorted(index) == list(range(rows)) and rows > 0


def test_fingerprint_sees_changes_inside_a_folder(spark, folders):
    before = MO._fingerprint(spark, folders, ["frame_messages"])
    part = os.path.join(folders, "frame_messages.parquet", "part-0001.parquet")
    inner = os.path.join(folders, "frame_messages.parquet", "day=1")
    os.makedirs(inner)
    with_folder = MO._fingerprint(spark, folders, ["frame_messages"])
    shutil.copy(part, inner)
    assert before == with_folder != MO._fingerprint(spark, folders, ["frame_messages"])
