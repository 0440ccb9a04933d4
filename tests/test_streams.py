"""Streaming jobs give the rows of their batch forms, over many micro-batches
and across a restart from the checkpoint.

The split copies of the small tables are written to a fresh temporary folder.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tachyard.streaming.stateful import Snapshots, _InOrder
from tests.compare import rows_of

STREAMED = ("channel_readings", "frame_messages", "live_feed")
TABLES = ["sensor_catalog", "channel_readings", "frame_messages", "compressor_history", "failure_windows",
          "live_feed"]


def in_time(table):
    """The live feed without copies that come later than the streams allow: whether
    those are dropped depends on the micro-batches."""
    sent = pd.to_datetime(table["sent_at"].to_pandas(), utc=True, errors="coerce", format="ISO8601")
    arrived = pd.to_datetime(table["arrived_at"].to_pandas(), utc=True)
    clock = sent.where(sent < arrived, arrived)
    return table.filter(pa.array(clock.cummax() - clock < pd.Timedelta(hours=12, minutes=30)))


def deliver(source, root, parts):
    """Write the given quarters of the streamed tables; the others come whole with the first."""
    for t in TABLES:
        table = pq.read_table(os.path.join(source, f"{t}.parquet"))
        table = in_time(table) if t == "live_feed" else table
        step = -(-table.num_rows // 4) if t in STREAMED else table.num_rows
        for i in parts if t in STREAMED else set(parts) & {0}:
            pq.write_table(table.slice(i * step, step), os.path.join(root, f"{t}-{i:03d}.parquet"))


@pytest.fixture(scope="module")
def split_root(sf001):
    out = tempfile.mkdtemp(prefix="tachyard-split-")
    deliver(sf001, out, range(4))
    return out


def _same(a, b, cols):
    ra, rb = rows_of(a.toPandas(), cols), rows_of(b.toPandas(), cols)
    assert len(ra) == len(rb)
    assert ra == rb


def plain_alerts(rows, features):
    """Alerts of rows in each asset's order, by going through them once."""
    out, number, active = [], {}, {}
    for r in rows:
        a = r["asset_id"]
        if r["maintenance_flag"]:
            if a not in active:
                number[a] = number.get(a, 0) + 1
                active[a] = [a, number[a], r["timestamp"], None, 0, 0, 0.0, features[r["event_id"]]]
                out.append(active[a])
            active[a][4:7] = active[a][4] + 1, active[a][5] + r["anomaly"], max(active[a][6], r["anomaly_rate"])
        elif a in active:
            active.pop(a)[3] = r["timestamp"]
    return sorted(map(tuple, out), key=lambda r: r[:2])


def test_snapshots_of_many_days_come_in_parts():
    class Waiting(dict):
        getValue, removeKey = (lambda self, k: self[k[0]]), (lambda self, k: self.pop(k[0]))

        def keys(self):
            return [(k,) for k in dict.keys(self)]

    class Timer:
        def getCurrentWatermarkInMs(self):
            return 10**9

    # Made-up readings: one in the middle of each ten minutes.
    slots = 500
    step = Snapshots(["pressure"])
    ordered = _InOrder(step, {"us": "long", "reading_id": "long", "sensor": "int", "value": "double"}, "reading_id")
    ordered.waiting = Waiting({s: ([s * 600_000_000 + 300_000_000], [s], [0], [float(s)]) for s in range(slots)})
    ordered.memory = {"held": {}}
    parts = list(ordered.handleExpiredTimer((1,), Timer(), None))
    assert max(map(len, parts)) <= step.slots * 600
    ticks = [t for part in parts for t in part["tick"]]
    assert len(ticks) == (slots - 1) * 600 + 1 == len(set(ticks)) and not ordered.waiting


def test_one_timer_wakes_an_asset_however_many_slots_wait():
    class Map(dict):
        getValue, removeKey = (lambda self, k: self[k[0]]), (lambda self, k: self.pop(k[0]))
        updateValue, containsKey = (lambda self, k, v: self.update({k[0]: v})), (lambda self, k: k[0] in self)

        def keys(self):
            return [(k,) for k in dict.keys(self)]

    class Handle:
        def __init__(self):
            self.timers = []

        def registerTimer(self, at):
            self.timers.append(at)

    class Timer:
        def getCurrentWatermarkInMs(self):
            return 300 * 600_000 + 1

    # Made-up readings: two in each ten minutes, the later one first.
    us = [s * 600_000_000 + minute * 60_000_000 for s in range(500) for minute in (7, 2)]
    ordered = _InOrder(Snapshots(["pressure"]), {"us": "long", "reading_id": "long", "sensor": "int", "value": "double"}, "reading_id")
    ordered.handle, ordered.waiting, ordered.memory = Handle(), Map(), {"held": {}}
    rows = pd.DataFrame({"us": us, "reading_id": range(1000), "sensor": 0, "value": 1.5})
    list(ordered.handleInputRows((1,), iter([rows[:600], rows[600:]]), Timer()))
    assert len(ordered.waiting) == 500 and ordered.handle.timers == [600_001]
    ticks = [t for part in ordered.handleExpiredTimer((1,), Timer(), None) for t in part["tick"]]
    assert len(ticks) == 299 * 600 + 300 + 1 and sorted(ordered.waiting) == list(range(300, 500))
    assert ordered.handle.timers == [600_001, 301 * 600_000 + 1]
