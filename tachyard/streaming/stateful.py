"""Streams whose results depend on the order of an asset's rows in event time.

Rows wait in the state, by asset and ten-minute slot of event time, until the
watermark has passed their slot: no earlier row can arrive any more. Then they
go, in order, to a step that knows the asset's past: one-second snapshots, the
rolling and the explained monitor, or maintenance alerts. A micro-batch reads
and writes only the slots that its rows fall in, and the parts of a step's
memory that they change. Rows that come later than the allowed lateness are
dropped by Spark and counted in its progress reports.

A query can stop at any time and go on from its checkpoint. What still waits
then is read from the checkpoint with Spark's state reader and put through the
same step, which gives the results that these rows will have if nothing else
arrives; the state stays as it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StatefulProcessor

from tachyard.operators.windows import HOUR_MICROS, ExpandingFence

SLOT_MICROS = 600_000_000
#: Rates are kept in so many parts, of which a micro-batch writes those that got new ones.
RATE_PARTS = 256

_PROVIDER = ("spark.sql.streaming.stateStore.providerClass",
             "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


@contextmanager
def state_store(spark: SparkSession):
    """Queries started inside keep their state in RocksDB, which map state needs."""
    before = spark.conf.get(*_PROVIDER[:1], None)
    spark.conf.set(*_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_PROVIDER[0]) if before is None else spark.conf.set(_PROVIDER[0], before)


_TYPES = {"long": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType(),
          "timestamp": T.TimestampType()}


def _schema(columns: str) -> T.StructType:
    """Like ``StructType.fromDDL``, which needs a session."""
    return T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in map(str.split, columns.split(", "))])


def _times(micros: np.ndarray) -> pd.Series:
    return pd.Series(pd.to_datetime(micros, unit="us", utc=True))


# ---------------------------------------------------------------- steps
# A step has its ``output`` schema, its ``memory`` (named maps from a number to
# columns) and ``run``, which takes an asset's next rows in order and gives its
# results. ``end`` gives what is still open after the last row. A step whose results
# are many more than its rows has ``slots``: it gets the rows of so many at a time.

class Snapshots:
    """One row per tick with the latest value of each sensor; null until a sensor reports."""

    memory = {"held": "tick long, value array<double>"}
    slots = 72

    def __init__(self, sensors: list[str], every_seconds: int = 1):
        self.sensors, self.every = sensors, every_seconds
        self.output = _schema(", ".join(["asset_id long", "tick timestamp", *(f"{s} double" for s in sensors)]))

    def run(self, asset: int, rows: pd.DataFrame, memory: dict) -> pd.DataFrame:
        ticks = -(-rows["us"].to_numpy() // (self.every * 1_000_000)) * self.every
        last, held = dict(memory["held"].items()).get(0, (None, [None] * len(self.sensors)))
        grid = np.arange(ticks[0] if last is None else last + self.every, ticks[-1] + 1, self.every)
        out = {"asset_id": np.full(len(grid), asset), "tick": _times(grid * 1_000_000)}
        sensor, value, latest = rows["sensor"].to_numpy(), rows["value"].to_numpy(float), []
        for k, name in enumerate(self.sensors):
            own = np.flatnonzero(sensor == k)
            known = np.append(np.nan if held[k] is None else held[k], value[own])
            at = np.searchsorted(ticks[own], grid, "right")
            # A NaN is a reading, a null is none: Arrow keeps them apart.
            filled = pa.array(known[at], mask=(at == 0) if held[k] is None else None)
            out[name] = pd.Series(filled, dtype=pd.ArrowDtype(pa.float64()))
            latest.append(float(known[-1]) if len(own) or held[k] is not None else None)
        memory["held"][0] = int(ticks[-1]), latest
        return pd.DataFrame(out)

    def end(self, asset: int, memory: dict) -> pd.DataFrame | None:
        return None


class RollingMonitor:
    """Anomaly rate of the trailing hours, against an upper fence of all rates so far."""

    memory = {"window": "us array<long>, flag array<long>", "rates": "rate array<double>, n array<long>"}
    output = _schema("event_id long, asset_id long, timestamp timestamp, anomaly int, anomaly_rate double, "
                                  "maintenance_flag int, dynamic_threshold double")

    def __init__(self, span_micros: int = 8 * HOUR_MICROS, k: float = 3.0):
        self.span, self.k = span_micros, k

    def rates(self, rows: pd.DataFrame, window) -> np.ndarray:
        now, flags = rows["us"].to_numpy(), rows["anomaly"].to_numpy(np.int64)
        slots = sorted(window.items())
        times = np.concatenate([np.array(us, np.int64) for _, (us, _) in slots] + [now])
        total = np.concatenate([[0]] + [np.array(flag, np.int64) for _, (_, flag) in slots] + [flags]).cumsum()
        after = np.arange(len(times) - len(now), len(times)) + 1
        first = np.searchsorted(times, now - self.span, "right")
        slot = (now - 1) // SLOT_MICROS  # the slots in which the rows waited, so each comes once
        gone = (now[-1] - self.span) // SLOT_MICROS  # slots before this one reach into no later window
        for s in np.unique(slot[slot >= gone]).tolist():
            window[s] = now[slot == s].tolist(), flags[slot == s].tolist()
        for s, _ in slots:
            if s < gone:
                window.pop(s)
        return (total[after] - total[first]) / (after - first)

    def thresholds(self, rates: np.ndarray, seen) -> list[float]:
        parts = {part: dict(zip(*pairs)) for part, pairs in seen.items()}
        fence = ExpandingFence.of({rate: n for pairs in parts.values() for rate, n in pairs.items()}, self.k)
        out = [fence.add(rate) for rate in rates.tolist()]
        new = {}
        for rate in rates.tolist():
            part = new.setdefault(int(rate * RATE_PARTS), parts.get(int(rate * RATE_PARTS), {}))
            part[rate] = part.get(rate, 0) + 1
        for part, pairs in new.items():
            seen[part] = list(pairs), list(pairs.values())
        return out

    def run(self, asset: int, rows: pd.DataFrame, memory: dict) -> pd.DataFrame:
        rates = self.rates(rows, memory["window"])
        threshold = np.array(self.thresholds(rates, memory["rates"]))
        return pd.DataFrame({
            "event_id": rows["event_id"], "asset_id": asset, "timestamp": _times(rows["us"].to_numpy()),
            "anomaly": rows["anomaly"], "anomaly_rate": rates, "maintenance_flag": (rates > threshold).astype(int),
            "dynamic_threshold": threshold})

    def end(self, asset: int, memory: dict) -> pd.DataFrame | None:
        return None


class ExplainedMonitor:
    """Forecast anomaly rate, against an upper fence of the asset's last flags."""

    memory = {"recent": "flag array<long>"}
    output = _schema(
        "event_id long, asset_id long, timestamp timestamp, current_anomaly int, future_anomaly_rate double, "
        "maintenance_flag int, dynamic_threshold double, anomaly_rate_last_cache double, responsible_feature string")

    def __init__(self, recent: int = 1000, k: float = 1.5):
        self.recent, self.k = recent, k

    def run(self, asset: int, rows: pd.DataFrame, memory: dict) -> pd.DataFrame:
        (before,) = dict(memory["recent"].items()).get(0, ([],))
        flags = np.array([*before, *rows["anomaly"]], np.int64)
        total = np.append(0, flags.cumsum())
        after = np.arange(len(before), len(flags)) + 1
        n = np.minimum(after, self.recent)
        ones = total[after] - total[after - n]
        q1, q3 = (np.clip(p * (n - 1) - (n - ones) + 1, 0.0, 1.0) for p in (0.25, 0.75))
        threshold = q3 + self.k * (q3 - q1)
        memory["recent"][0] = (flags[-self.recent:].tolist(),)
        return pd.DataFrame({
            "event_id": rows["event_id"], "asset_id": asset, "timestamp": _times(rows["us"].to_numpy()),
            "current_anomaly": rows["anomaly"], "future_anomaly_rate": rows["future_anomaly_rate"],
            "maintenance_flag": (rows["future_anomaly_rate"] > threshold).astype(int), "dynamic_threshold": threshold,
            "anomaly_rate_last_cache": ones / n, "responsible_feature": rows["responsible_feature"]})

    def end(self, asset: int, memory: dict) -> pd.DataFrame | None:
        return None


class MaintenanceAlerts(RollingMonitor):
    """Turns the rolling monitor's flags into alerts: one event when an alert is raised and one when it is cleared.

    An alert is an unbroken run of flagged rows. Its numbers are those of the whole run once it is cleared."""

    _alert = "alert_no long, raised long, readings long, anomalies long, peak_rate double, responsible_feature string"
    memory = RollingMonitor.memory | {"alert": _alert + ", active boolean"}
    output = _schema(
        "event string, asset_id long, alert_no long, raised_at timestamp, cleared_at timestamp, readings long, "
        "anomalies long, peak_rate double, responsible_feature string")

    def _event(self, event: str, asset: int, alert: list, cleared: int | None) -> tuple:
        number, raised, *rest = alert[:6]
        return (event, asset, number, raised, cleared, *rest)

    def _table(self, events: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(events, columns=self.output.names)
        for c in ("raised_at", "cleared_at"):
            out[c] = pd.to_datetime(out[c].astype("Int64"), unit="us", utc=True)
        return out

    def run(self, asset: int, rows: pd.DataFrame, memory: dict) -> pd.DataFrame:
        seen = super().run(asset, rows, memory)
        alert = list(dict(memory["alert"].items()).get(0, (0, None, 0, 0, 0.0, None, False)))
        events = []
        for us, anomaly, flag, rate, feature in zip(rows["us"].tolist(), seen["anomaly"].tolist(), seen["maintenance_flag"].tolist(),
                                                    seen["anomaly_rate"].tolist(), rows["responsible_feature"].tolist()):
            if flag:
                raised = not alert[6]
                if raised:
                    alert = [alert[0] + 1, us, 0, 0, rate, feature, True]
                alert[2:5] = alert[2] + 1, alert[3] + anomaly, max(alert[4], rate)
                if raised:
                    events.append(self._event("raised", asset, alert, None))
            elif alert[6]:
                alert[6] = False
                events.append(self._event("cleared", asset, alert, us))
        memory["alert"][0] = tuple(alert)
        return self._table(events)

    def end(self, asset: int, memory: dict) -> pd.DataFrame | None:
        alert = dict(memory["alert"].items()).get(0)
        return self._table([self._event("open", asset, alert, None)]) if alert and alert[6] else None


# ---------------------------------------------------------------- order in event time

class _Memory:
    """A map in the state, used like a dictionary with numbers as keys."""

    def __init__(self, state):
        self.state = state

    def items(self) -> list[tuple]:
        return [(key[0], tuple(value)) for key, value in self.state.iterator()]

    def __setitem__(self, key: int, value: tuple) -> None:
        self.state.updateValue((key,), value)

    def pop(self, key: int) -> None:
        self.state.removeKey((key,))


def _ordered(slots: list[tuple], columns: list[str], seq: str) -> pd.DataFrame:
    rows = pd.DataFrame({c: [x for slot in slots for x in slot[i]] for i, c in enumerate(columns)})
    return rows.sort_values(["us", seq], kind="stable", ignore_index=True)


def _parts(step, slots: list) -> Iterator[list]:
    size = getattr(step, "slots", len(slots))
    return (slots[i:i + size] for i in range(0, len(slots), max(size, 1)))


class _InOrder(StatefulProcessor):
    def __init__(self, step, columns: dict[str, str], seq: str):
        self.step, self.columns, self.seq = step, columns, seq

    def init(self, handle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState("waiting", "slot long", ", ".join(f"{c} array<{t}>" for c, t in self.columns.items()))
        self.memory = {name: _Memory(handle.getMapState(name, "slot long", schema)) for name, schema in self.step.memory.items()}

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        came = pd.concat(list(rows), ignore_index=True)
        slot = (came["us"].to_numpy() - 1) // SLOT_MICROS
        order = np.argsort(slot, kind="stable")
        values = [came[c].iloc[order].tolist() for c in self.columns]
        slots, first = np.unique(slot[order], return_index=True)
        held = {slot for (slot,) in self.waiting.keys()}
        for s, start, end in zip(slots.tolist(), first.tolist(), [*first[1:].tolist(), len(came)]):
            own = [v[start:end] for v in values]
            before = self.waiting.getValue((s,)) if s in held else [[] for _ in own]
            self.waiting.updateValue((s,), tuple([*old, *new] for old, new in zip(before, own)))
        if not held or slots[0] < min(held):
            self._wake(int(slots[0]))
        return iter(())

    def _wake(self, slot: int) -> None:
        """One timer is set for an asset, when its first waiting slot ends, however many wait."""
        self.handle.registerTimer((slot + 1) * SLOT_MICROS // 1000 + 1)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last = int(timerValues.getCurrentWatermarkInMs() * 1000 - 1) // SLOT_MICROS
        waiting = sorted(slot for (slot,) in self.waiting.keys())
        ready = [slot for slot in waiting if slot < last]
        for part in _parts(self.step, ready):
            rows = _ordered([self.waiting.getValue((slot,)) for slot in part], list(self.columns), self.seq)
            for slot in part:
                self.waiting.removeKey((slot,))
            out = self.step.run(key[0], rows, self.memory)
            if len(out):
                yield out
        if ready and len(ready) < len(waiting):
            self._wake(waiting[len(ready)])

    def close(self) -> None:
        pass


class OrderedStream:
    """Puts each asset's rows through a step in the order of ``time`` and ``seq``.

    ``columns`` are those that the step needs, besides the time, which it gets as
    ``us``. Some devices' clocks run ahead, by a week even. ``arrival`` is the time
    at which a row was received: until then, a row's own time makes no other row late."""

    def __init__(self, step, time: str, arrival: str, seq: str, columns: dict[str, str], lateness: str):
        self.step, self.time, self.arrival, self.seq, self.lateness = step, time, arrival, seq, lateness
        self.columns = {"us": "long"} | columns

    def results(self, rows: DataFrame) -> DataFrame:
        """The results of all rows that are final, as a stream."""
        return (rows.withColumn("us", F.unix_micros(self.time)).withColumn("clock", F.least(self.time, self.arrival))
                .withWatermark("clock", self.lateness).select("asset_id", "clock", *self.columns).groupBy("asset_id")
                .transformWithStateInPandas(_InOrder(self.step, self.columns, self.seq), self.step.output, "Append", "EventTime"))

    def waiting(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """The results of the rows that wait in a stopped query's state, as if nothing else came."""
        step, columns, seq = self.step, self.columns, self.seq
        names = ["waiting", *step.memory]
        parts = [spark.read.format("statestore").option("stateVarName", name).load(checkpoint)
                 .groupBy(F.col("key.asset_id").alias("asset_id"))
                 .agg(F.collect_list(F.struct("user_map_key.slot", "user_map_value")).alias(name)) for name in names]
        schema = to_arrow_schema(step.output)

        def record(out: pd.DataFrame | None) -> Iterator[pa.RecordBatch]:
            if out is not None and len(out):
                yield pa.RecordBatch.from_pandas(out, schema, preserve_index=False)

        def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                maps = {n: {x["slot"]: tuple(x["user_map_value"].values()) for x in row[n] or []} for n in names}
                slots = [slot for _, slot in sorted(maps["waiting"].items())]
                for part in _parts(step, slots):
                    yield from record(step.run(row["asset_id"], _ordered(part, list(columns), seq), maps))
                yield from record(step.end(row["asset_id"], maps))

        return reduce(lambda a, b: a.join(b, "asset_id", "full"), parts).mapInArrow(finish, step.output)
