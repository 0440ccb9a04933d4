"""Streaming jobs run over the fleet tables as file streams.

Each job reads what its table holds, waits, and returns the result table. With
a ``folder`` (for checkpoints, sinks and results) a job started again goes on
where it ended, whatever has come in since, and every row of the result appears
once. Jobs that put readings in order return those still waiting for late ones
with the results they have so far; they are published when they are final.
Without a folder the table is all there is: a fresh folder is taken and
everything is published.
"""

from __future__ import annotations

import json
import threading
from collections import Counter, defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tachyard import schemas as S
from tachyard.functions.scalar import maintenance_flag
from tachyard.models import training as TR
from tachyard.models.forecast import forecast
from tachyard.models.treeshap import Explainer, explain, read_trees
from tachyard.operators import live as LV
from tachyard.operators.dashboard import fleet_intervals, forecast_messages
from tachyard.operators.frames import to_points
from tachyard.operators.materialize import materialize
from tachyard.plans import models as MP
from tachyard.session import path_exists, scratch_path
from tachyard.sources import tables as TB
from tachyard.sources.points import PointTable
from tachyard.sources.topics import (
    TOPIC_RECORD_SCHEMA,
    read_folder_stream,
    read_table_stream,
    read_topic,
    topic_records,
    write_topic_batch,
)
from tachyard.streaming.cleaning import CleanSinks, clean_stream, relay_stream
from tachyard.streaming.stateful import (
    ExplainedMonitor,
    MaintenanceAlerts,
    OrderedStream,
    RollingMonitor,
    Snapshots,
    state_store,
)


def _await(q) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


class LateRows(StreamingQueryListener):
    """Counts the rows that the watermark dropped in every micro-batch of a
    query, however many there are; a query itself keeps only its last reports."""

    def __init__(self):
        self.dropped: Counter = Counter()
        self.ended: defaultdict = defaultdict(threading.Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.dropped[str(event.progress.runId)] += sum(s.numRowsDroppedByWatermark for s in event.progress.stateOperators)

    def onQueryTerminated(self, event) -> None:
        self.ended[str(event.runId)].set()

    def of(self, query) -> int:
        """The count of an ended query, once its last report has come in."""
        if not self.ended[str(query.runId)].wait(120):
            raise TimeoutError("no end of the streaming query was reported")
        return self.dropped[str(query.runId)]


def _write_metrics(spark: SparkSession, base: str, metrics: dict) -> None:
    spark.createDataFrame([(json.dumps(metrics),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{base}/metrics"
    )


# ---------------------------------------------------------------- cleaning and relays

def _run_clean(spark: SparkSession, root: str, topic: str, fill_time: bool, folder: str | None = None) -> str:
    base = folder or scratch_path(spark, "streams", f"clean-{topic}")
    ranges = TB.preset_ranges(TB.sensor_catalog(spark, root),
                              S.PRESET_FULL if topic == S.TOPIC_FULL else S.PRESET_COMPACT)
    src = read_table_stream(spark, root, "frame_messages", S.frame_message_schema())
    out_topic = S.TOPIC_CLEANED_FULL if topic == S.TOPIC_FULL else S.TOPIC_CLEANED_COMPACT
    sinks = CleanSinks(topic=out_topic, topic_path=f"{base}/topic",
                       points=PointTable(f"{base}/points") if topic == S.TOPIC_FULL else None,
                       rows_path=f"{base}/rows")
    q = clean_stream(src, topic, ranges, sinks, checkpoint=f"{base}/checkpoint", fill_time=fill_time)
    _await(q)
    return base


def _rows(spark: SparkSession, base: str, cols: list[str]) -> DataFrame:
    return spark.read.parquet(f"{base}/rows").select(*cols)


def clean_full_frames(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    base = _run_clean(spark, root, S.TOPIC_FULL, fill_time=True, folder=folder)
    return _rows(spark, base, ["msg_id", "asset_id", "timestamp", *S.FULL_SENSORS])


def clean_compact_frames(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    base = _run_clean(spark, root, S.TOPIC_COMPACT, fill_time=False, folder=folder)
    return _rows(spark, base, ["msg_id", "asset_id", "timestamp", *S.COMPACT_ANALOG])


def _relay(spark: SparkSession, base: str, topic: str) -> DataFrame:
    src = read_topic(spark, topic, path=f"{base}/topic")
    q = relay_stream(src, S.TOPIC_REMOTE, checkpoint=f"{base}/relay-checkpoint", topic_path=f"{base}/remote")
    _await(q)
    return spark.read.parquet(f"{base}/remote").select(F.col("source_id").alias("msg_id"), "value")


def relay_cleaned_frames(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _relay(spark, _run_clean(spark, root, S.TOPIC_FULL, fill_time=True, folder=folder), S.TOPIC_CLEANED_FULL)


def relay_compact_frames(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _relay(spark, _run_clean(spark, root, S.TOPIC_COMPACT, fill_time=False, folder=folder), S.TOPIC_CLEANED_COMPACT)


def point_store_upsert(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    base = _run_clean(spark, root, S.TOPIC_FULL, fill_time=True, folder=folder)
    return PointTable(f"{base}/points").contents(spark, S.FULL_ANALOG).select(
        "asset_id", "time", *S.FULL_ANALOG
    )


# ---------------------------------------------------------------- jobs that keep readings in order

def _start_ordered(base: str, ordered: OrderedStream, rows: DataFrame, publish, trigger: dict) -> StreamingQuery:
    """Start a query that writes the final results to ``rows`` and hands them to ``publish``."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        try:
            b.write.mode("overwrite").parquet(f"{base}/rows/batch={batch_id}")
            if publish:
                publish(b, batch_id)
        finally:
            b.unpersist()

    with state_store(rows.sparkSession):
        return (ordered.results(rows).writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{base}/checkpoint")
                .outputMode("append").trigger(**trigger).start())


def _ordered_results(spark: SparkSession, base: str, ordered: OrderedStream, publish, ended: bool) -> DataFrame:
    """All results of a stopped query: the final ones, and those of the readings that still wait."""
    schema = T.StructType([*ordered.step.output, T.StructField("batch", T.LongType())])
    done = spark.read.format("state-metadata").load(f"{base}/checkpoint").agg(F.max("maxBatchId")).first()[0]
    # A batch that was cut off has written rows that will be written again.
    final = spark.read.schema(schema).parquet(f"{base}/rows").filter(F.col("batch") <= done).drop("batch")
    waiting = materialize(ordered.waiting(spark, f"{base}/checkpoint"), "waiting-results")
    if ended and publish:
        publish(waiting, done + 1)
    return final.unionByName(waiting)


def _run_ordered(spark: SparkSession, base: str, ordered: OrderedStream, rows: DataFrame, publish=None, ended: bool = True,
                 feed=None) -> DataFrame:
    """Read the input to its end. ``feed`` starts the query that writes this input, if
    one does: both then run side by side, and results appear while it reads."""
    late = LateRows()
    spark.streams.addListener(late)
    try:
        if feed is None:
            queries = [_start_ordered(base, ordered, rows, publish, {"availableNow": True})]
            _await(queries[0])
        else:
            queries = [_start_ordered(base, ordered, rows, publish, {"processingTime": "1 second"})]
            try:
                _await(feed())
                queries[0].processAllAvailable()
            finally:
                queries[0].stop()
        _write_metrics(spark, base, {"late_rows_dropped": sum(late.of(q) for q in queries)})
    finally:
        spark.streams.removeListener(late)
    return _ordered_results(spark, base, ordered, publish, ended)


# ---------------------------------------------------------------- snapshots

def _snapshots(spark: SparkSession, root: str, base: str, ended: bool, publish=None) -> DataFrame:
    sensors = [s for s, _ in TB.preset_sensors(TB.sensor_catalog(spark, root), S.PRESET_FULL)]
    number = F.array_position(F.array(*map(F.lit, sensors)), F.col("sensor")) - 1
    readings = read_table_stream(spark, root, "channel_readings", S.channel_reading_schema()).filter(
        F.col("sensor").isin(sensors) & F.col("value").isNotNull()).select(
        "asset_id", "ts", "received_at", "reading_id", number.cast("int").alias("sensor"), F.col("value").cast("double").alias("value"))
    ordered = OrderedStream(Snapshots(sensors), "ts", "received_at", "reading_id",
                            {"reading_id": "long", "sensor": "int", "value": "double"}, lateness="2 hours")
    return _run_ordered(spark, base, ordered, readings, publish, ended)


def snapshot_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """One-second snapshots of the channels, aligned as their messages arrive."""
    return _snapshots(spark, root, folder or scratch_path(spark, "streams", "snapshots"), folder is None)


def _snapshot_messages(snapshots: DataFrame) -> DataFrame:
    """The bus message of each snapshot, beside its columns; a NaN is no value there."""
    seconds = F.unix_seconds("tick")
    values = [F.when(~F.isnan(c), F.col(c)).alias(c) for c in S.FULL_ANALOG]
    switches = [F.when(~F.isnan(c), F.col(c)).cast("boolean").alias(c) for c in S.FULL_DIGITAL]
    return snapshots.withColumn("seconds", seconds).withColumn("value", F.to_json(
        F.struct(seconds.alias("timestamp"), *values, *switches), {"ignoreNullFields": "false"}))


def publish_channel_snapshots(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Publish every one-second snapshot of the channels as one message to the
    bus topic of full snapshots, and store its analog values as a point."""
    base = folder or scratch_path(spark, "streams", "publish-snapshots")

    def publish(batch: DataFrame, batch_id: int) -> None:
        b = _snapshot_messages(batch)
        write_topic_batch(topic_records(b, S.TOPIC_FULL, source_id=None), batch_id, path=f"{base}/topic")
        PointTable(f"{base}/points").write_batch(
            to_points(b, S.FULL_ANALOG, ts="tick", key=("seconds",)), batch_id, order="seconds")

    return _snapshot_messages(_snapshots(spark, root, base, folder is None, publish)).select(
        F.lit(S.TOPIC_FULL).alias("topic"), "asset_id", "tick", "value")


# ---------------------------------------------------------------- scoring and monitors

SCORED_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("asset_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("anomaly", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
])

ENRICHED_SCHEMA = T.StructType(list(SCORED_SCHEMA.fields) + [
    T.StructField("future_anomaly_rate", T.DoubleType()),
    T.StructField("responsible_feature", T.StringType()),
])


def _start_scoring(spark: SparkSession, root: str, base: str, with_forecast: bool = False, with_top: bool = False,
                   topic: str = "live_predictions", names: dict[str, str] | None = None) -> StreamingQuery:
    """Score the live feed as a stream: quarantine rows that cannot be
    prepared, publish one prediction per message, and keep the scored rows
    (with the noise forecast and its fence, and the top feature, when asked)
    under ``scored`` for the monitors. ``names`` are those that messages use for
    columns, if they differ."""
    art = MP.monitor_artifact(spark, root)
    explainer = Explainer.of(read_trees(spark, f"{art.path}/model"), len(art.model_features)) if with_top else None
    live = read_table_stream(spark, root, "live_feed", S.live_feed_schema())
    aligned = LV.align_live_features(live, keep=("arrived_at",))
    reason = F.when(F.col("event_time").isNull(), F.lit("bad_time")).otherwise(F.lit("incomplete"))
    tagged = aligned.withColumn("_reason", F.when(~LV.scorable_condition(), reason))
    origin = art.origin_micros
    scored_path = f"{base}/scored"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if path_exists(spark, f"{scored_path}/batch={batch_id}/_SUCCESS"):
            return  # replayed after it was written; a monitor may have read it
        b = batch.persist()
        try:
            b.filter(F.col("_reason").isNotNull()).select("event_id", "asset_id", F.col("_reason").alias("reason")) \
                .write.mode("overwrite").parquet(f"{base}/quarantine/batch={batch_id}")
            ok = b.filter(F.col("_reason").isNull()).withColumn(
                S.TIME_FEATURE, (F.unix_micros("event_time") - F.lit(origin)).cast("double") / F.lit(86_400_000_000.0)
            )
            s = TR.score(ok, art, keep=["event_id", "asset_id", "event_time", "arrived_at"]).select(
                "event_id", "asset_id", "event_time", "probability", F.col("prediction").alias("anomaly"), "arrived_at"
            )
            if with_forecast:
                fc = forecast(ok.select("event_id", *art.features), art, "event_id").select(
                    "event_id", "future_anomaly_rate", F.col("dynamic_threshold").alias("forecast_threshold")
                )
                s = s.join(fc, "event_id").withColumn(
                    "maintenance_flag", maintenance_flag("future_anomaly_rate", "forecast_threshold"))
            if with_top:
                ready = ok.dropDuplicates(["event_id"]).select(
                    "event_id", *TR.prepared_columns(art.model_features, art.scaler, art.transform)
                )
                top = explain(ready, explainer, art.model_features, "event_id", long=False).select(
                    "event_id", "responsible_feature"
                )
                s = s.join(top, "event_id")
            s = s.persist()
            message = F.struct(*(F.col(c).alias((names or {}).get(c, c)) for c in s.columns))
            payload = s.select("event_id", "asset_id", F.to_json(message).alias("value"))
            write_topic_batch(topic_records(payload, topic, source_id="event_id"), batch_id,
                              path=f"{base}/predictions")
            s.write.mode("overwrite").parquet(f"{scored_path}/batch={batch_id}")
            s.unpersist()
        finally:
            b.unpersist()

    return tagged.writeStream.foreachBatch(per_batch).option(
        "checkpointLocation", f"{base}/score-checkpoint").trigger(availableNow=True).start()


def score_live_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    base = folder or scratch_path(spark, "streams", "score-live")
    _await(_start_scoring(spark, root, base))
    return spark.read.parquet(f"{base}/scored").select("event_id", "asset_id", "event_time", "probability", "anomaly")


#: How the forecast's results and messages name what the scored rows hold.
FORECAST_NAMES = {"event_time": "timestamp", "anomaly": "current_anomaly", "forecast_threshold": "dynamic_threshold"}


def forecast_monitor_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The noise-sensitivity monitor on the live feed as a stream: no state
    between readings, so each micro-batch is scored, expanded and compared
    on its own; results are published to the future-anomaly topic."""
    base = folder or scratch_path(spark, "streams", "forecast-monitor")
    _await(_start_scoring(spark, root, base, with_forecast=True, topic=S.TOPIC_FUTURE_ANOMALY, names=FORECAST_NAMES))
    return spark.read.parquet(f"{base}/scored").withColumnsRenamed(FORECAST_NAMES).select(
        "event_id", "asset_id", "timestamp", "current_anomaly", "future_anomaly_rate", "maintenance_flag",
        "dynamic_threshold")


def fleet_dashboard(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """What the fleet dashboard shows: per asset and ten minutes, the stored sensor
    points beside the published forecasts. Runs the jobs that feed both, then reads
    their outputs back."""
    base = folder or scratch_path(spark, "streams", "fleet-dashboard")
    points = point_store_upsert(spark, root, f"{base}/cleaning")
    forecast_monitor_stream(spark, root, f"{base}/forecast")
    published = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(f"{base}/forecast/predictions")
    return fleet_intervals(points, forecast_messages(published))


def _monitor(spark: SparkSession, root: str, base: str, step, columns: dict[str, str], topic: str, ended: bool,
             with_forecast: bool = False, with_top: bool = False) -> DataFrame:
    """Score the live feed and put it through a monitor side by side, publishing each result."""
    scored = f"{base}/scored"
    if not path_exists(spark, scored):
        spark.createDataFrame([], ENRICHED_SCHEMA).write.parquet(f"{scored}/batch=-1")
    ordered = OrderedStream(step, "event_time", "arrived_at", "event_id", {"event_id": "long", "anomaly": "int"} | columns,
                            lateness="13 hours")

    def publish(batch: DataFrame, batch_id: int) -> None:
        messages = batch.filter("event != 'open'") if "event" in batch.columns else batch
        payload = messages.withColumn("value", F.to_json(F.struct(*batch.columns)))
        write_topic_batch(topic_records(payload, topic, source_id="event_id" if "event_id" in batch.columns else None),
                          batch_id, path=f"{base}/topic")

    return _run_ordered(spark, base, ordered, read_folder_stream(spark, scored, ENRICHED_SCHEMA), publish, ended,
                        feed=lambda: _start_scoring(spark, root, base, with_forecast, with_top))


def rolling_monitor_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The rolling monitor on the live feed as a stream."""
    base = folder or scratch_path(spark, "streams", "rolling-monitor")
    return _monitor(spark, root, base, RollingMonitor(), {}, S.TOPIC_ANOMALY, folder is None)


def explained_monitor_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The explained monitor on the live feed as a stream."""
    base = folder or scratch_path(spark, "streams", "explained-monitor")
    return _monitor(spark, root, base, ExplainedMonitor(), {"future_anomaly_rate": "double", "responsible_feature": "string"},
                    S.TOPIC_FUTURE_ANOMALY, folder is None, with_forecast=True, with_top=True)


def maintenance_alerts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Alerts of each asset: when the rolling monitor began and ceased to ask for
    maintenance, how high the anomaly rate went, and the feature most responsible
    for the first reading. A message is published when an alert is raised and
    another when it is cleared."""
    base = folder or scratch_path(spark, "streams", "maintenance-alerts")
    events = _monitor(spark, root, base, MaintenanceAlerts(), {"responsible_feature": "string"}, S.TOPIC_ALERTS, folder is None,
                      with_top=True)
    return events.filter("event != 'raised'").drop("event")
