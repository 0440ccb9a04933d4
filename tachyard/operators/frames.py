"""Bus-message operators: decode, validate, flag, quarantine and re-encode.

A raw record carries a JSON ``value``. Decoding parses it once against a
fixed schema (``from_json``, JVM-side, whole-stage codegen friendly); the
time field is kept as a variant so a JSON number (epoch seconds) and a JSON
string (ISO text) can be told apart exactly. Everything here is a narrow,
per-row transformation: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tachyard import schemas as S
from tachyard.functions.scalar import in_range, nan_to_null, prefix_payload, strictly_outside
from tachyard.functions.timeparse import to_epoch_nanos, variant_time

_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"}


def payload_schema(topic: str):
    return S.full_payload_schema() if topic == S.TOPIC_FULL else S.compact_payload_schema()


def parse_payload(value: Column, schema) -> Column:
    """The payload as a struct; NULL when the text is NULL or not a JSON
    object (an array, a scalar or cut-off text is none). Cut-off text gives a
    struct of NULLs, as an object without any of the fields does. Only then is the
    text parsed again, to a map, which is NULL for cut-off text."""
    text = value.cast("string")
    fields = F.from_json(text, schema, _JSON_OPTIONS)
    filled = F.coalesce(*(fields[f.name].cast("string") for f in schema.fields if f.name != "timestamp")).isNotNull()
    readable = F.from_json(text, "map<string,string>", _JSON_OPTIONS).isNotNull()
    return F.when(filled, fields).when(readable, fields)


def decode_frames(df: DataFrame, topic: str = S.TOPIC_FULL, keep: tuple = ("msg_id", "asset_id"),
                  with_readable: bool = False, with_time_kind: bool = False) -> DataFrame:
    """Typed rows with one column per sensor and a parsed event time.

    Absent, null and NaN fields are NULL; extra keys are ignored; unreadable
    payloads give every field NULL. Nothing is filtered or filled.
    """
    schema = payload_schema(topic)
    analog = S.FULL_ANALOG if topic == S.TOPIC_FULL else S.COMPACT_ANALOG
    digital = S.FULL_DIGITAL if topic == S.TOPIC_FULL else []
    p = parse_payload(F.col("value"), schema)
    staged = df.select(*keep, p.alias("_p"))
    cols = [F.col(k) for k in keep]
    cols.append(variant_time(F.col("_p.timestamp")).alias("timestamp"))
    cols += [nan_to_null(F.col(f"_p.{c}")).alias(c) for c in analog]
    cols += [F.col(f"_p.{c}").alias(c) for c in digital]
    if with_readable:
        cols.append(F.col("_p").isNotNull().alias("readable"))
    if with_time_kind:
        cols.append(F.schema_of_variant(F.col("_p.timestamp")).alias("_time_kind"))
    return staged.select(*cols)


def fill_timestamp(df: DataFrame, ts: str = "timestamp", fallback: Column | None = None) -> DataFrame:
    """Replace a NULL time with the processing time (or ``fallback``)."""
    fb = fallback if fallback is not None else F.current_timestamp()
    return df.withColumn(ts, F.coalesce(F.col(ts), fb))


def range_condition(ranges: dict[str, tuple[float, float]]) -> Column:
    """Every listed sensor inside its inclusive range at FLOAT precision;
    NULL and NaN fail."""
    cond = F.lit(True)
    for name, (lo, hi) in ranges.items():
        cond = cond & in_range(F.col(name), lo, hi)
    return cond


def require_timestamp(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Skip rows without a time (before a point write)."""
    return df.filter(F.col(ts).isNotNull())


def filter_ranges(df: DataFrame, ranges: dict[str, tuple[float, float]]) -> DataFrame:
    """Keep rows with every listed sensor inside its inclusive bounds."""
    return df.filter(range_condition(ranges))


def out_of_range_condition(ranges: dict[str, tuple[float, float]]) -> Column:
    cond = F.lit(False)
    for name, (lo, hi) in ranges.items():
        cond = cond | strictly_outside(F.col(name), lo, hi)
    return cond


def missing_count(cols: list[str]) -> Column:
    total = F.lit(0)
    for c in cols:
        total = total + F.when(F.col(c).isNull() | F.isnan(F.col(c)), 1).otherwise(0)
    return total.cast("int")


def flag_out_of_range(decoded: DataFrame, ranges: dict[str, tuple[float, float]]) -> DataFrame:
    """Add ``out_of_range`` (any present value strictly outside its bounds)
    and ``n_missing`` (missing values, counted separately)."""
    return decoded.withColumn("out_of_range", out_of_range_condition(ranges)).withColumn(
        "n_missing", missing_count(list(ranges))
    )


def quarantine_reason(value: Column, schema) -> Column:
    """Why a record cannot be prepared (first match wins), else NULL:
    ``empty``, ``invalid_json`` or ``no_time``."""
    p = parse_payload(value, schema)
    t = variant_time(p["timestamp"])
    return (
        F.when(value.isNull(), F.lit("empty"))
        .when(p.isNull(), F.lit("invalid_json"))
        .when(t.isNull(), F.lit("no_time"))
    )


def split_quarantine(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, rejected): rejected records carry a ``reason``; good records
    pass on unchanged. Both topics are handled; the time field is the only
    field checked."""
    time_only = S.compact_payload_schema()
    tagged = df.withColumn("reason", quarantine_reason(F.col("value"), time_only))
    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull())
    return good, bad


def quality_counts(df: DataFrame, full_ranges: dict, compact_ranges: dict) -> DataFrame:
    """Per (asset, topic): messages, unreadable, no_time, out_of_range, kept.

    One pass over the records, one shuffle on (asset, topic) with map-side
    partial aggregation, so a hot asset costs no more than its rows.
    """
    full = parse_payload(F.col("value"), S.full_payload_schema())
    compact = parse_payload(F.col("value"), S.compact_payload_schema())
    is_full = F.col("topic") == S.TOPIC_FULL
    staged = df.select(
        "asset_id",
        "topic",
        F.when(is_full, full).alias("_f"),
        F.when(~is_full, compact).alias("_c"),
    )
    readable = F.when(is_full, F.col("_f").isNotNull()).otherwise(F.col("_c").isNotNull())
    t = F.when(is_full, variant_time(F.col("_f.timestamp"))).otherwise(variant_time(F.col("_c.timestamp")))
    full_ok = F.lit(True)
    for name, (lo, hi) in full_ranges.items():
        full_ok = full_ok & in_range(F.col(f"_f.{name}"), lo, hi)
    compact_ok = F.lit(True)
    for name, (lo, hi) in compact_ranges.items():
        compact_ok = compact_ok & in_range(F.col(f"_c.{name}"), lo, hi)
    passes = F.when(is_full, full_ok).otherwise(compact_ok)
    return staged.groupBy("asset_id", "topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~readable).alias("unreadable"),
        F.count_if(readable & t.isNull()).alias("no_time"),
        F.count_if(readable & ~passes).alias("out_of_range"),
        F.count_if(readable & passes).alias("kept"),
    )


def encode_frames(decoded: DataFrame, cols: list[str], key: tuple = ("msg_id", "asset_id"),
                  ts: str = "timestamp", ignore_null_fields: bool = True) -> DataFrame:
    """Pack each row's time (ISO 8601 instant) and sensor values into one
    JSON text ``value``; NULL fields are left out by default."""
    fields = [F.col(ts).alias("timestamp")] + [F.col(c) for c in cols]
    opts = {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "ignoreNullFields": "true" if ignore_null_fields else "false",
    }
    return decoded.select(*key, F.to_json(F.struct(*fields), opts).alias("value"))


def relay_payload(df: DataFrame, prefix: str = S.RELAY_PREFIX, value: str = "value") -> DataFrame:
    """Prefix each payload with a marker text."""
    return df.withColumn(value, prefix_payload(F.col(value), prefix))


def to_points(df: DataFrame, fields: list[str], measurement: str = S.TOPIC_CLEANED_FULL,
              ts: str = "timestamp", truncate_seconds: bool = True,
              key: tuple = ("msg_id",)) -> DataFrame:
    """Time-series points: measurement, tags (source and asset), the analog
    fields widened to DOUBLE with NULLs left out, and a nanosecond time."""
    entries = F.array(*[F.struct(F.lit(f).alias("k"), F.col(f).cast("double").alias("v")) for f in fields])
    present = F.filter(entries, lambda e: e["v"].isNotNull())
    return df.select(
        *key,
        F.lit(measurement).alias("measurement"),
        F.create_map(F.lit("source"), F.lit("spark"), F.lit("asset_id"), F.col("asset_id").cast("string")).alias("tags"),
        F.map_from_entries(present).alias("fields"),
        to_epoch_nanos(F.col(ts), truncate=truncate_seconds).alias("time"),
    )


def line_protocol(points: DataFrame) -> DataFrame:
    """Render points as line-protocol text (``measurement,tags fields time``)
    for a point store's bulk write endpoint."""
    tags = F.array_join(
        F.transform(F.map_entries("tags"), lambda e: F.concat(e["key"], F.lit("="), e["value"])), ","
    )
    fields = F.array_join(
        F.transform(F.map_entries("fields"), lambda e: F.concat(e["key"], F.lit("="), e["value"].cast("string"))), ","
    )
    return points.select(
        F.concat_ws(" ", F.concat_ws(",", F.col("measurement"), tags), fields, F.col("time").cast("string")).alias("line")
    )
