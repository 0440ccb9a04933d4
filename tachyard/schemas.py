"""Sensor presets, model feature order and message schemas.

Sensor names, units and valid ranges live in the ``sensor_catalog`` table;
the constants below are the column layouts the jobs are written against.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Analog and digital channels of a full 15-sensor snapshot (`fulldata` topic),
# in payload order.
FULL_ANALOG = [
    "pressure",
    "oil_temperature",
    "motor_current",
    "air_temperature",
    "humidity",
    "vibration",
    "air_pressure",
]
FULL_DIGITAL = [
    "valve_intake",
    "valve_outlet",
    "compressor_status",
    "filter_status",
    "safety_switch",
    "overload_protection",
    "emergency_stop",
    "door_sensor",
]
FULL_SENSORS = FULL_ANALOG + FULL_DIGITAL

# Two-sensor snapshot (`combined_sensor_data` topic).
COMPACT_ANALOG = ["temperature", "vibration"]

# History signals in model order (spelling as in the history export), and the
# four binary signals that arrive jittered and are rounded before training.
MODEL_SIGNALS = [
    "TP2",
    "TP3",
    "H1",
    "DV_pressure",
    "Reservoirs",
    "Oil_temperature",
    "Motor_current",
    "COMP",
    "DV_eletric",
    "Towers",
    "MPG",
    "LPS",
    "Pressure_switch",
    "Oil_level",
    "Caudal_impulses",
]
ANALOG_SIGNALS = MODEL_SIGNALS[:7]
JITTERY_BINARY = ["LPS", "Pressure_switch", "Oil_level", "Caudal_impulses"]

# The time feature (fractional days since an origin) comes first.
TIME_FEATURE = "timestamp"
MODEL_FEATURES = [TIME_FEATURE] + MODEL_SIGNALS

# Topic names used by the cleaning and monitoring jobs.
TOPIC_FULL = "fulldata"
TOPIC_COMPACT = "combined_sensor_data"
TOPIC_CLEANED_FULL = "cleaned_sensor_data"
TOPIC_CLEANED_COMPACT = "cleaned_combined_data"
TOPIC_REMOTE = "remote_topic"
TOPIC_ANOMALY = "anomaly_predictions"
TOPIC_FUTURE_ANOMALY = "future_anomaly_predictions"
TOPIC_ALERTS = "maintenance_alerts"

PRESET_FULL = "full"
PRESET_COMPACT = "compact"

RELAY_PREFIX = "Processed: "


def full_payload_schema() -> T.StructType:
    """Payload of a `fulldata` message; the time is kept as a variant so that
    a JSON number (epoch seconds) and a JSON string (ISO text) stay apart."""
    fields = [T.StructField("timestamp", T.VariantType())]
    fields += [T.StructField(c, T.FloatType()) for c in FULL_ANALOG]
    fields += [T.StructField(c, T.BooleanType()) for c in FULL_DIGITAL]
    return T.StructType(fields)


def compact_payload_schema() -> T.StructType:
    """Payload of a `combined_sensor_data` message."""
    return T.StructType(
        [T.StructField("timestamp", T.VariantType())]
        + [T.StructField(c, T.FloatType()) for c in COMPACT_ANALOG]
    )


def frame_message_schema() -> T.StructType:
    """Raw bus record as a stream source delivers it."""
    return T.StructType(
        [
            T.StructField("msg_id", T.LongType()),
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("asset_id", T.LongType()),
            T.StructField("value", T.StringType()),
            T.StructField("broker_ts", T.TimestampType()),
        ]
    )


def history_schema() -> T.StructType:
    """History export as read from CSV: index, asset, text time, 15 signals."""
    return T.StructType(
        [
            T.StructField("row_index", T.LongType()),
            T.StructField("asset_id", T.LongType()),
            T.StructField("timestamp", T.StringType()),
        ]
        + [T.StructField(c, T.DoubleType()) for c in MODEL_SIGNALS]
    )


def live_feed_schema() -> T.StructType:
    """Live readings sent to the monitors."""
    return T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("asset_id", T.LongType()),
            T.StructField("sent_at", T.StringType()),
            T.StructField("arrived_at", T.TimestampType()),
        ]
        + [T.StructField(c, T.DoubleType()) for c in MODEL_SIGNALS]
    )


def channel_reading_schema() -> T.StructType:
    """One message of one sensor channel."""
    return T.StructType(
        [
            T.StructField("reading_id", T.LongType()),
            T.StructField("asset_id", T.LongType()),
            T.StructField("sensor", T.StringType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("received_at", T.TimestampType()),
        ]
    )
