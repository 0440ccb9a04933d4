"""Live-feed preparation: device time, time feature, signals in model order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tachyard import schemas as S
from tachyard.functions.scalar import nan_to_null
from tachyard.functions.timeparse import days_between, parse_live_time

LIVE_ORIGIN = "2024-01-01 00:00:00"


def _origin_col(origin):
    """A UTC origin given as ``yyyy-MM-dd HH:mm:ss`` text or epoch micros."""
    if isinstance(origin, str):
        return F.to_timestamp(F.lit(origin + " +00:00"), "yyyy-MM-dd HH:mm:ss XXX")
    return F.timestamp_micros(F.lit(int(origin)).cast("long"))


def align_live_features(df: DataFrame, origin=LIVE_ORIGIN, signals: list[str] | None = None,
                        mapping: dict[str, str] | None = None, on_missing: str = "error",
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """``event_id, asset_id, event_time, days`` and the signals in model
    order, NaN turned into NULL.

    ``mapping`` renames message fields to model names (names compare
    exactly). A model feature absent from the input is an error, or a NULL
    column with ``on_missing="null"``. ``keep`` are further columns to pass on.
    """
    signals = signals or S.MODEL_SIGNALS
    mapping = mapping or {}
    cols = set(df.columns)
    sig_cols = []
    for name in signals:
        src = next((k for k, v in mapping.items() if v == name), name)
        if src in cols:
            sig_cols.append(nan_to_null(F.col(f"`{src}`").cast("double")).alias(name))
        elif on_missing == "null":
            sig_cols.append(F.lit(None).cast("double").alias(name))
        else:
            raise ValueError(f"missing feature column: {name}")
    t = parse_live_time(F.col("sent_at"))
    return df.select(
        "event_id",
        "asset_id",
        t.alias("event_time"),
        days_between(t, _origin_col(origin)).alias("days"),
        *sig_cols,
        *keep,
    )


def scorable_condition(signals: list[str] | None = None):
    cond = F.col("event_time").isNotNull()
    for c in signals or S.MODEL_SIGNALS:
        cond = cond & F.col(c).isNotNull()
    return cond


def split_scorable(aligned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(scorable, quarantined with ``reason``: ``bad_time`` or ``incomplete``)."""
    ok = scorable_condition()
    reason = F.when(F.col("event_time").isNull(), F.lit("bad_time")).otherwise(F.lit("incomplete"))
    return aligned.filter(ok), aligned.filter(~ok).withColumn("reason", reason)


def live_quality(raw: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per asset: rows, distinct events, bad times, incomplete, scorable and
    late rows."""
    t = parse_live_time(F.col("sent_at"))
    complete = F.lit(True)
    for c in S.MODEL_SIGNALS:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    late = t.isNotNull() & (F.unix_micros(F.col("arrived_at")) - F.unix_micros(t) > F.lit(late_after_seconds * 1_000_000))
    return raw.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event_id").alias("distinct_events"),
        F.count_if(t.isNull()).alias("bad_time"),
        F.count_if(t.isNotNull() & ~complete).alias("incomplete"),
        F.count_if(t.isNotNull() & complete).alias("scorable"),
        F.count_if(late).alias("late"),
    )
