"""History-export operators: typed ingest, labelling and the time feature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tachyard import schemas as S
from tachyard.functions.scalar import round_half_even
from tachyard.functions.timeparse import days_between, parse_history_time
from tachyard.operators.intervals import label_intervals


def split_history(raw: DataFrame, time_col: str = "timestamp") -> tuple[DataFrame, DataFrame]:
    """(typed, quarantined): typed rows have ``timestamp`` as TIMESTAMP; rows
    whose time text does not parse exactly as ``yyyy-MM-dd HH:mm:ss`` go to
    the quarantine with their original text in ``raw_timestamp``."""
    parsed = raw.withColumn("_ts", parse_history_time(F.col(time_col)))
    good = parsed.filter(F.col("_ts").isNotNull()).drop(time_col).withColumnRenamed("_ts", time_col)
    bad = (
        parsed.filter(F.col("_ts").isNull())
        .drop("_ts")
        .withColumnRenamed(time_col, "raw_timestamp")
        .withColumn("reason", F.lit("bad_time"))
    )
    cols = [c for c in raw.columns]
    return good.select(*cols), bad


def typed_history(raw: DataFrame) -> DataFrame:
    """History rows with a parsed time; other rows dropped, repeats kept."""
    return split_history(raw)[0]


def label_history(history: DataFrame, windows: DataFrame, ts: str = "timestamp") -> DataFrame:
    """``status`` 1 inside a failure window of the row's asset, else 0."""
    return label_intervals(history, windows, keys=["asset_id"], ts=ts, label="status")


def time_origin(history: DataFrame, ts: str = "timestamp") -> int | None:
    """Earliest time over the whole table, in epoch microseconds (one
    scalar to the driver)."""
    return history.agg(F.unix_micros(F.min(ts)).alias("o")).collect()[0]["o"]


def origin_col(origin_micros: int | None):
    return F.timestamp_micros(F.lit(origin_micros).cast("long"))


def add_days_since(df: DataFrame, origin_micros: int | None, ts: str = "timestamp", out: str = "days") -> DataFrame:
    """Fractional days since an origin given in epoch microseconds."""
    return df.withColumn(out, days_between(F.col(ts), origin_col(origin_micros)))


def round_binary(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Round the jittery binary signals half to even, without clamping."""
    cols = cols or S.JITTERY_BINARY
    return df.select(*[round_half_even(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def drop_incomplete(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows with every listed column present (NaN counts as missing)."""
    cols = cols or S.MODEL_SIGNALS
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.filter(cond)


def split_by_label(df: DataFrame, label: str = "status", positive: int = 1) -> tuple[DataFrame, DataFrame]:
    """(positive rows, other rows)."""
    return df.filter(F.col(label) == positive), df.filter(~(F.col(label) == positive) | F.col(label).isNull())


def drop_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Remove columns such as the export index."""
    return df.drop(*cols)


def select_features(df: DataFrame, features: list[str], extra: list[str] | None = None) -> DataFrame:
    """Features in training order; a missing column is an error."""
    missing = [c for c in features if c not in df.columns]
    if missing:
        raise ValueError(f"missing feature columns: {missing}")
    return df.select(*(extra or []), *features)
