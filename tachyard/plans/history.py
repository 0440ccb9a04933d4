"""Batch jobs that turn the raw history export into a labelled, cleaned
training table, and the profiling reports used to inspect it.

Every job takes ``(spark, root)`` and returns a lazy DataFrame; jobs that
write files take their output paths as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tachyard import schemas as S
from tachyard.functions.timeparse import days_between, parse_live_time
from tachyard.operators import history as H
from tachyard.operators import profile as P
from tachyard.operators.drift import distribution_distance
from tachyard.operators.intervals import interval_join, valid_intervals
from tachyard.operators.materialize import materialize
from tachyard.operators.sampling import split_train_test, undersample
from tachyard.operators.trimming import trim_outliers
from tachyard.session import scratch_path
from tachyard.sources import tables as TB
from tachyard.sources.history import write_history_csv, write_matrix

SEED = 42
LOGISTIC_SEED = 0


def history_rows(spark: SparkSession, root: str) -> DataFrame:
    """History rows whose time parses exactly; repeats kept."""
    return H.typed_history(TB.compressor_history(spark, root))


def labelled_history(spark: SparkSession, root: str) -> DataFrame:
    """History rows with ``status`` from the failure windows of the asset."""
    return H.label_history(history_rows(spark, root), TB.failure_windows(spark, root))


def ingest_history(spark: SparkSession, root: str) -> DataFrame:
    """Typed history without the export index, written to the work folder
    beside the rows whose time does not parse."""
    base = scratch_path(spark, "history")
    ingest_history_job(spark, root, f"{base}/typed", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/typed")


def ingest_history_job(spark: SparkSession, root: str, out_path: str, quarantine_path: str) -> dict:
    """Write the typed table and the quarantine of rows whose time does not
    parse (with the original text). Returns the two row counts."""
    good, bad = H.split_history(TB.compressor_history(spark, root))
    good.drop("row_index").write.mode("overwrite").parquet(out_path)
    bad.write.mode("overwrite").parquet(quarantine_path)
    return {"rows": spark.read.parquet(out_path).count(), "quarantined": spark.read.parquet(quarantine_path).count()}


def label_history(spark: SparkSession, root: str) -> DataFrame:
    return labelled_history(spark, root).select("row_index", "asset_id", "timestamp", "status")


def days_since_start(spark: SparkSession, root: str) -> DataFrame:
    h = history_rows(spark, root)
    origin = H.time_origin(h)
    return H.add_days_since(h, origin).select("row_index", "days")


def profile_history(spark: SparkSession, root: str) -> DataFrame:
    return P.profile(TB.compressor_history(spark, root))


def describe_history(spark: SparkSession, root: str) -> DataFrame:
    return P.describe(history_rows(spark, root), S.MODEL_SIGNALS)


def history_extremes(spark: SparkSession, root: str) -> DataFrame:
    return P.extremes(TB.compressor_history(spark, root), ["timestamp"] + S.MODEL_SIGNALS)


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.class_counts(labelled_history(spark, root))


def outlier_report(spark: SparkSession, root: str) -> DataFrame:
    return P.outlier_report(history_rows(spark, root), S.MODEL_SIGNALS)


def approx_outlier_report(spark: SparkSession, root: str) -> DataFrame:
    return P.outlier_report(history_rows(spark, root), S.MODEL_SIGNALS, approx=True)


def trimmed_history(spark: SparkSession, root: str, labelled: bool = False) -> DataFrame:
    src = labelled_history(spark, root) if labelled else history_rows(spark, root)
    kept, _ = trim_outliers(src, S.MODEL_SIGNALS)
    return kept


def trim_history_outliers(spark: SparkSession, root: str) -> DataFrame:
    return trimmed_history(spark, root).select("row_index", "asset_id")


def round_binary_signals(spark: SparkSession, root: str) -> DataFrame:
    return H.round_binary(history_rows(spark, root).select("row_index", *S.JITTERY_BINARY))


def preview_failures(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` failure samples by (time, row_index)."""
    lab = label_history(spark, root).filter(F.col("status") == 1)
    return lab.orderBy("timestamp", "row_index").limit(n)


def feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    return P.correlation(labelled_history(spark, root), S.MODEL_SIGNALS + ["status"])


def feature_by_label_bins(spark: SparkSession, root: str) -> DataFrame:
    return P.feature_by_label(labelled_history(spark, root), S.MODEL_SIGNALS)


def balance_classes(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    lab = labelled_history(spark, root).select("row_index", "asset_id", "status")
    return undersample(lab, "status", ["row_index"], seed=seed).select("row_index", "asset_id", "status")


def train_test_split(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    rows = history_rows(spark, root).select("row_index")
    return split_train_test(rows, ["row_index"], 0.2, seed).select("row_index", "split")


def validation_split(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    rows = history_rows(spark, root).select("row_index")
    return split_train_test(rows, ["row_index"], 0.2, seed, validation=0.2).select("row_index", "split")


def drop_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    return H.drop_incomplete(history_rows(spark, root)).select("row_index", "asset_id")


def clean_history(spark: SparkSession, root: str) -> DataFrame:
    """Labelled history, trimmed and with the binary signals rounded."""
    kept = trimmed_history(spark, root, labelled=True)
    return H.round_binary(kept)


def export_clean_history(spark: SparkSession, root: str) -> DataFrame:
    """Export the cleaned history to the work folder as CSV and as a matrix,
    and return the matrix: (row_index, asset_id, values[16])."""
    base = scratch_path(spark, "exports", "clean-history")
    write_clean_history(spark, root, f"{base}/csv", f"{base}/matrix")
    return spark.read.parquet(f"{base}/matrix")


def write_clean_history(spark: SparkSession, root: str, csv_path: str, matrix_path: str) -> None:
    """Write the cleaned history as CSV with header and a leading index in
    (time, row_index) order, and as a Parquet array column (15 signals, then
    the label)."""
    c = materialize(clean_history(spark, root), "clean-history")
    write_history_csv(c, csv_path, ["timestamp", "row_index"], cols=[*S.MODEL_SIGNALS, "status"])
    write_matrix(c.withColumn("status", F.col("status").cast("double")), [*S.MODEL_SIGNALS, "status"], matrix_path,
                 keep=["row_index", "asset_id"])


def training_table(spark: SparkSession, root: str, seed: int = SEED) -> tuple[DataFrame, object]:
    """The model-ready table: labelled, complete, balanced, trimmed and
    rounded, with the time feature in days since the table's earliest
    sample. Returns (table, time origin in epoch microseconds)."""
    h = history_rows(spark, root)
    origin = H.time_origin(h)
    lab = H.label_history(h, TB.failure_windows(spark, root))
    complete = H.drop_incomplete(lab)
    balanced = undersample(complete, "status", ["row_index"], seed=seed).drop("_copy", "_h")
    kept, _ = trim_outliers(balanced, S.MODEL_SIGNALS)
    rounded = H.round_binary(kept)
    feats = rounded.withColumn(S.TIME_FEATURE, days_between(F.col("timestamp"), H.origin_col(origin)))
    return feats.select("row_index", "asset_id", F.col(S.TIME_FEATURE), *S.MODEL_SIGNALS, "status"), origin


def training_set_summary(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Rows per class after each preparation step (``labelled``,
    ``complete``, ``balanced``, ``trimmed``), to see what each step keeps;
    rounding changes values, not rows."""
    h = history_rows(spark, root)
    lab = H.label_history(h, TB.failure_windows(spark, root))
    complete = H.drop_incomplete(lab)
    balanced = materialize(undersample(complete, "status", ["row_index"], seed=seed).drop("_copy", "_h"),
                           "summary-balanced")
    kept, _ = trim_outliers(balanced, S.MODEL_SIGNALS)
    steps = [("labelled", 1, lab), ("complete", 2, complete), ("balanced", 3, balanced), ("trimmed", 4, kept)]
    parts = [d.groupBy("status").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("step"), F.lit(order).alias("step_order"), "status", "rows")
             for name, order, d in steps]
    out = parts[0]
    for p_ in parts[1:]:
        out = out.unionByName(p_)
    return out


def build_training_set(spark: SparkSession, root: str) -> DataFrame:
    """The whole preparation job: write the training table (row identity, the
    16 model features and the label) and its matrix to the work folder, and
    return the table."""
    base = scratch_path(spark, "exports", "training-set")
    training_table(spark, root)[0].write.parquet(f"{base}/table")
    table = spark.read.parquet(f"{base}/table")
    write_matrix(table, [*S.MODEL_FEATURES, "status"], f"{base}/matrix", keep=["row_index", "asset_id"])
    return table


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each asset's live readings have moved from its history, per signal:
    the reason to train the models anew. Copies of a row count once."""
    history = TB.compressor_history(spark, root).dropDuplicates(["row_index"])
    live = TB.live_feed(spark, root).dropDuplicates(["event_id"])
    return distribution_distance(history, live, "asset_id", S.MODEL_SIGNALS).withColumnsRenamed(
        {"before_values": "history_values", "after_values": "live_values"})


def failure_window_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct window: validity and the history and live rows of its
    asset inside it (each overlapping window counts its own rows)."""
    fw = TB.failure_windows(spark, root).dropDuplicates(["window_id"])
    valid = valid_intervals(fw).select("window_id", "asset_id", "start_ts", "end_ts")
    hist = history_rows(spark, root).select("asset_id", "timestamp")
    live = TB.live_feed(spark, root).select("asset_id", parse_live_time("sent_at").alias("timestamp")).filter(
        F.col("timestamp").isNotNull()
    )
    h_counts = interval_join(hist, valid, ["asset_id"], "timestamp").groupBy("window_id").agg(
        F.count(F.lit(1)).alias("history_rows")
    )
    l_counts = interval_join(live, valid, ["asset_id"], "timestamp").groupBy("window_id").agg(
        F.count(F.lit(1)).alias("live_rows")
    )
    is_valid = F.col("end_ts").isNotNull() & F.col("start_ts").isNotNull() & (F.col("start_ts") <= F.col("end_ts"))
    return (
        fw.select("window_id", "asset_id", F.coalesce(is_valid, F.lit(False)).alias("valid"))
        .join(h_counts, "window_id", "left")
        .join(l_counts, "window_id", "left")
        .select(
            "window_id",
            "asset_id",
            "valid",
            F.coalesce("history_rows", F.lit(0)).cast("long").alias("history_rows"),
            F.coalesce("live_rows", F.lit(0)).cast("long").alias("live_rows"),
        )
    )


# ---------------------------------------------------------------- result SQL (DuckDB)
# Each constant states one job's result over the fleet tables registered as
# views under their table names; times are compared as naive UTC.

HISTORY_ROWS_SQL = r"""
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS ts
    FROM compressor_history
"""

LABELLED_HISTORY_SQL = r"""
    WITH h AS (""" + HISTORY_ROWS_SQL + r"""),
    w AS (SELECT asset_id, timezone('UTC', start_ts) AS s, timezone('UTC', end_ts) AS e
          FROM failure_windows WHERE end_ts IS NOT NULL AND start_ts <= end_ts)
    SELECT h.*, CAST(CASE WHEN EXISTS (SELECT 1 FROM w WHERE w.asset_id = h.asset_id
                                       AND h.ts BETWEEN w.s AND w.e) THEN 1 ELSE 0 END AS INTEGER) AS status
    FROM h WHERE h.ts IS NOT NULL
"""

_SIGNALS = S.MODEL_SIGNALS

LABEL_HISTORY_SQL = (
    "SELECT row_index, asset_id, ts AS \"timestamp\", status FROM (" + LABELLED_HISTORY_SQL + ")"
)

INGEST_HISTORY_SQL = (
    "SELECT asset_id, ts AS \"timestamp\", " + ", ".join(_SIGNALS)
    + " FROM (" + HISTORY_ROWS_SQL + ") WHERE ts IS NOT NULL"
)

DAYS_SINCE_START_SQL = (
    "WITH h AS (" + HISTORY_ROWS_SQL + ") SELECT row_index, "
    "CAST(epoch_us(ts) - (SELECT min(epoch_us(ts)) FROM h) AS DOUBLE) / 86400000000.0 AS days "
    "FROM h WHERE ts IS NOT NULL"
)

PROFILE_HISTORY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", '{t}' AS data_type, count(\"{c}\") AS non_null, count(*) AS \"rows\" "
    f"FROM compressor_history"
    for c, t in [("row_index", "bigint"), ("asset_id", "bigint"), ("timestamp", "string")]
    + [(s, "double") for s in _SIGNALS]
)

DESCRIBE_HISTORY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, min({c}) AS min, "
    f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, "
    f"max({c}) AS max FROM (" + HISTORY_ROWS_SQL + ") WHERE ts IS NOT NULL"
    for c in _SIGNALS
)

CLASS_COUNTS_SQL = (
    "SELECT status, count(*) AS \"rows\" FROM (" + LABELLED_HISTORY_SQL + ") GROUP BY status "
    "ORDER BY \"rows\" DESC, status"
)

OUTLIER_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS col, (SELECT count(*) FROM h WHERE {c} < q.q1 - 1.5 * (q.q3 - q.q1) "
    f"OR {c} > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers, q.q1 - 1.5 * (q.q3 - q.q1) AS ll, "
    f"q.q3 + 1.5 * (q.q3 - q.q1) AS ul, q.q1, q.q3 "
    f"FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM h) q"
    for c in _SIGNALS
)
OUTLIER_REPORT_SQL = "WITH h AS (SELECT * FROM (" + HISTORY_ROWS_SQL + ") WHERE ts IS NOT NULL) " + OUTLIER_REPORT_SQL

ROUND_BINARY_SIGNALS_SQL = (
    "SELECT row_index, " + ", ".join(f"CAST(round_even({c}, 0) AS DOUBLE) AS {c}"
                                     for c in ["LPS", "Pressure_switch", "Oil_level", "Caudal_impulses"])
    + " FROM (" + HISTORY_ROWS_SQL + ") WHERE ts IS NOT NULL"
)

PREVIEW_FAILURES_SQL = (
    "SELECT row_index, asset_id, ts AS \"timestamp\", status FROM (" + LABELLED_HISTORY_SQL + ") "
    "WHERE status = 1 ORDER BY ts, row_index LIMIT 5"
)

FEATURE_BY_LABEL_BINS_SQL = (
    "WITH lab AS (" + LABELLED_HISTORY_SQL + "), "
    "long AS (UNPIVOT (SELECT status, " + ", ".join(_SIGNALS) + " FROM lab) ON "
    + ", ".join(_SIGNALS) + " INTO NAME col VALUE x), "
    "lims AS (SELECT col, min(x) AS m, max(x) AS mx FROM long GROUP BY col) "
    "SELECT l.col, l.status, CAST(CASE WHEN lims.mx = lims.m THEN 1 "
    "ELSE least(floor(20 * (l.x - lims.m) / (lims.mx - lims.m)) + 1, 20) END AS INTEGER) AS bin, "
    "count(*) AS \"rows\" FROM long l JOIN lims USING (col) GROUP BY ALL"
)

DROP_INCOMPLETE_ROWS_SQL = (
    "SELECT row_index, asset_id FROM (" + HISTORY_ROWS_SQL + ") WHERE ts IS NOT NULL AND "
    + " AND ".join(f"{c} IS NOT NULL" for c in _SIGNALS)
)

LIVE_TIME_EXPR = r"""CASE WHEN regexp_full_match(sent_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}:\d{2})')
                         THEN timezone('UTC', try_cast(sent_at AS TIMESTAMPTZ)) END"""

FAILURE_WINDOW_COVERAGE_SQL = (
    "WITH h AS (SELECT asset_id, ts FROM (" + HISTORY_ROWS_SQL + ") WHERE ts IS NOT NULL), "
    "l AS (SELECT asset_id, " + LIVE_TIME_EXPR + " AS ts FROM live_feed), "
    "w AS (SELECT DISTINCT window_id, asset_id, timezone('UTC', start_ts) AS s, timezone('UTC', end_ts) AS e, "
    "COALESCE(end_ts IS NOT NULL AND start_ts <= end_ts, false) AS valid FROM failure_windows) "
    "SELECT window_id, asset_id, valid, "
    "CASE WHEN valid THEN (SELECT count(*) FROM h WHERE h.asset_id = w.asset_id AND h.ts BETWEEN w.s AND w.e) "
    "ELSE 0 END AS history_rows, "
    "CASE WHEN valid THEN (SELECT count(*) FROM l WHERE l.asset_id = w.asset_id AND l.ts BETWEEN w.s AND w.e) "
    "ELSE 0 END AS live_rows FROM w"
)

# NaN is told by its text: DuckDB takes comparisons with NaN for false where a file's
# statistics, which leave NaN out, seem to rule it out.
_READINGS_SQL = " UNION ALL ".join(
    f"SELECT asset_id, '{c}' AS signal, CASE WHEN {c}::VARCHAR <> 'nan' THEN {c} END AS x, {side} AS live "
    f"FROM (SELECT DISTINCT ON ({key}) * FROM {table})"
    for c in _SIGNALS for table, key, side in [("compressor_history", "row_index", 0), ("live_feed", "event_id", 1)]
)

FEATURE_DRIFT_SQL = (
    "WITH r AS (" + _READINGS_SQL + "), "
    "n AS (SELECT asset_id, signal, count(x) FILTER (live = 0) AS h, count(x) FILTER (live = 1) AS l FROM r GROUP BY ALL), "
    "c AS (SELECT asset_id, signal, x, count(*) FILTER (live = 0) AS h, count(*) FILTER (live = 1) AS l "
    "FROM r WHERE x IS NOT NULL GROUP BY ALL), "
    "s AS (SELECT asset_id, signal, sum(h) OVER w AS h, sum(l) OVER w AS l FROM c "
    "WINDOW w AS (PARTITION BY asset_id, signal ORDER BY x)) "
    "SELECT n.asset_id, n.signal, n.h AS history_values, n.l AS live_values, "
    "max(CASE WHEN n.h > 0 AND n.l > 0 THEN abs(s.h / n.h - s.l / n.l) END) AS distance "
    "FROM n LEFT JOIN s USING (asset_id, signal) GROUP BY n.asset_id, n.signal, n.h, n.l"
)
