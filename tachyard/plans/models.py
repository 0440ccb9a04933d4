"""Model jobs: scalers, the six failure classifiers, evaluation, the saved
boosted-tree artifact and the model-driven monitors.

The training table is built once per run and written to the work folder.
The boosted-tree artifact that the monitors use is saved under the work
folder keyed by a fingerprint of the input files (paths, sizes and
modification times), so later jobs load it instead of refitting.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tachyard import schemas as S
from tachyard.functions.scalar import class_name, maintenance_flag
from tachyard.functions.timeparse import days_between
from tachyard.models import training as TR
from tachyard.models.artifact import Artifact, load_artifact, save_artifact
from tachyard.models.forecast import forecast, perturb
from tachyard.models.scalers import fit_minmax, fit_standard
from tachyard.models.treeshap import explain, read_trees, top_feature
from tachyard.models.walkforward import walk_forward
from tachyard.operators import history as H
from tachyard.operators import live as LV
from tachyard.operators import metrics as MT
from tachyard.operators import windows as W
from tachyard.operators.intervals import interval_join, label_intervals, valid_intervals
from tachyard.operators.materialize import materialize
from tachyard.operators.sampling import split_train_test
from tachyard.plans import history as HP
from tachyard.session import path_exists, scratch_path
from tachyard.sources import tables as TB

SEED = 42
LOGISTIC_SEED = 0
MONITOR_MODEL = "boosted_trees"
# Version of the preparation (balancing, trimming, split) baked into saved
# splits and artifacts; a change of preparation must not reuse old ones.
PREPARATION = "p2"


# ---------------------------------------------------------------- training data

def _fingerprint(spark: SparkSession, root: str, tables: list[str]) -> str:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for t in tables:
        p = jvm.org.apache.hadoop.fs.Path(TB.table_path(root, t))
        fs = p.getFileSystem(conf)
        for found in fs.globStatus(p) or []:
            files = fs.listFiles(found.getPath(), True)  # a folder's own time does not show changed files
            while files.hasNext():
                st = files.next()
                parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("|".join(sorted(parts)).encode()).hexdigest()[:16]


def training_parts(spark: SparkSession, root: str, seed: int = SEED) -> tuple[dict[str, DataFrame], int]:
    """The model-ready table split 64/16/20 into ``fit``, ``validation`` and
    ``test`` rows (the validation rows are the last fifth of the training
    rows in the split's shuffled order), and the time origin.

    The split table is kept under the work folder, keyed by the input files'
    fingerprint and the seed, so the training reports, the comparison and
    the monitors share one preparation run; the time origin is stored with
    it."""
    fp = _fingerprint(spark, root, ["compressor_history", "failure_windows"])
    path = scratch_path(spark, "training", f"parts-seed{seed}-{PREPARATION}-{fp}", unique=False)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        table, origin = HP.training_table(spark, root)
        table = materialize(table, "training-table")
        split = split_train_test(table, ["row_index"], 0.2, seed, validation=0.2).drop("_h", "_copy")
        split.withColumn("_origin", F.lit(origin).cast("long")).write.mode("overwrite").parquet(path)
    split = spark.read.parquet(path)
    origin = split.select("_origin").limit(1).collect()
    origin = int(origin[0][0]) if origin and origin[0][0] is not None else None
    split = split.drop("_origin")
    parts = {
        "fit": split.filter(F.col("split") == "train").drop("split"),
        "validation": split.filter(F.col("split") == "validation").drop("split"),
        "test": split.filter(F.col("split") == "test").drop("split"),
    }
    return parts, origin


def training_split(spark: SparkSession, root: str, seed: int = SEED) -> tuple[DataFrame, DataFrame, int]:
    """(train, test, time origin): the model-ready table split 80/20."""
    parts, origin = training_parts(spark, root, seed)
    return parts["fit"].unionByName(parts["validation"]), parts["test"], origin


def artifact_path(spark: SparkSession, root: str, kind: str, seed: int = SEED) -> str:
    fp = _fingerprint(spark, root, ["compressor_history", "failure_windows"])
    return scratch_path(spark, "artifacts", f"{kind}-seed{seed}-{PREPARATION}-{fp}", unique=False)


def fit_and_save(spark: SparkSession, root: str, kind: str, seed: int = SEED) -> tuple[Artifact, dict]:
    """Fit one model kind on its training split, save it, and evaluate it on
    the test rows."""
    split_seed = LOGISTIC_SEED if kind == "logistic" else seed
    parts, origin = training_parts(spark, root, split_seed)
    train = parts["fit"].unionByName(parts["validation"])
    test = parts["test"]
    if kind == "mlp":
        art = TR.fit_model(parts["fit"], kind, origin, seed=seed, validation=parts["validation"])
    else:
        art = TR.fit_model(train, kind, origin, seed=seed)
    path = artifact_path(spark, root, kind, seed)
    save_artifact(spark, art, path)
    return art, evaluate(art, train, test)


def evaluate(art: Artifact, train: DataFrame, test: DataFrame) -> dict:
    scored = TR.score(test, art, keep=["status"])
    m = MT.binary_summary(scored, label="status").collect()[0]
    return {
        "model": art.name,
        "n_train": train.count(),
        "n_test": test.count(),
        "accuracy": float(m["accuracy"]),
        "failure_precision": float(m["failure_precision"]),
        "failure_recall": float(m["failure_recall"]),
    }


def monitor_artifact(spark: SparkSession, root: str) -> Artifact:
    """The saved boosted-tree artifact, fitted and saved on first use."""
    path = artifact_path(spark, root, MONITOR_MODEL)
    if path_exists(spark, f"{path}/meta"):
        return load_artifact(spark, path)
    art, _ = fit_and_save(spark, root, MONITOR_MODEL)
    return art


# ---------------------------------------------------------------- scalers

def _history_features(spark: SparkSession, root: str) -> DataFrame:
    h = HP.history_rows(spark, root)
    origin = H.time_origin(h)
    return H.add_days_since(h, origin, out=S.TIME_FEATURE + "_days").drop(S.TIME_FEATURE).withColumnRenamed(
        S.TIME_FEATURE + "_days", S.TIME_FEATURE
    )


def fit_standard_scaler(spark: SparkSession, root: str) -> DataFrame:
    sc = fit_standard(_history_features(spark, root), S.MODEL_FEATURES)
    rows = [(c, sc["params"][c]["mean"], sc["params"][c]["std"], sc["params"][c]["scale"]) for c in S.MODEL_FEATURES]
    return spark.createDataFrame(rows, "feature string, mean double, std double, scale double")


def fit_minmax_scaler(spark: SparkSession, root: str) -> DataFrame:
    sc = fit_minmax(_history_features(spark, root), S.MODEL_FEATURES)
    rows = [(c, sc["params"][c]["min"], sc["params"][c]["max"]) for c in S.MODEL_FEATURES]
    return spark.createDataFrame(rows, "feature string, min double, max double")


# ---------------------------------------------------------------- training reports

_REPORT_SCHEMA = ("model string, n_train bigint, n_test bigint, accuracy double, "
                  "failure_precision double, failure_recall double")


def train_report(spark: SparkSession, root: str, kind: str) -> DataFrame:
    _, m = fit_and_save(spark, root, kind)
    row = (m["model"], m["n_train"], m["n_test"], m["accuracy"], m["failure_precision"], m["failure_recall"])
    return spark.createDataFrame([row], _REPORT_SCHEMA)


def train_logistic(spark: SparkSession, root: str) -> DataFrame:
    return train_report(spark, root, "logistic")


def train_gaussian_nb(spark: SparkSession, root: str) -> DataFrame:
    return train_report(spark, root, "gaussian_nb")


def train_multinomial_nb(spark: SparkSession, root: str) -> DataFrame:
    return train_report(spark, root, "multinomial_nb")


def train_bernoulli_nb(spark: SparkSession, root: str) -> DataFrame:
    return train_report(spark, root, "bernoulli_nb")


def train_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    return train_report(spark, root, "boosted_trees")


def train_mlp(spark: SparkSession, root: str) -> DataFrame:
    return train_report(spark, root, "mlp")


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """All six kinds fitted on one split and scored on the same test rows."""
    parts, origin = training_parts(spark, root, SEED)
    train = parts["fit"].unionByName(parts["validation"])
    test = parts["test"]
    scored = []
    for kind in TR.MODEL_KINDS:
        if kind == "mlp":
            art = TR.fit_model(parts["fit"], kind, origin, seed=SEED, validation=parts["validation"])
        else:
            art = TR.fit_model(train, kind, origin, seed=SEED)
        scored.append(TR.score(test, art, keep=["status"]).withColumn("model", F.lit(kind)))
    allm = scored[0]
    for s in scored[1:]:
        allm = allm.unionByName(s)
    rep = MT.classification_report(allm, label="status", groups=["model"], averages=False)
    return rep.select("model", F.col("label").cast("int").alias("label"), "precision", "recall", "f1", "support")


def walk_forward_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """The boosted trees fitted anew for each month of the history, on earlier months
    only, and tested on that month. Copies of a row count once; outliers stay."""
    h = HP.history_rows(spark, root)
    origin = H.time_origin(h)
    labelled = H.label_history(h.dropDuplicates(["row_index"]), TB.failure_windows(spark, root))
    rows = H.add_days_since(H.round_binary(H.drop_incomplete(labelled)), origin, out=S.TIME_FEATURE + "_days").select(
        "row_index", F.trunc("timestamp", "month").alias("month"), F.col(S.TIME_FEATURE + "_days").alias(S.TIME_FEATURE),
        *S.MODEL_SIGNALS, "status")
    return walk_forward(rows, "month", MONITOR_MODEL, origin, ["row_index"], seed=SEED)


# ---------------------------------------------------------------- scoring

def score_history(spark: SparkSession, root: str) -> DataFrame:
    art = monitor_artifact(spark, root)
    h = H.drop_incomplete(HP.history_rows(spark, root))
    feats = H.add_days_since(h, art.origin_micros, out="_days").drop(S.TIME_FEATURE).withColumnRenamed(
        "_days", S.TIME_FEATURE
    )
    scored = TR.score(feats, art, keep=["row_index"])
    return scored.select("row_index", "prediction", "probability",
                         class_name("prediction", "Failure", "Normal").alias("class_name"))


def save_load_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit the boosted trees, save them, reload them in a new session and
    score the test rows with the fitted and the reloaded artifact.

    The test rows get a fixed row key first (written to the work folder),
    so repeated rows pair up one to one.
    """
    train, test, origin = training_split(spark, root, SEED)
    art = TR.fit_model(train, MONITOR_MODEL, origin, seed=SEED)
    path = scratch_path(spark, "artifacts", "round-trip")
    save_artifact(spark, art, path)
    reloaded = load_artifact(spark.newSession(), path)
    keyed = materialize(test.withColumn("_k", F.monotonically_increasing_id()), "round-trip-rows")
    first = TR.score(keyed, art, keep=["row_index", "_k"])
    second = TR.score(keyed, reloaded, keep=["_k"]).select(
        "_k", F.col("probability").alias("reloaded_probability"), F.col("prediction").alias("reloaded_prediction")
    )
    return first.join(second, "_k").select(
        "row_index", "probability", "reloaded_probability", "prediction", "reloaded_prediction"
    )


def scorable_live(spark: SparkSession, root: str, origin_micros: int) -> DataFrame:
    """Live rows with a parsed time and every signal, the time feature from
    the model's origin."""
    a = LV.align_live_features(TB.live_feed(spark, root))
    ok, _ = LV.split_scorable(a)
    return ok.withColumn(S.TIME_FEATURE, days_between(F.col("event_time"), H.origin_col(origin_micros)))


def live_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Live rows that cannot be scored, with the reason (``bad_time`` or
    ``incomplete``)."""
    _, bad = LV.split_scorable(LV.align_live_features(TB.live_feed(spark, root)))
    return bad.select("event_id", "asset_id", "reason")


def score_live_feed(spark: SparkSession, root: str) -> DataFrame:
    """Score the live feed; the rows that cannot be scored are written to the
    work folder with the reason."""
    live_quarantine(spark, root).write.parquet(scratch_path(spark, "quarantine", "live-feed"))
    return scored_live(spark, root)


def scored_live(spark: SparkSession, root: str) -> DataFrame:
    art = monitor_artifact(spark, root)
    rows = scorable_live(spark, root, art.origin_micros)
    scored = TR.score(rows, art, keep=["event_id", "asset_id", "event_time"])
    return scored.select("event_id", "asset_id", "event_time", "probability", F.col("prediction").alias("anomaly"))


def rolling_monitor(spark: SparkSession, root: str) -> DataFrame:
    s = scored_live(spark, root)
    r = W.trailing_rate(s, "anomaly", ["asset_id"], "event_time", "event_id", count_out="in_span")
    t = W.expanding_threshold(r, "anomaly_rate", ["asset_id"], "event_time", ["event_id", "in_span"])
    return t.select(
        "event_id", "asset_id", F.col("event_time").alias("timestamp"), "anomaly", "anomaly_rate",
        maintenance_flag("anomaly_rate", "dynamic_threshold").alias("maintenance_flag"), "dynamic_threshold",
    )


def perturb_readings(spark: SparkSession, root: str) -> DataFrame:
    rows = LV.split_scorable(LV.align_live_features(TB.live_feed(spark, root)))[0]
    rows = rows.dropDuplicates(["event_id"]).withColumnRenamed("days", S.TIME_FEATURE)
    return perturb(rows, S.MODEL_FEATURES, "event_id")


def forecast_monitor(spark: SparkSession, root: str) -> DataFrame:
    art = monitor_artifact(spark, root)
    rows = scorable_live(spark, root, art.origin_micros)
    current = TR.score(rows, art, keep=["event_id", "asset_id", "event_time"])
    fc = forecast(rows.select("event_id", *art.features), art, "event_id")
    return current.join(fc, "event_id").select(
        "event_id", "asset_id", F.col("event_time").alias("timestamp"),
        F.col("prediction").alias("current_anomaly"), "future_anomaly_rate",
        maintenance_flag("future_anomaly_rate", "dynamic_threshold").alias("maintenance_flag"), "dynamic_threshold",
    )


def _model_ready(df: DataFrame, art: Artifact, key: str) -> DataFrame:
    return df.select(key, *TR.prepared_columns(art.model_features, art.scaler, art.transform))


def explain_predictions(spark: SparkSession, root: str) -> DataFrame:
    art = monitor_artifact(spark, root)
    rows = scorable_live(spark, root, art.origin_micros).dropDuplicates(["event_id"])
    trees = read_trees(spark, f"{art.path}/model")
    return explain(_model_ready(rows, art, "event_id"), trees, art.model_features, "event_id", long=True)


def explained_monitor(spark: SparkSession, root: str) -> DataFrame:
    art = monitor_artifact(spark, root)
    rows = scorable_live(spark, root, art.origin_micros)
    current = TR.score(rows, art, keep=["event_id", "asset_id", "event_time"])
    fc = forecast(rows.select("event_id", *art.features), art, "event_id")
    trees = read_trees(spark, f"{art.path}/model")
    top = explain(_model_ready(rows.dropDuplicates(["event_id"]), art, "event_id"), trees, art.model_features,
                  "event_id", long=False).select("event_id", "responsible_feature")
    recent = W.recent_threshold(current.select("event_id", "asset_id", "event_time", "prediction"), "prediction",
                                ["asset_id"], "event_time", "event_id", n=1000, k=1.5,
                                out="dynamic_threshold", rate_out="anomaly_rate_last_cache")
    return recent.join(fc.drop("dynamic_threshold"), "event_id").join(top, "event_id").select(
        "event_id", "asset_id", F.col("event_time").alias("timestamp"), F.col("prediction").alias("current_anomaly"),
        "future_anomaly_rate",
        maintenance_flag("future_anomaly_rate", "dynamic_threshold").alias("maintenance_flag"),
        "dynamic_threshold", "anomaly_rate_last_cache", "responsible_feature",
    )


def top_feature_stand_in(spark: SparkSession, root: str) -> DataFrame:
    """Top feature by signed value, with the 15 signal values standing in
    for attributions."""
    rows = LV.split_scorable(LV.align_live_features(TB.live_feed(spark, root)))[0].dropDuplicates(["event_id"])
    arr = F.array(*[F.col(c) for c in S.MODEL_SIGNALS])
    return rows.select("event_id", top_feature(arr, S.MODEL_SIGNALS).alias("responsible_feature"))


def alert_vs_failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Per asset: how the rolling monitor's flags line up with valid failure
    windows."""
    mon = rolling_monitor(spark, root).select("event_id", "asset_id", "timestamp", "maintenance_flag")
    mon = materialize(mon, "alert-monitor-rows")
    fw = valid_intervals(TB.failure_windows(spark, root).dropDuplicates(["window_id"]))
    windows = fw.select("window_id", "asset_id", "start_ts", "end_ts")
    inside = label_intervals(mon, windows, ["asset_id"], ts="timestamp", label="_inside")
    per_asset = inside.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.count_if(F.col("maintenance_flag") == 1).alias("flagged_rows"),
        F.count_if((F.col("maintenance_flag") == 1) & (F.col("_inside") == 1)).alias("flagged_in_window"),
    )
    hits = interval_join(mon, windows, ["asset_id"], "timestamp").groupBy("asset_id", "window_id").agg(
        F.max("maintenance_flag").alias("_any_flag")
    )
    per_window = hits.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count_if(F.col("_any_flag") == 1).alias("windows_flagged"),
    )
    return per_asset.join(per_window, "asset_id", "left").select(
        "asset_id", "scored_rows", "flagged_rows", "flagged_in_window",
        F.coalesce("windows", F.lit(0)).cast("long").alias("windows"),
        F.coalesce("windows_flagged", F.lit(0)).cast("long").alias("windows_flagged"),
    )


def monitor_lead_time(spark: SparkSession, root: str, lookback_hours: int = 24) -> DataFrame:
    """Per valid failure window: the first maintenance flag of the rolling
    monitor on the window's asset within ``lookback_hours`` before its start
    (``first_warning_at``), the lead in hours (NULL without a warning), and
    whether any flag fell inside the window. Windows whose asset has no
    monitor rows in the reach are reported with NULLs."""
    flags = rolling_monitor(spark, root).filter(F.col("maintenance_flag") == 1).select("asset_id", "timestamp")
    fw = valid_intervals(TB.failure_windows(spark, root).dropDuplicates(["window_id"]))
    reach = fw.select(
        "window_id", "asset_id", F.col("start_ts").alias("_start"), F.col("end_ts").alias("_end"),
        (F.col("start_ts") - F.expr(f"INTERVAL {int(lookback_hours)} HOURS")).alias("start_ts"),
        F.col("end_ts").alias("end_ts"),
    )
    hits = interval_join(flags, reach, ["asset_id"], "timestamp")
    per_window = hits.groupBy("window_id").agg(
        F.min(F.when(F.col("timestamp") <= F.col("_start"), F.col("timestamp"))).alias("first_warning_at"),
        F.max((F.col("timestamp") >= F.col("_start")).cast("int")).alias("_inside"),
    )
    return fw.select("window_id", "asset_id", "start_ts", "end_ts").join(per_window, "window_id", "left").select(
        "window_id", "asset_id", "start_ts", "end_ts", "first_warning_at",
        ((F.unix_micros("start_ts") - F.unix_micros("first_warning_at")) / F.lit(3.6e9)).alias("lead_hours"),
        F.coalesce(F.col("_inside") == 1, F.lit(False)).alias("flagged_in_window"),
    )


# ---------------------------------------------------------------- stand-in scores for the metrics

def stand_in_scores(spark: SparkSession, root: str) -> DataFrame:
    """Labelled history with a min-max oil-temperature score as the failure
    probability (the metric jobs' test input)."""
    lab = HP.labelled_history(spark, root).filter(F.col("Oil_temperature").isNotNull())
    lims = lab.agg(F.min("Oil_temperature").alias("m"), F.max("Oil_temperature").alias("M")).collect()[0]
    m, M = lims["m"], lims["M"]
    x = F.col("Oil_temperature")
    prob = F.lit(0.0) if (m is None or M == m) else (x - F.lit(m)) / F.lit(M - m)
    return lab.select(F.col("status").alias("label"), prob.alias("probability")).withColumn(
        "prediction", F.when(F.col("probability") > F.lit(0.5), 1).otherwise(0)
    )


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return MT.confusion_matrix(stand_in_scores(spark, root))


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    return MT.accuracy(stand_in_scores(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return MT.classification_report(stand_in_scores(spark, root))


def threshold_roc(spark: SparkSession, root: str) -> DataFrame:
    return MT.threshold_roc(stand_in_scores(spark, root))


def log_loss(spark: SparkSession, root: str) -> DataFrame:
    return MT.log_loss(stand_in_scores(spark, root))


# ---------------------------------------------------------------- result SQL (DuckDB)

_STAND_IN_SQL = (
    "WITH lab AS (" + HP.LABELLED_HISTORY_SQL + "), s AS (SELECT status AS label, Oil_temperature AS x "
    "FROM lab WHERE Oil_temperature IS NOT NULL), lim AS (SELECT min(x) AS m, max(x) AS mx FROM s), "
    "p AS (SELECT label, CASE WHEN lim.mx = lim.m THEN 0.0 ELSE (x - lim.m) / (lim.mx - lim.m) END AS probability "
    "FROM s, lim), sc AS (SELECT label, probability, CASE WHEN probability > 0.5 THEN 1 ELSE 0 END AS prediction FROM p)"
)

CONFUSION_MATRIX_SQL = (
    _STAND_IN_SQL + ", grid AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(label, prediction)) "
    "SELECT g.label, g.prediction, (SELECT count(*) FROM sc WHERE sc.label = g.label AND sc.prediction = g.prediction) "
    "AS \"rows\" FROM grid g"
)

ACCURACY_SQL = (
    _STAND_IN_SQL + " SELECT count(*) AS n, count(*) FILTER (WHERE label = prediction) AS correct, "
    "CASE WHEN count(*) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE label = prediction) AS DOUBLE) / count(*) END "
    "AS accuracy FROM sc"
)

CLASSIFICATION_REPORT_SQL = (
    _STAND_IN_SQL + ", c AS (SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, "
    "count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp, count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, "
    "count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn FROM sc), "
    "k AS (SELECT '1' AS label, tp AS t, fp AS f_p, fn AS f_n FROM c UNION ALL SELECT '0', tn, fn, fp FROM c), "
    "m AS (SELECT label, CASE WHEN t + f_p = 0 THEN 0.0 ELSE t / (t + f_p) END AS precision, "
    "CASE WHEN t + f_n = 0 THEN 0.0 ELSE t / (t + f_n) END AS recall, t + f_n AS support FROM k), "
    "m2 AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m) "
    "SELECT label, precision, recall, f1, support FROM m2 UNION ALL "
    "SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM m2 UNION ALL "
    "SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support), "
    "sum(f1 * support) / sum(support), sum(support) FROM m2"
)

THRESHOLD_ROC_SQL = (
    _STAND_IN_SQL + ", t AS (SELECT * FROM (VALUES (0.2), (0.4), (0.6), (0.8)) v(threshold)), "
    "c AS (SELECT t.threshold, count(*) FILTER (WHERE sc.label = 1 AND sc.probability > t.threshold) AS tp, "
    "count(*) FILTER (WHERE sc.label = 1 AND NOT sc.probability > t.threshold) AS fn, "
    "count(*) FILTER (WHERE sc.label = 0 AND sc.probability > t.threshold) AS fp, "
    "count(*) FILTER (WHERE sc.label = 0 AND NOT sc.probability > t.threshold) AS tn FROM t, sc GROUP BY t.threshold), "
    "r AS (SELECT CAST(threshold AS DOUBLE) AS threshold, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS tpr, "
    "CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS fpr FROM c) "
    "SELECT threshold, tpr, fpr, (1 + tpr - fpr) / 2 AS auc FROM r"
)

LOG_LOSS_SQL = (
    _STAND_IN_SQL + ", p2 AS (SELECT label, least(greatest(probability, 1e-7), 1 - 1e-7) AS p FROM sc) "
    "SELECT count(*) AS n, avg(-(label * ln(p) + (1 - label) * ln(1 - p))) AS log_loss FROM p2"
)

TOP_FEATURE_SQL = (
    "WITH l AS (SELECT *, " + HP.LIVE_TIME_EXPR + " AS t FROM live_feed), ok AS (SELECT DISTINCT event_id, ["
    + ", ".join(S.MODEL_SIGNALS) + "] AS v FROM l WHERE t IS NOT NULL AND "
    + " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in S.MODEL_SIGNALS)
    + ") SELECT event_id, ["
    + ", ".join(f"'{c}'" for c in S.MODEL_SIGNALS) + "][list_position(v, list_max(v))] AS responsible_feature FROM ok"
)
