"""Spark session settings and the shared work folder.

Intermediate tables, model artifacts and streaming checkpoints go under the
folder the cluster names in ``spark.checkpoint.dir``; on a cluster that
folder must be shared storage. Only a ``local[...]`` session may fall back to
a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tachyard",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on (UTC
    session time zone, AQE with skew-join splitting)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, intermediate tables and artifacts.

    Read from the session (``spark.checkpoint.dir`` or the SparkContext
    checkpoint folder). A local session without one gets a fresh private
    folder; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if d:
        # The configured folder itself, not the per-application subfolder
        # SparkContext creates inside it, so saved artifacts outlive the run.
        return d.rstrip("/")
    d = sc.getCheckpointDir()
    if not d:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tachyard-"))
        d = sc.getCheckpointDir()
    return d.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A path under the work folder; ``unique`` adds a fresh run id."""
    segs = [work_dir(spark), "tachyard"] + list(parts)
    if unique:
        segs.append(uuid.uuid4().hex)
    return "/".join(s.strip("/") if i else s for i, s in enumerate(segs))


def local_path(path: str) -> str | None:
    """The local file path behind a ``file:`` URI or bare path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)
