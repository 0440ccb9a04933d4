"""Reports on the streaming jobs themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tachyard.sources.tables import read_table


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Per streaming job and asset, the rows dropped as too late.

    A micro-batch that ran again after a restart was reported again; its last
    report counts. Both steps aggregate before they shuffle."""
    report = F.struct("recorded_at", "report_id", "input_rows", "late_rows")
    last = (read_table(spark, root, "stream_progress").groupBy("job", "asset_id", "batch_id")
            .agg(F.max(report).alias("r")).select("job", "asset_id", "r.*"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return last.groupBy("job", "asset_id").agg(
        F.count("*").alias("batches"), total("input_rows"), total("late_rows"),
        F.max(F.when(F.col("late_rows") > 0, F.col("recorded_at"))).alias("last_late_at"))


LATE_ROWS_REPORT_SQL = """
    WITH last AS (SELECT * FROM (SELECT DISTINCT * FROM stream_progress) QUALIFY row_number() OVER (
        PARTITION BY job, batch_id, asset_id ORDER BY recorded_at DESC, report_id DESC) = 1)
    SELECT job, asset_id, count(*) AS batches, CAST(coalesce(sum(input_rows), 0) AS BIGINT) AS input_rows,
           CAST(coalesce(sum(late_rows), 0) AS BIGINT) AS late_rows,
           timezone('UTC', max(recorded_at) FILTER (WHERE late_rows > 0)) AS last_late_at
    FROM last GROUP BY job, asset_id
"""
