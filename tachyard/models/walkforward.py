"""Evaluate a classifier as it is used: train on the past, predict what comes next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tachyard.models import training as TR
from tachyard.operators import metrics as MT
from tachyard.operators.materialize import materialize
from tachyard.operators.sampling import undersample

RESULT = "n_train long, n_test long, failures long, accuracy double, failure_precision double, failure_recall double"


def walk_forward(rows: DataFrame, period: str, kind: str, origin_micros: int | None, id_cols: list[str],
                 label: str = "status", seed: int = 42) -> DataFrame:
    """One row per ``period`` (a column of ``rows``): a new model is fitted to earlier
    periods only, on all their failures and as many normal rows drawn at random, and
    tested on every row of the period. Periods without earlier failures, or with fewer
    earlier normal rows than failures, are left out."""
    rows = materialize(rows, "walk-forward")
    sizes = rows.groupBy(period).agg(F.count_if(F.col(label) == 1).alias("failures"), F.count("*").alias("rows")).orderBy(period)
    tested, failures, normal = [], 0, 0
    for p in sizes.collect():
        if 0 < failures <= normal:
            train = materialize(undersample(rows.filter(F.col(period) < F.lit(p[period])), label, id_cols, seed), "walk-forward-train")
            model = TR.fit_model(train, kind, origin_micros, label, seed)
            tested.append(TR.score(rows.filter(F.col(period) == F.lit(p[period])), model, keep=[period, label]).withColumns({
                "n_train": F.lit(2 * failures).cast("long"), "n_test": F.lit(p["rows"]).cast("long"),
                "failures": F.lit(p["failures"]).cast("long")}))
        failures += p["failures"]
        normal += p["rows"] - p["failures"]
    if not tested:
        return rows.sparkSession.createDataFrame([], f"{period} {rows.schema[period].dataType.simpleString()}, {RESULT}")
    scored = tested[0]
    for more in tested[1:]:
        scored = scored.unionByName(more)
    return MT.binary_summary(scored, label, groups=[period, "n_train", "n_test", "failures"])
