"""Fit, evaluate and score the failure classifiers with MLlib.

Six model kinds share one input layout: the 16 model features (time in
days since the history's earliest sample, then the 15 signals) and a 0/1
``status``. Each kind fixes its scaling and input transform:

============== ============================ ===================================
kind           features and scaling         estimator
============== ============================ ===================================
logistic       15 signals, standard scaler  LogisticRegression (L2, C = 1)
gaussian_nb    16 features, unscaled        NaiveBayes (gaussian)
multinomial_nb 16 features, min-max, >= 0   NaiveBayes (multinomial)
bernoulli_nb   16 features, ``x > 0``       NaiveBayes (bernoulli)
boosted_trees  16 features, min-max         GBTClassifier (100 trees, depth 6)
mlp            16 features, min-max         MultilayerPerceptron 16-64-32-2
============== ============================ ===================================

Scaling and transforms are column expressions; the fitted scaler is stored
with the model so scoring reproduces training exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tachyard import schemas as S
from tachyard.functions.scalar import classify
from tachyard.models.artifact import Artifact
from tachyard.models.leafmasks import LeafMasks
from tachyard.models.scalers import fit_minmax, fit_standard, scaled_column
from tachyard.models.treeshap import read_trees

MODEL_KINDS = ["logistic", "gaussian_nb", "multinomial_nb", "bernoulli_nb", "boosted_trees", "mlp"]

FEATURES_VEC = "_features"
ROWS_PER_PARTITION = 200_000
LEAST_ROWS_PER_PARTITION = 20_000


def fit_partitions(rows: int, cores: int) -> int:
    """How many partitions an estimator that scans its rows again and again gets: as
    many for each core, unless they would be too small to be worth a task."""
    return max(1, min(-(-rows // LEAST_ROWS_PER_PARTITION), -(-rows // (ROWS_PER_PARTITION * cores)) * cores))


def model_features(kind: str) -> list[str]:
    return list(S.MODEL_SIGNALS) if kind == "logistic" else list(S.MODEL_FEATURES)


def _transform_of(kind: str) -> str:
    return {"multinomial_nb": "clip_low", "bernoulli_nb": "binarize"}.get(kind, "none")


def prepared_columns(features: list[str], scaler: dict | None, transform: str):
    cols = []
    for c in features:
        if transform == "binarize":
            cols.append(F.when(F.col(c).cast("double") > F.lit(0.0), F.lit(1.0)).otherwise(F.lit(0.0)).alias(c))
        else:
            cols.append(scaled_column(scaler, c, clip_low=(transform == "clip_low")).alias(c))
    return cols


def _prepared(df: DataFrame, art_features: list[str], scaler: dict | None, transform: str,
              keep: list[str]) -> DataFrame:
    """Scaled/transformed features; one missing from the input is an error."""
    missing = [c for c in art_features if c not in df.columns]
    if missing:
        raise ValueError(f"missing feature columns: {missing}")
    return df.select(*keep, *prepared_columns(art_features, scaler, transform))


def assemble(df: DataFrame, art_features: list[str], scaler: dict | None, transform: str,
             keep: list[str]) -> DataFrame:
    """Scaled/transformed features as one vector column."""
    staged = _prepared(df, art_features, scaler, transform, keep)
    return VectorAssembler(inputCols=art_features, outputCol=FEATURES_VEC, handleInvalid="error").transform(staged)


def fit_model(train: DataFrame, kind: str, origin_micros: int | None, label: str = "status",
              seed: int = 42, validation: DataFrame | None = None) -> Artifact:
    """Fit one model kind on the training rows (features and ``label``)."""
    feats = model_features(kind)
    transform = _transform_of(kind)
    if kind == "logistic":
        scaler = fit_standard(train, feats)
    elif kind in ("multinomial_nb", "boosted_trees", "mlp"):
        scaler = fit_minmax(train, feats)
    else:
        scaler = None
    data = assemble(train, feats, scaler, transform, keep=[F.col(label).cast("double").alias("label")])
    # Iterative estimators scan their input once per iteration: size the
    # partitions to the data and the cores, and keep the assembled vectors cached
    # for the duration of the fit.
    n = train.count()
    data = data.repartition(fit_partitions(n, train.sparkSession.sparkContext.defaultParallelism)).persist()
    data.count()
    info: dict = {}
    if kind == "logistic":
        est = LogisticRegression(featuresCol=FEATURES_VEC, labelCol="label", regParam=1.0 / max(n, 1),
                                 elasticNetParam=0.0, standardization=False, maxIter=100, tol=1e-4)
    elif kind == "gaussian_nb":
        est = NaiveBayes(featuresCol=FEATURES_VEC, labelCol="label", modelType="gaussian")
    elif kind == "multinomial_nb":
        est = NaiveBayes(featuresCol=FEATURES_VEC, labelCol="label", modelType="multinomial", smoothing=1.0)
    elif kind == "bernoulli_nb":
        est = NaiveBayes(featuresCol=FEATURES_VEC, labelCol="label", modelType="bernoulli", smoothing=1.0)
    elif kind == "boosted_trees":
        est = GBTClassifier(featuresCol=FEATURES_VEC, labelCol="label", maxIter=100, maxDepth=6, stepSize=0.1,
                            seed=seed, lossType="logistic")
    elif kind == "mlp":
        est = MultilayerPerceptronClassifier(featuresCol=FEATURES_VEC, labelCol="label", layers=[len(feats), 64, 32, 2],
                                             maxIter=200, seed=seed, blockSize=32)
    else:
        raise ValueError(f"unknown model kind {kind}")
    try:
        model = est.fit(data)
    finally:
        data.unpersist()
    if kind == "logistic":
        info["coefficients"] = [float(x) for x in model.coefficients]
        info["intercept"] = float(model.intercept)
        info["iterations"] = int(model.summary.totalIterations)
    art = Artifact(name=kind, model=model, features=list(S.MODEL_FEATURES), model_features=feats, scaler=scaler,
                   transform=transform, origin_micros=origin_micros, info=info)
    if validation is not None:
        scored = score(validation, art, keep=[label])
        info["validation_accuracy"] = scored.agg(F.avg((F.col("prediction") == F.col(label)).cast("double"))).collect()[0][0]
    return art


def score(df: DataFrame, art: Artifact, keep: list[str] | None = None, threshold: float = 0.5) -> DataFrame:
    """``keep`` columns, failure ``probability`` and 0/1 ``prediction``
    (probability strictly above the threshold)."""
    keep = keep or []
    data = assemble(df, art.model_features, art.scaler, art.transform, keep=keep)
    out = art.model.transform(data)
    prob = vector_to_array(F.col("probability"))[1]
    return out.select(*keep, prob.alias("probability")).withColumn("prediction", classify("probability", threshold))


def _leaf_masks(df: DataFrame, art: Artifact) -> LeafMasks | None:
    """The trees of a saved boosted model, in the form that classes many rows quickly."""
    if art.masks is None and art.name == "boosted_trees" and art.path:
        art.masks = LeafMasks.of(read_trees(df.sparkSession, f"{art.path}/model"))
    return art.masks


def predict_class(df: DataFrame, art: Artifact, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns and the 0/1 ``prediction`` only, which matters when many
    copies of each reading are scored. The probability is not computed: for boosted
    trees it is above 0.5 where the margin is above 0. A saved boosted model's margins
    come from leaf masks, some ten times as fast as MLlib's walk down each tree."""
    keep = keep or []
    masks = _leaf_masks(df, art)
    if masks is None:
        data = assemble(df, art.model_features, art.scaler, art.transform, keep=keep)
        model = art.model.copy()
        model.setRawPredictionCol("")
        model.setProbabilityCol("")
        return model.transform(data).select(*keep, F.col("prediction").cast("int").alias("prediction"))

    kept = len(keep)

    def classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [c.to_numpy(zero_copy_only=False) for c in batch.columns[kept:]]
            if any(np.isnan(x).any() for x in features):
                raise ValueError("a feature has no value")
            yield pa.RecordBatch.from_arrays([*batch.columns[:kept], pa.array((masks.margins(features) > 0).astype(np.int32))],
                                             [*batch.schema.names[:kept], "prediction"])

    data = _prepared(df, art.model_features, art.scaler, art.transform, keep)
    return data.mapInArrow(classes, T.StructType([*data.schema.fields[:kept], T.StructField("prediction", T.IntegerType())]))
