"""A fitted failure classifier as one storable artifact.

Layout under the artifact folder: ``model/`` is the MLlib model as MLlib
saves it; ``meta/`` is a one-line JSON text holding the model kind, the
feature order, the scaler and its parameters, the input transform, the time
origin and training figures. Both are written and read through Spark, so
the folder can live on any file system the cluster uses.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    NaiveBayesModel,
)
from pyspark.sql import SparkSession

from tachyard.models.leafmasks import LeafMasks

MODEL_CLASSES = {
    "LogisticRegressionModel": LogisticRegressionModel,
    "NaiveBayesModel": NaiveBayesModel,
    "GBTClassificationModel": GBTClassificationModel,
    "MultilayerPerceptronClassificationModel": MultilayerPerceptronClassificationModel,
}


@dataclass
class Artifact:
    name: str
    model: object
    features: list[str]
    model_features: list[str]
    scaler: dict | None
    transform: str  # "none", "clip_low" or "binarize"
    origin_micros: int | None
    info: dict = field(default_factory=dict)
    path: str | None = None
    masks: LeafMasks | None = None  # made from the saved model when first needed

    def meta(self) -> dict:
        return {
            "name": self.name,
            "model_class": type(self.model).__name__,
            "features": self.features,
            "model_features": self.model_features,
            "scaler": self.scaler,
            "transform": self.transform,
            "origin_micros": self.origin_micros,
            "info": self.info,
        }


def save_artifact(spark: SparkSession, art: Artifact, path: str) -> None:
    art.model.write().overwrite().save(f"{path}/model")
    art.path, art.masks = path, None
    text = json.dumps(art.meta(), default=str)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")


def load_artifact(spark: SparkSession, path: str) -> Artifact:
    text = spark.read.text(f"{path}/meta").collect()[0]["value"]
    meta = json.loads(text)
    cls = MODEL_CLASSES[meta["model_class"]]
    model = cls.load(f"{path}/model")
    return Artifact(
        name=meta["name"],
        model=model,
        features=meta["features"],
        model_features=meta["model_features"],
        scaler=meta["scaler"],
        transform=meta["transform"],
        origin_micros=meta.get("origin_micros"),
        info=meta.get("info", {}),
        path=path,
    )
