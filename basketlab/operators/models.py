"""Reorder classifiers behind one fixed preparation.

Fitting runs, in order: fill missing features with 0, undersample the
majority label (seeded, fitting only), fit min-max bounds on the sampled
rows and scale, then fit the model. The fitted result applies the same
fill and scaling to any rows and never drops a row when scoring.

Classifiers are MLlib estimators (logistic regression, gradient-boosted
trees, multilayer perceptron), the boosted stumps of
:mod:`basketlab.operators.adaboost`, or the deep trees of
:mod:`basketlab.operators.trees` (decision tree, random forest), which have
too many nodes for MLlib's models in the driver's memory.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from pyspark import StorageLevel
from pyspark.ml.classification import (
    GBTClassificationModel, GBTClassifier, LogisticRegression, LogisticRegressionModel,
    MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.operators.adaboost import BoostedStumps, fit_adaboost
from basketlab.operators.prep import apply_min_max, feature_columns, fill_missing, fit_min_max
from basketlab.operators.sampling import undersample
from basketlab.operators.trees import DeepTrees, fit_trees
from basketlab.sources.schemas import KEYS

#: Classifier names, in the order the comparisons report them.
CLASSIFIERS = ("logistic_regression", "decision_tree", "random_forest", "adaboost",
               "gradient_boosting")
NEURAL_NETWORK = "neural_network"

FIT_TASK_ROWS = 20_000
"""Training rows per task. Fits run hundreds of short jobs, which many small tasks would slow down."""

_MODEL_CLASSES = {
    "logistic_regression": LogisticRegressionModel,
    "gradient_boosting": GBTClassificationModel,
    "neural_network": MultilayerPerceptronClassificationModel,
}


def make_estimator(name: str, n_rows: int, n_features: int, seed: int,
                   params: dict[str, Any] | None = None):
    """An MLlib estimator with the project's settings for ``name``.

    - logistic_regression: L2, C = 1 (regParam = 1 / rows), 100 iterations.
    - gradient_boosting: 100 log-loss trees of depth 3, rate 0.1.
    - neural_network: hidden layers 30, 15, 5, two-class softmax output.
    """
    p = dict(params or {})
    common = {"featuresCol": "features", "labelCol": "label"}
    if name == "logistic_regression":
        c = p.pop("C", 1.0)
        return LogisticRegression(**common, maxIter=p.pop("maxIter", 100),
                                  regParam=1.0 / (c * max(n_rows, 1)), elasticNetParam=0.0,
                                  standardization=False, tol=1e-4, **p)
    if name == "gradient_boosting":
        return GBTClassifier(**common, maxIter=p.pop("maxIter", 100),
                             maxDepth=p.pop("maxDepth", 3), stepSize=p.pop("stepSize", 0.1),
                             lossType="logistic", seed=seed, **p)
    if name == NEURAL_NETWORK:
        hidden = p.pop("hidden", (30, 15, 5))
        return MultilayerPerceptronClassifier(**common, layers=[n_features, *hidden, 2],
                                              maxIter=p.pop("maxIter", 100), seed=seed, **p)
    raise ValueError(f"unknown classifier {name!r}")


#: One Gini tree, and 100 bootstrapped ones with sqrt(d) features per split, all 30 levels deep.
DEEP_TREES = {"decision_tree": {"numTrees": 1, "maxDepth": 30}, "random_forest": {"numTrees": 100, "maxDepth": 30}}


@dataclass
class ReorderClassifier:
    """A fitted classifier with its feature list, fill and scaling."""

    name: str
    features: list[str]
    bounds: dict[str, tuple[float, float]]
    model: Any

    def prepare(self, df: DataFrame) -> DataFrame:
        return apply_min_max(fill_missing(df, self.features), self.bounds)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` of label 1 and ``predict``; keeps every row."""
        ready = self.prepare(df)
        if isinstance(self.model, (BoostedStumps, DeepTrees)):
            return self.model.transform(ready)
        assembled = VectorAssembler(inputCols=self.features, outputCol="_features"
                                    ).transform(ready)
        scored = self.model.setFeaturesCol("_features").setPredictionCol("_prediction") \
            .setProbabilityCol("_probability").setRawPredictionCol("_raw").transform(assembled)
        prob = vector_to_array("_probability").getItem(1)
        return (scored.withColumn("probability", prob)
                .withColumn("predict", (F.col("probability") > 0.5).cast("int"))
                .drop("_features", "_prediction", "_probability", "_raw"))

    def score(self, df: DataFrame) -> DataFrame:
        """Keys, label, probability and predict of every row of ``df``."""
        return self.transform(df).select(*KEYS, F.col("label").cast("int").alias("label"),
                                         "probability", "predict")

    def save(self, spark: SparkSession, path: str) -> str:
        """Write the metadata (and the MLlib model) under a new folder ``path``."""
        meta = {"name": self.name, "features": self.features,
                "bounds": {k: list(v) for k, v in self.bounds.items()}}
        if isinstance(self.model, BoostedStumps):
            meta["stumps"] = self.model.to_json()
        else:
            if isinstance(self.model, DeepTrees):
                meta["trees"] = self.model.to_json()
            self.model.save(f"{path}/model")
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1) \
            .write.mode("errorifexists").text(f"{path}/metadata")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ReorderClassifier":
        meta = json.loads(spark.read.text(f"{path}/metadata").first().value)
        bounds = {k: tuple(v) for k, v in meta["bounds"].items()}
        if "stumps" in meta:
            model = BoostedStumps.from_json(meta["stumps"])
        elif "trees" in meta:
            model = DeepTrees.load(spark, meta["trees"], f"{path}/model")
        else:
            model = _MODEL_CLASSES[meta["name"]].load(f"{path}/model")
        return cls(meta["name"], meta["features"], bounds, model)


def fit_reorder_classifier(df: DataFrame, classifier: str = "adaboost",
                           features: list[str] | None = None, seed: int = 42,
                           params: dict[str, Any] | None = None, balanced: bool = False) -> ReorderClassifier:
    """Fit ``classifier`` behind fill, undersample and min-max scaling.

    ``balanced`` says that ``df`` was undersampled before, for several fits on the same rows.
    """
    features = features or feature_columns(df)
    filled = fill_missing(df, features)
    # Drawn once, for the bounds and for the fit.
    sampled = (filled if balanced else undersample(filled, seed=seed)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bounds = fit_min_max(sampled, features)
        return fit_prepared(apply_min_max(sampled, bounds), bounds, classifier, features, seed, params)
    finally:
        sampled.unpersist()


def fit_prepared(scaled: DataFrame, bounds: dict[str, tuple[float, float]], classifier: str,
                 features: list[str], seed: int = 42,
                 params: dict[str, Any] | None = None) -> ReorderClassifier:
    """Fit ``classifier`` on rows that are filled, undersampled and scaled by ``bounds``."""
    params = dict(params or {})
    scaled = scaled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if classifier == "adaboost":
            model = fit_adaboost(scaled, features, n_estimators=params.get("n_estimators", 50),
                                 learning_rate=params.get("learning_rate", 1.0))
        elif classifier in DEEP_TREES:
            setting = DEEP_TREES[classifier] | params
            model = fit_trees(scaled, features, setting["numTrees"], setting["maxDepth"],
                              classifier == "random_forest", seed)
        else:
            n_rows = scaled.count()
            est = make_estimator(classifier, n_rows, len(features), seed, params)
            assembled = VectorAssembler(inputCols=features, outputCol="features").transform(
                scaled).select("features", F.col("label").cast("double").alias("label"))
            assembled = assembled.repartition(1 + n_rows // FIT_TASK_ROWS)
            model = est.fit(assembled)
    finally:
        scaled.unpersist()
    return ReorderClassifier(classifier, features, bounds, model)
