"""The candidate classifiers behind one interface.

``learner(name, cols, params).fit(train)`` returns a ``Fitted`` whose
``transform(df)`` appends ``score`` (probability of label 1, null when the
model has none) and ``prediction`` (0/1). Training data is a DataFrame with
``label`` and one double column per feature; MLlib models assemble the
vector themselves. Fitted models can be saved and loaded for later scoring.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    NaiveBayes,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.operators.boosting import BoostedModel, Boosting
from propensity.operators.forest import Forest, ForestModel
from propensity.operators.knn import knn_scores
from propensity.operators.svm import KernelSVM, KernelSVMModel

MODELS = [
    "logistic_regression", "decision_tree", "random_forest", "gradient_boosting",
    "deep_boosting", "kernel_svm", "gaussian_nb", "knn_classifier",
]
BOOSTED_MODELS = {"gradient_boosting", "deep_boosting"}
TREE_MODELS = {"decision_tree", "random_forest", *BOOSTED_MODELS}
SEED = 42
# Unlimited depth is capped at MLlib's maximum.
MAX_DEPTH = 30

# Labelled rows that a tree model is fitted on, about. A tree grown without a depth
# limit gains nodes with its rows, and all nodes are held by the driver. Of a larger
# training set, the rows whose hashed id falls in the matching share are used.
MAX_TREE_ROWS = 2_000_000

# Default settings of each candidate.
DEFAULTS = {
    "logistic_regression": {"C": 1.0, "maxIter": 1000},
    "decision_tree": {"maxDepth": MAX_DEPTH},
    "random_forest": {"numTrees": 100, "maxDepth": MAX_DEPTH, "minInstancesPerNode": 1},
    "gradient_boosting": {"maxIter": 100, "maxDepth": 3, "stepSize": 0.1, "minInstancesPerNode": 1},
    "deep_boosting": {"maxIter": 100, "maxDepth": 6, "stepSize": 0.3, "subsamplingRate": 1.0},
    "kernel_svm": {"C": 1.0},
    "gaussian_nb": {},
    "knn_classifier": {"k": 5},
}


def _mllib(name: str, p: dict, n_train: int):
    common = {"featuresCol": "features", "labelCol": "label"}
    if name == "logistic_regression":
        # sum of log losses + 1/2 |w|^2 / C  ==  MLlib's mean loss + regParam/2 |w|^2
        return LogisticRegression(regParam=1.0 / (p["C"] * n_train), elasticNetParam=0.0,
                                  standardization=False, maxIter=int(p["maxIter"]), tol=1e-12, **common)
    # A threshold between any two values that occur: features are flags, calendar
    # parts, ages and per-state statistics, each with fewer distinct values.
    common_trees = {"maxBins": 256, **common}
    # Deep trees: keep node ids with the data instead of shipping trees to the
    # executors each level, and let more nodes split per pass over the data.
    deep = {"cacheNodeIds": True, "maxMemoryInMB": 1024, "checkpointInterval": 10}
    if name == "decision_tree":
        return DecisionTreeClassifier(maxDepth=int(p["maxDepth"]), impurity="gini", seed=SEED, **deep, **common_trees)
    if name in ("gradient_boosting", "deep_boosting"):
        return GBTClassifier(maxIter=int(p["maxIter"]), maxDepth=int(p["maxDepth"]), stepSize=float(p["stepSize"]),
                             minInstancesPerNode=int(p.get("minInstancesPerNode", 1)),
                             subsamplingRate=float(p.get("subsamplingRate", 1.0)), lossType="logistic",
                             seed=SEED, **common_trees)
    if name == "gaussian_nb":
        return NaiveBayes(modelType="gaussian", **common)
    raise KeyError(name)


class Fitted:
    """A fitted candidate: ``transform`` appends score and prediction."""

    def __init__(self, name: str, cols: list[str], params: dict, model=None, train: DataFrame | None = None):
        self.name, self.cols, self.params, self.model, self.train = name, cols, params, model, train

    def transform(self, df: DataFrame) -> DataFrame:
        if self.name == "knn_classifier":
            s = knn_scores(self.train, df, self.cols, k=int(self.params.get("k", 5)))
            return df.join(s, "teacher_id", "left")
        if self.name in ("kernel_svm", "random_forest") or isinstance(self.model, BoostedModel):
            return self.model.transform(df)
        out = self.model.transform(df)
        score = vector_to_array(F.col("probability"))[1]
        return out.withColumns({"score": score, "prediction": (score > 0.5).cast("int")}).drop(
            "features", "rawPrediction", "probability")

    def importances(self) -> list[float] | None:
        if self.name not in TREE_MODELS:
            return None
        if self.name == "random_forest":
            return self.model.importances()
        return [float(x) for x in self.model.stages[-1].featureImportances.toArray()]

    def coefficients(self) -> tuple[float, list[float]] | None:
        if self.name != "logistic_regression":
            return None
        m = self.model.stages[-1]
        return float(m.intercept), [float(x) for x in m.coefficients.toArray()]

    # -- persistence -------------------------------------------------------
    def save(self, spark: SparkSession, path: str) -> None:
        meta = {"name": self.name, "cols": self.cols, "params": self.params}
        if self.name == "knn_classifier":
            self.train.write.parquet(f"{path}/train")
        elif self.name in ("kernel_svm", "random_forest"):
            self.model.save(spark, f"{path}/model")
        else:
            self.model.save(f"{path}/model")
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.parquet(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Fitted":
        meta = json.loads(spark.read.parquet(f"{path}/meta").first().meta)
        name, cols, params = meta["name"], meta["cols"], meta["params"]
        if name == "knn_classifier":
            return Fitted(name, cols, params, train=spark.read.parquet(f"{path}/train"))
        if name == "kernel_svm":
            return Fitted(name, cols, params, model=KernelSVMModel.load(spark, f"{path}/model", cols))
        if name == "random_forest":
            return Fitted(name, cols, params, model=ForestModel.load(spark, f"{path}/model"))
        return Fitted(name, cols, params, model=PipelineModel.load(f"{path}/model"))


class Learner:
    """An unfitted candidate with its settings.

    ``max_tree_rows`` bounds the labelled rows of tree models; the others use all.
    """

    def __init__(self, name: str, cols: list[str], params: dict | None = None, max_tree_rows: int = MAX_TREE_ROWS):
        self.name, self.cols, self.max_tree_rows = name, cols, max_tree_rows
        self.params = {**DEFAULTS[name], **(params or {})}

    def fit(self, train: DataFrame, n_train: int | None = None) -> Fitted:
        train = train.select("teacher_id", "label", *self.cols)
        if self.name == "knn_classifier":
            return Fitted(self.name, self.cols, self.params, train=train)
        if self.name == "kernel_svm":
            return Fitted(self.name, self.cols, self.params,
                          model=KernelSVM(self.cols, C=float(self.params["C"]), seed=SEED).fit(train))
        n = n_train if n_train is not None else train.count()
        if self.name in TREE_MODELS and n > self.max_tree_rows:
            train = train.where(F.pmod(F.xxhash64("teacher_id", F.lit(SEED)), F.lit(n)) < self.max_tree_rows)
        if self.name == "random_forest":
            p = self.params
            forest = Forest(self.cols, trees=int(p["numTrees"]), max_depth=int(p["maxDepth"]),
                            min_rows=int(p["minInstancesPerNode"]), seed=SEED)
            return Fitted(self.name, self.cols, p, model=forest.fit(train))
        pipe = Pipeline(stages=[VectorAssembler(inputCols=self.cols, outputCol="features"),
                                _mllib(self.name, self.params, n)])
        return Fitted(self.name, self.cols, self.params, model=pipe.fit(train))

    def fit_folds(self, train: DataFrame, folds: int) -> list[Fitted]:
        """Boosted models of all rows outside each fold, fitted together; ``train`` has a column fold."""
        p, outside = self.params, train.count() * (folds - 1) // folds
        if outside > self.max_tree_rows:
            train = train.where(F.pmod(F.xxhash64("teacher_id", F.lit(SEED)), F.lit(outside)) < self.max_tree_rows)
        boosting = Boosting(self.cols, rounds=int(p["maxIter"]), depth=int(p["maxDepth"]), rate=float(p["stepSize"]),
                            min_rows=int(p.get("minInstancesPerNode", 1)), sampled=float(p.get("subsamplingRate", 1.0)), seed=SEED)
        return [Fitted(self.name, self.cols, p, model=model) for model in boosting.fit_folds(train, folds)]


def learner(name: str, cols: list[str], params: dict | None = None, max_tree_rows: int = MAX_TREE_ROWS) -> Learner:
    return Learner(name, cols, params, max_tree_rows)
