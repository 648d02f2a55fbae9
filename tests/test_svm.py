"""Scores of the kernel SVM are as sure as its hits on unseen rows allow."""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from propensity.operators.svm import KernelSVM, KernelSVMModel, fourier_features


def _rows(spark, n, seed):
    """Invented rows whose label follows the first two features in seven of ten cases."""
    draw = np.random.default_rng(seed)
    x = draw.normal(size=(n, 6))
    label = np.where(draw.random(n) < 0.7, x[:, 0] * x[:, 1] > 0, x[:, 0] * x[:, 1] <= 0).astype(float)
    return spark.createDataFrame([(*map(float, r), float(y)) for r, y in zip(x, label)],
                                 ", ".join(f"x{i} double" for i in range(6)) + ", label double").coalesce(1)


def _log_loss(model, rows):
    p = F.greatest(F.least("score", F.lit(1 - 1e-9)), F.lit(1e-9))
    return model.transform(rows).agg(F.avg(-F.when(F.col("label") == 1, F.log(p)).otherwise(F.log(1 - p)))).first()[0]


def test_held_out_margins_give_better_scores_on_unseen_rows(spark):
    train, unseen = _rows(spark, 600, 1), _rows(spark, 1500, 2)
    cols = [f"x{i}" for i in range(6)]
    model = KernelSVM(cols, C=10.0, components=200).fit(train)
    own = model.svc.transform(fourier_features(train, cols, model.W, model.b)).select(
        "label", array_to_vector(F.array(vector_to_array("rawPrediction")[1])).alias("m"))
    sure = KernelSVMModel(cols, model.W, model.b, model.svc, LogisticRegression(featuresCol="m").fit(own))
    assert _log_loss(model, unseen) < _log_loss(sure, unseen) - 0.01


def test_a_class_of_one_row_can_be_fitted(spark):
    rows = spark.createDataFrame([(float(i), 1.0 if i == 3 else 0.0) for i in range(12)], "x double, label double").coalesce(1)
    assert KernelSVM(["x"], components=20).fit(rows).transform(rows).where("score between 0 and 1").count() == 12
