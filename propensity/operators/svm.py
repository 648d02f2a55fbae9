"""Gaussian-kernel SVM approximated with random Fourier features.

exp(-g * |x - x'|^2) ~ z(x) . z(x') with z(x) = sqrt(2/D) cos(W x + b),
W ~ N(0, 2g), b ~ U(0, 2 pi) (Rahimi and Recht, 2007). A linear soft-margin
SVM on z (MLlib LinearSVC, objective 1/2|w|^2 + C sum hinge via
regParam = 1/(C n)) then approximates the kernel machine, and a one-feature
logistic regression on the margins (Platt scaling) turns margins into
probabilities. It learns from margins of rows that the machine giving them wasn't
fitted on: margins of fitted rows are too wide, and scores would be too sure. The feature map is a vectorised pandas UDF (one matrix
product per Arrow batch); W and b are D x d numbers fixed by the seed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LinearSVCModel, LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def kernel_gamma(train: DataFrame, cols: list[str]) -> float:
    """1 / (d * v), v the population variance of all training values together."""
    d = len(cols)
    row = train.agg(F.count(F.lit(1)).alias("n"),
                    sum(F.sum(F.col(c)) for c in cols).alias("s"),
                    sum(F.sum(F.col(c) * F.col(c)) for c in cols).alias("ss")).first()
    m = row.n * d
    v = row.ss / m - (row.s / m) ** 2
    return 1.0 / (d * v) if v > 0 else 1.0


def fourier_weights(d: int, components: int, gamma: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    W = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(components, d))
    b = rng.uniform(0.0, 2.0 * np.pi, size=components)
    return W, b


def fourier_features(df: DataFrame, cols: list[str], W: np.ndarray, b: np.ndarray, out: str = "rff") -> DataFrame:
    scale = np.sqrt(2.0 / W.shape[0])

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def rff(x: pd.DataFrame) -> pd.Series:
        z = scale * np.cos(x.to_numpy(dtype=np.float64) @ W.T + b)
        return pd.Series(list(z))

    return df.withColumn(out, array_to_vector(rff(F.struct(*[F.col(c) for c in cols]))))


#: Parts of the training rows whose margins come from a machine fitted on the other parts.
CALIBRATION_FOLDS = 3


class KernelSVM:
    """fit(train) -> KernelSVMModel; train has label and the feature columns."""

    def __init__(self, cols: list[str], C: float = 1.0, components: int = 400, seed: int = 42, max_iter: int = 100):
        self.cols, self.C, self.components, self.seed, self.max_iter = cols, C, components, seed, max_iter

    def fit(self, train: DataFrame) -> "KernelSVMModel":
        n = train.count()
        gamma = kernel_gamma(train, self.cols)
        W, b = fourier_weights(len(self.cols), self.components, gamma, self.seed)
        # rows with equal features share a part, so that none is judged by its copy
        part = F.pmod(F.xxhash64(*self.cols), F.lit(CALIBRATION_FOLDS))
        z = fourier_features(train, self.cols, W, b).withColumn("part", part).cache()
        svc = self._linear(z, n)
        sizes = {(r.part, r.label): r["count"] for r in z.groupBy("part", "label").count().collect()}
        parts, labels = {part for part, _ in sizes}, {label for _, label in sizes}
        if all(sum((part, label) in sizes for part in parts) > 1 for label in labels):
            others = {part: sum(count for (p, _), count in sizes.items() if p != part) for part in parts}
            with ThreadPoolExecutor(CALIBRATION_FOLDS) as pool:
                fits = pool.map(lambda part: self._linear(z.where(F.col("part") != part), others[part]), sorted(parts))
                judged = [fit.transform(z.where(F.col("part") == part)) for part, fit in zip(sorted(parts), fits)]
        else:
            judged = [svc.transform(z)]  # too few rows of a class to hold any out
        margins = reduce(DataFrame.unionByName, judged).select(
            "label", array_to_vector(F.array(vector_to_array("rawPrediction")[1])).alias("m"))
        platt = LogisticRegression(featuresCol="m", labelCol="label", regParam=0.0, maxIter=100).fit(margins)
        z.unpersist()
        return KernelSVMModel(self.cols, W, b, svc, platt)

    def _linear(self, z: DataFrame, n: int) -> LinearSVCModel:
        return LinearSVC(featuresCol="rff", labelCol="label", regParam=1.0 / (self.C * n),
                         standardization=False, maxIter=self.max_iter, tol=1e-6).fit(z)


class KernelSVMModel:
    def __init__(self, cols, W, b, svc: LinearSVCModel, platt: LogisticRegressionModel):
        self.cols, self.W, self.b, self.svc, self.platt = cols, W, b, svc, platt

    def transform(self, df: DataFrame) -> DataFrame:
        """Append score (calibrated probability) and prediction (margin sign)."""
        z = fourier_features(df, self.cols, self.W, self.b)
        m = vector_to_array(F.col("rawPrediction"))[1]
        a = float(self.platt.coefficients[0])
        c = float(self.platt.intercept)
        out = self.svc.transform(z).withColumns({
            "score": F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(a) * m + F.lit(c)))),
            "prediction": (m > 0).cast("int"),
        })
        return out.drop("rff", "rawPrediction")

    def save(self, spark, path: str) -> None:
        self.svc.save(f"{path}/svc")
        self.platt.save(f"{path}/platt")
        rows = [(i, [float(x) for x in self.W[i]], float(self.b[i])) for i in range(len(self.b))]
        spark.createDataFrame(rows, "i int, w array<double>, b double").coalesce(1).write.parquet(f"{path}/rff")

    @staticmethod
    def load(spark, path: str, cols: list[str]) -> "KernelSVMModel":
        rows = sorted(spark.read.parquet(f"{path}/rff").collect(), key=lambda r: r.i)
        W = np.array([r.w for r in rows])
        b = np.array([r.b for r in rows])
        return KernelSVMModel(cols, W, b, LinearSVCModel.load(f"{path}/svc"),
                              LogisticRegressionModel.load(f"{path}/platt"))

