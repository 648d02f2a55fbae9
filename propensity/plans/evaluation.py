"""Metric jobs over a stand-in scored table built from the feature table.

The stand-in makes the metric code checkable on any input without training:
label = engaged, prediction = profile_complete and score = state_rate (a
score with many ties). The same operators score the trained models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.operators import metrics as MX
from propensity.plans.features import features


def stand_in_scores(feat: DataFrame) -> DataFrame:
    return feat.select("teacher_id", F.col("engaged").alias("label"),
                       F.col("profile_complete").alias("prediction"), F.col("state_rate").alias("score"))


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return stand_in_scores(features(spark, root, ["teacher_id", "engaged", "profile_complete", "state_rate"]))


def classification_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the engaged class."""
    return MX.classification_metrics(_scores(spark, root))


def confusion_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows by actual and predicted class, all four cells."""
    return MX.confusion_matrix(_scores(spark, root))


def confusion_normalised_job(spark: SparkSession, root: str) -> DataFrame:
    """Confusion cells as shares of their actual class."""
    return MX.confusion_matrix(_scores(spark, root), normalise=True)


def roc_auc_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC area, ties counting half."""
    return MX.roc_auc(_scores(spark, root))


def roc_curve_job(spark: SparkSession, root: str) -> DataFrame:
    """ROC points with collinear points dropped."""
    return MX.roc_curve(_scores(spark, root))


def approx_roc_auc_job(spark: SparkSession, root: str) -> DataFrame:
    """ROC area from score histograms."""
    return MX.approx_roc_auc(_scores(spark, root))


CLASSIFICATION_METRICS_SQL_BODY = """
SELECT count(*) AS n,
  (count(*) FILTER (WHERE label = prediction)) / count(*) AS accuracy,
  coalesce((count(*) FILTER (WHERE label = 1 AND prediction = 1)) / nullif(count(*) FILTER (WHERE prediction = 1), 0), 0) AS precision,
  coalesce((count(*) FILTER (WHERE label = 1 AND prediction = 1)) / nullif(count(*) FILTER (WHERE label = 1), 0), 0) AS recall,
  coalesce(2 * (count(*) FILTER (WHERE label = 1 AND prediction = 1)) /
    nullif(count(*) FILTER (WHERE label = 1) + count(*) FILTER (WHERE prediction = 1), 0), 0) AS f1
FROM sc"""

CONFUSION_SQL_BODY = """
SELECT a.actual, p.predicted, count(sc.label) AS n
FROM (VALUES (0), (1)) a(actual) CROSS JOIN (VALUES (0), (1)) p(predicted)
LEFT JOIN sc ON sc.label = a.actual AND sc.prediction = p.predicted
GROUP BY a.actual, p.predicted"""

CONFUSION_NORMALISED_SQL_BODY = """
SELECT actual, predicted, n, n / nullif(sum(n) OVER (PARTITION BY actual), 0) AS share
FROM (""" + CONFUSION_SQL_BODY + ")"

ROC_AUC_SQL_BODY = """
, s AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
        FROM sc WHERE score IS NOT NULL GROUP BY score),
c AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM s)
SELECT sum(pos * (nb + neg / 2.0)) / nullif(sum(pos) * sum(neg), 0) AS auc FROM c"""

ROC_CURVE_SQL_BODY = """
, s AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
        FROM sc WHERE score IS NOT NULL GROUP BY score),
c AS (SELECT score, sum(neg) OVER (ORDER BY score DESC) AS fp, sum(pos) OVER (ORDER BY score DESC) AS tp,
             row_number() OVER (ORDER BY score DESC) AS j, count(*) OVER () AS k,
             sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM s),
d AS (SELECT *, lag(fp) OVER (ORDER BY j) AS fp_prev, lead(fp) OVER (ORDER BY j) AS fp_next,
             lag(tp) OVER (ORDER BY j) AS tp_prev, lead(tp) OVER (ORDER BY j) AS tp_next FROM c),
kept AS (SELECT * FROM d WHERE j = 1 OR j = k OR fp_prev - 2 * fp + fp_next <> 0 OR tp_prev - 2 * tp + tp_next <> 0)
SELECT 0 AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY j) AS INTEGER), score, fp / N, tp / P FROM kept"""


def _stand_in_sql(body: str) -> str:
    from propensity.plans.features_sql import _q
    return _q(", sc AS (SELECT teacher_id, engaged AS label, profile_complete AS prediction, "
              "state_rate AS score FROM feat)\n" + body)


CLASSIFICATION_METRICS_SQL = _stand_in_sql(CLASSIFICATION_METRICS_SQL_BODY)
CONFUSION_MATRIX_SQL = _stand_in_sql(CONFUSION_SQL_BODY)
CONFUSION_NORMALISED_SQL = _stand_in_sql(CONFUSION_NORMALISED_SQL_BODY)
ROC_AUC_SQL = _stand_in_sql(ROC_AUC_SQL_BODY)
ROC_CURVE_SQL = _stand_in_sql(ROC_CURVE_SQL_BODY)
