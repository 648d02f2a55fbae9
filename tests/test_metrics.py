"""Metric operators on hand-built rows and against their reference SQL."""

import numpy as np
import pytest

from propensity.operators import metrics as MX
from propensity.plans import evaluation as E
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def example(spark):
    return spark.createDataFrame(
        [(1, 0, 0.1, 0), (2, 0, 0.6, 1), (3, 1, 0.4, 0), (4, 1, 0.6, 1), (5, 1, 0.9, 1)],
        "teacher_id long, label int, score double, prediction int")


def test_counting_metrics(example):
    m = MX.classification_metrics(example).first()
    assert (m.n, m.accuracy) == (5, 0.6)
    assert all(abs(v - 2 / 3) < 1e-12 for v in (m.precision, m.recall, m.f1))
    zero = MX.classification_metrics(example.withColumn("prediction", example.label * 0)).first()
    assert (zero.accuracy, zero.precision, zero.recall, zero.f1) == (0.4, 0.0, 0.0, 0.0)
    cells = {(r.actual, r.predicted): r.n for r in MX.confusion_matrix(example).collect()}
    assert cells == {(0, 0): 1, (0, 1): 1, (1, 0): 1, (1, 1): 2}


def test_confusion_keeps_empty_cells(spark):
    one_class = spark.createDataFrame([(1, 1, 1), (2, 1, 1)], "teacher_id long, label int, prediction int")
    rows = {(r.actual, r.predicted): (r.n, r.share) for r in MX.confusion_matrix(one_class, normalise=True).collect()}
    assert rows == {(0, 0): (0, None), (0, 1): (0, None), (1, 0): (0, 0.0), (1, 1): (2, 1.0)}


def test_auc_and_curve(example):
    assert MX.roc_auc(example).first().auc == 0.75
    pts = MX.roc_curve(example).orderBy("point").collect()
    assert pts[0].threshold is None and (pts[0].fpr, pts[0].tpr) == (0.0, 0.0)
    area = sum((b.fpr - a.fpr) * (a.tpr + b.tpr) / 2 for a, b in zip(pts, pts[1:]))
    assert abs(area - 0.75) < 1e-12
    assert abs(MX.approx_roc_auc(example).first().auc - 0.75) < 0.005


def test_auc_null_for_one_class(spark):
    df = spark.createDataFrame([(1, 0, 0.2), (2, 0, 0.3)], "teacher_id long, label int, score double")
    assert MX.roc_auc(df).first().auc is None


def test_auc_brute_force_with_ties(spark):
    rng = np.random.default_rng(7)
    y = rng.integers(0, 2, 400)
    s = np.round(rng.random(400), 1)  # coarse scores: many ties
    df = spark.createDataFrame([(i, int(a), float(b)) for i, (a, b) in enumerate(zip(y, s))],
                               "teacher_id long, label int, score double")
    pos, neg = s[y == 1], s[y == 0]
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert abs(MX.roc_auc(df, n_buckets=8).first().auc - brute) < 1e-12
    flipped = df.withColumn("score", -df.score)
    assert abs(MX.approx_roc_auc(flipped).first().auc - (1 - brute)) < 0.005
    pts = MX.roc_curve(df, n_buckets=4).orderBy("point").collect()
    area = sum((b.fpr - a.fpr) * (a.tpr + b.tpr) / 2 for a, b in zip(pts, pts[1:]))
    assert abs(area - brute) < 1e-12


@pytest.mark.parametrize("job,sql", [
    (E.classification_metrics_job, E.CLASSIFICATION_METRICS_SQL),
    (E.confusion_matrix_job, E.CONFUSION_MATRIX_SQL),
    (E.confusion_normalised_job, E.CONFUSION_NORMALISED_SQL),
    (E.roc_auc_job, E.ROC_AUC_SQL),
    (E.roc_curve_job, E.ROC_CURVE_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_stand_in_jobs_match_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)
