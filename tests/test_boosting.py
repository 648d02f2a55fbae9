"""Boosted trees of all folds, fitted together."""

import numpy as np
import pytest

from propensity.operators.models import learner

COLS = ["a", "b", "c"]


def _scores(model, rows):
    return {r.teacher_id: r.score for r in model.transform(rows).collect()}


def _jobs(spark, group, fit):
    spark.sparkContext.setJobGroup(group, group)
    result = fit()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return result, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_folds_fitted_together_score_like_single_fits(spark):
    # Invented rows; the label mostly follows whether a and b have the same sign.
    draw = np.random.default_rng(3)
    x = np.round(draw.normal(size=(1500, 3)), 1)
    label = (x[:, 0] * x[:, 1] > 0) ^ (draw.random(1500) < 0.1)
    rows = spark.createDataFrame([(i, i % 3, float(y), *map(float, r)) for i, (r, y) in enumerate(zip(x, label))],
                                 "teacher_id long, fold int, label double, a double, b double, c double").cache()
    boosted = learner("gradient_boosting", COLS, {"maxIter": 8, "stepSize": 0.3, "minInstancesPerNode": 5})
    together, passes = _jobs(spark, "folds", lambda: boosted.fit_folds(rows, 3))
    assert passes < 8 * 3 + 10
    for fold, fitted in enumerate(together):
        alone = boosted.fit(rows.where(f"fold <> {fold}"))
        assert _scores(fitted, rows) == pytest.approx(_scores(alone, rows), abs=1e-6)
