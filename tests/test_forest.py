"""Forests whose trees are finished by single tasks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from propensity.operators import metrics as MX
from propensity.operators.forest import Forest, ForestModel, best_cuts
from propensity.operators.models import Fitted, learner

COLS = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def rows(spark):
    """Invented rows; the label mostly follows whether a and b have the same sign."""
    draw = np.random.default_rng(3)
    x = np.round(draw.normal(size=(3000, 4)), 2)
    label = (x[:, 0] * x[:, 1] > 0) ^ (draw.random(3000) < 0.1)
    return spark.createDataFrame([(i, float(y), *map(float, r)) for i, (r, y) in enumerate(zip(x, label))],
                                 "teacher_id long, label double, a double, b double, c double, d double").cache()


def _scores(model, rows):
    return {r.teacher_id: r.score for r in model.transform(rows).collect()}


def test_trees_do_not_depend_on_where_they_grow(rows):
    train, unseen = rows.where("teacher_id % 3 > 0"), rows.where("teacher_id % 3 = 0")
    whole = Forest(COLS, trees=12).fit(train)
    divided = Forest(COLS, trees=12, rows_per_task=300).fit(train.repartition(5, "b"))
    assert whole.nodes.where("root >= 0").count() == 12 < divided.nodes.where("root >= 0").count() / 4
    assert _scores(whole, unseen) == _scores(divided, unseen)
    assert whole.importances() == pytest.approx(divided.importances())
    assert min(whole.importances()[:2]) > max(whole.importances()[2:])
    assert MX.roc_auc(whole.transform(unseen)).first().auc > 0.85


def test_trees_grow_until_leaves_are_pure_or_the_limit_is_reached(rows):
    one = Forest(COLS, trees=1).fit(rows)
    shares = np.concatenate([np.frombuffer(r.share)[np.frombuffer(r.feature, np.int16) < 0]
                             for r in one.nodes.where("root >= 0").collect()])
    assert ((shares == 0) | (shares == 1)).mean() > 0.95 and len(shares) > 100
    for limit in ({"max_depth": 3}, {"min_rows": 700}):
        small = Forest(COLS, trees=1, **limit).fit(rows)
        assert len(set(_scores(small, rows).values())) <= 8


def test_best_cut_equals_trying_all():
    draw = np.random.default_rng(5)
    node, code, label, weight = (draw.integers(0, n, 400) for n in (6, 9, 2, 4))
    weight += 1
    falls, cuts = best_cuts(node, code.astype(np.uint8), label, weight, 6, 3)
    for k in range(6):
        def impurity(rows):
            n, p = weight[rows].sum(), (weight * label)[rows].sum()
            return 2 * p * (n - p) / n
        own = node == k
        tried = {c: impurity(own) - impurity(own & (code <= c)) - impurity(own & (code > c)) for c in np.unique(code[own])[:-1]
                 if min(weight[own & (code <= c)].sum(), weight[own & (code > c)].sum()) >= 3}
        assert falls[k] == pytest.approx(max(tried.values())) and tried[cuts[k]] == pytest.approx(falls[k])


def test_a_saved_forest_scores_alike_and_one_class_is_enough(spark, rows, tmp_path):
    fitted = learner("random_forest", COLS, {"numTrees": 11, "maxDepth": 6}).fit(rows)
    fitted.save(spark, str(tmp_path / "forest"))
    again = Fitted.load(spark, str(tmp_path / "forest"))
    assert isinstance(again.model, ForestModel) and _scores(again, rows) == _scores(fitted, rows)
    assert sum(fitted.importances()) == pytest.approx(1)
    only = Forest(COLS, trees=2).fit(rows.where("label = 1"))
    assert set(_scores(only, rows).values()) == {1.0} and only.importances() == [0.0] * 4
    assert rows.count() == only.transform(rows).where(F.col("prediction") == 1).count()
