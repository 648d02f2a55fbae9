"""Preparation, learners and selection checked against recomputation."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from propensity.operators import metrics as MX
from propensity.operators import prepare as PR
from propensity.operators.knn import approx_knn_scores, knn_scores
from propensity.operators.models import MODELS, learner
from propensity.plans import training as TR
from propensity.plans.features import features


@pytest.fixture(scope="module")
def run(spark, sf01):
    return TR.run_for(spark, sf01)


def test_holdout_quota():
    assert PR.holdout_quota({0: 9132, 1: 6117}, 0.2) == {0: 1827, 1: 1223}
    q = PR.holdout_quota({0: 3, 1: 2}, 0.2)
    assert sum(q.values()) == 1 and q == {0: 1, 1: 0}
    assert sum(PR.holdout_quota({0: 900, 1: 900}, 0.2).values()) == 360


def test_split_sizes_and_stability(spark, run):
    split = run.split()
    n = split.count()
    sizes = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    test = math.ceil(0.2 * n)
    val = math.ceil(0.2 * (n - test))
    assert sizes == {"test": test, "validation": val, "train": n - test - val}
    # Stratified: each class's test share is floor or ceil of its quota.
    counts = {r.label: r["count"] for r in split.groupBy("label").count().collect()}
    q = PR.holdout_quota(counts, 0.2)
    got = {r.label: r["count"] for r in split.where("split = 'test'").groupBy("label").count().collect()}
    assert got == q
    # The assignment does not depend on partitioning.
    labels = run.feat.select("teacher_id", F.col("engaged").alias("label"))
    again = PR.stratified_split(labels.repartition(7, "label"), seed=42)
    diff = again.select("teacher_id", "split", "fold").exceptAll(split.select("teacher_id", "split", "fold"))
    assert diff.count() == 0


def test_folds_balanced(run):
    folds = run.split().where("split = 'train'").groupBy("label", "fold").count().collect()
    for lab in (0.0, 1.0):
        sizes = [r["count"] for r in folds if r.label == lab]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_exact_and_approx_median(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, None), (3.0, 5.0), (10.0, 7.0), (None, None)], "a double, b double")
    med = {r.feature: r.median for r in PR.exact_medians(df, ["a", "b"]).collect()}
    assert med == {"a": 2.5, "b": 5.0}
    imputed = PR.impute(df, PR.exact_medians(df, ["a", "b"]), ["a", "b"]).collect()
    assert [r.a for r in imputed] == [1.0, 2.0, 3.0, 10.0, 2.5]
    approx = {r.feature: r.median for r in PR.approx_medians(df, ["a", "b"]).collect()}
    assert approx["a"] in (2.0, 3.0) and approx["b"] == 5.0


def test_scaling_on_train(run):
    kept = run.kept()
    train = run.rows("train")
    stats = train.agg(*[F.avg(c).alias(f"m_{c}") for c in kept], *[F.stddev_pop(c).alias(f"s_{c}") for c in kept]).first()
    for c in kept:
        assert abs(stats[f"m_{c}"]) < 1e-9
        assert abs(stats[f"s_{c}"] - 1) < 1e-9 or abs(stats[f"s_{c}"]) < 1e-12


def _arrays(df, cols):
    rows = df.orderBy("teacher_id").collect()
    X = np.array([[r[c] for c in cols] for r in rows])
    y = np.array([r.label for r in rows])
    ids = np.array([r.teacher_id for r in rows])
    return ids, X, y


def test_logistic_regression_is_the_minimiser(run):
    kept = run.kept()
    fitted = learner("logistic_regression", kept).fit(run.rows("train"))
    b, w = fitted.coefficients()
    _, X, y = _arrays(run.rows("train"), kept)
    z = X @ np.array(w) + b
    p = 1 / (1 + np.exp(-z))
    grad_w = X.T @ (p - y) + np.array(w)
    grad_b = np.sum(p - y)
    assert np.max(np.abs(grad_w)) < 1e-3 and abs(grad_b) < 1e-3


def test_gaussian_nb_matches_recomputation(run):
    kept = run.kept()
    train, val = run.rows("train"), run.rows("validation")
    got = {r.teacher_id: r.score for r in run.model_scores("gaussian_nb").collect()}
    _, X, y = _arrays(train, kept)
    ids, V, _ = _arrays(val, kept)
    eps = 1e-9 * X.var(axis=0).max()
    logp = []
    for c in (0.0, 1.0):
        Xc = X[y == c]
        mu, var = Xc.mean(axis=0), Xc.var(axis=0) + eps
        ll = -0.5 * (np.log(2 * np.pi * var) + (V - mu) ** 2 / var).sum(axis=1)
        logp.append(np.log(len(Xc) / len(X)) + ll)
    score = 1 / (1 + np.exp(logp[0] - logp[1]))
    assert max(abs(got[i] - s) for i, s in zip(ids, score)) < 1e-6


def test_knn_matches_brute_force(spark, run):
    kept = run.kept()
    train, val = run.rows("train"), run.rows("validation")
    tid, T, ty = _arrays(train, kept)
    qid, Q, _ = _arrays(val, kept)
    got = {r.teacher_id: r.score for r in knn_scores(train, val, kept, train_block=300, query_block=100).collect()}
    for i, q in zip(qid, Q):
        d = np.round(((T - q) ** 2).sum(axis=1), 9)
        best = np.lexsort((tid, d))[:5]
        assert abs(got[i] - ty[best].mean()) < 1e-12
    approx = {r.teacher_id: r.score for r in approx_knn_scores(train, val, kept).collect()}
    same = sum(abs(approx[i] - got[i]) < 1e-12 for i in qid)
    assert same >= 0.95 * len(qid)


def test_kernel_svm_separates_rings(spark):
    # Made-up points on two concentric rings: no linear boundary separates them.
    rng = np.random.default_rng(1)
    rows = []
    for i in range(600):
        lab = i % 2
        r = (1.0 if lab else 3.0) + rng.normal(0, 0.1)
        t = rng.uniform(0, 2 * np.pi)
        rows.append((i, float(lab), float(r * np.cos(t)), float(r * np.sin(t))))
    df = spark.createDataFrame(rows, "teacher_id long, label double, x double, y double")
    train, test = df.where("teacher_id % 3 != 0"), df.where("teacher_id % 3 = 0")
    svm = learner("kernel_svm", ["x", "y"]).fit(train).transform(test)
    acc = svm.where(F.col("prediction") == F.col("label")).count() / test.count()
    lr = learner("logistic_regression", ["x", "y"]).fit(train).transform(test)
    acc_lr = lr.where(F.col("prediction") == F.col("label")).count() / test.count()
    assert acc > 0.95 and acc_lr < 0.7
    s = svm.select("score").collect()
    assert all(0 <= r.score <= 1 for r in s)


def test_grid_candidates():
    assert len(TR.candidates("random_forest")) == 45
    assert len(TR.candidates("gradient_boosting")) == 81
    assert len(TR.candidates("deep_boosting")) == 81


def test_selection_laws(spark, run):
    lb = run.leaderboard().collect()
    assert [r.model for r in sorted(lb, key=lambda r: r.position)] == MODELS
    for r in lb:
        for v in (r.accuracy, r.precision, r.recall, r.f1, r.auc, r.cv_f1):
            assert 0 <= v <= 1
    best = run.best()
    top = run.top(3)
    assert top[0]["model"] == best["model"]
    assert best["f1"] == max(r.f1 for r in lb)
    assert sum(run.fold_f1(m).count() for m in MODELS) == 40
    sv = TR.soft_voting(run).collect()
    members = [run.model_scores(t["model"]) for t in top]
    per = {}
    for m in members:
        for r in m.collect():
            per.setdefault(r.teacher_id, []).append(r.score)
    assert all(abs(r.score - sum(per[r.teacher_id]) / 3) < 1e-12 for r in sv)


def test_final_model_and_reports(spark, sf01, run):
    test = TR.final_refit_job(spark, sf01)
    n_test = run.split().where("split = 'test'").count()
    assert test.count() == n_test
    assert test.where("score < 0 or score > 1").count() == 0
    cm = TR.evaluate_final_model_job(spark, sf01).collect()
    assert sum(r.n for r in cm) == n_test
    report = TR.run_report_job(spark, sf01).first()
    assert report.baseline_f1 == 0.0 and abs(report.f1_uplift_pct - report.f1 * 100000) < 1e-6
    scores = TR.batch_scoring_job(spark, sf01)
    joined = scores.join(test.select("teacher_id", F.col("score").alias("s2"), F.col("prediction").alias("p2")), "teacher_id")
    assert joined.count() == n_test
    assert joined.where("abs(score - s2) > 1e-9 or prediction != p2").count() == 0


def test_feature_gate_and_matrix(spark):
    rows = [(i, float(i) if i < 3 else None, float(i) if i < 2 else None, i % 2) for i in range(4)]
    feat = spark.createDataFrame(rows, "teacher_id long, age double, reg_hour double, engaged int")
    coverage = PR.feature_coverage(feat)
    assert [tuple(r) for r in coverage.orderBy("position").collect()] == [
        (11, "reg_hour", 2, 4, False), (12, "age", 3, 4, True)]  # exactly half filled is not enough
    matrix = PR.feature_matrix(feat, PR.kept_features(coverage)).orderBy("teacher_id").collect()
    assert [(r.features, r.label) for r in matrix] == [([0.0], 0.0), ([1.0], 1.0), ([2.0], 0.0), ([None], 1.0)]


def test_split_summary_and_union(spark, sf01, run):
    n = run.feat.count()
    parts = {r.split: r for r in TR.split_summary_job(spark, sf01).collect()}
    assert sum(r.n for r in parts.values()) == n
    overall = run.feat.agg(F.avg("engaged")).first()[0]
    assert all(abs(r.positive_rate - overall) < 2 / r.n for r in parts.values())
    union = TR.train_val_union_job(spark, sf01)
    assert union.count() == n - math.ceil(0.2 * n)
    scaled = TR.standard_scale_job(spark, sf01).where("split != 'test'").select(*union.columns)
    assert union.exceptAll(scaled).count() == 0


@pytest.mark.parametrize("name,floor", [
    ("decision_tree", 0.55), ("random_forest", 0.65), ("gradient_boosting", 0.65), ("deep_boosting", 0.6)])
def test_tree_models_rank_better_than_chance(run, name, floor):
    assert MX.roc_auc(run.model_scores(name)).first().auc > floor


def test_tree_models_fit_a_bounded_number_of_rows(spark):
    df = spark.range(20_000).selectExpr("id as teacher_id", "cast(id % 2 as double) label", "cast(id % 2 as double) x")
    used = {name: learner(name, ["x"], max_tree_rows=1000).fit(df) for name in ("decision_tree", "gaussian_nb")}
    assert 850 < used["decision_tree"].model.stages[-1]._java_obj.rootNode().impurityStats().count() < 1150
    assert used["decision_tree"].transform(df).where("prediction != label").count() == 0
    assert used["gaussian_nb"].transform(df).where("prediction != label").count() == 0


def test_stopped_grid_search_resumes_and_feeds_the_final_forest(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setitem(TR.GRIDS, "random_forest", {
        "numTrees": [2, 4], "maxDepth": [3], "min_split": [2], "min_leaf": [1]})
    monkeypatch.setattr(TR.Run, "best", lambda self: {"position": 3, "model": "random_forest", "f1": 1.0})
    monkeypatch.setattr(TR.Run, "parallelism", lambda self: 1)
    feat, fit, fits, broken = features(spark, sf001), TR.Run.fit, [], True

    def counted(self, name, train, params=None):
        if broken and params["numTrees"] == 4:
            raise RuntimeError("stopped")
        fits.append(params["numTrees"])
        return fit(self, name, train, params)

    monkeypatch.setattr(TR.Run, "fit", counted)
    with pytest.raises(RuntimeError, match="stopped"):
        TR.Run(spark, feat, str(tmp_path / "run")).grid()
    assert fits == [2] * TR.FOLDS
    broken = False
    run = TR.Run(spark, feat, str(tmp_path / "run"))
    grid = run.grid().orderBy("candidate").collect()
    assert fits == [2] * TR.FOLDS + [4] * TR.FOLDS
    assert [r.params["numTrees"] for r in grid] == [2, 4]
    chosen = [r for r in grid if r.chosen]
    assert len(chosen) == 1 and chosen[0].cv_f1 == max(r.cv_f1 for r in grid)

    importances = {r.feature: r.importance for r in run.importances().collect()}
    assert fits[10:] == [chosen[0].params["numTrees"]]
    assert list(importances) and set(importances) == set(run.kept())
    assert min(importances.values()) >= 0 and sum(importances.values()) == pytest.approx(1)
    top = TR.top_features(run.importances()).orderBy("rank").collect()
    assert [(r.rank, r.feature) for r in top] == list(enumerate(
        sorted(importances, key=lambda f: (-importances[f], f))[:10], start=1))


def test_select_model_repeats_the_leaderboard(run):
    entries = {r.entry: r for r in TR.select_model(run).collect()}
    assert set(entries) == {"constant_baseline", "soft_voting", *MODELS}
    assert [e for e, r in entries.items() if r.chosen] == [run.best()["model"]]
    assert entries["constant_baseline"].f1 == 0
    assert all(entries[r.model].f1 == r.f1 and entries[r.model].auc == r.auc for r in run.leaderboard().collect())
