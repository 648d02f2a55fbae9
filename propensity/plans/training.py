"""Model selection and evaluation: prepare -> compare -> tune -> refit -> report.

A training run is keyed by a fingerprint of its feature table. Its artifacts
(prepared matrix, per-model validation scores and fold F1s, grid results, the
final model and its test scores) are written under the work folder as they
are produced, so every report over the same input reads the same run, and a
stopped run resumes without refitting what is already stored.

Scale notes: the prepared matrix is written once and read back (lineage cut,
survives executor loss) and cached for the many fits. Each fit is a set of
distributed MLlib jobs; independent fits (models, folds, grid candidates) are
submitted from a small driver thread pool, as ``CrossValidator(parallelism)``
does. Only statistics, parameters and metrics reach the driver.
"""

from __future__ import annotations

import itertools
import json
import math
import threading
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensity.operators import metrics as MX
from propensity.operators import prepare as PR
from propensity.operators.models import BOOSTED_MODELS, DEFAULTS, MAX_DEPTH, MODELS, SEED, TREE_MODELS, Fitted, learner
from propensity.plans.features import features, features_from_raw
from propensity import __version__
from propensity.session import job_dir, work_dir
from propensity.sources.landing import write_table
from propensity.sources.store import CommitConflict, VersionedTable

FOLDS = 5
# Concurrent fits submitted from the driver (models, folds, grid candidates).
PARALLELISM_CONF = "spark.propensity.fitParallelism"
_locks: dict[str, threading.Lock] = {}
_guard = threading.RLock()


def _lock(key: str) -> threading.Lock:
    with _guard:
        return _locks.setdefault(key, threading.Lock())


def code_stamp() -> str:
    """Short hash of the source that training uses, so stored runs never outlive a change of it."""
    import hashlib
    import pathlib

    root = pathlib.Path(__file__).resolve().parents[1]
    used = [f for part in ("functions", "operators", "sources") for f in (root / part).rglob("*.py")]
    h = hashlib.sha1()
    for f in sorted([*used, root / "plans" / "features.py", root / "plans" / "training.py"]):
        h.update(str(f.relative_to(root)).encode())
        h.update(f.read_bytes())
    return h.hexdigest()[:10]


CODE_STAMP = code_stamp()


def fingerprint(feat: DataFrame) -> str:
    """Order-independent content hash of a table (rows are unique by teacher_id)."""
    row = feat.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*feat.columns)).alias("h")).first()
    return f"{row.n}-{(row.h or 0) & 0xFFFFFFFFFFFFFFFF:016x}"


def matrix_partitions(rows: int) -> int:
    """Partitions of a training matrix: few for a small one, whose many short fits would otherwise
    spend their time starting tasks, and about 250,000 rows each for a large one."""
    return max(min(16, math.ceil(rows / 4_000)), math.ceil(rows / 250_000), 1)


class Run:
    """One training run over a feature table; artifacts live under ``root``."""

    def __init__(self, spark: SparkSession, feat: DataFrame, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._prepared = None
        self._kept = None
        self._elapsed: dict[str, float] = {}
        # The feature table is written once; every later step reads it back.
        self.feat = self._stored("features", lambda: feat)

    def parallelism(self) -> int:
        return int(self.spark.conf.get(PARALLELISM_CONF, "8"))

    # -- preparation -------------------------------------------------------
    def _table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}")

    def _stored(self, name: str, build) -> DataFrame:
        """The artifact ``name`` of this run, built and committed on first use.
        Another process sharing the folder may commit it first; its version is
        then used (both built the same content from the same input and code)."""
        with _lock(f"{self.root}/{name}"):
            t = self._table(name)
            if t.latest_commit() is None:
                try:
                    t.commit(build())
                except CommitConflict:
                    pass
            return t.read()

    def coverage(self) -> DataFrame:
        return self._stored("coverage", lambda: PR.feature_coverage(self.feat))

    def kept(self) -> list[str]:
        if self._kept is None:
            self._kept = PR.kept_features(self.coverage())
        return self._kept

    def wide(self) -> DataFrame:
        return PR.wide_matrix(self.feat, self.kept())

    def medians(self) -> DataFrame:
        return self._stored("medians", lambda: PR.exact_medians(self.wide(), self.kept()))

    def split(self) -> DataFrame:
        return self._stored("split", lambda: PR.stratified_split(
            self.feat.select("teacher_id", F.col("engaged").alias("label")), seed=SEED, folds=FOLDS))

    def scaling(self) -> DataFrame:
        kept = self.kept()

        def build():
            imputed = PR.impute(self.wide(), self.medians(), kept)
            train = imputed.join(self.split().where("split = 'train'").select("teacher_id"), "teacher_id")
            return PR.scaling_stats(train, kept)
        return self._stored("scaling", build)

    def prepared(self) -> DataFrame:
        """teacher_id, label, split, fold and the scaled kept features (cached)."""
        if self._prepared is None:
            kept = self.kept()

            def build():
                imputed = PR.impute(self.wide(), self.medians(), kept)
                scaled = PR.standard_scale(imputed, self.scaling(), kept)
                return scaled.join(self.split().select("teacher_id", "split", "fold"), "teacher_id").select(
                    "teacher_id", "label", "split", "fold", *kept)
            stored = self._stored("prepared", build)
            # Forests draw their samples by partition and row order, so both are
            # fixed by the data and not by the cluster.
            parts = matrix_partitions(stored.count())
            stored = stored.repartition(parts, "teacher_id").sortWithinPartitions("teacher_id")
            self._prepared = stored.cache()
        return self._prepared

    def rows(self, split: str) -> DataFrame:
        return self.prepared().where(F.col("split") == split)

    # -- fitting -----------------------------------------------------------
    def fit(self, name: str, train: DataFrame, params: dict | None = None) -> Fitted:
        return learner(name, self.kept(), params).fit(train)

    def _score(self, fitted: Fitted, df: DataFrame) -> DataFrame:
        return fitted.transform(df).select("teacher_id", "label", "score", "prediction")

    def model_scores(self, name: str) -> DataFrame:
        """Validation rows scored by ``name`` fitted on train (stored)."""
        def build():
            t0 = time.time()
            fitted = self.fit(name, self.rows("train"))
            out = self._score(fitted, self.rows("validation")).withColumn("model", F.lit(name))
            out = out.select("model", "teacher_id", "label", "score", "prediction")
            self._elapsed[name] = self._elapsed.get(name, 0.0) + time.time() - t0
            return out
        return self._stored(f"scores/{name}", build)

    def fold_f1(self, name: str, params: dict | None = None, tag: str | None = None) -> DataFrame:
        """F1 of ``name`` on each of the five train folds (stored)."""
        def build():
            train = self.rows("train")
            together = learner(name, self.kept(), params).fit_folds(train, FOLDS) if name in BOOSTED_MODELS else None

            def one(f):
                fitted = together[f] if together else self.fit(name, train.where(F.col("fold") != f), params)
                scored = self._score(fitted, train.where(F.col("fold") == f))
                return f, float(MX.classification_metrics(scored).first().f1)
            with ThreadPoolExecutor(FOLDS) as pool:
                parts = list(pool.map(one, range(FOLDS)))
            return self.spark.createDataFrame([(name, f, v) for f, v in parts],
                                              "model string, fold int, f1 double")
        return self._stored(f"folds/{tag or name}", build)

    def all_folds(self) -> DataFrame:
        """F1 of every model on every fold."""
        with ThreadPoolExecutor(self.parallelism()) as pool:
            return reduce(DataFrame.unionByName, pool.map(self.fold_f1, MODELS))

    def validation_metrics(self) -> DataFrame:
        """One row per model: metrics and AUC on the validation rows, from one fit each."""
        def build():
            with ThreadPoolExecutor(self.parallelism()) as pool:
                scores = reduce(DataFrame.unionByName, pool.map(self.model_scores, MODELS))
            position = F.array_position(F.array(*map(F.lit, MODELS)), F.col("model")).cast("int")
            return MX.classification_metrics(scores, by=["model"]).join(MX.roc_auc(scores, by=["model"]), "model").select(
                position.alias("position"), "model", "accuracy", "precision", "recall", "f1", "auc")
        return self._stored("validation_metrics", build)

    def leaderboard(self) -> DataFrame:
        """One row per model: validation metrics, AUC, mean fold F1, elapsed seconds."""
        def build():
            def one(name):
                t0 = time.time()
                folds = self.fold_f1(name)
                return folds, time.time() - t0
            metrics = self.validation_metrics()
            with ThreadPoolExecutor(self.parallelism()) as pool:
                folds, times = zip(*pool.map(one, MODELS))
            cv = reduce(DataFrame.unionByName, folds).groupBy("model").agg(F.avg("f1").alias("cv_f1"))
            elapsed = self.spark.createDataFrame(
                [(name, self._elapsed.get(name, 0.0) + seconds) for name, seconds in zip(MODELS, times)],
                "model string, elapsed_s double")
            return metrics.join(cv, "model").join(elapsed, "model").select(
                "position", "model", "accuracy", "precision", "recall", "f1", "auc", "cv_f1", "elapsed_s")
        return self._stored("leaderboard", build)

    def ranking(self) -> list:
        """Models by falling validation F1, ties to the smaller position. No fold is fitted for it."""
        rows = self.validation_metrics().select("position", "model", "f1").collect()
        return sorted(rows, key=lambda r: (-r.f1, r.position))

    def best(self) -> dict:
        """Model with the greatest validation F1; the first model when every F1 is 0."""
        return self.ranking()[0].asDict()

    def top(self, k: int = 3) -> list[dict]:
        return [{"rank": i, **r.asDict()} for i, r in enumerate(self.ranking()[:k], start=1)]

    # -- tuning ------------------------------------------------------------
    def grid(self) -> DataFrame:
        """Cross-validated grid over the winner's settings (stored per candidate)."""
        winner = self.best()["model"]
        schema = "model string, candidate int, params map<string,double>, cv_f1 double, chosen boolean"
        if winner not in GRIDS:
            return self.spark.createDataFrame([], schema)
        cands = candidates(winner)

        def one(i_p):
            i, p = i_p
            f = self.fold_f1(winner, p, tag=f"grid/{winner}/{i:04d}")
            return i, p, f.agg(F.avg("f1")).first()[0]
        with ThreadPoolExecutor(self.parallelism()) as pool:
            results = list(pool.map(one, list(enumerate(cands, start=1))))
        best_i = sorted(results, key=lambda r: (-r[2], r[0]))[0][0]
        rows = [(winner, i, {k: float(v) for k, v in p.items()}, float(s), i == best_i) for i, p, s in results]
        return self.spark.createDataFrame(rows, schema)

    def tuned_params(self) -> dict:
        g = self.grid().where("chosen").collect()
        return dict(g[0].params) if g else {}

    # -- final model -------------------------------------------------------
    def final_model_path(self) -> str:
        """Folder of the saved final model, fitted first if need be.

        Each attempt saves to a folder of its own, which the commit names, so a
        stop while saving doesn't block the next refit.
        """
        with _lock(f"{self.root}/final_model"):
            t = self._table("final_model_commit")
            if t.latest_commit() is None:
                name = self.best()["model"]
                params = self.tuned_params()
                fitted = self.fit(name, self.prepared().where(F.col("split") != "test"), params)
                path = f"{self.root}/final_model/{uuid.uuid4().hex}"
                fitted.save(self.spark, path)
                t.commit(self.spark.createDataFrame([(name, json.dumps(params), path)],
                                                    "model string, params string, path string"))
            return t.read().first()["path"]

    def final_model(self) -> Fitted:
        return Fitted.load(self.spark, self.final_model_path())

    def test_scores(self) -> DataFrame:
        return self._stored("test_scores", lambda: self._score(self.final_model(), self.rows("test")))

    def importances(self) -> DataFrame:
        def build():
            fitted = self.final_model()
            imp = fitted.importances()
            rows = [] if imp is None else list(zip(fitted.cols, imp))
            return self.spark.createDataFrame(rows, "feature string, importance double")
        return self._stored("importances", build)


# --------------------------------------------------------------------------
# Tuning grids. MLlib has no minimum split size, so a minimum split s maps to
# minInstancesPerNode = max(leaf, ceil(s/2)); unlimited depth maps to the
# depth cap; settings that coincide after mapping are tried once.
# --------------------------------------------------------------------------

GRIDS = {
    "random_forest": {"numTrees": [50, 100, 200], "maxDepth": [None, 10, 20, 30],
                      "min_split": [2, 5, 10], "min_leaf": [1, 2, 4]},
    "gradient_boosting": {"maxIter": [50, 100, 200], "maxDepth": [3, 5, 7], "stepSize": [0.01, 0.1, 0.3],
                          "min_split": [2, 5, 10]},
    "deep_boosting": {"maxIter": [50, 100, 200], "maxDepth": [3, 5, 7], "stepSize": [0.01, 0.1, 0.3],
                      "subsamplingRate": [0.7, 0.8, 1.0]},
}


def candidates(model: str) -> list[dict]:
    """Distinct MLlib settings of a model's grid, in grid order."""
    g = GRIDS[model]
    keys = list(g)
    out, seen = [], set()
    for combo in itertools.product(*[g[k] for k in keys]):
        raw = dict(zip(keys, combo))
        p = {}
        for k, v in raw.items():
            if k == "maxDepth":
                p[k] = MAX_DEPTH if v is None else v
            elif k not in ("min_split", "min_leaf"):
                p[k] = v
        if "min_split" in raw or "min_leaf" in raw:
            p["minInstancesPerNode"] = max(raw.get("min_leaf", 1), math.ceil(raw.get("min_split", 2) / 2))
        key = tuple(sorted(p.items()))
        if key not in seen:
            seen.add(key)
            out.append(p)
    return out


# --------------------------------------------------------------------------
# Run lookup and jobs
# --------------------------------------------------------------------------

_runs: dict[str, Run] = {}
_by_stamp: dict[tuple, Run] = {}


def _input_stamp(spark: SparkSession, root: str) -> tuple:
    """Path, size and modification time of every input file (file metadata only)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in ("teachers", "schools", "students"):
        path = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            out.append((str(st.getPath()), st.getLen(), st.getModificationTime()))
    return (spark.sparkContext.applicationId, work_dir(spark), tuple(sorted(out)))


def run_for(spark: SparkSession, root: str) -> Run:
    """The training run of the tables under ``root``.

    Runs are keyed by a content hash of the feature table; within one
    application, unchanged input files (same paths, sizes and modification
    times) map straight to the run already found, without recomputing the hash.
    """
    stamp = _input_stamp(spark, root)
    with _guard:
        if stamp in _by_stamp:
            return _by_stamp[stamp]
    run = run_over(spark, features(spark, root))
    with _guard:
        _by_stamp[stamp] = run
    return run


def run_over(spark: SparkSession, feat: DataFrame) -> Run:
    """The training run of a feature table, found by its content."""
    base = job_dir(spark, f"training/{__version__}-{CODE_STAMP}-{fingerprint(feat)}")
    with _guard:
        if base not in _runs:
            _runs[base] = Run(spark, feat, base)
        return _runs[base]


def _arr(kept: list[str]):
    return F.array(*[F.col(c) for c in kept]).alias("features")


def feature_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Completeness of the twelve candidate features and which are kept."""
    return PR.feature_coverage(features(spark, root, PR.CANDIDATES))


def feature_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """Kept features as an array per teacher, with the label."""
    feat = features(spark, root, ["teacher_id", "engaged", *PR.CANDIDATES])
    return PR.feature_matrix(feat, PR.kept_features(PR.feature_coverage(feat)))


def median_impute_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact median of each kept feature over all teachers."""
    return run_for(spark, root).medians()


def approx_median_impute_job(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based median of each kept feature, for very large tables."""
    r = run_for(spark, root)
    return PR.approx_medians(r.wide(), r.kept())


def stratified_split_job(spark: SparkSession, root: str) -> DataFrame:
    """Train / validation / test assignment of every teacher."""
    return run_for(spark, root).split().select("teacher_id", F.col("label").cast("int").alias("label"), "split")


def split_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Size and positive rate of each split."""
    return run_for(spark, root).split().groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.avg("label").alias("positive_rate"))


def stratified_folds_job(spark: SparkSession, root: str) -> DataFrame:
    """Five stratified folds of the train rows."""
    return run_for(spark, root).split().where("split = 'train'").select(
        "teacher_id", F.col("label").cast("int").alias("label"), "fold")


def standard_scale_job(spark: SparkSession, root: str) -> DataFrame:
    """Every teacher's features z-scored with the train rows' statistics."""
    r = run_for(spark, root)
    return r.prepared().select("teacher_id", "split", _arr(r.kept()), "label")


def train_val_union_job(spark: SparkSession, root: str) -> DataFrame:
    """Scaled train and validation rows, the set used for the final refit."""
    r = run_for(spark, root)
    return r.prepared().where("split != 'test'").select("teacher_id", _arr(r.kept()), "label")


def constant_baseline(test_rows: DataFrame) -> DataFrame:
    return MX.classification_metrics(test_rows.withColumn("prediction", F.lit(0)))


def constant_baseline_job(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of predicting 'not engaged' for every test row."""
    return constant_baseline(run_for(spark, root).split().where("split = 'test'"))


def _validation_scores(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return run_for(spark, root).model_scores(name).select("teacher_id", "score", "prediction")
    job.__name__ = f"{name}_job"
    job.__doc__ = f"Validation rows scored by {name.replace('_', ' ')} fitted on the train rows."
    return job


decision_tree_job = _validation_scores("decision_tree")
random_forest_job = _validation_scores("random_forest")
gradient_boosting_job = _validation_scores("gradient_boosting")
deep_boosting_job = _validation_scores("deep_boosting")
kernel_svm_job = _validation_scores("kernel_svm")
gaussian_nb_job = _validation_scores("gaussian_nb")
knn_classifier_job = _validation_scores("knn_classifier")


def logistic_regression_job(spark: SparkSession, root: str) -> DataFrame:
    """Intercept and coefficients of the L2 logistic regression fitted on train."""
    r = run_for(spark, root)

    def build():
        b, w = r.fit("logistic_regression", r.rows("train")).coefficients()
        rows = [(1, "intercept", b)] + [(i + 2, c, v) for i, (c, v) in enumerate(zip(r.kept(), w))]
        return spark.createDataFrame(rows, "position int, term string, coef double")
    return r._stored("logistic_coefficients", build)


def approx_knn_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    """Validation rows scored by a k-NN vote over clustered candidates only."""
    from propensity.operators.knn import approx_knn_scores
    r = run_for(spark, root)
    return approx_knn_scores(r.rows("train"), r.rows("validation"), r.kept())


def model_leaderboard_job(spark: SparkSession, root: str) -> DataFrame:
    """The eight candidates: validation metrics, five-fold F1, elapsed time."""
    return run_for(spark, root).leaderboard()


def cross_validation_job(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold F1 of every candidate on the train rows."""
    return run_for(spark, root).all_folds()


def best_model_job(spark: SparkSession, root: str) -> DataFrame:
    """The candidate with the highest validation F1."""
    b = run_for(spark, root).best()
    return spark.createDataFrame([(b["position"], b["model"], float(b["f1"]))], "position int, model string, f1 double")


def top_models_job(spark: SparkSession, root: str) -> DataFrame:
    """The three candidates with the highest validation F1."""
    t = run_for(spark, root).top(3)
    return spark.createDataFrame([(x["rank"], x["position"], x["model"], float(x["f1"])) for x in t],
                                 "rank int, position int, model string, f1 double")


def soft_voting(run: Run) -> DataFrame:
    """Mean of the top three members' validation scores; class 1 above 0.5."""
    members = [t["model"] for t in run.top(3)]
    scores = None
    for m in members:
        s = run.model_scores(m).select("teacher_id", "label", F.col("score").alias(f"_s_{m}"))
        scores = s if scores is None else scores.join(s.drop("label"), "teacher_id")
    mean = sum(F.col(f"_s_{m}") for m in members) / len(members)
    return scores.select("teacher_id", "label", mean.alias("score"), (mean > 0.5).cast("int").alias("prediction"))


def soft_voting_job(spark: SparkSession, root: str) -> DataFrame:
    """Equal-weight mean of the top three models' probabilities on validation."""
    return soft_voting(run_for(spark, root)).select("teacher_id", "score", "prediction")


def grid_search_job(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated search over the winner's grid (no rows for untuned models)."""
    return run_for(spark, root).grid()


def final_refit_job(spark: SparkSession, root: str) -> DataFrame:
    """Test rows scored by the tuned winner refitted on train plus validation."""
    return run_for(spark, root).test_scores().select("teacher_id", "label", "score", "prediction")


def feature_importance_job(spark: SparkSession, root: str) -> DataFrame:
    """Impurity importances of the final model's features (tree models only)."""
    return run_for(spark, root).importances()


def top_features(importances: DataFrame, k: int = 10) -> DataFrame:
    from pyspark.sql import Window
    w = Window.orderBy(F.desc("importance"), "feature")
    return importances.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        F.col("rank").cast("int"), "feature", "importance")


def top_features_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten most important features of the final model."""
    return top_features(run_for(spark, root).importances())


def run_report(run: Run) -> DataFrame:
    spark = run.spark
    test = run.test_scores()
    m = MX.classification_metrics(test)
    auc = MX.roc_auc(test)
    base = constant_baseline(run.split().where("split = 'test'")).select(F.col("f1").alias("baseline_f1"))
    info = spark.createDataFrame([(run.best()["model"], len(run.kept()))], "model string, n_features int")
    return info.crossJoin(m).crossJoin(auc).crossJoin(base).select(
        "model", "n_features", "accuracy", "precision", "recall", "f1", "auc", "baseline_f1",
        (F.col("f1") - F.col("baseline_f1")).alias("f1_gain"),
        ((F.col("f1") - F.col("baseline_f1")) / F.greatest(F.col("baseline_f1"), F.lit(0.001)) * 100)
        .alias("f1_uplift_pct"))


def run_report_job(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary: winner, feature count, test metrics, uplift over the baseline."""
    return run_report(run_for(spark, root))


def cross_validation_spread(run: Run) -> DataFrame:
    """Mean and population deviation of each model's F1 over the five folds."""
    folds = run.all_folds()
    position = F.array_position(F.array(*map(F.lit, MODELS)), F.col("model")).cast("int")
    return folds.groupBy("model").agg(F.avg("f1").alias("cv_f1"), F.stddev_pop("f1").alias("cv_f1_sd")).select(
        position.alias("position"), "model", "cv_f1", "cv_f1_sd")


def cross_validation_spread_job(spark: SparkSession, root: str) -> DataFrame:
    """How stable the comparison of models is from fold to fold."""
    return cross_validation_spread(run_for(spark, root))


def evaluate_final_model(run: Run) -> DataFrame:
    """Write the final model's test scores, ROC points, importances and report;
    return the normalised test confusion matrix."""
    test = run.test_scores()
    run._stored("roc_curve", lambda: MX.roc_curve(test))
    run.importances()
    run._stored("run_report", lambda: run_report(run))
    return MX.confusion_matrix(test, normalise=True)


def evaluate_final_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Test evaluation of the final model: confusion shares, with scores, ROC points,
    importances and report written to the run."""
    return evaluate_final_model(run_for(spark, root))


def select_model(run: Run) -> DataFrame:
    """Baseline (test), eight models and the ensemble (validation) with metrics."""
    spark = run.spark
    lb = run.leaderboard().select(F.col("model").alias("entry"), "accuracy", "precision", "recall", "f1", "auc")
    base = constant_baseline(run.split().where("split = 'test'")).select(
        F.lit("constant_baseline").alias("entry"), "accuracy", "precision", "recall", "f1",
        F.lit(None).cast("double").alias("auc"))
    sv = soft_voting(run)
    svm = MX.classification_metrics(sv).crossJoin(MX.roc_auc(sv)).select(
        F.lit("soft_voting").alias("entry"), "accuracy", "precision", "recall", "f1", "auc")
    best = run.best()["model"]
    run.tuned_params()
    out = base.unionByName(lb).unionByName(svm).withColumn("chosen", F.col("entry") == best)
    run._stored("selection", lambda: out)
    return out


def select_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Baseline, eight candidates and the ensemble with their metrics; the chosen one flagged."""
    return select_model(run_for(spark, root))


def batch_scoring(spark: SparkSession, run: Run, model_path: str | None = None) -> DataFrame:
    """Score every current teacher with the saved final model; write the scores."""
    fitted = Fitted.load(spark, model_path or run.final_model_path())
    scored = fitted.transform(run.prepared()).select(
        "teacher_id", F.col("score").cast("double"), F.col("prediction").cast("int"))
    return write_table(scored, job_dir(spark, "batch_scores", fresh=True))


def batch_scoring_job(spark: SparkSession, root: str) -> DataFrame:
    """Engagement probability and class of every current teacher."""
    return batch_scoring(spark, run_for(spark, root))


def engagement_model_run(spark: SparkSession, root: str, results_dir: str | None = None) -> DataFrame:
    """Whole run: ingest the export files, add their records to the registry
    tables, build features from both, compare and tune the models, evaluate the
    ensemble and the final model on test, and write the result tables; returns
    the run report."""
    from propensity.plans.ingest import ingest_exports
    from propensity.sources.tables import read_registry, read_table

    out = results_dir or job_dir(spark, "engagement_model_run", fresh=True)
    ingested = ingest_exports(spark, read_table(spark, root, "export_files"), f"{out}/ingested")
    raw = {name: rows.unionByName(ingested[name].withColumnRenamed("exported_at", "export_at").select(*rows.columns))
           for name, rows in read_registry(spark, root).items()}
    run = run_over(spark, features_from_raw(raw))
    write_table(select_model(run), f"{out}/selection")
    write_table(run.leaderboard(), f"{out}/leaderboard")
    write_table(cross_validation_spread(run), f"{out}/cross_validation_spread")
    write_table(evaluate_final_model(run), f"{out}/test_confusion")
    write_table(run.test_scores(), f"{out}/test_scores")
    write_table(MX.roc_curve(run.test_scores()), f"{out}/roc_curve")
    write_table(run.importances(), f"{out}/importances")
    return write_table(run_report(run), f"{out}/report")


def engagement_model_run_job(spark: SparkSession, root: str) -> DataFrame:
    """Whole run from raw exports to written results; returns the run report."""
    return engagement_model_run(spark, root)
