"""Classification metrics as Spark aggregates.

Counting metrics (accuracy, precision, recall, F1, confusion cells) are one
aggregate of ``count_if``s, optionally grouped (e.g. by model or fold). The
ROC area and curve need the scores in order; instead of a window over all
scores (one task), distinct scores are cut into ranges at approximate
quantiles, per-range totals give each range's offset, and ranks are finished
inside the ranges - exact, with work spread over many tasks.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _safe_div(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)).cast("double")), F.lit(0.0))


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                     by: list[str] | None = None) -> DataFrame:
    """TP, FP, FN, TN and n (per ``by`` group)."""
    y, p = F.col(label).cast("int"), F.col(prediction).cast("int")
    aggs = [
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count(F.lit(1)).alias("n"),
    ]
    return scored.groupBy(*(by or [])).agg(*aggs)


def metrics_from_counts(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """n, accuracy, precision, recall and F1 for class 1; zero denominators give 0."""
    tp, fp, fn, tn, n = (F.col(c) for c in ("tp", "fp", "fn", "tn", "n"))
    precision = _safe_div(tp, tp + fp)
    recall = _safe_div(tp, tp + fn)
    return counts.select(
        *(by or []), n.cast("bigint").alias("n"), _safe_div(tp + tn, n).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        _safe_div(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def classification_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                           by: list[str] | None = None) -> DataFrame:
    return metrics_from_counts(confusion_counts(scored, label, prediction, by), by)


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                     by: list[str] | None = None, normalise: bool = False) -> DataFrame:
    """Four rows per group, (actual, predicted) in {0,1}^2, with n (0 when empty);
    with ``normalise``, also share = n / rows of that actual class (null if none)."""
    c = confusion_counts(scored, label, prediction, by)
    cells = [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
    actual_total = {0: F.col("tn") + F.col("fp"), 1: F.col("fn") + F.col("tp")}
    items = []
    for a, p, name in cells:
        fields = [F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(name).cast("bigint").alias("n")]
        if normalise:
            fields.append(F.try_divide(F.col(name).cast("double"),
                                       F.nullif(actual_total[a], F.lit(0)).cast("double")).alias("share"))
        items.append(F.struct(*fields))
    out = c.select(*(by or []), F.explode(F.array(*items)).alias("c"))
    return out.select(*(by or []), "c.*")


def _ordered_index(df: DataFrame, col: str, by: list[str], n_buckets: int) -> DataFrame:
    """Append ``_idx``: 1-based rank of ``col`` (unique within each ``by`` group),
    computed with range buckets cut at approximate quantiles."""
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = df.groupBy(*by).agg(F.percentile_approx(col, probs, 10_000).alias("_cuts"))
    # One set of splits for all groups keeps the Bucketizer simple: the union of
    # every group's cut points (at most groups x n_buckets values).
    points = sorted({float(x) for r in cuts.select("_cuts").collect() for x in (r._cuts or [])})
    splits = [float("-inf"), *(points or [0.0]), float("inf")]
    b = Bucketizer(splits=splits, inputCol=col, outputCol="_bucket", handleInvalid="keep")
    bucketed = b.transform(df.withColumn(col, F.col(col).cast("double")))
    sizes = bucketed.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_bn").over(before), F.lit(0))).drop("_bn")
    within = Window.partitionBy(*by, "_bucket").orderBy(col)
    return (bucketed.join(offsets, [*by, "_bucket"])
            .withColumn("_idx", F.col("_off") + F.row_number().over(within))
            .drop("_off"))


def _score_table(scored: DataFrame, label: str, score: str, by: list[str], n_buckets: int) -> DataFrame:
    """Per distinct score: pos, neg, and pos/neg strictly below it, with totals."""
    per = scored.where(F.col(score).isNotNull()).groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    idx = _ordered_index(per, score, by, n_buckets)
    b_tot = idx.groupBy(*by, "_bucket").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    b_off = b_tot.select(*by, "_bucket",
                         F.coalesce(F.sum("_bp").over(before), F.lit(0)).alias("_pb"),
                         F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_nb"),
                         F.sum("_bp").over(whole).alias("P"), F.sum("_bn").over(whole).alias("N"))
    within = Window.partitionBy(*by, "_bucket").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    return idx.join(b_off, [*by, "_bucket"]).select(
        *by, score, "_idx", "pos", "neg", "P", "N",
        (F.col("_pb") + F.coalesce(F.sum("pos").over(within), F.lit(0))).alias("pos_below"),
        (F.col("_nb") + F.coalesce(F.sum("neg").over(within), F.lit(0))).alias("neg_below"),
    )


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score",
            by: list[str] | None = None, n_buckets: int = 256) -> DataFrame:
    """Exact ROC area: P(random positive scores above random negative), ties 1/2.
    Null when a class is absent (or there are no scores)."""
    by = by or []
    t = _score_table(scored, label, score, by, n_buckets)
    auc = t.groupBy(*by).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2)).alias("_s"),
        F.first("P").alias("P"), F.first("N").alias("N"))
    out = auc.select(*by, F.try_divide(F.col("_s"), (F.col("P") * F.col("N")).cast("double")).alias("auc"))
    if by:
        return scored.select(*by).distinct().join(out, by, "left")
    return out


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score", n_buckets: int = 256) -> DataFrame:
    """ROC points: point 0 is (null, 0, 0); then, by descending threshold, the
    first and last thresholds and every threshold where the second difference
    of fp or tp counts is non-zero, with fpr = fp/N and tpr = tp/P."""
    from propensity.session import work_dir

    work_dir(scored.sparkSession)
    # The per-score table is used several times below (neighbours, ranks), so
    # it is checkpointed once to the shared checkpoint folder.
    t = _score_table(scored, label, score, [], n_buckets).checkpoint()
    # fp/tp at threshold t: rows scoring >= t; order j = 1 is the largest score.
    t = t.select(score, F.col("_idx").alias("asc"), (F.col("N") - F.col("neg_below")).alias("fp"),
                 (F.col("P") - F.col("pos_below")).alias("tp"), "P", "N")
    k = t.agg(F.max("asc").alias("k"))
    t = t.crossJoin(F.broadcast(k)).withColumn("j", F.col("k") - F.col("asc") + 1)
    prev = t.select((F.col("j") + 1).alias("j"), F.col("fp").alias("fp_prev"), F.col("tp").alias("tp_prev"))
    nxt = t.select((F.col("j") - 1).alias("j"), F.col("fp").alias("fp_next"), F.col("tp").alias("tp_next"))
    t = t.join(prev, "j", "left").join(nxt, "j", "left")
    d2fp = F.col("fp_prev") - 2 * F.col("fp") + F.col("fp_next")
    d2tp = F.col("tp_prev") - 2 * F.col("tp") + F.col("tp_next")
    kept = t.where((F.col("j") == 1) | (F.col("j") == F.col("k")) | (d2fp != 0) | (d2tp != 0))
    kept = kept.select(score, F.col("j").cast("double").alias("_j"), "fp", "tp", "P", "N")
    ranked = _ordered_index(kept, "_j", [], n_buckets)
    points = ranked.select(
        F.col("_idx").cast("int").alias("point"), F.col(score).cast("double").alias("threshold"),
        F.try_divide(F.col("fp").cast("double"), F.col("N").cast("double")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("P").cast("double")).alias("tpr"))
    origin = kept.limit(1).select(F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                                  F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(points)


def approx_roc_auc(scored: DataFrame, label: str = "label", score: str = "score", bins: int = 100_000) -> DataFrame:
    """ROC area from per-bin class counts over [min, max] of the scores: one
    aggregate plus a running sum over at most ``bins`` rows. Pairs in one bin
    count 1/2, so the error is at most the share of pairs sharing a bin."""
    rng = scored.agg(F.min(score).alias("_lo"), F.max(score).alias("_hi"))
    width = F.greatest(F.col("_hi") - F.col("_lo"), F.lit(1e-300))
    b = F.least(F.floor((F.col(score) - F.col("_lo")) / width * bins), F.lit(bins - 1))
    hist = (scored.where(F.col(score).isNotNull()).crossJoin(F.broadcast(rng)).withColumn("_b", b)
            .groupBy("_b").agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    cum = hist.withColumn("_nb", F.coalesce(F.sum("neg").over(before), F.lit(0)))
    tot = cum.agg(F.sum(F.col("pos") * (F.col("_nb") + F.col("neg") / 2)).alias("_s"),
                  F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return tot.select(F.try_divide(F.col("_s"), (F.col("P") * F.col("N")).cast("double")).alias("auc"))
