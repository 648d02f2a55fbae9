"""Dataset preparation: feature gate, feature matrix, exact medians,
reproducible stratified splits and folds, and train-only standard scaling.

Statistics are computed with one aggregate each; the only values that reach
the driver are per-feature statistics and per-class counts, never rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The twelve candidate model features, in the order the model sees them.
CANDIDATES = [
    "has_city", "has_state", "profile_complete",
    "state_count", "state_rate", "state_avg_schools", "state_avg_students",
    "reg_month", "reg_weekday", "reg_day", "reg_hour",
    "age",
]

# Order of a row within its class is given by md5('<seed>:<id>'); the first
# HASH_PREFIX hex digits name one of 16**HASH_PREFIX buckets, which spread the
# ranking over many tasks instead of one window partition per class.
HASH_PREFIX = 3


# --------------------------------------------------------------------------
# Feature gate and matrix
# --------------------------------------------------------------------------

def feature_coverage(feat: DataFrame, candidates: list[str] = CANDIDATES, min_share: float = 0.5) -> DataFrame:
    """Per present candidate: position, non-null count, total and whether it is
    kept (strictly more than ``min_share`` non-null). One aggregate pass."""
    present = [(i + 1, c) for i, c in enumerate(candidates) if c in feat.columns]
    agg = feat.agg(F.count(F.lit(1)).alias("_total"), *[F.count(c).alias(f"_nn_{c}") for _, c in present])
    rows = F.explode(F.array(*[
        F.struct(F.lit(pos).alias("position"), F.lit(c).alias("feature"), F.col(f"_nn_{c}").alias("non_null"))
        for pos, c in present
    ])).alias("r")
    out = agg.select("_total", rows).select(
        F.col("r.position").cast("int").alias("position"), "r.feature",
        F.col("r.non_null").cast("bigint").alias("non_null"), F.col("_total").cast("bigint").alias("total"),
    )
    return out.withColumn("kept", F.col("non_null") > F.lit(min_share) * F.col("total"))


def kept_features(coverage: DataFrame) -> list[str]:
    """Names of kept features in candidate order (at most a dozen values)."""
    return [r.feature for r in coverage.where("kept").orderBy("position").select("feature").collect()]


def feature_matrix(feat: DataFrame, kept: list[str], label: str = "engaged") -> DataFrame:
    """teacher_id, features (array of doubles in candidate order, nulls kept), label."""
    return feat.select(
        "teacher_id",
        F.array(*[F.col(c).cast("double") for c in kept]).alias("features"),
        F.col(label).cast("double").alias("label"),
    )


def wide_matrix(feat: DataFrame, kept: list[str], label: str = "engaged") -> DataFrame:
    """teacher_id, label and one double column per kept feature."""
    return feat.select("teacher_id", F.col(label).cast("double").alias("label"),
                       *[F.col(c).cast("double").alias(c) for c in kept])


# --------------------------------------------------------------------------
# Exact median imputation
# --------------------------------------------------------------------------

def exact_medians(wide: DataFrame, kept: list[str]) -> DataFrame:
    """Per kept feature: position and the exact median of its non-null values
    (the mean of the two middle values for an even count).

    Values are first counted per (feature, value) - a map-side combined
    aggregate whose size is the number of distinct values, not rows - and the
    middle ranks are then found with a running count over those distinct
    values, one window partition per feature.
    """
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("feature"), F.col(c).alias("value"))
        for i, c in enumerate(kept)
    ])).alias("r")).select("r.*").where(F.col("value").isNotNull())
    counts = long.groupBy("position", "feature", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("feature").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumns({
        "cum": F.sum("n").over(w),
        "total": F.sum("n").over(Window.partitionBy("feature")),
    })
    lo = F.floor((F.col("total") + 1) / 2)
    hi = F.floor(F.col("total") / 2) + 1
    return cum.groupBy("position", "feature").agg(
        F.min(F.when(F.col("cum") >= lo, F.col("value"))).alias("_lo"),
        F.min(F.when(F.col("cum") >= hi, F.col("value"))).alias("_hi"),
    ).select(F.col("position").cast("int"), "feature", ((F.col("_lo") + F.col("_hi")) / 2).alias("median"))


def approx_medians(wide: DataFrame, kept: list[str], accuracy: int = 10_000) -> DataFrame:
    """Per kept feature: a median from a mergeable quantile sketch (one pass,
    bounded memory whatever the number of distinct values); rank error at most
    1/accuracy of the count."""
    row = wide.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in kept])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("feature"), F.col(c).cast("double").alias("median"))
        for i, c in enumerate(kept)
    ])).alias("r")).select(F.col("r.position").cast("int").alias("position"), "r.feature", "r.median")


def impute(wide: DataFrame, medians: DataFrame, kept: list[str]) -> DataFrame:
    """Replace each kept feature's nulls by its median; nothing else changes.

    ``medians`` has one row per feature, so it is pivoted to a single row and
    cross-joined by broadcast (a one-row side)."""
    one = medians.groupBy().pivot("feature", kept).agg(F.first("median"))
    one = one.select(*[F.col(c).alias(f"_m_{c}") for c in kept])
    out = wide.crossJoin(F.broadcast(one))
    return out.select(*[F.coalesce(F.col(c), F.col(f"_m_{c}")).alias(c) if c in kept else F.col(c)
                        for c in wide.columns])


# --------------------------------------------------------------------------
# Stratified split and folds
# --------------------------------------------------------------------------

def holdout_quota(class_counts: dict, fraction: float) -> dict:
    """Rows of each class to hold out: ceil(fraction * n) in total, shared by
    largest remainder (ties to the smaller label)."""
    n = sum(class_counts.values())
    h = math.ceil(round(fraction * n, 9))
    base = {c: (h * k) // n if n else 0 for c, k in class_counts.items()}
    rest = h - sum(base.values())
    by_frac = sorted(class_counts, key=lambda c: (-((h * class_counts[c]) % n) if n else 0, c))
    for c in by_frac[:rest]:
        base[c] += 1
    return base


def seeded_order(id_col: str, seed: int) -> Column:
    """Hex md5 of '<seed>:<id>': a reproducible pseudo-random order of ids."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def class_rank(df: DataFrame, id_col: str, label: str, seed: int) -> DataFrame:
    """Append ``_rank``: 1-based position of each row within its class when the
    class is ordered by (seeded hash, id).

    Rows are ranked inside (class, hash-bucket) windows - thousands of small
    partitions - and shifted by the count of their class in earlier buckets;
    the per-(class, bucket) counts are a table of at most
    classes x 16**HASH_PREFIX rows, broadcast by that bound. The result equals
    one ranking per class but never routes a class through a single task.
    """
    h = seeded_order(id_col, seed)
    keyed = df.withColumns({"_h": h, "_bucket": F.conv(F.substring(h, 1, HASH_PREFIX), 16, 10).cast("int")})
    counts = keyed.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    ranked = keyed.join(F.broadcast(offsets), [label, "_bucket"])
    within = Window.partitionBy(label, "_bucket").orderBy("_h", id_col)
    return ranked.withColumn("_rank", F.col("_offset") + F.row_number().over(within)).drop("_h", "_bucket", "_offset")


def stratified_split(
    df: DataFrame, id_col: str = "teacher_id", label: str = "label",
    test: float = 0.2, validation: float = 0.2, seed: int = 42, folds: int = 5,
) -> DataFrame:
    """Append ``split`` ('train', 'validation', 'test') and ``fold`` (train rows only).

    Test takes ceil(test*n) rows, validation ceil(validation*m) of the m
    others; each holdout is stratified by largest remainder. Within a class,
    rows ordered by the seeded hash fill test first, then validation, then
    train; train rows get fold (train rank - 1) mod ``folds``, so the fold
    sizes of a class differ by at most one. Ids must be unique and non-null.
    The assignment depends only on ids, labels and the seed, never on
    partitioning. The class counts (one value per class) are read on the
    driver to size the quotas.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    q_test = holdout_quota(counts, test)
    rest = {c: counts[c] - q_test[c] for c in counts}
    q_val = holdout_quota(rest, validation)
    ranked = class_rank(df, id_col, label, seed)
    qt = F.create_map(*[x for c in counts for x in (F.lit(c), F.lit(q_test[c]))])[F.col(label)]
    qv = F.create_map(*[x for c in counts for x in (F.lit(c), F.lit(q_val[c]))])[F.col(label)]
    split = F.when(F.col("_rank") <= qt, "test").when(F.col("_rank") <= qt + qv, "validation").otherwise("train")
    fold = F.when(split == "train", F.pmod(F.col("_rank") - qt - qv - 1, F.lit(folds)).cast("int"))
    return ranked.withColumns({"split": split, "fold": fold}).drop("_rank")


# --------------------------------------------------------------------------
# Standard scaling fitted on train rows
# --------------------------------------------------------------------------

def scaling_stats(train: DataFrame, cols: list[str]) -> DataFrame:
    """One row: mean and population deviation of each column (deviation 0 -> 1)."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"_mu_{c}"), F.stddev_pop(c).alias(f"_sd_{c}")]
    row = train.agg(*aggs)
    return row.select(*[F.col(f"_mu_{c}") for c in cols],
                      *[F.when(F.col(f"_sd_{c}") == 0, 1.0).otherwise(F.col(f"_sd_{c}")).alias(f"_sd_{c}")
                        for c in cols])


def standard_scale(df: DataFrame, stats: DataFrame, cols: list[str]) -> DataFrame:
    """Z-score ``cols`` with the given one-row statistics (broadcast, one row)."""
    out = df.crossJoin(F.broadcast(stats))
    return out.select(*[((F.col(c) - F.col(f"_mu_{c}")) / F.col(f"_sd_{c}")).alias(c) if c in cols else F.col(c)
                        for c in df.columns])
