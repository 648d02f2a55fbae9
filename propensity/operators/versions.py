"""Current state of versioned exports: the latest version of every record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str, version: str = "export_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``, columns unchanged.

    Implemented as ``max(struct(version, ...))`` in a hash aggregate rather than
    a ``row_number`` window: the aggregate combines map-side, so a key with a
    very large number of versions (or repeated rows) never lands whole in one
    task, and the result does not depend on row order or on how the input is
    split. Rows equal in (key, version) are copies, so ties are harmless.
    Rows with a null key are dropped (they identify no record).
    """
    others = [c for c in df.columns if c not in (key, version)]
    packed = F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("_latest")
    picked = df.where(F.col(key).isNotNull()).groupBy(key).agg(packed)
    return picked.select(*[F.col(key) if c == key else F.col(f"_latest.{c}").alias(c) for c in df.columns])


def superseded_count(df: DataFrame, key: str, version: str = "export_at") -> DataFrame:
    """Distinct rows that are not the latest version of their key (one-row count)."""
    distinct = df.distinct()
    latest = distinct.groupBy(key).agg(F.max(version).alias("_max"))
    return (
        distinct.join(latest, key)
        .where(F.col(version) < F.col("_max"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
