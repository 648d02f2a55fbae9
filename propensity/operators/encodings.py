"""Per-state encodings of the teacher table, fused into one aggregate.

A single ``groupBy(state)`` produces the frequency, the engagement rate and the
mean child counts (instead of one pass per statistic). The grouped result has
one row per state, so it is tiny next to the teacher table; the join back is a
plain equi-join that AQE turns into a broadcast once it has measured the
lookup side, and into a skew-split sort-merge join otherwise. Aggregating
first also means a state holding a large share of the teachers is combined
map-side instead of being sent to one task, as a window over the state would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATE_COLUMNS = ["state_count", "state_rate", "state_avg_schools", "state_avg_students"]


def state_totals(df: DataFrame, key: str = "state") -> DataFrame:
    """Per state key (null key included): teachers, engaged, schools, students."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("engaged").alias("_engaged"),
        F.sum("n_schools").alias("_schools"),
        F.sum("n_students").alias("_students"),
    )


def state_lookup(totals: DataFrame, key: str = "state") -> DataFrame:
    """Per non-null state key: the four encodings."""
    return totals.where(F.col(key).isNotNull()).select(
        key,
        F.col("_n").alias("state_count"),
        (F.col("_engaged") / F.col("_n")).alias("state_rate"),
        (F.col("_schools") / F.col("_n")).alias("state_avg_schools"),
        (F.col("_students") / F.col("_n")).alias("state_avg_students"),
    )


def overall_rate(totals: DataFrame) -> DataFrame:
    """One row: the engaged mean over all teachers, null-state teachers included."""
    return totals.agg((F.sum("_engaged") / F.sum("_n")).alias("_overall_rate"))


def attach_from_totals(df: DataFrame, totals: DataFrame, key: str = "state") -> DataFrame:
    """Append state_count, state_rate, state_avg_schools and state_avg_students from per-state totals.

    A null key never matches a state (plain ``=``, not null-safe) and takes the
    defaults 0, the overall engaged mean, 0 and 0; unseen states would too.
    The overall mean is one row by construction, so broadcasting it is safe.
    """
    lookup = state_lookup(totals, key)
    overall = F.broadcast(overall_rate(totals))
    out = df.join(lookup, key, "left").crossJoin(overall)
    return out.withColumns({
        "state_count": F.coalesce(F.col("state_count"), F.lit(0).cast("bigint")),
        "state_rate": F.coalesce(F.col("state_rate"), F.col("_overall_rate")),
        "state_avg_schools": F.coalesce(F.col("state_avg_schools"), F.lit(0.0)),
        "state_avg_students": F.coalesce(F.col("state_avg_students"), F.lit(0.0)),
    }).drop("_overall_rate")
