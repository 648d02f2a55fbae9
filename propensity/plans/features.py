"""The per-teacher feature table and the queries that expose its parts.

Plan: scan the three registry tables with declared schemas -> keep the latest
version of every record -> roll schools and students up per teacher -> left
join to current teachers -> fill counts, label -> dates, presence flags ->
fused per-state encodings. Shuffles: one per table for the version merge
(keyed by record), which the rollup aggregates and the teacher joins reuse
as far as their keys allow; one small aggregate by state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.functions import dates as D
from propensity.functions.text import has_text, state_key
from propensity.operators.encodings import STATE_COLUMNS, attach_from_totals, state_totals
from propensity.operators.rollups import (
    CHILD_COUNTS,
    attach_rollups,
    engagement_label,
    fill_counts,
    school_rollup,
    student_rollup,
)
from propensity.operators.versions import latest_versions
from propensity.session import job_dir
from propensity.sources.landing import write_table
from propensity.sources.tables import KEYS, read_registry, read_table

FEATURE_COLUMNS = [
    "teacher_id", "state", "n_schools", "n_schools_done", "n_students", "n_students_done",
    "n_grades", "engaged", "registered_at", "born_at", "reg_month", "reg_weekday", "reg_day",
    "reg_hour", "day_period", "age", "age_band", "has_city", "has_state", "profile_complete",
    "state_count", "state_rate", "state_avg_schools", "state_avg_students",
]

REGISTRATION_COLUMNS = ["registered_at", "reg_month", "reg_weekday", "reg_day", "reg_hour", "day_period"]
BIRTH_COLUMNS = ["born_at", "age", "age_band"]

# The features that each raw column is read for; ids and export times are always read.
READ_FOR = {
    "state": {"state", "has_state", "profile_complete", *STATE_COLUMNS},
    "city": {"has_city", "profile_complete"},
    "registered_raw": set(REGISTRATION_COLUMNS),
    "born_raw": set(BIRTH_COLUMNS),
    "completed_raw": {"n_schools_done", "n_students_done"},
    "grade": {"n_grades"},
}


# --------------------------------------------------------------------------
# Pure transforms
# --------------------------------------------------------------------------

def current(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Latest version of every teacher, school record and student record."""
    return {name: latest_versions(df, KEYS[name]) for name, df in raw.items()}


def current_for(raw: dict[str, DataFrame], columns: list[str]) -> dict[str, DataFrame]:
    """As ``current``, without the raw columns that none of the features ``columns`` needs.

    The version merge packs whole rows, so columns have to go before it to stay
    out of the scans and the shuffles. Rows equal in key and export time are
    copies, so the remaining values are the same.
    """
    unused = [c for c, wanted in READ_FOR.items() if not wanted & set(columns)]
    return current({name: df.drop(*unused) for name, df in raw.items()})


def temporal_features(teachers: DataFrame) -> DataFrame:
    """Append registration-time and age features.

    A group is skipped, without failing, when its raw column is absent:
    without ``registered_raw`` no registration columns are added, without
    ``born_raw`` no birth columns. Age appears once.
    """
    cols = {}
    if "registered_raw" in teachers.columns:
        reg = D.dotnet_timestamp("registered_raw")
        cols["registered_at"] = reg
        cols.update(D.calendar_parts(reg))
        cols["day_period"] = D.day_period(F.hour(reg))
    if "born_raw" in teachers.columns:
        born = D.dotnet_timestamp("born_raw")
        cols["born_at"] = born
        cols["age"] = D.age_years(born)
        cols["age_band"] = D.age_band(D.age_years(born))
    return teachers.withColumns(cols) if cols else teachers


def presence_flags(teachers: DataFrame) -> DataFrame:
    """Append has_city, has_state and profile_complete (never null), as far as their columns are there."""
    flags = {f"has_{c}": has_text(c) for c in ("city", "state") if c in teachers.columns}
    if len(flags) == 2:
        flags["profile_complete"] = flags["has_city"] * flags["has_state"]
    return teachers.withColumns(flags) if flags else teachers


def child_counts(cur: dict[str, DataFrame]) -> DataFrame:
    """Current teachers with their five child counts (null where no rollup row)."""
    return attach_rollups(
        cur["teachers"].select("teacher_id"),
        [school_rollup(cur["schools"]), student_rollup(cur["students"])],
    )


def labelled_counts(cur: dict[str, DataFrame]) -> DataFrame:
    """Current teachers with filled counts and the engagement label."""
    return fill_counts(child_counts(cur)).withColumn("engaged", engagement_label())


def base_features(cur: dict[str, DataFrame]) -> DataFrame:
    """Per current teacher: every feature that depends on that teacher alone
    (counts, label, dates, flags, state key) - all but the state encodings.
    Features of absent raw columns are left out."""
    base = attach_rollups(
        cur["teachers"].drop("export_at"),
        [school_rollup(cur["schools"]), student_rollup(cur["students"])],
    )
    base = fill_counts(base).withColumn("engaged", engagement_label())
    base = presence_flags(temporal_features(base))
    if "state" in base.columns:
        base = base.withColumn("state", state_key("state"))
    return base.select(*[c for c in FEATURE_COLUMNS if c in base.columns])


def feature_table(cur: dict[str, DataFrame], columns: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """One row per current teacher with the given columns of ``FEATURE_COLUMNS``.

    The per-teacher base is read twice (per-state totals and the join back).
    It is checkpointed once to the shared checkpoint folder, so the raw
    tables are scanned, merged and rolled up once instead of once per use;
    the checkpoint holds one row per teacher, far less than the child tables.
    The per-state totals are written too, so the planner knows their real size
    and broadcasts them instead of shuffling all teachers by state.
    Without state encodings among ``columns`` there is one read and no checkpoint.
    Features whose raw columns ``cur`` lacks are left out.
    """
    out = base_features(cur)
    if set(columns) & set(STATE_COLUMNS):
        spark = out.sparkSession
        folder = job_dir(spark, "state_totals", fresh=True)
        read = {"state", "engaged", "n_schools", "n_students", *columns}
        base = out.select(*[c for c in out.columns if c in read]).checkpoint()
        out = attach_from_totals(base, write_table(state_totals(base), folder))
    return out.select(*[c for c in columns if c in out.columns])


def features_from_raw(raw: dict[str, DataFrame]) -> DataFrame:
    return feature_table(current(raw))


# --------------------------------------------------------------------------
# Jobs over a folder of raw tables
# --------------------------------------------------------------------------

def _cur(spark: SparkSession, root: str, columns: list[str]) -> dict[str, DataFrame]:
    return current_for(read_registry(spark, root), columns)


def features(spark: SparkSession, root: str, columns: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """The given columns of the feature table over the raw tables under ``root`` (lazy, not written)."""
    return feature_table(_cur(spark, root, columns), columns)


def upsert_teachers_view(spark: SparkSession, root: str, cols: list[str] | None = None) -> DataFrame:
    """Current teachers. With ``cols``, only those columns are read: rows equal
    in (teacher_id, export_at) are copies, so projecting before the version
    merge gives the same values and keeps unused text columns out of the scan."""
    t = read_table(spark, root, "teachers")
    if cols:
        t = t.select("teacher_id", "export_at", *[c for c in cols if c not in ("teacher_id", "export_at")])
    return latest_versions(t, "teacher_id")


def school_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Per teacher: registered schools and completed school registrations."""
    return school_rollup(latest_versions(read_table(spark, root, "schools"), "record_id"))


def student_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Per teacher: registered students, completed registrations, distinct grades."""
    return student_rollup(latest_versions(read_table(spark, root, "students"), "record_id"))


def join_child_rollups_job(spark: SparkSession, root: str) -> DataFrame:
    """Every current teacher with the five counts, null where there are no records."""
    return child_counts(_cur(spark, root, CHILD_COUNTS))


def fill_missing_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Every current teacher with the five counts, 0 where there are no records."""
    return fill_counts(child_counts(_cur(spark, root, CHILD_COUNTS)))


def engagement_label_job(spark: SparkSession, root: str) -> DataFrame:
    """1 for teachers with at least one school or student, else 0."""
    return labelled_counts(_cur(spark, root, ["engaged"])).select("teacher_id", "engaged")


def label_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    """Teachers per label value and each class's share of all teachers."""
    labels = labelled_counts(_cur(spark, root, ["engaged"]))
    counts = labels.groupBy("engaged").agg(F.count(F.lit(1)).alias("n"))
    total = F.broadcast(counts.agg(F.sum("n").alias("_total")))
    return counts.crossJoin(total).select(
        "engaged", "n", (F.col("n") / F.col("_total")).alias("share")
    )


def dotnet_timestamps_job(spark: SparkSession, root: str) -> DataFrame:
    """Registration and birth values of current teachers parsed to timestamps."""
    t = upsert_teachers_view(spark, root, ["registered_raw", "born_raw"])
    return t.select(
        "teacher_id",
        D.dotnet_timestamp("registered_raw").alias("registered_at"),
        D.dotnet_timestamp("born_raw").alias("born_at"),
    )


def calendar_parts_job(spark: SparkSession, root: str) -> DataFrame:
    """Month, weekday (Monday 0), day and hour of each teacher's registration."""
    t = upsert_teachers_view(spark, root, ["registered_raw"])
    parts = D.calendar_parts(D.dotnet_timestamp("registered_raw"))
    return t.select("teacher_id", *[c.alias(n) for n, c in parts.items()])


def day_period_job(spark: SparkSession, root: str) -> DataFrame:
    """Period of the day of each teacher's registration hour."""
    t = upsert_teachers_view(spark, root, ["registered_raw"])
    return t.select("teacher_id", D.day_period(F.hour(D.dotnet_timestamp("registered_raw"))).alias("day_period"))


def age_years_job(spark: SparkSession, root: str) -> DataFrame:
    """Age of each teacher as 2025 minus birth year."""
    t = upsert_teachers_view(spark, root, ["born_raw"])
    return t.select("teacher_id", D.age_years(D.dotnet_timestamp("born_raw")).alias("age"))


def age_band_job(spark: SparkSession, root: str) -> DataFrame:
    """Age band of each teacher."""
    t = upsert_teachers_view(spark, root, ["born_raw"])
    return t.select("teacher_id", D.age_band(D.age_years(D.dotnet_timestamp("born_raw"))).alias("age_band"))


def temporal_features_job(spark: SparkSession, root: str) -> DataFrame:
    """All registration-time and age features of current teachers."""
    t = temporal_features(upsert_teachers_view(spark, root, ["registered_raw", "born_raw"]))
    cols = ["teacher_id"] + [c for c in REGISTRATION_COLUMNS + BIRTH_COLUMNS if c in t.columns]
    return t.select(*cols)


def presence_flags_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether each current teacher has a municipality and a state."""
    return presence_flags(upsert_teachers_view(spark, root, ["city", "state"])).select("teacher_id", "has_city", "has_state")


def profile_complete_job(spark: SparkSession, root: str) -> DataFrame:
    """1 for teachers with both a municipality and a state."""
    return presence_flags(upsert_teachers_view(spark, root, ["city", "state"])).select("teacher_id", "profile_complete")


def frequency_encoding_job(spark: SparkSession, root: str) -> DataFrame:
    """Each teacher's state encoded as the number of teachers in that state.

    Needs only the teacher table: one small aggregate by state key, joined back.
    """
    t = upsert_teachers_view(spark, root, ["state"]).select("teacher_id", state_key("state").alias("state"))
    counts = t.where(F.col("state").isNotNull()).groupBy("state").agg(F.count(F.lit(1)).alias("state_count"))
    return t.join(counts, "state", "left").select(
        "teacher_id", F.coalesce(F.col("state_count"), F.lit(0).cast("bigint")).alias("state_count")
    )


def target_encoding_job(spark: SparkSession, root: str) -> DataFrame:
    """Each teacher's state encoded as that state's unsmoothed engagement rate."""
    return features(spark, root, ["teacher_id", "state_rate"])


def group_mean_encoding_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean schools and students per teacher of each teacher's state."""
    return features(spark, root, ["teacher_id", "state_avg_schools", "state_avg_students"])


def join_group_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """All per-state statistics attached to each teacher in one pass."""
    return features(spark, root, ["teacher_id", "state", *STATE_COLUMNS])
