"""Per-teacher rollups of the child registration tables.

Both rollups aggregate before any join, so a teacher with many records
(one bulk-upload teacher owns about a tenth of the students) is combined
map-side and never multiplies rows in a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHOOL_COUNTS = ["n_schools", "n_schools_done"]
STUDENT_COUNTS = ["n_students", "n_students_done", "n_grades"]
CHILD_COUNTS = SCHOOL_COUNTS + STUDENT_COUNTS


def school_rollup(schools: DataFrame) -> DataFrame:
    """Per non-null teacher_id: schools with an id, and records with a completion.

    Without ``completed_raw`` only the schools are counted.
    """
    counts = [F.count("school_id").alias("n_schools")]
    if "completed_raw" in schools.columns:
        counts.append(F.count("completed_raw").alias("n_schools_done"))
    return schools.where(F.col("teacher_id").isNotNull()).groupBy("teacher_id").agg(*counts)


def student_rollup(students: DataFrame) -> DataFrame:
    """Per non-null teacher_id: students with an id, completed records, distinct grades.

    Grades compare exactly (case, spaces and Unicode form matter); null and
    empty grades are not counted. The distinct count is planned by Spark as a
    two-level aggregate on (teacher_id, grade) then teacher_id, which keeps
    the bulk-upload teacher's rows spread over many tasks. The counts of an
    absent ``completed_raw`` or ``grade`` are left out.
    """
    counts = [F.count("student_id").alias("n_students")]
    if "completed_raw" in students.columns:
        counts.append(F.count("completed_raw").alias("n_students_done"))
    if "grade" in students.columns:
        counts.append(F.count_distinct(F.when(F.col("grade") != "", F.col("grade"))).alias("n_grades"))
    return students.where(F.col("teacher_id").isNotNull()).groupBy("teacher_id").agg(*counts)


def attach_rollups(teachers: DataFrame, rollups: list[DataFrame], key: str = "teacher_id") -> DataFrame:
    """Left-join one-row-per-key rollups to the entity table.

    Every entity row is kept and none is added (rollups are unique per key);
    rollup rows of unknown keys disappear. Rollups grow with the entity table,
    so the joins are left to the planner: both sides are already hash
    partitioned on ``key`` by their aggregations, and AQE broadcasts a side
    only when its measured size is under the broadcast threshold.
    """
    out = teachers
    for r in rollups:
        out = out.join(r, key, "left")
    return out


def fill_counts(df: DataFrame, cols: list[str] = CHILD_COUNTS) -> DataFrame:
    """Counts that are null (no child rows) become 0."""
    return df.fillna(0, subset=[c for c in cols if c in df.columns])


def engagement_label(n_schools: str = "n_schools", n_students: str = "n_students"):
    """1 when the teacher registered at least one school or one student."""
    return ((F.col(n_schools) > 0) | (F.col(n_students) > 0)).cast("int")
