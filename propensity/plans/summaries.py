"""Group-level engagement summaries over the feature table.

All are single hash aggregates (partial aggregation map-side), so a state or
segment holding a large share of teachers does not concentrate in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensity.functions.text import state_key
from propensity.plans.features import current_for, features
from propensity.sources.tables import read_registry


def state_engagement_summary(feat: DataFrame) -> DataFrame:
    """Per state key (null state its own row): teachers, engaged, rate, mean counts."""
    return feat.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_teachers"),
        F.sum("engaged").cast("bigint").alias("n_engaged"),
        F.avg("engaged").alias("engagement_rate"),
        F.avg("n_schools").alias("avg_schools"),
        F.avg("n_students").alias("avg_students"),
    )


def cohort_engagement_by_month(feat: DataFrame) -> DataFrame:
    """Per registration month (null its own cohort): engagement and completion."""
    return feat.groupBy("reg_month").agg(
        F.count(F.lit(1)).alias("n_teachers"),
        F.sum("engaged").cast("bigint").alias("n_engaged"),
        (F.sum("engaged") / F.count(F.lit(1))).alias("engagement_rate"),
        F.try_divide(F.sum("n_students_done"), F.nullif(F.sum("n_students"), F.lit(0))).cast("double")
        .alias("students_done_share"),
    )


def engagement_by_segment(feat: DataFrame) -> DataFrame:
    """Per (age_band, day_period) that occurs: engagement, mean students, completion."""
    return feat.groupBy("age_band", "day_period").agg(
        F.count(F.lit(1)).alias("n_teachers"),
        F.avg("engaged").alias("engagement_rate"),
        F.avg("n_students").alias("avg_students"),
        F.try_divide(F.sum("n_students_done"), F.nullif(F.sum("n_students"), F.lit(0))).cast("double")
        .alias("completion_rate"),
    )


def engagement_funnel(feat: DataFrame) -> DataFrame:
    """Per state key (null its own row): how far teachers got - registered,
    registered a school, registered a student, completed at least one
    registration, engaged - with each step's share of the state's teachers."""
    steps = {
        "n_with_school": F.col("n_schools") > 0,
        "n_with_student": F.col("n_students") > 0,
        "n_with_completion": (F.col("n_schools_done") + F.col("n_students_done")) > 0,
        "n_engaged": F.col("engaged") == 1,
    }
    agg = feat.groupBy("state").agg(F.count(F.lit(1)).alias("n_teachers"),
                                    *[F.count_if(c).alias(n) for n, c in steps.items()])
    return agg.select("state", "n_teachers", *steps,
                      *[(F.col(n) / F.col("n_teachers")).alias(n.replace("n_", "share_", 1)) for n in steps])


def engagement_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    """Per state: teachers reaching each registration step, and their shares."""
    return engagement_funnel(features(
        spark, root, ["state", "engaged", "n_schools", "n_students", "n_schools_done", "n_students_done"]))


def state_engagement_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Per state: share of teachers who engage and mean schools and students per teacher."""
    return state_engagement_summary(features(spark, root, ["state", "engaged", "n_schools", "n_students"]))


def cohort_engagement_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Engagement and student completion by registration-month cohort."""
    return cohort_engagement_by_month(features(
        spark, root, ["reg_month", "engaged", "n_students", "n_students_done"]))


def engagement_by_segment_job(spark: SparkSession, root: str) -> DataFrame:
    """Engagement rate and mean students by age band and period of the day."""
    return engagement_by_segment(features(
        spark, root, ["age_band", "day_period", "engaged", "n_students", "n_students_done"]))


def approx_distinct_students_by_state(cur: dict[str, DataFrame], lg_k: int = 14) -> DataFrame:
    """Approximate distinct non-null student_id per teacher state key (null state
    its own row), from HyperLogLog sketches.

    Sketches are built per teacher first (map-side, so the bulk-upload
    teacher's rows never meet in one task), joined to the one-row-per-teacher
    table, and unioned per state. A sketch is a few kilobytes whatever the
    number of students; they can be stored and unioned later across exports.
    With lg_k = 14 the relative standard error is about 0.8 %, and small
    counts are held exactly by the sketch's list mode.
    """
    per_teacher = (cur["students"].where(F.col("teacher_id").isNotNull() & F.col("student_id").isNotNull())
                   .groupBy("teacher_id").agg(F.hll_sketch_agg("student_id", lg_k).alias("_sk")))
    teachers = cur["teachers"].select("teacher_id", state_key("state").alias("state"))
    joined = teachers.join(per_teacher, "teacher_id", "left")
    return joined.groupBy("state").agg(F.hll_union_agg("_sk", True).alias("_sk")).select(
        "state", F.coalesce(F.hll_sketch_estimate("_sk"), F.lit(0)).cast("bigint").alias("n_students_approx"))


def approx_distinct_students_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct students registered per state, for dashboards."""
    return approx_distinct_students_by_state(current_for(read_registry(spark, root), ["state"]))


def state_cohort_matrix(feat: DataFrame) -> DataFrame:
    """Engagement per (state, registration month) beside the rates of the whole state and the whole month."""
    cells = feat.groupBy("state", "reg_month").agg(
        F.count("*").alias("n_teachers"), F.sum("engaged").cast("bigint").alias("n_engaged"))

    def rate(by: str):
        whole = Window.partitionBy(by)
        return F.sum("n_engaged").over(whole) / F.sum("n_teachers").over(whole)

    return cells.withColumns({"engagement_rate": F.col("n_engaged") / F.col("n_teachers"),
                              "state_total_rate": rate("state"), "month_total_rate": rate("reg_month")})


def state_cohort_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """Engagement by state and registration month together, to tell regional effects from sign-up timing."""
    return state_cohort_matrix(features(spark, root, ["state", "reg_month", "engaged"]))


def student_grade_mix(cur: dict[str, DataFrame]) -> DataFrame:
    """Share of each normalised school year among the students registered in a state.

    Records are counted per teacher before they meet the teachers' states, so a
    teacher with very many students adds only a few rows.
    """
    grade = F.nullif(F.lower(F.trim(F.regexp_replace("grade", r"(?U)\s+", " "))), F.lit(""))
    per_teacher = (cur["students"].where("student_id is not null").groupBy("teacher_id", grade.alias("grade"))
                   .agg(F.count("*").alias("n")))
    teachers = cur["teachers"].select("teacher_id", state_key("state").alias("state"))
    mix = per_teacher.join(teachers, "teacher_id").groupBy("state", "grade").agg(F.sum("n").alias("n_students"))
    return mix.withColumn("share", F.col("n_students") / F.sum("n_students").over(Window.partitionBy("state")))


def student_grade_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of registered students in each school year per state, for outreach planning."""
    return student_grade_mix(current_for(read_registry(spark, root), ["state", "n_grades"]))
