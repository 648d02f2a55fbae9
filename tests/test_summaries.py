"""Laws of the state, month and school-year summaries."""

import pytest
from pyspark.sql import functions as F

from propensity.plans import summaries
from propensity.plans.features import features


def test_cohort_matrix_adds_up(spark, sf01):
    feat = features(spark, sf01)
    cells = summaries.state_cohort_matrix(feat)
    by_state = {r.state: r for r in summaries.state_engagement_summary(feat).collect()}
    for r in cells.groupBy("state").agg(F.sum("n_teachers").alias("n"), F.first("state_total_rate").alias("rate")).collect():
        assert r.n == by_state[r.state].n_teachers and r.rate == pytest.approx(by_state[r.state].engagement_rate)
    by_month = {r.reg_month: r for r in summaries.cohort_engagement_by_month(feat).collect()}
    for r in cells.groupBy("reg_month").agg(F.sum("n_engaged").alias("n"), F.first("month_total_rate").alias("rate")).collect():
        assert r.n == by_month[r.reg_month].n_engaged and r.rate == pytest.approx(by_month[r.reg_month].engagement_rate)


def test_grade_mix_merges_case_and_white_space(spark, sf01):
    teachers = spark.createDataFrame([(1, " sp"), (2, None)], "teacher_id long, state string")
    students = spark.createDataFrame(
        [(1, 1, "Grade\u00a07 "), (1, 2, "grade  7"), (1, 3, "\u00a0"), (1, None, "x"), (2, 4, "x"), (9, 5, "x"), (None, 6, "x")],
        "teacher_id long, student_id long, grade string")
    rows = {(r.state, r.grade): (r.n_students, r.share) for r in summaries.student_grade_mix(
        {"teachers": teachers, "students": students}).collect()}
    assert {k: v[0] for k, v in rows.items()} == {("SP", "grade 7"): 2, ("SP", None): 1, (None, "x"): 1}
    assert rows["SP", "grade 7"][1] == pytest.approx(2 / 3)
    mix = summaries.student_grade_mix_job(spark, sf01)
    assert mix.agg(F.sum("n_students")).first()[0] == features(spark, sf01).agg(F.sum("n_students")).first()[0]
