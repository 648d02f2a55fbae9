"""Feature-table jobs against their reference SQL, plus hand-computed edge cases."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from propensity.functions import dates as D
from propensity.functions.text import has_text, state_key
from propensity.plans import features as P
from propensity.plans import features_sql as S
from propensity.plans import quality as Q
from propensity.plans import summaries as M
from tests.oracle import assert_same

CASES = [
    (P.upsert_teachers_view, S.UPSERT_TEACHERS_SQL),
    (P.school_rollup_job, S.SCHOOL_ROLLUP_SQL),
    (P.student_rollup_job, S.STUDENT_ROLLUP_SQL),
    (P.join_child_rollups_job, S.JOIN_CHILD_ROLLUPS_SQL),
    (P.fill_missing_counts_job, S.FILL_MISSING_COUNTS_SQL),
    (P.engagement_label_job, S.ENGAGEMENT_LABEL_SQL),
    (P.label_distribution_job, S.LABEL_DISTRIBUTION_SQL),
    (P.dotnet_timestamps_job, S.DOTNET_TIMESTAMPS_SQL),
    (P.calendar_parts_job, S.CALENDAR_PARTS_SQL),
    (P.day_period_job, S.DAY_PERIOD_SQL),
    (P.age_years_job, S.AGE_YEARS_SQL),
    (P.age_band_job, S.AGE_BAND_SQL),
    (P.temporal_features_job, S.TEMPORAL_FEATURES_SQL),
    (P.presence_flags_job, S.PRESENCE_FLAGS_SQL),
    (P.profile_complete_job, S.PROFILE_COMPLETE_SQL),
    (P.frequency_encoding_job, S.FREQUENCY_ENCODING_SQL),
    (P.target_encoding_job, S.TARGET_ENCODING_SQL),
    (P.group_mean_encoding_job, S.GROUP_MEAN_ENCODING_SQL),
    (P.join_group_lookup_job, S.JOIN_GROUP_LOOKUP_SQL),
    (P.features, S.BUILD_FEATURES_SQL),
    (M.state_engagement_summary_job, S.STATE_ENGAGEMENT_SUMMARY_SQL),
    (M.engagement_funnel_job, S.ENGAGEMENT_FUNNEL_SQL),
    (M.cohort_engagement_by_month_job, S.COHORT_ENGAGEMENT_BY_MONTH_SQL),
    (M.engagement_by_segment_job, S.ENGAGEMENT_BY_SEGMENT_SQL),
    (Q.orphan_children_job, S.ORPHAN_CHILDREN_SQL),
    (Q.table_row_counts_job, S.TABLE_ROW_COUNTS_SQL),
    (Q.validate_sources_job, S.VALIDATE_SOURCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("columns,unread", [
    (["state", "engaged", "n_schools", "n_students"], {"city", "registered_raw", "born_raw", "completed_raw", "grade"}),
    (["reg_month", "engaged"], {"state", "city", "born_raw", "completed_raw", "grade"}),
])
def test_features_read_only_what_they_need(spark, sf001, columns, unread):
    df = P.features(spark, sf001, columns)
    assert df.columns == columns
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    read = {c for scan in scans for c in re.findall(r"(\w+):", scan)}
    assert len(scans) == 3 and not read & unread
    whole = P.features(spark, sf001).select(*columns)
    assert df.exceptAll(whole).count() == 0 and whole.exceptAll(df).count() == 0


def test_teachers_are_not_shuffled_by_state(spark, sf01):
    plan = P.features(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning(state" not in plan


def test_features_on_odd_rows(spark, data_root):
    root = f"{data_root}/odd"
    assert_same(P.features(spark, root), root, S.BUILD_FEATURES_SQL)


def test_features_do_not_depend_on_session_zone(spark, sf001):
    base = P.features(spark, sf001).orderBy("teacher_id").collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        other = P.features(spark, sf001).orderBy("teacher_id").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other


def test_dotnet_dates(spark):
    vals = [
        ("/Date(1735689600000)/", dt.datetime(2025, 1, 1)),
        ("x/Date(0)/y", dt.datetime(1970, 1, 1)),
        ("/Date(9223372036854)/", dt.datetime(2262, 4, 11, 23, 47, 16, 854000)),
        ("/Date(9223372036855)/", None),
        ("/Date(99999999999999999999)/", None),
        ("/Date(-86400000)/", None),
        ("/Date(1735689600000-0300)/", None),
        ("junk", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(v,) for v, _ in vals], "s string")
    got = [r.t for r in df.select(D.dotnet_timestamp("s").alias("t")).collect()]
    assert got == [e for _, e in vals]
    row = df.limit(1).select(*[c.alias(n) for n, c in D.calendar_parts(D.dotnet_timestamp("s")).items()]).first()
    assert (row.reg_month, row.reg_weekday, row.reg_day, row.reg_hour) == (1, 2, 1, 0)


def test_lenient_dates(spark):
    df = spark.createDataFrame([("/Date(-86400000)/",), ("/Date(1735689600000-0300)/",), ("/Date(5+0100)/",), ("x",)], "s string")
    got = [r.t for r in df.select(D.dotnet_timestamp("s", lenient=True).alias("t")).collect()]
    assert got == [dt.datetime(1969, 12, 31), dt.datetime(2025, 1, 1), dt.datetime(1970, 1, 1, 0, 0, 0, 5000), None]


def test_bins(spark):
    hours = [(0, None), (1, "madrugada"), (6, "madrugada"), (7, "manha"), (12, "manha"), (None, "manha"),
             (13, "tarde"), (18, "tarde"), (19, "noite"), (23, "noite")]
    df = spark.createDataFrame([(h,) for h, _ in hours], "h int")
    assert [r.p for r in df.select(D.day_period("h").alias("p")).collect()] == [p for _, p in hours]
    ages = [(0, None), (101, None), (1, "<30"), (30, "<30"), (31, "30-40"), (40, "30-40"), (None, "30-40"),
            (41, "40-50"), (50, "40-50"), (51, "50-60"), (60, "50-60"), (61, "60+"), (100, "60+"), (-3, None)]
    df = spark.createDataFrame([(a,) for a, _ in ages], "a int")
    assert [r.b for r in df.select(D.age_band("a").alias("b")).collect()] == [b for _, b in ages]


def test_text_keys(spark):
    df = spark.createDataFrame([(" qb ",), ("QB",), ("   ",), ("",), (None,), ("é",)], "s string")
    got = df.select(state_key("s").alias("k"), has_text("s").alias("h")).collect()
    assert [(r.k, r.h) for r in got] == [("QB", 1), ("QB", 1), (None, 0), (None, 0), (None, 0), ("é", 1)]


def test_rollups_and_encodings_hand_computed(spark):
    """Small hand-built registry: (id, state), schools and students with odd rows."""
    ts = dt.datetime(2025, 5, 1)
    teachers = spark.createDataFrame(
        [(1, "SP", "a", None, None, ts), (2, "SP", "b", None, None, ts), (3, "RJ", "c", None, None, ts),
         (4, None, "d", None, None, ts), (5, "sp ", "e", None, None, ts), (5, "sp ", "e", None, None, ts)],
        "teacher_id long, state string, city string, registered_raw string, born_raw string, export_at timestamp")
    schools = spark.createDataFrame(
        [(1, 1, 10, "x", ts), (2, 1, 10, None, ts), (3, 3, None, "x", ts), (4, 99, 11, "x", ts),
         (5, None, 12, "x", ts)],
        "record_id long, teacher_id long, school_id long, completed_raw string, export_at timestamp")
    students = spark.createDataFrame(
        [(1, 1, 20, "x", "8", ts), (2, 1, 21, None, "8", ts), (3, 1, 22, "x", None, ts),
         (4, 4, 23, None, "9", ts), (5, 4, None, None, "", ts)],
        "record_id long, teacher_id long, student_id long, completed_raw string, grade string, export_at timestamp")
    feat = P.features_from_raw({"teachers": teachers, "schools": schools, "students": students})
    got = {r.teacher_id: r for r in feat.collect()}
    assert len(got) == 5
    t1 = got[1]
    assert (t1.n_schools, t1.n_schools_done, t1.n_students, t1.n_students_done, t1.n_grades, t1.engaged) == (2, 1, 3, 2, 1, 1)
    assert (t1.state_count, round(t1.state_rate, 6), round(t1.state_avg_schools, 6), t1.state_avg_students) == (3, round(1 / 3, 6), round(2 / 3, 6), 1.0)
    assert (got[3].n_schools, got[3].n_schools_done, got[3].engaged, got[3].state_count, got[3].state_rate) == (0, 1, 0, 1, 0.0)
    t4 = got[4]
    assert (t4.n_students, t4.n_grades, t4.engaged, t4.state_count, t4.state_rate, t4.state_avg_schools) == (1, 1, 1, 0, 0.4, 0.0)
    assert got[5].state == "SP" and got[5].state_count == 3


def test_build_features_laws(spark, sf01):
    feat = P.features(spark, sf01)
    n_ids = P.upsert_teachers_view(spark, sf01).count()
    assert feat.count() == n_ids == feat.select("teacher_id").distinct().count()
    # Row order and repeated rows do not change the result.
    raw = {n: spark.read.parquet(f"{sf01}/{n}.parquet") for n in ("teachers", "schools", "students")}
    doubled = {n: df.unionByName(df).repartition(5) for n, df in raw.items()}
    a = P.features_from_raw(raw).orderBy("teacher_id").collect()
    b = P.features_from_raw(doubled).orderBy("teacher_id").collect()
    assert a == b


ODD_CASES = [
    (Q.validate_sources_job, S.VALIDATE_SOURCES_SQL),
    (Q.orphan_children_job, S.ORPHAN_CHILDREN_SQL),
    (Q.table_row_counts_job, S.TABLE_ROW_COUNTS_SQL),
    (P.student_rollup_job, S.STUDENT_ROLLUP_SQL),
    (M.engagement_funnel_job, S.ENGAGEMENT_FUNNEL_SQL),
    (M.engagement_by_segment_job, S.ENGAGEMENT_BY_SEGMENT_SQL),
]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_odd_rows_match_reference_sql(spark, data_root, job, sql):
    root = f"{data_root}/odd"
    assert_same(job(spark, root), root, sql)


def test_job_registry_lists_callables():
    from propensity.__main__ import JOBS
    assert all(callable(f) for f in JOBS.values()) and "build_features" in JOBS
