"""Reference SQL (DuckDB dialect) for the feature-table jobs.

Each constant states, over views named ``teachers``, ``schools``, ``students``
and ``export_files``, what the Spark job of the same name returns. The tests
run both and compare the rows; the SQL is a specification, not a code path.
"""

# Latest version of every record, then the per-teacher feature table.
_CURRENT = """
ct AS (
  SELECT teacher_id, state, city, registered_raw, born_raw, export_at FROM (
    SELECT *, row_number() OVER (PARTITION BY teacher_id ORDER BY export_at DESC) AS rn
    FROM teachers WHERE teacher_id IS NOT NULL) WHERE rn = 1),
cs AS (
  SELECT record_id, teacher_id, school_id, completed_raw, export_at FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY export_at DESC) AS rn
    FROM schools WHERE record_id IS NOT NULL) WHERE rn = 1),
cst AS (
  SELECT record_id, teacher_id, student_id, completed_raw, grade, export_at FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY export_at DESC) AS rn
    FROM students WHERE record_id IS NOT NULL) WHERE rn = 1),
sr AS (
  SELECT teacher_id, count(school_id) AS n_schools, count(completed_raw) AS n_schools_done
  FROM cs WHERE teacher_id IS NOT NULL GROUP BY teacher_id),
tr AS (
  SELECT teacher_id, count(student_id) AS n_students, count(completed_raw) AS n_students_done,
         count(DISTINCT CASE WHEN grade <> '' THEN grade END) AS n_grades
  FROM cst WHERE teacher_id IS NOT NULL GROUP BY teacher_id),
dt AS (
  SELECT *,
    CASE WHEN r_ms <= 9223372036854 THEN make_timestamp(r_ms * 1000) END AS registered_at,
    CASE WHEN b_ms <= 9223372036854 THEN make_timestamp(b_ms * 1000) END AS born_at
  FROM (SELECT *,
    try_cast(nullif(regexp_extract(registered_raw, '/Date\\(([0-9]+)\\)/', 1), '') AS BIGINT) AS r_ms,
    try_cast(nullif(regexp_extract(born_raw, '/Date\\(([0-9]+)\\)/', 1), '') AS BIGINT) AS b_ms
  FROM ct)),
tf AS (
  SELECT teacher_id, state, city, registered_at, born_at,
    CAST(month(registered_at) AS INTEGER) AS reg_month,
    CAST(isodow(registered_at) - 1 AS INTEGER) AS reg_weekday,
    CAST(day(registered_at) AS INTEGER) AS reg_day,
    CAST(hour(registered_at) AS INTEGER) AS reg_hour,
    CAST(2025 - year(born_at) AS INTEGER) AS age
  FROM dt),
tb AS (
  SELECT *,
    CASE WHEN coalesce(reg_hour, 12) > 0 AND coalesce(reg_hour, 12) <= 6 THEN 'madrugada'
         WHEN coalesce(reg_hour, 12) > 6 AND coalesce(reg_hour, 12) <= 12 THEN 'manha'
         WHEN coalesce(reg_hour, 12) > 12 AND coalesce(reg_hour, 12) <= 18 THEN 'tarde'
         WHEN coalesce(reg_hour, 12) > 18 AND coalesce(reg_hour, 12) <= 24 THEN 'noite' END AS day_period,
    CASE WHEN coalesce(age, 40) > 0 AND coalesce(age, 40) <= 30 THEN '<30'
         WHEN coalesce(age, 40) > 30 AND coalesce(age, 40) <= 40 THEN '30-40'
         WHEN coalesce(age, 40) > 40 AND coalesce(age, 40) <= 50 THEN '40-50'
         WHEN coalesce(age, 40) > 50 AND coalesce(age, 40) <= 60 THEN '50-60'
         WHEN coalesce(age, 40) > 60 AND coalesce(age, 40) <= 100 THEN '60+' END AS age_band,
    CASE WHEN length(trim(city, ' ')) > 0 THEN 1 ELSE 0 END AS has_city,
    CASE WHEN length(trim(state, ' ')) > 0 THEN 1 ELSE 0 END AS has_state,
    nullif(translate(trim(state, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS skey
  FROM tf),
base AS (
  SELECT tb.teacher_id, tb.skey AS state,
    coalesce(sr.n_schools, 0) AS n_schools, coalesce(sr.n_schools_done, 0) AS n_schools_done,
    coalesce(tr.n_students, 0) AS n_students, coalesce(tr.n_students_done, 0) AS n_students_done,
    coalesce(tr.n_grades, 0) AS n_grades,
    CASE WHEN coalesce(sr.n_schools, 0) > 0 OR coalesce(tr.n_students, 0) > 0 THEN 1 ELSE 0 END AS engaged,
    tb.registered_at, tb.born_at, tb.reg_month, tb.reg_weekday, tb.reg_day, tb.reg_hour,
    tb.day_period, tb.age, tb.age_band, tb.has_city, tb.has_state,
    CASE WHEN tb.has_city = 1 AND tb.has_state = 1 THEN 1 ELSE 0 END AS profile_complete
  FROM tb LEFT JOIN sr USING (teacher_id) LEFT JOIN tr USING (teacher_id)),
lk AS (
  SELECT state, count(*) AS state_count, avg(engaged) AS state_rate,
         avg(n_schools) AS state_avg_schools, avg(n_students) AS state_avg_students
  FROM base WHERE state IS NOT NULL GROUP BY state),
feat AS (
  SELECT b.*, coalesce(lk.state_count, 0) AS state_count,
    coalesce(lk.state_rate, (SELECT avg(engaged) FROM base)) AS state_rate,
    coalesce(lk.state_avg_schools, 0) AS state_avg_schools,
    coalesce(lk.state_avg_students, 0) AS state_avg_students
  FROM base b LEFT JOIN lk ON b.state = lk.state)
"""


def _q(select: str) -> str:
    return "WITH " + _CURRENT.strip() + "\n" + select


BUILD_FEATURES_SQL = _q("SELECT * FROM feat")

UPSERT_TEACHERS_SQL = _q("SELECT * FROM ct")
UPSERT_SCHOOLS_SQL = _q("SELECT * FROM cs")
UPSERT_STUDENTS_SQL = _q("SELECT * FROM cst")

SCHOOL_ROLLUP_SQL = _q("SELECT * FROM sr")
STUDENT_ROLLUP_SQL = _q("SELECT * FROM tr")

JOIN_CHILD_ROLLUPS_SQL = _q("""
SELECT ct.teacher_id, sr.n_schools, sr.n_schools_done, tr.n_students, tr.n_students_done, tr.n_grades
FROM ct LEFT JOIN sr USING (teacher_id) LEFT JOIN tr USING (teacher_id)""")

FILL_MISSING_COUNTS_SQL = _q(
    "SELECT teacher_id, n_schools, n_schools_done, n_students, n_students_done, n_grades FROM base")

ENGAGEMENT_LABEL_SQL = _q("SELECT teacher_id, engaged FROM base")

LABEL_DISTRIBUTION_SQL = _q("""
SELECT engaged, count(*) AS n, count(*) / (SELECT count(*) FROM base) AS share
FROM base GROUP BY engaged""")

DOTNET_TIMESTAMPS_SQL = _q("SELECT teacher_id, registered_at, born_at FROM dt")

CALENDAR_PARTS_SQL = _q("SELECT teacher_id, reg_month, reg_weekday, reg_day, reg_hour FROM tf")

DAY_PERIOD_SQL = _q("SELECT teacher_id, day_period FROM tb")

AGE_YEARS_SQL = _q("SELECT teacher_id, age FROM tf")

AGE_BAND_SQL = _q("SELECT teacher_id, age_band FROM tb")

TEMPORAL_FEATURES_SQL = _q("""
SELECT teacher_id, registered_at, reg_month, reg_weekday, reg_day, reg_hour, day_period,
       born_at, age, age_band FROM tb""")

PRESENCE_FLAGS_SQL = _q("SELECT teacher_id, has_city, has_state FROM tb")

PROFILE_COMPLETE_SQL = _q(
    "SELECT teacher_id, CASE WHEN has_city = 1 AND has_state = 1 THEN 1 ELSE 0 END AS profile_complete FROM tb")

FREQUENCY_ENCODING_SQL = _q("SELECT teacher_id, state_count FROM feat")

TARGET_ENCODING_SQL = _q("SELECT teacher_id, state_rate FROM feat")

GROUP_MEAN_ENCODING_SQL = _q("SELECT teacher_id, state_avg_schools, state_avg_students FROM feat")

JOIN_GROUP_LOOKUP_SQL = _q(
    "SELECT teacher_id, state, state_count, state_rate, state_avg_schools, state_avg_students FROM feat")

STATE_ENGAGEMENT_SUMMARY_SQL = _q("""
SELECT state, count(*) AS n_teachers, sum(engaged) AS n_engaged,
       avg(engaged) AS engagement_rate, avg(n_schools) AS avg_schools, avg(n_students) AS avg_students
FROM feat GROUP BY state""")

COHORT_ENGAGEMENT_BY_MONTH_SQL = _q("""
SELECT reg_month, count(*) AS n_teachers, sum(engaged) AS n_engaged,
       sum(engaged) / count(*) AS engagement_rate,
       CASE WHEN sum(n_students) > 0 THEN sum(n_students_done) / sum(n_students) END AS students_done_share
FROM feat GROUP BY reg_month""")

ENGAGEMENT_BY_SEGMENT_SQL = _q("""
SELECT age_band, day_period, count(*) AS n_teachers, avg(engaged) AS engagement_rate,
       avg(n_students) AS avg_students,
       CASE WHEN sum(n_students) > 0 THEN sum(n_students_done) / sum(n_students) END AS completion_rate
FROM feat GROUP BY age_band, day_period""")

ORPHAN_CHILDREN_SQL = _q("""
SELECT 'schools' AS source, record_id, teacher_id,
       CASE WHEN teacher_id IS NULL THEN 'null_teacher' ELSE 'unknown_teacher' END AS reason
FROM cs WHERE teacher_id IS NULL OR teacher_id NOT IN (SELECT teacher_id FROM ct)
UNION ALL
SELECT 'students', record_id, teacher_id,
       CASE WHEN teacher_id IS NULL THEN 'null_teacher' ELSE 'unknown_teacher' END
FROM cst WHERE teacher_id IS NULL OR teacher_id NOT IN (SELECT teacher_id FROM ct)""")

TABLE_ROW_COUNTS_SQL = """
SELECT 'teachers' AS table_name, count(*) AS n_rows, count(DISTINCT teacher_id) AS n_distinct_keys FROM teachers
UNION ALL SELECT 'schools', count(*), count(DISTINCT record_id) FROM schools
UNION ALL SELECT 'students', count(*), count(DISTINCT record_id) FROM students
UNION ALL SELECT 'export_files', count(*), count(DISTINCT file_id) FROM export_files"""

VALIDATE_SOURCES_SQL = _q("""
, dts AS (SELECT DISTINCT * FROM teachers), dss AS (SELECT DISTINCT * FROM schools),
  dst AS (SELECT DISTINCT * FROM students)
SELECT 'teachers' AS table_name, 'rows' AS "check", (SELECT count(*) FROM teachers) AS n_rows
UNION ALL SELECT 'teachers', 'repeated_rows', (SELECT count(*) FROM teachers) - (SELECT count(*) FROM dts)
UNION ALL SELECT 'teachers', 'superseded', (SELECT count(*) FROM dts d WHERE d.export_at <
    (SELECT max(export_at) FROM dts e WHERE e.teacher_id = d.teacher_id))
UNION ALL SELECT 'teachers', 'bad_registered', (SELECT count(*) FROM dt WHERE registered_raw IS NOT NULL AND registered_at IS NULL)
UNION ALL SELECT 'teachers', 'bad_born', (SELECT count(*) FROM dt WHERE born_raw IS NOT NULL AND born_at IS NULL)
UNION ALL SELECT 'schools', 'rows', (SELECT count(*) FROM schools)
UNION ALL SELECT 'schools', 'repeated_rows', (SELECT count(*) FROM schools) - (SELECT count(*) FROM dss)
UNION ALL SELECT 'schools', 'superseded', (SELECT count(*) FROM dss d WHERE d.export_at <
    (SELECT max(export_at) FROM dss e WHERE e.record_id = d.record_id))
UNION ALL SELECT 'schools', 'null_teacher', (SELECT count(*) FROM cs WHERE teacher_id IS NULL)
UNION ALL SELECT 'schools', 'orphan_teacher', (SELECT count(*) FROM cs WHERE teacher_id IS NOT NULL
    AND teacher_id NOT IN (SELECT teacher_id FROM ct))
UNION ALL SELECT 'students', 'rows', (SELECT count(*) FROM students)
UNION ALL SELECT 'students', 'repeated_rows', (SELECT count(*) FROM students) - (SELECT count(*) FROM dst)
UNION ALL SELECT 'students', 'superseded', (SELECT count(*) FROM dst d WHERE d.export_at <
    (SELECT max(export_at) FROM dst e WHERE e.record_id = d.record_id))
UNION ALL SELECT 'students', 'null_teacher', (SELECT count(*) FROM cst WHERE teacher_id IS NULL)
UNION ALL SELECT 'students', 'orphan_teacher', (SELECT count(*) FROM cst WHERE teacher_id IS NOT NULL
    AND teacher_id NOT IN (SELECT teacher_id FROM ct))""")

ENGAGEMENT_FUNNEL_SQL = _q("""
SELECT state, count(*) AS n_teachers,
  count(*) FILTER (WHERE n_schools > 0) AS n_with_school,
  count(*) FILTER (WHERE n_students > 0) AS n_with_student,
  count(*) FILTER (WHERE n_schools_done + n_students_done > 0) AS n_with_completion,
  count(*) FILTER (WHERE engaged = 1) AS n_engaged,
  count(*) FILTER (WHERE n_schools > 0) / count(*) AS share_with_school,
  count(*) FILTER (WHERE n_students > 0) / count(*) AS share_with_student,
  count(*) FILTER (WHERE n_schools_done + n_students_done > 0) / count(*) AS share_with_completion,
  count(*) FILTER (WHERE engaged = 1) / count(*) AS share_engaged
FROM feat GROUP BY state""")

INCREMENTAL_FEATURE_REFRESH_SQL = _q("SELECT teacher_id, engaged, n_schools, n_students, state_rate FROM feat")
