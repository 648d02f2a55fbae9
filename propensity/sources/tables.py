"""Declared schemas of the registry tables and their readers.

Every reader passes an explicit schema, so the scan never infers types and
only the columns a plan uses are read from Parquet (column pruning and filter
pushdown stay with Catalyst).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TEACHERS = T.StructType([
    T.StructField("teacher_id", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("registered_raw", T.StringType()),
    T.StructField("born_raw", T.StringType()),
    T.StructField("export_at", T.TimestampType()),
])

SCHOOLS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("teacher_id", T.LongType()),
    T.StructField("school_id", T.LongType()),
    T.StructField("completed_raw", T.StringType()),
    T.StructField("export_at", T.TimestampType()),
])

STUDENTS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("teacher_id", T.LongType()),
    T.StructField("student_id", T.LongType()),
    T.StructField("completed_raw", T.StringType()),
    T.StructField("grade", T.StringType()),
    T.StructField("export_at", T.TimestampType()),
])

EXPORT_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {
    "teachers": TEACHERS,
    "schools": SCHOOLS,
    "students": STUDENTS,
    "export_files": EXPORT_FILES,
}

# The key that identifies one record of each raw table (its first column).
KEYS = {"teachers": "teacher_id", "schools": "record_id", "students": "record_id", "export_files": "file_id"}

# Column that orders the versions of one record.
VERSION_COLUMN = "export_at"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_registry(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three registry tables (teachers, schools, students) as stored."""
    return {n: read_table(spark, root, n) for n in ("teachers", "schools", "students")}
