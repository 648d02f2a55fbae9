"""Load report and data-quality checks over the raw registry tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.functions.dates import dotnet_timestamp
from propensity.operators.versions import latest_versions
from propensity.sources.tables import KEYS, read_table

RAW_TABLES = ["teachers", "schools", "students", "export_files"]


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: all rows as stored and distinct values of its key column."""
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(KEYS[name]).alias("n_distinct_keys"),
        ).select(F.lit(name).alias("table_name"), "n_rows", "n_distinct_keys")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def table_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows loaded per raw table, with distinct keys, as the load report prints."""
    return row_counts({n: read_table(spark, root, n) for n in RAW_TABLES})


def unknown_teacher_records(children: DataFrame, teachers: DataFrame) -> DataFrame:
    """Current child records whose teacher_id is null or matches no current teacher.

    A left anti join: the child side is the large one and may be skewed on
    teacher_id, which AQE's skew-join handling splits for anti joins.
    """
    known = teachers.select("teacher_id")
    orphan = children.where(F.col("teacher_id").isNotNull()).join(known, "teacher_id", "left_anti")
    null_teacher = children.where(F.col("teacher_id").isNull())
    return (
        null_teacher.withColumn("reason", F.lit("null_teacher"))
        .unionByName(orphan.withColumn("reason", F.lit("unknown_teacher")))
    )


def orphan_children(cur: dict[str, DataFrame]) -> DataFrame:
    """Current school and student records that the teacher rollups drop."""
    parts = [
        unknown_teacher_records(cur[src], cur["teachers"]).select(
            F.lit(src).alias("source"), "record_id", "teacher_id", "reason"
        )
        for src in ("schools", "students")
    ]
    return parts[0].unionByName(parts[1])


def orphan_children_job(spark: SparkSession, root: str) -> DataFrame:
    """Current school and student records whose teacher is missing or unknown."""
    cur = {n: latest_versions(read_table(spark, root, n), KEYS[n]) for n in ("teachers", "schools", "students")}
    return orphan_children(cur)


def _check_rows(table: str, df: DataFrame, checks: dict) -> DataFrame:
    """Unpivot a one-row frame of check columns into (table_name, check, n_rows)."""
    items = [
        F.struct(F.lit(name).alias("check"), col.cast("bigint").alias("n_rows"))
        for name, col in checks.items()
    ]
    return df.select(F.lit(table).alias("table_name"), F.explode(F.array(*items)).alias("c")).select(
        "table_name", "c.check", "c.n_rows"
    )


def _version_checks(name: str, df: DataFrame) -> DataFrame:
    """rows, repeated_rows and superseded for one table.

    Rows equal in (key, export_at) are copies, so distinct rows are distinct
    (key, export_at) pairs; superseded rows are the pairs that are not the
    latest of their key, i.e. pairs minus keys.
    """
    key = KEYS[name]
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("export_at").alias("_versions")
    )
    null_keys = df.where(F.col(key).isNull()).agg(F.count(F.lit(1)).alias("_null_rows"))
    totals = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum("_versions"), F.lit(0)).alias("_versions"),
        F.count(F.lit(1)).alias("_keys"),
    ).crossJoin(null_keys)
    return _check_rows(name, totals, {
        "rows": F.col("_rows") + F.col("_null_rows"),
        "repeated_rows": F.col("_rows") - F.col("_versions"),
        "superseded": F.col("_versions") - F.col("_keys"),
    })


def validate_sources(raw: dict[str, DataFrame]) -> DataFrame:
    """Data-quality report: one row per (table_name, check) with n_rows.

    Checks for every table: rows, repeated_rows, superseded. For teachers:
    bad_registered and bad_born (current rows whose raw date is present but
    does not parse). For schools and students, over current records:
    null_teacher and orphan_teacher. Every check is present, 0 when clean.
    """
    cur = {n: latest_versions(df, KEYS[n]) for n, df in raw.items()}
    parts = [_version_checks(n, raw[n]) for n in ("teachers", "schools", "students")]

    t = cur["teachers"].agg(
        F.count_if(F.col("registered_raw").isNotNull() & dotnet_timestamp("registered_raw").isNull()).alias("bad_registered"),
        F.count_if(F.col("born_raw").isNotNull() & dotnet_timestamp("born_raw").isNull()).alias("bad_born"),
    )
    parts.append(_check_rows("teachers", t, {"bad_registered": F.col("bad_registered"), "bad_born": F.col("bad_born")}))

    for src in ("schools", "students"):
        bad = unknown_teacher_records(cur[src], cur["teachers"]).agg(
            F.count_if(F.col("reason") == "null_teacher").alias("null_teacher"),
            F.count_if(F.col("reason") == "unknown_teacher").alias("orphan_teacher"),
        )
        parts.append(_check_rows(src, bad, {"null_teacher": F.col("null_teacher"), "orphan_teacher": F.col("orphan_teacher")}))
    return reduce(DataFrame.unionByName, parts)


def validate_sources_job(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """Run the quality checks and write the report (to ``report_dir``, else to a
    fresh folder of the work area, since input folders may be read-only)."""
    from propensity.session import job_dir
    from propensity.sources.landing import write_table

    raw = {n: read_table(spark, root, n) for n in ("teachers", "schools", "students")}
    report = validate_sources(raw).coalesce(1)
    return write_table(report, report_dir or job_dir(spark, "validate_sources", fresh=True))
