"""Persistent merges: same table as the one-shot version merge, idempotent, resumable."""

from pyspark.sql import functions as F

from propensity.operators.versions import latest_versions
from propensity.plans import features_sql as S
from propensity.plans import upserts as U
from propensity.plans.features import features
from propensity.sources.store import VersionedTable
from propensity.sources.tables import read_table
from tests.oracle import assert_same


def test_upsert_matches_reference(spark, sf01):
    assert_same(U.upsert_teachers_job(spark, sf01), sf01, S.UPSERT_TEACHERS_SQL)
    assert_same(U.upsert_schools_job(spark, sf01), sf01, S.UPSERT_SCHOOLS_SQL)


def test_upsert_resumes_and_is_idempotent(spark, sf01, tmp_path):
    rows = read_table(spark, sf01, "students")
    root = str(tmp_path / "students")
    months = sorted(r.m for r in rows.select(U.export_month().alias("m")).distinct().collect())
    # A first run that stops half way: only the older half of the batches arrives.
    U.upsert(spark, rows.where(U.export_month() <= months[len(months) // 2]), "record_id", root)
    full = U.upsert(spark, rows, "record_id", root)
    stored = spark.read.parquet(f"{root}/rows").count()
    again = U.upsert(spark, rows, "record_id", root)
    expect = latest_versions(rows, "record_id")
    assert full.exceptAll(expect).count() == 0 and expect.exceptAll(full).count() == 0
    assert again.count() == full.count()
    assert spark.read.parquet(f"{root}/rows").count() == stored == rows.count()


def test_result_sink_round_trip(spark, sf01):
    back = U.build_features_job(spark, sf01)
    lazy = features(spark, sf01)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in lazy.schema]
    assert back.exceptAll(lazy).count() == 0 and lazy.exceptAll(back).count() == 0
    assert U.result_sink_job(spark, sf01).columns == ["teacher_id", "engaged", "n_students"]


def test_second_writer_of_a_version_is_refused(spark, tmp_path):
    import pytest

    from propensity.sources.store import CommitConflict

    t = VersionedTable(spark, str(tmp_path / "t"))
    t.commit(spark.range(3))
    with pytest.raises(CommitConflict):
        t._fs.create_exclusive("_commits/000001.json", "{}")
    assert t.read().count() == 3 and t.version() == 1


def test_month_that_arrives_in_two_parts_is_merged_whole(spark, sf01, tmp_path):
    rows = read_table(spark, sf01, "teachers")
    root = str(tmp_path / "teachers")
    U.upsert(spark, rows.where(F.dayofmonth("export_at") <= 15), "teacher_id", root)
    full = U.upsert(spark, rows, "teacher_id", root)
    expect = latest_versions(rows, "teacher_id")
    assert full.exceptAll(expect).count() == 0 and expect.exceptAll(full).count() == 0


def test_write_that_failed_does_not_block_the_next(spark, tmp_path):
    import pytest

    t = VersionedTable(spark, str(tmp_path / "t"))
    t.commit(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        t.commit(spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stopped")))
                                       .alias("id")))
    assert t.read().count() == 3
    t.commit(spark.range(7))
    assert t.read().count() == 7 and t.read_previous().count() == 3


def test_batch_that_was_not_listed_is_appended_again_without_effect(spark, sf01, tmp_path):
    rows, root = read_table(spark, sf01, "schools"), str(tmp_path / "schools")
    # rows of a run that stopped before it listed its batches
    rows.where("record_id % 3 = 0").write.parquet(f"{root}/rows")
    full, expect = U.upsert(spark, rows, "record_id", root), latest_versions(rows, "record_id")
    assert full.exceptAll(expect).count() == 0 and expect.exceptAll(full).count() == 0


def test_failed_write_leaves_the_old_table_readable(spark, tmp_path):
    import pytest

    from propensity.sources.landing import append_batches, loaded_batches, write_table

    write_table(spark.range(3), str(tmp_path / "t"))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(5), str(tmp_path / "t"))
    assert spark.read.parquet(str(tmp_path / "t")).count() == 3
    root = str(tmp_path / "store")
    append_batches(spark, {"rows": spark.range(3)}, root, ["a"])
    broken = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        append_batches(spark, {"rows": broken}, root, ["b"])
    assert spark.read.parquet(f"{root}/rows").count() == 3 and loaded_batches(spark, root) == {"a"}
