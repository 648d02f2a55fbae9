"""Current-state tables over export batches that are appended as they arrive.

The current state is ``latest_versions`` of all rows appended so far: per key the
row with the greatest export_at wins, so a late row never replaces a newer
version, copies collapse, and a batch that is applied twice or in another split
gives the same table. A batch is what one delivery holds of a UTC export month.
A new batch costs one write of its own rows; nothing stored is written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.functions.dates import utc_date
from propensity.operators.versions import latest_versions
from propensity.plans.features import feature_table
from propensity.session import job_dir
from propensity.sources.landing import append_batches, batch_ids, loaded_batches, read_or_empty, write_table
from propensity.sources.tables import KEYS, read_registry, read_table


def export_month(col: str = "export_at"):
    """Batch id of a row: the UTC calendar month of its export, 'yyyy-MM'."""
    return F.date_format(utc_date(col), "yyyy-MM")


def upsert(spark: SparkSession, rows: DataFrame, key: str, store_root: str) -> DataFrame:
    """Append the rows of all batches that are new to the store; return the current state."""
    loaded = loaded_batches(spark, store_root)
    new = {month: batch for month, batch in batch_ids(rows, export_month()).items() if batch not in loaded}
    if new:
        append_batches(spark, {"rows": rows.where(export_month().isin(list(new)))}, store_root, new.values())
    return latest_versions(read_or_empty(spark, f"{store_root}/rows", rows.schema), key).select(*rows.columns)


def _upsert_job(spark: SparkSession, root: str, name: str, store_dir: str | None = None) -> DataFrame:
    """Merge one raw table into the store at ``store_dir`` (default: a new one)."""
    return upsert(spark, read_table(spark, root, name), KEYS[name], store_dir or job_dir(spark, f"upsert_{name}", fresh=True))


def upsert_teachers_job(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Current-state teacher table: one row per teacher, latest export winning."""
    return _upsert_job(spark, root, "teachers", store_dir)


def upsert_schools_job(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Current-state school registrations: one row per record, latest export winning."""
    return _upsert_job(spark, root, "schools", store_dir)


def upsert_students_job(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Current-state student registrations: one row per record, latest export winning."""
    return _upsert_job(spark, root, "students", store_dir)


def build_features_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build the feature table from the raw tables, write it, and return it read back."""
    feat = feature_table({n: latest_versions(df, KEYS[n]) for n, df in read_registry(spark, root).items()})
    return write_table(feat, out_dir or job_dir(spark, "features", fresh=True))


def write_feature_table(spark: SparkSession, feat: DataFrame, target: str) -> DataFrame:
    """Write the feature table to the new folder ``target`` and read it back.

    A table that is already there is left as it is, with an error; the read-back
    row count is compared with the written one.
    """
    expected = feat.count()
    back = write_table(feat, target)
    got = back.count()
    if got != expected:
        raise RuntimeError(f"feature table at {target}: wrote {expected} rows, read back {got}")
    return back


def result_sink_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the feature table to a folder and return what reading it back gives."""
    feat = feature_table({n: latest_versions(df, KEYS[n]) for n, df in read_registry(spark, root).items()})
    back = write_feature_table(spark, feat, job_dir(spark, "result_sink", fresh=True))
    return back.select("teacher_id", "engaged", "n_students")
