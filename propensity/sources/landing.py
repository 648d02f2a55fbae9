"""Plain Parquet tables that grow by appended batches.

Rows are only ever appended; whoever reads a table keeps the latest version of
each key. A batch is listed as loaded once its rows are written, so a stopped
run appends it again, which changes nothing after that merge, and a listed
batch is skipped. Every Spark reader opens the tables as they are.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and read it back; a table that is already there stays as it is, and an error tells."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The rows of a table, none before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def loaded_batches(spark: SparkSession, root: str) -> set[str]:
    """Batches whose rows are all in the tables under ``root``."""
    return {r.batch for r in read_or_empty(spark, f"{root}/loaded", "batch string").distinct().collect()}


def append_batches(spark: SparkSession, tables: dict[str, DataFrame], root: str, batches: Iterable[str]) -> None:
    """Append rows to the tables named, then list the batches they came from as loaded."""
    for name, rows in tables.items():
        rows.write.mode("append").parquet(f"{root}/{name}")
    spark.createDataFrame([(b,) for b in batches], "batch string").coalesce(1).write.mode("append").parquet(f"{root}/loaded")


def batch_ids(rows: DataFrame, period: Column) -> dict[str, str]:
    """Batch id of each period's rows, telling deliveries apart by content.

    Rows that arrive later for a period already applied give it another id, so
    they are merged too. One value per period reaches the driver.
    """
    digest = F.sum(F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 40)))
    found = rows.groupBy(period.cast("string").alias("period")).agg(F.count("*").alias("n"), digest.alias("digest"))
    return {r.period: f"{r.period}#{r.n}-{r.digest:x}" for r in found.orderBy("period").collect()}
