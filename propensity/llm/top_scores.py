"""Exact top-k inner products in three phases with a uniform threshold.

The dimensions are cut into ``SLICES`` slices; a score is the sum of one local
score per slice. Phase one takes the best entries of each local list, which
gives every query a cutoff that its k-th result reaches. An entry at or above
the cutoff reaches cutoff / SLICES in at least one slice, so phase two collects
just those entries, and phase three adds up their scores exactly.

Queries and rows meet in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensity.session import work_dir

SLICES = 4
BLOCK = 512
_RESULT = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Vectors as integers, floor(scale * x); those null or with null or non-finite components are left out.

    Rows that share a vec_id count once, with the smallest vector.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where("vec_id is not null and embedding is not null").where(whole)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; components that a shorter vector lacks are zero."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _slice_scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Local scores by slice, query and row; in floating point only where that is exact."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * queries.shape[1]
    kind = np.float64 if largest < 2 ** 52 else np.int64
    return np.stack([(q.astype(kind) @ r.astype(kind).T).astype(np.int64) for q, r in zip(
        np.array_split(queries, SLICES, axis=1), np.array_split(rows, SLICES, axis=1))])


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _search_blocks(queries: DataFrame, rows: DataFrame, blocks: tuple[int, int],
                   choose: Callable[[np.ndarray, int, pa.Table], np.ndarray], k: int) -> DataFrame:
    """Score the entries that ``choose`` picks for each query in each block of rows; keep the k best."""
    query_blocks, row_blocks = blocks

    def own(key: str, count: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(count)).cast("long")

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    # Equal numbers of different types go to different partitions, where blocks would not meet.
    left = queries.withColumn("query_block", own("query_id", query_blocks)).withColumn("row_block", each(row_blocks))
    right = (rows.withColumnRenamed("vector", "row_vector").withColumn("row_block", own("vec_id", row_blocks))
             .withColumn("query_block", each(query_blocks)))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if asked.num_rows and held.num_rows:
            vectors = asked["vector"], held["row_vector"]
            width = max(pc.max(pc.list_value_length(v)).as_py() for v in vectors)
            local = _slice_scores(*(_matrix(v, width) for v in vectors))
            total, ids = local.sum(axis=0), held["vec_id"].to_numpy()
            for at, query in enumerate(asked["query_id"].to_pylist()):
                picked = choose(local[:, at], at, asked)
                picked = picked[ids[picked] != query]
                best = picked[_best(ids[picked], total[at, picked], k)]
                found.append((np.full(len(best), query), ids[best], total[at, best]))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)] or [np.zeros(0, dtype=np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    keys = ["query_block", "row_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, _RESULT)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_scores(queries: DataFrame, rows: DataFrame, k: int = 5) -> DataFrame:
    """The k highest inner products of every query with all rows but its own.

    Both tables hold (vec_id, vector) from ``integer_vectors``. Equal scores go
    to the smaller vec_id; a query with fewer than k other rows gets them all.
    """
    work_dir(rows.sparkSession)
    queries = queries.withColumnRenamed("vec_id", "query_id")
    blocks = (queries.count() // BLOCK + 1, rows.count() // BLOCK + 1)

    def leading(local: np.ndarray, at: int, asked: pa.Table) -> np.ndarray:
        """Best entries of each slice; one more than k, as a query's own row may be among them."""
        most = min(k + 1, local.shape[1])
        return np.unique(np.argpartition(-local, most - 1, axis=1)[:, :most])

    gathered = _ranked(_search_blocks(queries, rows, blocks, leading, k), k)
    cutoffs = gathered.where(F.col("rank") == k).select("query_id", F.col("score").alias("cutoff")).checkpoint()

    def sufficient(local: np.ndarray, at: int, asked: pa.Table) -> np.ndarray:
        cutoff = asked["cutoff"][at].as_py()
        if cutoff is None:
            return np.arange(local.shape[1])
        return np.flatnonzero((local * SLICES >= cutoff).any(axis=0))

    asked = queries.join(cutoffs, "query_id", "left")
    return _ranked(_search_blocks(asked, rows, blocks, sufficient, k), k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar vectors of every fiftieth embedding, exactly."""
    vectors = integer_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return top_scores(vectors.where("vec_id % 50 = 0"), vectors)
