"""Nearest-neighbour scoring that searches only the cells that can hold a neighbour.

Train rows are put into cells, each around one of about sqrt(n) train rows. A
query row first searches its nearest cells, which gives a distance within which
its k neighbours must lie. It then visits only those other cells whose centre
distance minus radius is within that distance, so the result is exact; with a
``tolerance`` above 0 it visits fewer, and no neighbour is more than that share
farther away than the exact one.

Rows meet per cell in ``cogroup``; cells with many rows are split into blocks, and
only each query row's k best leave a task. Of train rows with equal features only
the k smallest ids can be neighbours, so a point shared by many rows stays small.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propensity.session import work_dir

CAND_SCHEMA = "qid long, tid long, d double, label double"

# Squared distances are rounded before ranking so that mathematically equal
# distances compare equal whatever the floating-point summation order. Bounds
# allow for the rounding.
DIST_DECIMALS = 9
SLACK = 1e-6
CHUNK = 512


def _block_topk(k: int, cols: list[str], chunk: int = 64):
    def run(q: pd.DataFrame, t: pd.DataFrame) -> pd.DataFrame:
        if q.empty or t.empty:
            return pd.DataFrame({"qid": [], "tid": [], "d": [], "label": []})
        Q = q[cols].to_numpy(dtype=np.float64)
        t = t.sort_values("teacher_id")
        T = t[cols].to_numpy(dtype=np.float64)
        tid = t["teacher_id"].to_numpy(dtype=np.int64)
        tlab = t["label"].to_numpy(dtype=np.float64)
        qid = q["teacher_id"].to_numpy(dtype=np.int64)
        kk = min(k, len(tid))
        out_q, out_t, out_d, out_l = [], [], [], []
        squares = (T ** 2).sum(axis=1)
        for s in range(0, len(Q), chunk):
            part = Q[s:s + chunk]
            # One matrix product tells which rows can be among the nearest; only theirs are exact distances.
            about = (part ** 2).sum(axis=1)[:, None] + squares - 2 * part @ T.T
            reach = np.partition(about, kk - 1, axis=1)[:, kk - 1:kk] + SLACK
            row, near = np.nonzero(about <= reach)
            diff = part[row] - T[near]
            d = np.round(np.einsum("ij,ij->i", diff, diff), DIST_DECIMALS)
            # train rows are in id order, which decides among equal distances
            order = np.lexsort((near, d, row))
            row, near, d = row[order], near[order], d[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < kk
            out_q.append(qid[s:s + chunk][row[best]])
            out_t.append(tid[near[best]])
            out_d.append(d[best])
            out_l.append(tlab[near[best]])
        return pd.DataFrame({"qid": np.concatenate(out_q), "tid": np.concatenate(out_t),
                             "d": np.concatenate(out_d), "label": np.concatenate(out_l)})
    return run


def _centre_distances(pdf: pd.DataFrame, cols: list[str], centres: np.ndarray):
    """Yield slices of the rows with their distances to every centre."""
    for s in range(0, len(pdf), CHUNK):
        part = pdf.iloc[s:s + CHUNK]
        X = part[cols].to_numpy(dtype=np.float64)
        sq = (X ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1)[None, :] - 2 * X @ centres.T
        yield part, np.sqrt(np.maximum(sq, 0.0))


class Cells:
    """Train rows by cell; centres, radii and sizes (about sqrt(n) of each) are held by the driver."""

    def __init__(self, train: DataFrame, cols: list[str], k: int):
        work_dir(train.sparkSession)
        self.cols, self.k = cols, k
        # An unordered prefix of the ids' hashes is a random sample of the rows.
        n = train.count()
        picked = train.orderBy(F.xxhash64("teacher_id"), "teacher_id").limit(max(1, int(n ** 0.5))).select(*cols)
        centres = np.unique(picked.toPandas().to_numpy(dtype=np.float64).reshape(-1, len(cols)), axis=0)
        self.centres = centres

        def assign(batches):
            for pdf in batches:
                for part, d in _centre_distances(pdf, cols, centres):
                    yield part.assign(cell=d.argmin(axis=1), distance=d.min(axis=1))

        same_point = Window.partitionBy(*cols).orderBy("teacher_id")
        rows = (train.select("teacher_id", "label", *cols).withColumn("_r", F.row_number().over(same_point))
                .where(F.col("_r") <= k).drop("_r"))
        fields = ", ".join(["teacher_id long", "label double", *[f"`{c}` double" for c in cols], "cell int", "distance double"])
        self.rows = rows.mapInPandas(assign, fields).checkpoint()
        self.radii, self.sizes = np.zeros(len(centres)), np.zeros(len(centres), dtype=np.int64)
        for r in self.rows.groupBy("cell").agg(F.max("distance").alias("radius"), F.count("*").alias("n")).collect():
            self.radii[r.cell], self.sizes[r.cell] = r.radius, r.n

    def visits(self, query: DataFrame, tolerance: float | None = None) -> DataFrame:
        """One row per query row and cell to search.

        Without ``tolerance``: the nearest cells that together hold k rows. With it:
        the other cells that may hold a row nearer than sqrt(``bound``) / (1 + tolerance).
        """
        cols, k, centres, radii, sizes = self.cols, self.k, self.centres, self.radii, self.sizes

        def choose(batches):
            for pdf in batches:
                for part, d in _centre_distances(pdf, cols, centres):
                    order = d.argsort(axis=1, kind="stable")
                    held = sizes[order]
                    nearest = np.zeros(d.shape, dtype=bool)
                    np.put_along_axis(nearest, order, (held.cumsum(axis=1) - held < k), axis=1)
                    if tolerance is None:
                        wanted = nearest
                    else:
                        reach = part["bound"].to_numpy()[:, None] / (1 + tolerance) ** 2 + SLACK
                        wanted = ~nearest & (np.maximum(d - radii, 0.0) ** 2 <= reach)
                    row, cell = np.nonzero(wanted & (sizes > 0))
                    yield part.iloc[row][["teacher_id", *cols]].assign(cell=cell)

        fields = ", ".join(["teacher_id long", *[f"`{c}` double" for c in cols], "cell int"])
        return query.mapInPandas(choose, fields)

    def search(self, visits: DataFrame, train_block: int, query_block: int) -> DataFrame:
        """The k best train rows of each visit's cell (of each block of it, where there are several)."""
        def blocks(df, name, size):
            return df.groupBy("cell").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

        # One row per cell, about sqrt(n) in all.
        shape = F.broadcast(blocks(visits, "n_qb", query_block).join(blocks(self.rows, "n_tb", train_block), "cell"))

        def spread(df, own, n_own, other, n_other):
            return df.join(shape, "cell").withColumns({
                own: F.pmod(F.xxhash64("teacher_id"), F.col(n_own)).cast("int"),
                other: F.explode(F.sequence(F.lit(0), F.col(n_other) - 1))})

        # Fresh aliases: both sides may come from one table, and the co-grouped
        # plan must not see the same attributes on both.
        keys = ["cell", "qb", "tb"]
        q = spread(visits, "qb", "n_qb", "tb", "n_tb").select(*[F.col(c).alias(c) for c in [*keys, "teacher_id", *self.cols]])
        t = spread(self.rows, "tb", "n_tb", "qb", "n_qb").select(
            *[F.col(c).alias(c) for c in [*keys, "teacher_id", "label", *self.cols]])
        return q.groupBy(*keys).cogroup(t.groupBy(*keys)).applyInPandas(_block_topk(self.k, self.cols), CAND_SCHEMA)


def _best(found: DataFrame, k: int) -> DataFrame:
    nearest_first = Window.partitionBy("qid").orderBy("d", "tid")
    return found.withColumn("_r", F.row_number().over(nearest_first)).where(F.col("_r") <= k).drop("_r")


def knn_scores(train: DataFrame, query: DataFrame, cols: list[str], k: int = 5, tolerance: float = 0.0,
               train_block: int = 20_000, query_block: int = 2_000) -> DataFrame:
    """k-NN vote: per query row, mean label of its k nearest train rows
    (Euclidean over ``cols``, equal distances to the smaller teacher_id).

    Exact with ``tolerance`` 0. With fewer than k train rows all of them vote.
    """
    cells = Cells(train, cols, k)
    query = query.select("teacher_id", *cols)
    near = _best(cells.search(cells.visits(query), train_block, query_block), k).checkpoint()
    bound = near.groupBy(F.col("qid").alias("teacher_id")).agg(F.max("d").alias("bound"))
    far = cells.search(cells.visits(query.join(bound, "teacher_id"), tolerance), train_block, query_block)
    scored = _best(near.unionByName(far), k).groupBy("qid").agg(F.avg("label").alias("score"))
    return scored.select(F.col("qid").alias("teacher_id"), "score",
                         (F.col("score") > 0.5).cast("int").alias("prediction"))


def approx_knn_scores(train: DataFrame, query: DataFrame, cols: list[str], k: int = 5,
                      tolerance: float = 0.5) -> DataFrame:
    """k-NN vote that skips cells unlikely to hold a nearer row; every vote has k distinct train rows."""
    return knn_scores(train, query, cols, k, tolerance)
