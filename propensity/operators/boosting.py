"""Boosted trees for cross-validation: the fits of all folds share every pass over the rows.

The trees are those of MLlib's ``GBTClassifier``, which passes over the rows for each fit.

Each round adds a regression tree to the margin, fitted on the gradient of the
log loss. A level of a tree needs one pass: every task adds up its rows by node
and feature value, and Spark's driver picks the cuts from these sums, whose size
doesn't depend on the number of rows. A pass serves the same level of all fits, so
cross-validation costs about as many passes as one fit.

Gradients are added up as whole numbers. The trees are therefore the same however
the rows are divided over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.operators.forest import ROWS_FOR_THRESHOLDS, Nodes, coded, mixed, thresholds

#: Gradients lie within -4 to 4; sums of up to eight million of them stay exact in a double.
UNIT = 2.0 ** 28
#: After so many rounds the margins are stored with the rows; later trees are applied in each pass.
ROUNDS_APPLIED = 5
#: Starting a task takes as long as adding up about so many rows for one fit.
ROWS_PER_TASK = 100_000
#: Tasks of a pass at most; each sends its sums to Spark's driver.
MOST_TASKS = 64


@dataclass
class Rows:
    """Some rows: classes as -1 and 1, folds, hashed ids; and for every fit the feature codes and margins."""

    codes: np.ndarray
    sign: np.ndarray
    fold: np.ndarray
    ids: np.ndarray
    margins: np.ndarray

    def with_trees(self, trees: list[list[tuple[float, Nodes]]]) -> Rows:
        margins = self.margins.copy()
        for fit, added in enumerate(trees):
            for weight, tree in added:
                margins[fit] += weight * tree.share[tree.reached(self.codes[fit])]
        return Rows(self.codes, self.sign, self.fold, self.ids, margins)


class Level:
    """A tree as far as it is grown; the nodes from ``first`` on are its lowest level."""

    def __init__(self):
        self.tree, self.first = Nodes(np.array([-1]), np.array([0]), np.zeros(1)), 0

    def split(self, counts: np.ndarray, sums: np.ndarray, starts: np.ndarray, min_rows: int) -> bool:
        """Cut the lowest nodes where that lowers the variance; False if none was cut.

        ``counts`` and ``sums`` (of gradients) are by node and feature value; ``starts`` tells
        where the values of each feature begin. Of equal cuts the first counts.
        """
        bins = np.diff(starts)

        def left_and_total(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            running = np.column_stack([np.zeros(len(values)), np.cumsum(values, axis=1)])
            return running[:, 1:] - np.repeat(running[:, starts[:-1]], bins, axis=1), running[:, [starts[1]]]

        (n, all_n), (s, all_s) = left_and_total(counts), left_and_total(sums / UNIT)
        rest, rest_s = all_n - n, all_s - s
        with np.errstate(divide="ignore", invalid="ignore"):
            explained = np.where((n >= min_rows) & (rest >= min_rows), s ** 2 / n + rest_s ** 2 / rest, 0.0)
        best = explained.max(axis=1, keepdims=True)
        at, every = (explained >= best * (1 - 1e-12)).argmax(axis=1), np.arange(len(n))
        gain = best[:, 0] - (all_s ** 2 / np.maximum(all_n, 1))[:, 0]
        cut = gain > 1e-10 * best[:, 0]
        feature = np.searchsorted(starts, at, side="right") - 1
        means = [np.column_stack(x)[cut].ravel() for x in (
            (s[every, at], rest_s[every, at]), (n[every, at], rest[every, at]))]
        if self.first == 0:
            self.tree.share[0] = (all_s / np.maximum(all_n, 1))[0, 0]
        old, new = self.tree, 2 * int(cut.sum())
        old.feature[self.first:], old.cut[self.first:] = np.where(cut, feature, -1), np.where(cut, at - starts[feature], 0)
        self.first = len(old.feature)
        self.tree = Nodes(np.append(old.feature, np.full(new, -1)), np.append(old.cut, np.zeros(new, dtype=np.int64)),
                          np.append(old.share, means[0] / np.maximum(means[1], 1)))
        return new > 0


@dataclass
class Boosting:
    """fit_folds(train, folds) -> a BoostedModel by fold; train has teacher_id, label (0 or 1), fold and the feature columns."""

    cols: list[str]
    rounds: int = 100
    depth: int = 3
    rate: float = 0.1
    min_rows: int = 1
    sampled: float = 1.0
    seed: int = 42

    def fit_folds(self, train: DataFrame, folds: int) -> list[BoostedModel]:
        """By fold: a model of all rows outside it."""
        left_out = range(folds)
        cols, context = self.cols, train.sparkSession.sparkContext
        rows = train.select(F.xxhash64("teacher_id", F.lit(self.seed)).alias("id"), F.col("label").cast("int").alias("label"),
                            F.col("fold").cast("int").alias("fold"), *cols)
        n = max(rows.count(), 1)
        tasks = -(-n * folds // ROWS_PER_TASK)
        some = rows.where(F.pmod("id", F.lit(n)) < ROWS_FOR_THRESHOLDS).select("fold", *cols).toPandas()
        # Rows left out of a fit don't decide where its features can be cut either.
        limits = [thresholds(some.loc[some["fold"] != fold, cols].to_numpy(dtype=np.float64)) for fold in left_out]
        starts = [np.cumsum([0, *(len(t) + 1 for t in own)]) for own in limits]

        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                parts = (np.stack([coded(batch[cols], own) for own in limits]), batch["label"].to_numpy(np.int8), batch["fold"].to_numpy(np.int8), batch["id"].to_numpy())
                yield pd.DataFrame([[p.tobytes() for p in parts]], columns=["codes", "label", "fold", "ids"])

        def unpack(row) -> Rows:
            label = np.frombuffer(row.label, np.int8)
            return Rows(np.frombuffer(row.codes, np.uint8).reshape(len(left_out), len(label), -1), 2.0 * label - 1, np.frombuffer(row.fold, np.int8),
                        np.frombuffer(row.ids, np.uint64), np.zeros((len(left_out), len(label))))

        packed = rows.mapInPandas(pack, "codes binary, label binary, fold binary, ids binary").rdd
        stored = packed.coalesce(max(1, min(tasks, context.defaultParallelism, MOST_TASKS))).map(unpack).persist(StorageLevel.MEMORY_AND_DISK)
        models, recent, older = [[] for _ in left_out], [[] for _ in left_out], None
        for turn in range(self.rounds):
            levels, growing = [Level() for _ in left_out], list(range(len(left_out)))
            for _ in range(self.depth):
                sums = self._sums(stored, recent, levels, growing, left_out, starts, turn)
                growing = [fit for fit in growing if levels[fit].split(*sums[fit], starts[fit], self.min_rows)]
                if not growing:
                    break
            for fit, level in enumerate(levels):
                weight = self.rate if turn else 1.0
                models[fit].append((weight, level.tree))
                recent[fit].append((weight, level.tree))
            if older is not None:
                older.unpersist()
                older = None
            if len(recent[0]) == ROUNDS_APPLIED:
                older, added = stored, recent
                stored = older.map(lambda part, added=added: part.with_trees(added)).persist(StorageLevel.MEMORY_AND_DISK)
                recent = [[] for _ in left_out]
        stored.unpersist()
        if older is not None:
            older.unpersist()
        return [BoostedModel(cols, own, trees) for own, trees in zip(limits, models)]

    def _sums(self, stored, recent: list, levels: list[Level], growing: list[int], left_out: range, starts: list[np.ndarray],
              turn: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """By fit: rows and sums of gradients, by node of the lowest level and feature value."""
        trees, sampled = {fit: (levels[fit].tree, levels[fit].first) for fit in growing}, self.sampled
        widths = [int(own[-1]) for own in starts]

        def add(parts: Iterator[Rows]) -> Iterator[dict]:
            found = {fit: np.zeros((2, (len(tree.feature) - first) * widths[fit])) for fit, (tree, first) in trees.items()}
            for part in parts:
                part = part.with_trees(recent)
                for fit, (tree, first) in trees.items():
                    node = tree.reached(part.codes[fit]) - first
                    own = (part.fold != left_out[fit]) & (node >= 0)
                    if sampled < 1:
                        own &= (mixed(part.ids, turn + 1) >> np.uint64(11)) * 2.0 ** -53 < sampled
                    sign, margin, own = part.sign[own], part.margins[fit][own], np.flatnonzero(own)
                    gradient = np.rint(UNIT * (4 * sign / (1 + np.exp(2 * sign * margin)) if turn else sign))
                    offset, codes = node[own] * widths[fit], np.ascontiguousarray(part.codes[fit].T)
                    for start, values in zip(starts[fit], codes):
                        place = values[own] + (offset + start)
                        found[fit][0] += np.bincount(place, minlength=found[fit].shape[1])
                        found[fit][1] += np.bincount(place, gradient, found[fit].shape[1])
            yield found

        told = stored.mapPartitions(add).collect()
        return {fit: sum(t[fit] for t in told).reshape(2, -1, widths[fit]) for fit in growing}


class BoostedModel:
    """Weighted trees; ``limits`` holds the thresholds of each feature."""

    def __init__(self, cols: list[str], limits: list[np.ndarray], trees: list[tuple[float, Nodes]]):
        self.cols, self.limits, self.trees = cols, limits, trees

    def transform(self, df: DataFrame) -> DataFrame:
        """Append score (probability of label 1) and prediction."""
        limits, trees = self.limits, self.trees

        @F.pandas_udf("double")
        def score(rows: pd.DataFrame) -> pd.Series:
            codes = coded(rows, limits)
            margin = sum((weight * tree.share[tree.reached(codes)] for weight, tree in trees), np.zeros(len(rows)))
            return pd.Series(1 / (1 + np.exp(-2 * margin)))

        return df.withColumn("score", score(F.struct(*self.cols))).withColumn("prediction", (F.col("score") > 0.5).cast("int"))
