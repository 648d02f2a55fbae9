"""Random forest of deep trees, each finished where its rows are.

A tree without a depth limit has most of its nodes far down, with few rows each.
Only nodes with more than ``rows_per_task`` rows are split by counts added up over
all tasks. The rows of a smaller node move to one task, which grows the rest of the
tree below it. The trees come out the same wherever that change is made: rows are drawn and
features are tried by hashes of row, tree and node.

Trees are stored as a table and never held by Spark's driver. Scoring brings rows
together with some trees at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.session import job_dir
from propensity.sources.landing import write_table

#: Distinct values of a feature that a split can tell apart, and rows looked at to find them.
BINS = 256
ROWS_FOR_THRESHOLDS = 65_536
#: Trees and rows that meet in one scoring task, about.
TREES_AT_ONCE = 10
ROWS_AT_ONCE = 250_000
#: Chance that a row is drawn at most 0, 1, 2 ... times when as many rows are drawn as there are.
DRAWN = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 15)]))
NODES = "tree int, root int, feature binary, cut binary, share binary, gains array<double>"


def mixed(keys: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """64-bit hashes of keys."""
    x = keys ^ (np.atleast_1d(salt).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x632BE59BD9B4E019))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def child_keys(keys: np.ndarray) -> np.ndarray:
    return np.column_stack([mixed(keys, 1), mixed(keys, 2)]).ravel()


def times_drawn(ids: np.ndarray, tree: int) -> np.ndarray:
    """How often each row is in the bootstrap sample of a tree."""
    return np.searchsorted(DRAWN, (mixed(ids, tree + 1) >> np.uint64(11)) * 2.0 ** -53, side="right")


def thresholds(rows: np.ndarray) -> list[np.ndarray]:
    """By feature: values between those that occur, fewer than ``BINS``."""
    found = []
    for column in rows.T:
        values = np.unique(column)
        if len(values) > BINS:
            values = np.unique(np.quantile(column, np.linspace(0, 1, BINS), method="nearest"))
        found.append((values[1:] + values[:-1]) / 2)
    return found


def coded(rows: pd.DataFrame, limits: list[np.ndarray]) -> np.ndarray:
    """Features as numbers of the thresholds below them."""
    return np.column_stack([np.searchsorted(t, rows[c].to_numpy(dtype=np.float64)) for c, t in zip(rows, limits)]).astype(np.uint8)


@dataclass
class Nodes:
    """Nodes of a tree, or of its part below ``root``, level by level; the children of a node are neighbours."""

    feature: np.ndarray  # -1: not split
    cut: np.ndarray      # greatest code that goes to the left
    share: np.ndarray    # of label 1

    def __post_init__(self):
        self.left = 2 * np.cumsum(self.feature >= 0) - 1

    def reached(self, codes: np.ndarray) -> np.ndarray:
        """Node at which each row ends."""
        at, moving = np.zeros(len(codes), dtype=np.int64), np.arange(len(codes))
        while len(moving := moving[self.feature[at[moving]] >= 0]):
            node = at[moving]
            at[moving] = self.left[node] + (codes[moving, self.feature[node]] > self.cut[node])
        return at

    def row(self, tree: int, root: int, gains: np.ndarray) -> tuple:
        return (tree, root, self.feature.astype(np.int16).tobytes(), self.cut.astype(np.uint8).tobytes(),
                self.share.astype(np.float64).tobytes(), gains.tolist())

    @staticmethod
    def read(row) -> Nodes:
        return Nodes(np.frombuffer(row.feature, np.int16), np.frombuffer(row.cut, np.uint8), np.frombuffer(row.share))


def best_cuts(node: np.ndarray, code: np.ndarray, label: np.ndarray, weight: np.ndarray, nodes: int,
              min_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """By node: the fall in Gini impurity times rows of the best cut of one feature, and the cut.

    Of cuts that are equally good the smallest counts. Without one the fall is 0.
    """
    order = np.sort(node << 41 | code.astype(np.int64) << 33 | weight << 1 | label)
    weights, ones = (order & 0x1FFFFFFFF) >> 1, order & 1
    at = order >> 41
    total, positive = (np.bincount(at, w, nodes) for w in (weights, weights * ones))
    ends = np.flatnonzero(np.diff(order >> 33))  # last row of each value
    at, cut = at[ends], order[ends] >> 33 & 0xFF
    n = np.cumsum(weights)[ends] - (np.cumsum(total) - total)[at]
    p = np.cumsum(weights * ones)[ends] - (np.cumsum(positive) - positive)[at]
    rest, rest_p = total[at] - n, positive[at] - p
    good = (n >= min_rows) & (rest >= min_rows)
    at, cut, n, p, rest, rest_p = (x[good] for x in (at, cut, n, p, rest, rest_p))
    # p (1 - p/n) is half the impurity times rows.
    fall = 2 * ((p + rest_p) * (1 - (p + rest_p) / (n + rest)) - p * (1 - p / n) - rest_p * (1 - rest_p / rest))
    best, cuts = np.zeros(nodes), np.zeros(nodes, dtype=np.int64)
    np.maximum.at(best, at, fall)
    first = np.flatnonzero(fall == best[at])[::-1]
    cuts[at[first]] = cut[first]
    return np.where(best > 1e-9, best, 0.0), cuts


class Top:
    """The upper levels of a tree; rows that end at a node here go on in the part of the tree below it."""

    def __init__(self, key: np.ndarray, features: int):
        self.keys, self.depth, self.gains = key, np.zeros(1, dtype=np.int64), np.zeros(features)
        self.nodes = Nodes(np.array([-1]), np.array([0]), np.zeros(1))

    def split(self, nodes: np.ndarray, feature: np.ndarray, cut: np.ndarray, fall: np.ndarray) -> np.ndarray:
        """Split nodes of the lowest level where there is a feature; returns their children."""
        features, cuts, split = self.nodes.feature.copy(), self.nodes.cut.copy(), feature >= 0
        features[nodes], cuts[nodes] = feature, cut
        np.add.at(self.gains, feature[split], fall[split])
        first, new = len(features), 2 * int(split.sum())
        self.keys = np.append(self.keys, child_keys(self.keys[nodes[split]]))
        self.depth = np.append(self.depth, np.repeat(self.depth[nodes[split]] + 1, 2))
        self.nodes = Nodes(np.append(features, np.full(new, -1)), np.append(cuts, np.zeros(new, dtype=np.int64)),
                           np.zeros(first + new))
        return np.arange(first, first + new)


@dataclass
class Forest:
    """fit(train) -> ForestModel; train has teacher_id, label (0 or 1) and the feature columns."""

    cols: list[str]
    trees: int = 100
    max_depth: int = 30
    min_rows: int = 1
    seed: int = 42
    rows_per_task: int = 500_000

    def tried(self, keys: np.ndarray) -> np.ndarray:
        """Features tried at each node, as many as the square root of all."""
        n = len(self.cols)
        chance = mixed(keys[:, None], np.arange(n)[None, :] + 1_000_003)
        return np.argsort(chance, axis=1)[:, :int(np.ceil(np.sqrt(n)))]

    def root_key(self, tree: int) -> np.ndarray:
        return mixed(np.array([self.seed], dtype=np.uint64), tree + 1)

    def chosen(self, falls: np.ndarray, cuts: np.ndarray, tried: np.ndarray) -> tuple[np.ndarray, ...]:
        """Best feature by node (-1: none), its cut and fall in impurity, from those of all features tried."""
        slot, every = falls.argmax(axis=1), np.arange(len(falls))
        fall = falls[every, slot]
        return np.where(fall > 0, tried[every, slot], -1), np.where(fall > 0, cuts[every, slot], 0), fall

    def grow(self, codes: np.ndarray, label: np.ndarray, weight: np.ndarray, keys: np.ndarray,
             depth: int) -> tuple[Nodes, np.ndarray]:
        """All nodes below one, from its rows, and the fall in impurity by feature."""
        levels, gains = [], np.zeros(len(self.cols))
        node = np.zeros(len(codes), dtype=np.int64)
        while len(keys):
            total, ones = (np.bincount(node, w, len(keys)) for w in (weight, weight * label))
            feature, cut = np.full(len(keys), -1), np.zeros(len(keys), dtype=np.int64)
            open_ = np.flatnonzero((ones > 0) & (ones < total)) if depth < self.max_depth else np.array([], dtype=np.int64)
            if len(open_):
                number = np.full(len(keys), -1)
                number[open_] = np.arange(len(open_))
                kept = number[node] >= 0
                codes, label, weight, node = codes[kept], label[kept], weight[kept], node[kept]
                tried, of, rows = self.tried(keys[open_]), number[node], np.arange(len(node))
                found = [best_cuts(of, codes[rows, slot[of]], label, weight, len(open_), self.min_rows) for slot in tried.T]
                feature[open_], cut[open_], fall = self.chosen(*(np.column_stack(x) for x in zip(*found)), tried)
                np.add.at(gains, feature[open_], fall)
            levels.append((feature, cut, ones / np.maximum(total, 1)))
            split = feature >= 0
            keys, depth = child_keys(keys[split]), depth + 1
            if len(keys):
                kept = split[node]
                codes, label, weight, node = codes[kept], label[kept], weight[kept], node[kept]
                right = codes[np.arange(len(node)), feature[node]] > cut[node]
                node = 2 * (np.cumsum(split) - 1)[node] + right
        return Nodes(*map(np.concatenate, zip(*levels))), gains

    def fit(self, train: DataFrame) -> ForestModel:
        spark, cols = train.sparkSession, self.cols
        rows = train.select(F.xxhash64("teacher_id", F.lit(self.seed)).alias("id"), F.col("label").cast("int").alias("label"), *cols)
        n = max(rows.count(), 1)
        limits = thresholds(rows.where(F.pmod("id", F.lit(n)) < ROWS_FOR_THRESHOLDS).select(*cols).toPandas().to_numpy(dtype=np.float64))
        tops = self._upper_levels(rows, limits, n)

        def samples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            """Rows drawn for each tree, packed by the part of the tree that they belong to."""
            for batch in batches:
                codes, label, ids = coded(batch[cols], limits), batch["label"].to_numpy(), batch["id"].to_numpy().view(np.uint64)
                out = []
                for tree, top in enumerate(tops):
                    drawn = times_drawn(ids, tree)
                    root = np.where(drawn > 0, top.nodes.reached(codes), -1)
                    for r in np.unique(root[drawn > 0]):
                        own = root == r
                        out.append((tree, r, codes[own].tobytes(), (drawn[own] << 1 | label[own]).astype(np.uint8).tobytes()))
                yield pd.DataFrame(out, columns=["tree", "root", "codes", "drawn"])

        def finish(part: pd.DataFrame) -> pd.DataFrame:
            tree, root = int(part["tree"].iloc[0]), int(part["root"].iloc[0])
            codes = np.frombuffer(b"".join(part["codes"]), np.uint8).reshape(-1, len(cols))
            drawn = np.frombuffer(b"".join(part["drawn"]), np.uint8).astype(np.int64)
            nodes, gains = self.grow(codes, drawn & 1, drawn >> 1, tops[tree].keys[[root]], int(tops[tree].depth[root]))
            return pd.DataFrame([nodes.row(tree, root, gains)], columns=["tree", "root", "feature", "cut", "share", "gains"])

        parts = sum(int((top.nodes.feature < 0).sum()) for top in tops)
        grown = (rows.mapInPandas(samples, "tree int, root int, codes binary, drawn binary")
                 .repartition(parts, "tree", "root").groupBy("tree", "root").applyInPandas(finish, NODES))
        upper = spark.createDataFrame([top.nodes.row(tree, -1, top.gains) for tree, top in enumerate(tops)], NODES)
        return ForestModel(cols, limits, self.trees, write_table(grown.unionByName(upper), job_dir(spark, "forests", fresh=True)))

    def _upper_levels(self, rows: DataFrame, limits: list[np.ndarray], n: int) -> list[Top]:
        """Nodes with more than ``rows_per_task`` rows, split by counts that all tasks add up."""
        cols, tops = self.cols, [Top(self.root_key(tree), len(self.cols)) for tree in range(self.trees)]
        large = {tree: np.array([0]) for tree in range(self.trees)} if n > self.rows_per_task and self.max_depth else {}
        while large:
            tried = {tree: self.tried(tops[tree].keys[nodes]) for tree, nodes in large.items()}

            def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                for batch in batches:
                    codes, label, ids = coded(batch[cols], limits), batch["label"].to_numpy(), batch["id"].to_numpy().view(np.uint64)
                    for tree, nodes in large.items():
                        drawn, at = times_drawn(ids, tree), tops[tree].nodes.reached(codes)
                        own = np.flatnonzero((drawn > 0) & np.isin(at, nodes))
                        which = np.searchsorted(nodes, at[own])
                        for slot in range(tried[tree].shape[1]):
                            code = codes[own, tried[tree][which, slot]].astype(np.int64)
                            sums = np.bincount(which << 9 | code << 1 | label[own], drawn[own])
                            key = np.flatnonzero(sums)
                            yield pd.DataFrame({"tree": tree, "slot": slot, "key": key, "n": sums[key].astype(np.int64)})

            counts = rows.mapInPandas(count, "tree int, slot int, key long, n long").groupBy("tree", "slot", "key").agg(
                F.sum("n").alias("n")).toPandas()
            following = {}
            for tree, found in counts.groupby("tree"):
                nodes = large[tree]
                falls, cuts = (np.zeros(tried[tree].shape, dtype=t) for t in (float, np.int64))
                for slot, own in found.groupby("slot"):
                    key, weight = own["key"].to_numpy(), own["n"].to_numpy()
                    falls[:, slot], cuts[:, slot] = best_cuts(key >> 9, key >> 1 & 0xFF, key & 1, weight, len(nodes), self.min_rows)
                feature, cut, fall = self.chosen(falls, cuts, tried[tree])
                node, code = found["key"].to_numpy() >> 9, found["key"].to_numpy() >> 1 & 0xFF
                used = found["slot"].to_numpy() == falls.argmax(axis=1)[node]
                sizes = np.bincount(2 * node[used] + (code > cut[node])[used], found["n"][used], 2 * len(nodes))
                children = tops[tree].split(nodes, feature, cut, fall)
                again = children[sizes.reshape(-1, 2)[feature >= 0].ravel() > self.rows_per_task]
                if len(again) and tops[tree].depth[again[0]] < self.max_depth:
                    following[tree] = again
            large = following
        return tops


class ForestModel:
    """Trees in a table; ``limits`` holds the thresholds of each feature."""

    def __init__(self, cols: list[str], limits: list[np.ndarray], trees: int, nodes: DataFrame):
        self.cols, self.limits, self.trees, self.nodes = cols, limits, trees, nodes

    def scores(self, df: DataFrame) -> DataFrame:
        """teacher_id, score (mean over trees of the leaf's share of label 1) and prediction."""
        cols, limits = self.cols, self.limits
        blocks = max(1, -(-df.count() // ROWS_AT_ONCE))
        groups = -(-self.trees // TREES_AT_ONCE)
        rows = df.select(F.col("teacher_id").cast("long").alias("teacher_id"), *cols).withColumns({
            "block": F.pmod(F.xxhash64("teacher_id"), F.lit(blocks)).cast("int"),
            "trees": F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))})
        nodes = self.nodes.withColumns({
            "trees": F.pmod("tree", F.lit(groups)).cast("int"),
            "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})

        def add(rows: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
            codes, total = coded(rows[cols], limits), np.zeros(len(rows))
            for _, tree in nodes.groupby("tree"):
                parts = {row.root: Nodes.read(row) for row in tree.itertuples()}
                at = parts[-1].reached(codes)
                for root in np.unique(at):
                    own = np.flatnonzero(at == root)
                    total[own] += parts[root].share[parts[root].reached(codes[own])]
            return pd.DataFrame({"teacher_id": rows["teacher_id"], "share": total, "n": nodes["tree"].nunique()})

        keys = ["trees", "block"]
        shares = (rows.repartition(groups * blocks, *keys).groupBy(*keys)
                  .cogroup(nodes.repartition(groups * blocks, *keys).groupBy(*keys))
                  .applyInPandas(add, "teacher_id long, share double, n long"))
        # Rounded, so that the order in which shares are added never decides a prediction.
        score = F.round(F.sum("share") / F.sum("n"), 12)
        return shares.groupBy("teacher_id").agg(score.alias("score")).withColumn(
            "prediction", (F.col("score") > 0.5).cast("int"))

    def transform(self, df: DataFrame) -> DataFrame:
        """Append score and prediction."""
        return df.join(self.scores(df), "teacher_id", "left")

    def importances(self) -> list[float]:
        """Fall in impurity by feature, each tree counting the same; they add up to 1."""
        gains = self.nodes.select("tree", F.posexplode("gains")).groupBy("tree", "pos").agg(F.sum("col").alias("gain")).toPandas()
        by_tree = gains.pivot(index="tree", columns="pos", values="gain").sort_index().to_numpy()
        total = by_tree.sum(axis=1, keepdims=True)
        mean = (by_tree / np.where(total > 0, total, 1)).sum(axis=0)
        return [float(x) for x in mean / (mean.sum() or 1)]

    def save(self, spark: SparkSession, path: str) -> None:
        self.nodes.write.parquet(f"{path}/nodes")
        rows = [(i, c, [float(t) for t in limits]) for i, (c, limits) in enumerate(zip(self.cols, self.limits))]
        spark.createDataFrame(rows, "i int, feature string, limits array<double>").coalesce(1).write.parquet(f"{path}/limits")

    @staticmethod
    def load(spark: SparkSession, path: str) -> ForestModel:
        rows = sorted(spark.read.parquet(f"{path}/limits").collect(), key=lambda r: r.i)
        nodes = spark.read.parquet(f"{path}/nodes")
        trees = nodes.agg(F.max("tree")).first()[0] + 1
        return ForestModel([r.feature for r in rows], [np.array(r.limits) for r in rows], trees, nodes)
