"""Exact ranked text search with ball trees over sparse document vectors.

A document's vector holds one saturated count per term, and its score for a
query is an integer inner product with the weights of the query's terms. Tasks
arrange documents in trees of balls. No document of a ball scores more than the
ball's centre plus its radius times the query's length, nor more than the centre
plus the ball's reach along each of the query's terms. A search opens the most
promising ball first and stops at the first one that can't reach the best
documents found so far. Documents in opened leaves are scored in whole numbers.

Queries are taken in blocks of bounded size, each searched against all documents.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensity.llm.common import map_batches, read_documents
from propensity.session import job_dir

#: Terms of all queries of a block together; one query with more has a block of its own.
BLOCK_TERMS = 100_000
#: Numbers in the matrix that a tree is built from, and the documents of a leaf.
CELLS, LEAF = 1 << 22, 32
#: Upper-case ASCII letters in lower case, other ASCII characters but letters and digits as spaces.
_FOLD = bytes((b"%c" % c).lower()[0] if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters of a UTF-8 text; only A-Z are lower-cased."""
    return text.translate(_FOLD).split()


@dataclass
class Queries:
    """A block of queries, their terms as numbers of a shared vocabulary."""

    ids: list[int | None] = field(default_factory=list)
    terms: list[np.ndarray] = field(default_factory=list)
    vocabulary: dict[bytes, int] = field(default_factory=dict)

    def add(self, query_id: int | None, words: set[bytes]) -> None:
        self.ids.append(query_id)
        self.terms.append(np.array([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in sorted(words)]))


def query_blocks(items: DataFrame) -> Iterator[Queries]:
    """Queries with at least one term, in blocks; of rows that share an item_id, the smallest text counts."""
    single = (items.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
              .groupBy("item_id").agg(F.min("text").alias("text")))
    block, size = Queries(), 0
    for row in single.toLocalIterator():
        words = set(terms_of(row["text"].encode()))
        if block.ids and size + len(words) > BLOCK_TERMS:
            yield block
            block, size = Queries(), 0
        if words:
            block.add(row["item_id"], words)
            size += len(words)
    if block.ids:
        yield block


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: all its terms (``n``), and how often it holds each term of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def rows(batch: pa.RecordBatch) -> list:
        number, lengths, ids, counts = shared.value.get, [], [], []
        for text in batch["text"].cast(pa.binary()).to_pylist():
            words = terms_of(text)
            lengths.append(len(words))
            known = np.fromiter(map(number, words, repeat(-1)), np.int32, len(words))
            own, times = np.unique(known[known >= 0], return_counts=True)
            ids.append(own)
            counts.append(times)
        ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, np.concatenate(part).astype(kind))
                 for part, kind in ((ids, np.int32), (counts, np.int64))]
        return [batch["doc_id"], np.array(lengths, dtype=np.int64), *lists]

    texts = docs.where("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_batches(texts, rows, "doc_id long, n long, terms array<int>, counts array<long>")


class BallTree:
    """Balls around groups of documents, halved down to leaves.

    ``values`` are the documents' vectors, one row each. In the tree their
    coordinates are multiplied by the root of the term's weight, as are those
    of a query, so that frequent terms widen the balls less than rare ones.
    ``reach`` is the centre plus the radius measured along one term alone: texts
    differ in so many terms that the whole radius seldom rules a ball out.
    """

    def __init__(self, values: np.ndarray, weights: np.ndarray):
        self.scale = np.sqrt(weights).astype(np.float32)
        self.order = np.arange(len(values))
        self.spans: list[tuple[int, int]] = []
        self.children: dict[int, tuple[int, int]] = {}
        self._centres: list[np.ndarray] = []
        self._radii: list[float] = []
        self._reach: list[np.ndarray] = []
        self._grow(values * self.scale, 0, len(values))
        self.centres, self.reach = (np.array(part).T.copy() for part in (self._centres, self._reach))
        self.radii = np.array(self._radii)
        # All summands of distances and products are positive, so rounding changes a sum by at most this share.
        self.safety = 1 + (values.shape[1] + 16) * 2.0 ** -23
        self.values = values[self.order].T.copy()

    def _grow(self, points: np.ndarray, start: int, end: int) -> int:
        node = len(self.spans)
        centre = points.mean(axis=0)
        distance = np.linalg.norm(points - centre, axis=1)
        self.spans.append((start, end))
        self._centres.append(centre)
        self._radii.append(float(distance.max()))
        self._reach.append(points.max(axis=0))
        if end - start > LEAF and self._radii[node] > 0:
            one = points[distance.argmax()]
            other = points[np.linalg.norm(points - one, axis=1).argmax()]
            along, half = np.argsort(points @ (other - one), kind="stable"), (end - start) // 2
            self.order[start:end] = self.order[start:end][along]
            self.children[node] = (self._grow(points[along[:half]], start, start + half),
                                   self._grow(points[along[half:]], start + half, end))
        return node

    def bounds(self, terms: np.ndarray) -> np.ndarray:
        """For each ball, a score that none of its documents exceeds."""
        query = self.scale[terms]
        whole = query @ self.centres[terms] + np.linalg.norm(query) * self.radii
        return np.minimum(whole, query @ self.reach[terms]) * self.safety

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> int:
        """Add the best documents to ``best``; returns how many documents were scored."""
        bounds, scored = self.bounds(terms), 0
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if -bound < best.least:
                break
            if node in self.children:
                for child in self.children[node]:
                    heapq.heappush(waiting, (max(bound, -bounds[child]), child))
            else:
                start, end = self.spans[node]
                best.add(weights @ self.values[terms, start:end].astype(np.int64), self.order[start:end])
                scored += end - start
        return scored


class Best:
    """The k best scores above zero so far, equal ones by ascending doc_id."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.scores = self.docs = np.zeros(0, dtype=np.int64)
        self.doc_ids = self.docs

    def add(self, scores: np.ndarray, rows: np.ndarray) -> None:
        enough = scores >= self.least
        if enough.any():
            scores = np.concatenate([self.scores, scores[enough]])
            docs = np.concatenate([self.docs, self.doc_ids[rows[enough]]])
            kept = np.lexsort((docs, -scores))[:self.k]
            self.scores, self.docs = scores[kept], docs[kept]
            if len(kept) == self.k:
                self.least = int(self.scores[-1])


def search_block(counted: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The k best documents of each query among those of every task."""
    spark = counted.sparkSession
    total = counted.where("n > 0").agg(F.count("n").alias("docs"), F.sum("n").alias("terms")).first()
    holding = np.zeros(len(queries.vocabulary), dtype=np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * int(df) + 1))) for df in holding])
    shared = spark.sparkContext.broadcast((queries.ids, queries.terms, weights))
    at_once = max(LEAF, CELLS // len(weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, terms, weights = shared.value
        found = [Best(k) for _ in ids]
        for batch in (b.slice(start, at_once) for b in batches for start in range(0, b.num_rows, at_once)):
            doc_ids, n, times = (batch[c].to_numpy() for c in ("doc_id", "n", "length"))
            tf = batch["counts"].flatten().to_numpy()
            m = np.repeat(100 - 90 + 90 * n * total.docs // total.terms, times)
            values = np.zeros((len(n), len(weights)), dtype=np.int32)
            values[np.repeat(np.arange(len(n)), times), batch["terms"].flatten().to_numpy()] = (
                1_000_000_000 * tf // (1000 * tf + 8 * m))
            tree = BallTree(values, weights)
            for own, best in zip(terms, found):
                best.doc_ids = doc_ids
                tree.search(own, weights[own], best)
        columns = ([i for i, best in zip(ids, found) for _ in best.docs],
                   np.concatenate([best.docs for best in found]), np.concatenate([best.scores for best in found]))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item_id", "doc_id", "score"])

    holders = counted.where("doc_id is not null and size(terms) > 0").withColumn("length", F.size("terms"))
    return holders.mapInArrow(search, "item_id long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents with the highest score above zero for each item, equal scores by ascending doc_id.

    A term counts once per item. Rare terms weigh more, and repeats in a
    document count less the longer it is. Documents without doc_id count in the
    statistics but aren't returned; repeated rows are ranked each for itself.
    Null texts have no terms, and items without terms or matches have no rows.
    """
    spark = docs.sparkSession
    folder = job_dir(spark, "ball_tree", fresh=True)
    found = [spark.createDataFrame([], "item_id long, doc_id long, score long")]
    for i, queries in enumerate(query_blocks(items)):
        # Written once, as the statistics must be known before documents have vectors.
        count_terms(docs, queries.vocabulary).write.parquet(f"{folder}/{i}")
        found.append(search_block(spark.read.parquet(f"{folder}/{i}"), queries, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item, to find items that leaked into a corpus."""
    return ranked_search(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
