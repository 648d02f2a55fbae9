"""Token counts by a two-tier lookup of pre-token lengths.

Tier one is a broadcast table with the token counts of frequent pre-tokens; tier
two is a cache in each Python worker that encodes what the table lacks. Texts
never leave their task and no pre-token is shuffled. The frequent words come
from bounded summaries over all documents, merged task by task; they decide
only how fast a count is found, never its value.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from propensity.llm.common import (
    WHOLE, id_and_text, load_encoding, map_batches, read_documents, split_pieces, tokenizer_file,
)

CACHE_ENTRIES = 400_000
LONGEST_CACHED = 64
_SUMMARY = "words binary, counts binary"


class PieceLengths(dict):
    """Token count by pre-token: the frequent ones always, others while the cache has room."""

    def __init__(self, frequent: dict[str, int], encode):
        super().__init__(frequent)
        self.frequent, self.encode = frequent, encode

    def __missing__(self, piece: str) -> int:
        length = len(self.encode(piece))
        if len(piece) <= LONGEST_CACHED:
            if len(self) >= CACHE_ENTRIES + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[piece] = length
        return length


def _summary(counts: Counter, keep: int) -> pa.RecordBatch:
    top = counts.most_common(keep)
    return pa.RecordBatch.from_arrays(
        [pa.array([b" ".join(w for w, _ in top)]),
         pa.array([np.array([n for _, n in top], dtype=np.int64).tobytes()])],
        names=["words", "counts"])


def _trim(counts: Counter, keep: int) -> Counter:
    return Counter(dict(counts.most_common(keep))) if len(counts) > 20 * keep else counts


def frequent_words(docs: DataFrame, keep: int) -> list[str]:
    """About the ``keep`` most frequent words of all documents, from one bounded summary per task.

    Summaries meet in two steps (64 tasks, then one), so the last task reads 64
    rows at any input size.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"].cast(pa.binary()).to_pylist():
                counts.update(text.split())
            counts = _trim(counts, keep)
        yield _summary(counts, keep)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for words, ns in zip(batch["words"].to_pylist(), batch["counts"].to_pylist()):
                counts.update(dict(zip(words.split(b" "), np.frombuffer(ns, np.int64).tolist())))
                counts = _trim(counts, keep)
        yield _summary(counts, keep)

    merged = (id_and_text(docs).select("text").mapInArrow(count, _SUMMARY)
              .repartition(64).mapInArrow(merge, _SUMMARY)
              .repartition(1).mapInArrow(merge, _SUMMARY))
    return [w.decode("utf-8", "ignore") for row in merged.collect() for w in bytes(row.words).split()]


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024,
                 frequent: int = 30_000) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it has more tokens than ``limit``.

    Special tokens written out in a text count as one token, as the tokenizer's
    library reads them; none are added. A null text counts as empty (0 tokens).
    Repeated rows give repeated results; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    encoding = load_encoding(tokenizer_path, WHOLE)
    table = {piece: len(encoding.encode_ordinary(piece))
             for word in frequent_words(docs, frequent)
             for piece in split_pieces(f" {word}") if len(piece) <= LONGEST_CACHED}
    shared = spark.sparkContext.broadcast(table)
    worker: dict = {}

    def rows(batch: pa.RecordBatch) -> list:
        if not worker:
            own = load_encoding(tokenizer_path, WHOLE)
            worker["special"] = sorted(own.special_tokens_set)
            worker["lengths"] = PieceLengths(shared.value, own.encode_ordinary)
        lengths, special = worker["lengths"].__getitem__, worker["special"]
        texts = batch["text"].to_pylist()
        counts = []
        for text in texts:
            parts, specials = [text], 0
            for token in special:
                if token in text:
                    parts = [p for part in parts for p in part.split(token)]
            specials = len(parts) - 1
            counts.append(specials + sum(sum(map(lengths, split_pieces(p))) for p in parts))
        sizes = [len(t) if t.isascii() else len(t.encode()) for t in texts]
        return [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()),
                pa.array([n > limit for n in counts], pa.bool_())]

    return map_batches(id_and_text(docs), rows,
                       "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, flagging those beyond a 1,024-token context."""
    return count_tokens(read_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))
