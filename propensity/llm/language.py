"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to ``DEPTH`` bytes. In a context
a known byte gets its count's share; the rest is the escape probability, spread
over the other bytes by the next shorter context. The statistics are frozen
after training, so a text has one exact code length in every language, and the
shortest code names the language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.llm.common import fold, id_and_text, map_batches, read_documents

DEPTH = 3
UNDETERMINED = "und"
CHUNK = 1 << 17
_LETTER = regex.compile(r"\p{L}")


def context_bytes(text: bytes) -> np.ndarray:
    """For each byte of a text: the ``DEPTH`` bytes before it and itself, as one number."""
    padded = np.frombuffer(bytes(DEPTH) + text, dtype=np.uint8).astype(np.uint32)
    grams = np.zeros(len(text), dtype=np.uint32)
    for place in range(DEPTH + 1):
        grams = (grams << 8) | padded[place:place + len(text)]
    return grams


@dataclass
class ContextTrees:
    """Frozen statistics of all languages.

    ``grams[k]`` holds the sorted contexts of k bytes with a following byte that
    any language has seen, ``bits[k]`` their code lengths by language.
    ``contexts[k]`` holds the sorted contexts and ``escapes[k]`` what leaving
    them costs.
    """

    languages: list[str]
    grams: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    def code_lengths(self, grams: np.ndarray, order: int = DEPTH) -> np.ndarray:
        """Bits for each gram's last byte, one column per language."""
        if order < 0:
            return np.full((len(grams), len(self.languages)), 8, dtype=np.float32)
        at = np.minimum(np.searchsorted(self.grams[order], grams), len(self.grams[order]) - 1)
        lengths = self.bits[order][at]
        unseen = np.flatnonzero(self.grams[order][at] != grams)
        if len(unseen):
            rest = grams[unseen]
            shorter = self.code_lengths(rest & np.uint32((1 << 8 * order) - 1), order - 1)
            lengths[unseen] = shorter + self._escape(rest >> 8, order)
        return lengths

    def _escape(self, contexts: np.ndarray, order: int) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.contexts[order], contexts), len(self.contexts[order]) - 1)
        return np.where((self.contexts[order][at] == contexts)[:, None], self.escapes[order][at], 0)

    def text_bits(self, text: bytes) -> np.ndarray:
        """Code length of a whole text in each language."""
        grams = context_bytes(text)
        return sum((self.code_lengths(grams[i:i + CHUNK]).sum(axis=0, dtype=np.float64)
                    for i in range(0, len(grams), CHUNK)), np.zeros(len(self.languages)))


def build_trees(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> ContextTrees:
    """Context trees from the counts of (DEPTH + 1)-byte grams of each language."""
    languages = sorted(counts)
    trees = ContextTrees(languages, [], [], [], [])
    for order in range(DEPTH + 1):
        mask = np.uint32((1 << 8 * (order + 1)) - 1)
        own = []
        for language in languages:
            grams, ns = counts[language]
            grams, where = np.unique(grams & mask, return_inverse=True)
            own.append((grams, np.bincount(where, weights=ns)))
        every = np.unique(np.concatenate([grams for grams, _ in own]))
        contexts = np.unique(every >> 8)
        shorter = trees.code_lengths(every & (mask >> 8), order - 1)
        bits, escapes = [], []
        for column, (grams, ns) in enumerate(own):
            at = np.searchsorted(contexts, grams >> 8)
            total = np.bincount(at, weights=ns, minlength=len(contexts))
            kinds = np.bincount(at, minlength=len(contexts))
            places = np.searchsorted(every, grams)
            # what the shorter context gives to bytes known here is free to share among the others
            taken = np.bincount(at, weights=np.exp2(-shorter[places, column].astype(float)), minlength=len(contexts))
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, -np.log2(kinds / (total + kinds) / np.maximum(1 - taken, 1e-9)), 0)
            length = shorter[:, column] + escape[np.searchsorted(contexts, every >> 8)]
            length[places] = -np.log2(ns / (total + kinds)[at])
            bits.append(length)
            escapes.append(escape)
        trees.grams.append(every)
        trees.bits.append(np.column_stack(bits).astype(np.float32))
        trees.contexts.append(contexts)
        trees.escapes.append(np.column_stack(escapes).astype(np.float32))
    return trees


def train_languages(labelled: DataFrame, per_language: int = 500) -> ContextTrees | None:
    """Learn from about ``per_language`` whole texts of each language in ``lang``.

    Rows without language or text are left out; None if nothing is left.
    """
    labelled = labelled.where("lang is not null and length(text) > 0").select("doc_id", "text", "lang")
    totals = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not totals:
        return None
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    limit = F.create_map(*[F.lit(x) for lang, n in totals.items()
                           for x in (lang, int(1_000_000 * min(1.0, per_language / n)) + 1)])

    def rows(batch: pa.RecordBatch) -> list:
        texts: dict[str, list[np.ndarray]] = {}
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
            texts.setdefault(lang, []).append(context_bytes(text.encode()))
        found = [(lang, *np.unique(np.concatenate(grams), return_counts=True)) for lang, grams in texts.items()]
        return [pa.array([lang for lang, grams, _ in found for _ in grams], pa.string()),
                np.concatenate([grams for _, grams, _ in found]).astype(np.int64),
                np.concatenate([ns for _, _, ns in found]).astype(np.int64)]

    grams = (map_batches(labelled.where(draw < limit[F.col("lang")]).select("text", "lang"), rows,
                         "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    langs = np.array(grams["lang"].to_pylist())
    if not len(langs):
        return None
    gram, n = grams["gram"].to_numpy().astype(np.uint32), grams["n"].to_numpy()
    return build_trees({str(lang): (gram[langs == lang], n[langs == lang]) for lang in np.unique(langs)})


def identify_language(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """Most likely language of every whole text and its probability among those learned.

    Texts that are null or have no letter, and all texts when nothing was
    learned, are undetermined (``und``) with score 0. Equal code lengths go to
    the language first in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def rows(batch: pa.RecordBatch) -> list:
        known = shared.value
        named, scores = [], []
        for text in batch["text"].to_pylist():
            if known is None or not _LETTER.search(text):
                named.append(UNDETERMINED)
                scores.append(0.0)
                continue
            bits = known.text_bits(text.encode())
            best = int(bits.argmin())
            named.append(known.languages[best])
            scores.append(float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()))
        return [batch["doc_id"], pa.array(named, pa.string()), pa.array(scores, pa.float64())]

    return map_batches(id_and_text(docs), rows, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from training to judge the result."""
    docs = read_documents(spark, folder)
    trees = train_languages(docs.where(fold("doc_id", 4) != 2))
    return identify_language(docs, trees).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
