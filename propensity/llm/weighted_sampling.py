"""Document fingerprints by consistent weighted sampling.

A text is a bag of five-word shingles weighted by their counts. For each of
``SAMPLES`` samples every shingle draws a level and a priority from gamma and
uniform variates fixed by its hash; the lowest priority wins. Two texts win with
the same draw with a probability equal to their generalised Jaccard similarity,
so the share of equal samples estimates it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.llm.common import id_and_text, read_documents

SAMPLES = 64
SHINGLE = 5
CHUNK = 512
KEPT_TERMS = 1 << 16
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
_UNIFORM = (np.arange(1 << 16) + 0.5) / (1 << 16)
_EXPONENTIAL = -np.log(_UNIFORM).astype(np.float32)
_grid = np.geomspace(1e-4, 40, 200_000)
_GAMMA = np.interp(_UNIFORM, 1 - (1 + _grid) * np.exp(-_grid), _grid).astype(np.float32)
_REST = (1 - _UNIFORM).astype(np.float32)


def priorities(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log priority of each term (row) in each sample (column) at its weight.

    The 64 bits of a mixed hash give four variates: two exponentials, whose sum
    is the gamma variate c, another gamma variate r, and a uniform b. A term of
    weight w has level t = floor(ln w / r + b), and ln c - r (t - b + 1).
    """
    bits = terms[:, None] ^ _SEEDS
    bits *= _MIX
    bits ^= bits >> np.uint64(32)
    bits *= _MIX
    parts = bits.view(np.uint16).reshape(len(terms), SAMPLES, 4)
    scale = _GAMMA[parts[..., 2]]
    rest = _REST[parts[..., 3]]
    out = np.log(_EXPONENTIAL[parts[..., 1]] + _EXPONENTIAL[parts[..., 0]])
    heavy = np.flatnonzero(weights > 1)
    if len(heavy):
        raised = np.log(weights[heavy]).astype(np.float32)[:, None] / scale[heavy] + 1 - rest[heavy]
        rest[heavy] += np.floor(raised)
    out -= scale * rest
    return out


@dataclass
class Fingerprint:
    """Winning priorities of a text, with its terms and their draws for texts that share them."""

    least: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    draws: np.ndarray | None

    def likeness(self, other: Fingerprint) -> float:
        return float((self.least == other.least).mean())

    def __str__(self) -> str:
        return self.least.view(np.uint32).astype(">u4").tobytes().hex()


def shingle_hashes(text: str) -> np.ndarray:
    """Hash of every run of five words (the whole text if it has fewer; none without words)."""
    words = text.encode().lower().split()
    hashes = np.array(list(map(xxhash.xxh64_intdigest, words)), dtype=np.uint64)
    count = max(1, len(hashes) - SHINGLE + 1) if len(hashes) else 0
    out = np.zeros(count, dtype=np.uint64)
    for step in range(min(SHINGLE, len(hashes))):
        out = (out ^ hashes[step:step + count]) * _MIX
        out ^= out >> np.uint64(31)
    return out


def fingerprint(text: str, related: tuple[Fingerprint, ...] = ()) -> Fingerprint:
    """Fingerprint of a whole text; draws are taken over from ``related`` texts where they share terms."""
    terms, weights = np.unique(shingle_hashes(text), return_counts=True)
    least = np.full(SAMPLES, np.inf, dtype=np.float32)
    open_terms = np.ones(len(terms), dtype=bool)
    for other in related:
        if other.draws is not None and len(other.terms) and len(terms):
            at = np.minimum(np.searchsorted(other.terms, terms), len(other.terms) - 1)
            shared = open_terms & (other.terms[at] == terms) & (other.weights[at] == weights)
            if shared.any():
                least = np.minimum(least, other.draws[at[shared]].min(axis=0))
                open_terms &= ~shared
    fresh = np.flatnonzero(open_terms)
    keep = not related and len(terms) <= KEPT_TERMS
    draws = np.empty((len(terms), SAMPLES), dtype=np.float32) if keep else None
    for start in range(0, len(fresh), CHUNK):
        part = fresh[start:start + CHUNK]
        drawn = priorities(terms[part], weights[part])
        least = np.minimum(least, drawn.min(axis=0))
        if keep:
            draws[start:start + CHUNK] = drawn
    return Fingerprint(least, terms, weights, draws)


def edit(text: str, following: str) -> str:
    """Replace the last half of a text by as much of the beginning of the following one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _in_order(docs: DataFrame) -> DataFrame:
    """Documents in ascending order over partitions, each closed by the document that follows (``tail``).

    Partitions begin at the least ids above approximate quantiles; the last one
    is followed by the first document of all. Rows without an id come first, rows
    that share one are ordered by their text.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = id_and_text(docs).withColumn("key", F.coalesce("doc_id", F.lit(-(1 << 63))))

    def part_by(starts: list[int]) -> Column:
        @F.pandas_udf("int")
        def part(keys: pd.Series) -> pd.Series:
            return pd.Series(np.searchsorted(np.array(starts, np.int64), keys.to_numpy(), side="right"), dtype="int32")

        return part("key")

    # Quantiles are rounded to doubles, so that large ones need not be ids of documents.
    quantiles = keyed.agg(F.percentile_approx("key", [i / parts for i in range(1, parts)] or [0.5])).first()[0]
    least = keyed.groupBy(part_by(sorted(set(quantiles or []))).alias("part")).agg(F.min("key").alias("key"))
    starts = sorted(row["key"] for row in least.collect()) or [0]
    part = part_by(starts) - 1

    own = keyed.withColumn("part", part).withColumn("tail", F.lit(False))
    tails = (keyed.where(F.col("key").isin(starts))
             .withColumn("part", F.pmod(part - 1, F.lit(len(starts)))).withColumn("tail", F.lit(True)))
    return (own.union(tails).repartitionById(len(starts), F.col("part"))
            .sortWithinPartitions("tail", "key", "text").select("doc_id", "text", "tail"))


def compare_with_following(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and compare it with an edited copy and with the next document.

    The edited copy ends in the beginning of the next document by doc_id. Texts
    without words share one fingerprint; it is like no other. Null texts count
    as empty.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            rows = []
            for doc_id, text, tail in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "tail"))):
                if tail and waiting is None:
                    break
                own = fingerprint(text)
                if waiting is not None:
                    before_id, before_text, before = waiting
                    edited_text = edit(before_text, text)
                    edited = fingerprint(edited_text, (before, own))
                    rows.append((before_id, len(before_text), hashlib.sha256(edited_text.encode()).hexdigest(),
                                 str(before), str(edited), before.likeness(edited), before.likeness(own)))
                waiting = None if tail else (doc_id, text, own)
            if rows:
                kinds = (pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return _in_order(docs).mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                           "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, with likeness to a half-edited copy and to its neighbour as a yardstick."""
    return compare_with_following(read_documents(spark, folder))
