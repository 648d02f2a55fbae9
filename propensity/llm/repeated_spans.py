"""Removal of passages that repeat within and across documents.

Every run of a few consecutive sentences is hashed. The document with the
smallest id keeps a run at its first place; everywhere else the sentences that a
repeated run covers are cut. Runs overlap, so a long shared passage goes as a
whole although it begins and ends within other text.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.llm.common import id_and_text, map_batches, read_documents
from propensity.session import job_dir

RUN = 3
LONGEST_SENTENCE = 16
#: A cut inside a long sentence needs a word whose hash is the least among this many on either side.
AROUND = 3
_SENTENCE = re.compile(r"[^.!?\n]*[.!?\n]+\s*|[^.!?\n]+$")
_WORD = re.compile(r"\s*\S+\s*")


def _cut_sentence(sentence: str) -> list[str]:
    """Cut a long sentence into parts that end where its words themselves say.

    The places depend on the few words around them only, so a passage is cut
    alike wherever in a sentence it begins. Where no word stands out for long,
    as in repeated words, a part ends after ``LONGEST_SENTENCE`` words.
    """
    words = _WORD.findall(sentence)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, sentence.lower().split()), dtype=np.uint64, count=len(words))
    inner = hashes[AROUND:-AROUND - 1]
    least = np.ones(len(inner), dtype=bool)
    for step in range(1, AROUND + 1):
        least &= inner < hashes[AROUND - step:][:len(inner)]
        least &= inner <= hashes[AROUND + step:][:len(inner)]
    parts, start = [], 0
    for end in [*(np.flatnonzero(least) + AROUND + 1).tolist(), len(words)]:
        for at in range(start, end, LONGEST_SENTENCE):
            parts.append("".join(words[at:min(at + LONGEST_SENTENCE, end)]))
        start = end
    return parts


def split_sentences(text: str) -> list[str]:
    """Cut a text at sentence ends and line breaks; the parts join to the text again.

    Sentences beyond ``LONGEST_SENTENCE`` words (tables, lists) are cut further,
    so that passages in them consist of several parts too.
    """
    parts = []
    for sentence in _SENTENCE.findall(text):
        if len(sentence) > 2 * LONGEST_SENTENCE and len(sentence.split()) > LONGEST_SENTENCE:
            parts += _cut_sentence(sentence)
        else:
            parts.append(sentence)
    return parts


def sentence_runs(text: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Parts of a text, places of those with words, and the hash of the run that starts at each.

    Case and white space don't matter.
    """
    parts = split_sentences(text)
    words = [part.lower().split() for part in parts]
    places = np.array([i for i, w in enumerate(words) if w], dtype=np.int64)
    if len(places) < RUN:
        return parts, places, np.zeros(0, dtype=np.int64)
    hashed = np.array([xxhash.xxh64_intdigest(" ".join(words[i])) for i in places], dtype=np.uint64)
    count = len(places) - RUN + 1
    runs = np.zeros(count, dtype=np.uint64)
    for step in range(RUN):
        runs = (runs ^ hashed[step:step + count]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return parts, places, runs.view(np.int64)


def cut_runs(text: str, elsewhere: np.ndarray) -> str:
    """Remove every sentence covered by runs kept ``elsewhere`` or repeated earlier in the text."""
    parts, places, runs = sentence_runs(text)
    first = np.zeros(len(runs), dtype=bool)
    first[np.unique(runs, return_index=True)[1]] = True
    covered = np.zeros(len(places), dtype=bool)
    for at in np.flatnonzero(~first | np.isin(runs, elsewhere)):
        covered[at:at + RUN] = True
    dropped = set(places[covered].tolist())
    return "".join(part for i, part in enumerate(parts) if i not in dropped) if dropped else text


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """The documents with all their columns, ``text`` without passages kept elsewhere.

    Rows that share a doc_id count as one document and are treated alike. Null
    texts stay null, texts of fewer than three sentences stay as they are.
    """
    spark = docs.sparkSession
    folder = job_dir(spark, "repeated_spans", fresh=True)

    def rows(batch: pa.RecordBatch) -> list:
        ids, runs = [], []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            own = np.unique(sentence_runs(text)[2])
            runs.append(own)
            ids += [doc_id] * len(own)
        return [pa.array(ids, pa.int64()), pa.array(np.concatenate(runs), pa.int64())]

    # written because two steps read them, and hashing all texts costs more than reading
    map_batches(id_and_text(docs).where("doc_id is not null"), rows, "id long, run long").write.parquet(folder)
    runs = spark.read.parquet(folder)
    owners = (runs.groupBy("run").agg(F.min("id").alias("owner"), F.max("id").alias("last"))
              .where("owner < last").select("run", "owner").checkpoint())
    repeated = (runs.join(owners, "run").where("id > owner")
                .groupBy("id").agg(F.collect_set("run").alias("runs")))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, found: pd.Series) -> pd.Series:
        none = np.zeros(0, dtype=np.int64)
        return pd.Series([None if text is None else cut_runs(text, none if runs is None else runs)
                          for text, runs in zip(texts, found)], dtype=object)

    joined = docs.join(repeated, docs["doc_id"] == repeated["id"], "left")
    return joined.select(*[cut(docs["text"], repeated["runs"]).alias("text") if name == "text" else docs[name]
                           for name in docs.columns])


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents freed from passages that other documents already carry."""
    docs = read_documents(spark, folder)
    cleaned = remove_repeated_spans(docs)
    return cleaned.select("doc_id", "text", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars_kept"))
