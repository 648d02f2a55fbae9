"""Helpers shared by the text operators: input columns, Arrow maps, holdout folds, byte-pair files."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SPLIT = regex.compile(SPLIT_PATTERN)
_BEYOND_LATIN = re.compile(r"[^\x00-\u04ff\u2000-\u206f]")


def _latin_split() -> re.Pattern:
    """The split pattern for texts within the blocks below U+0500 and U+2000 to U+206F.

    There its character classes can be written out, and the standard library's
    matcher, which has no classes by category, is twice as fast.
    """
    block = [chr(c) for c in (*range(0x500), *range(0x2000, 0x2070))]
    letters, numbers = ("".join(c for c in block if unicodedata.category(c)[0] == kind) for kind in "LN")
    spaces = "".join(re.escape(c) for c in block if regex.match(r"\s", c))
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+"
                      f"| ?[^{spaces}{letters}{numbers}]+|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


_LATIN_SPLIT = _latin_split()


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only doc_id and text (null: empty), whatever other columns the input has."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def fold(doc_id: str, folds: int) -> Column:
    """Fold number of a document: crc32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def map_batches(frame: DataFrame, rows: Callable[[pa.RecordBatch], list], schema: str,
                at_once: int = 1 << 30) -> DataFrame:
    """Apply ``rows`` (batch -> one list of values per output column) to each Arrow batch.

    ``at_once`` limits how many rows a call gets, for work that needs much memory per row.
    """
    names = [part.split()[0] for part in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(start, at_once) for whole in batches for start in range(0, whole.num_rows, at_once)):
            yield pa.RecordBatch.from_arrays([pa.array(c) if not isinstance(c, pa.Array) else c
                                              for c in rows(batch)], names=names)

    return frame.mapInArrow(run, schema)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> dict[str, int]:
    """Character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


#: Matches a whole text, for encoding pieces that ``split_pieces`` has cut.
WHOLE = r"(?s).+"
#: The library's own matcher fails on white space runs of about a million characters.
LONG_TEXT = 250_000


def load_encoding(path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """Byte-level BPE encoder over the vocabulary and special tokens of a tokenizer JSON file."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    byte = byte_alphabet()
    ranks = {bytes(byte[c] for c in token): i
             for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=pattern,
                             mergeable_ranks=ranks, special_tokens=special)


def _mask_unassigned(text: str) -> str:
    """Replace characters without an assigned category by a symbol.

    The regex module already knows letters of newer Unicode versions, which the
    tokenizer libraries still treat as symbols.
    """
    return "".join("\N{SYMBOL FOR NULL}" if unicodedata.category(c) == "Cn" else c for c in text)


def split_pieces(text: str) -> list[str]:
    """Cut a text into the pieces that byte-pair merges never cross."""
    if text.isascii() or not _BEYOND_LATIN.search(text):
        return _LATIN_SPLIT.findall(text)
    masked = _mask_unassigned(text)
    if masked == text:
        return _SPLIT.findall(text)
    return [text[m.start():m.end()] for m in _SPLIT.finditer(masked)]


class TextEncoder:
    """Token ids of whole texts of any length; special tokens written out in a text count as such."""

    def __init__(self, path: str):
        self.path, self.encoding = path, load_encoding(path)
        self.special = re.compile("(" + "|".join(map(re.escape, self.encoding.special_tokens_set)) + ")")

    @cached_property
    def by_piece(self) -> tiktoken.Encoding:
        return load_encoding(self.path, WHOLE)

    def __call__(self, text: str) -> np.ndarray:
        if len(text) < LONG_TEXT:
            return self.encoding.encode_to_numpy(text, allowed_special="all")
        ids: list[int] = []
        for i, part in enumerate(self.special.split(text)):
            if i % 2:
                ids.append(self.encoding.encode_single_token(part))
            else:
                ids.extend(chain.from_iterable(map(self.by_piece.encode_ordinary, split_pieces(part))))
        return np.array(ids, dtype=np.uint32)
