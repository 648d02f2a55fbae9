"""Packing by minimum bin slack: every window gets the pieces that fill it most closely.

A window starts with the longest piece left. A subset-sum program over the other
lengths, held as the bits of one integer, finds the closest sum below the room
that is left, and tracing it back gives how many pieces of each length it takes.
The choice is repeated for as many windows as the pieces allow, so the plan
depends on the number of lengths and not on the number of documents.

Lengths that no choice completes to a full window follow one another in further
windows and are cut where a window ends; the last tokens fill windows of
falling powers of two, which need no padding either.
"""

from __future__ import annotations

import json
import re
import struct
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from propensity.llm.common import byte_alphabet, id_and_text, map_batches, read_documents, tokenizer_file
from propensity.llm.sequences import Configuration, Places, length_counts, ranked
from propensity.session import job_dir

CACHED_WORDS = 400_000
LONGEST_CACHED = 64
#: Up to so many pieces without a full window, the cut ones are sent to every task that looks up their ids.
MOST_BROADCAST = 1_000_000
#: Words of letters below U+0250. One of them, a capital I with a dot, has more than a letter in lower case.
_LETTERS = re.compile("[%s]+" % "".join(c for c in map(chr, range(0x250)) if c.isalpha() and len(c.lower()) == 1))


def word_encoding(path: str) -> tiktoken.Encoding:
    """Merges of a tokenizer with word ends, for lower-case words that each end in a line break.

    The line break stands for the mark of a word's end; words never hold one.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"] for t in content["added_tokens"]}
    mark, byte = content["model"]["end_of_word_suffix"], byte_alphabet()
    ranks = {bytes(byte[c] for c in token.removesuffix(mark)) + b"\n" * token.endswith(mark): i
             for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("words", pat_str=r"[^\n]*\n", mergeable_ranks=ranks, special_tokens={})


class WordIds(dict):
    """Ids of words as little-endian 32-bit numbers; remembers the words used last, within a bound.

    For tokenizers that drop white space and case, so that no token crosses words.
    Words of Latin letters, which are nearly all, go straight to the merges.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer, self.merge = Tokenizer.from_file(path), word_encoding(path).encode_ordinary
        self.older: dict[bytes, bytes] = {}

    def _encode(self, word: str) -> bytes:
        if _LETTERS.fullmatch(word):
            ids = self.merge(word.lower() + "\n")
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            text = word.decode()
            stem = text.rstrip(".,;:!?")
            if stem != text and _LETTERS.fullmatch(stem):
                ids = self._encode(stem) + self[text[len(stem):].encode()]
            else:
                ids = self._encode(text)
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


def closest_fill(left: np.ndarray, room: int) -> tuple[np.ndarray, int]:
    """Pieces by length whose sum comes closest to ``room`` from below, and the room they leave."""
    pieces = np.zeros(len(left), dtype=np.int64)
    reached, within, steps = 1, (1 << (room + 1)) - 1, []
    for length in np.flatnonzero(left[:room + 1])[::-1].tolist():
        copies, take = min(int(left[length]), room // length), 1
        while copies:
            take = min(take, copies)
            steps.append((length, take, reached))
            reached |= (reached << length * take) & within
            copies -= take
            take *= 2
        if reached >> room:
            break
    total = slack = reached.bit_length() - 1
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            pieces[length] += take
            total -= length * take
    return pieces, room - slack


def plan_windows(counts: np.ndarray, capacity: int) -> tuple[list[Configuration], np.ndarray]:
    """Full windows by minimum bin slack, and the counts of pieces that none of them takes.

    A length whose closest fill leaves room can't be part of a later full window
    either, as windows start with the longest piece and pieces only get fewer.
    """
    left = counts.astype(np.int64).copy()
    left[0] = 0
    plan, rest = [], np.zeros_like(left)
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        pieces, slack = closest_fill(left, capacity - longest)
        left[longest] += 1
        if slack:
            rest[longest], left[longest] = left[longest], 0
            continue
        pieces[longest] += 1
        used = np.flatnonzero(pieces)
        times = int((left[used] // pieces[used]).min())
        left[used] -= times * pieces[used]
        plan.append(Configuration(used, pieces[used], times))
    return plan, rest


class Windows:
    """Where each piece of a length and rank lies: in a full window, or in the row of cut ones behind them."""

    def __init__(self, counts: np.ndarray, capacity: int):
        plan, rest = plan_windows(counts, capacity)
        self.places, self.capacity = Places(plan), capacity
        self.rest = int(rest.sum())
        #: Pieces from this rank on lie in the row, where their length begins at ``begin``.
        self.first_rank = counts - rest
        spans = rest * np.arange(len(rest))
        self.begin = spans.cumsum() - spans
        total = int(spans.sum())
        self.full = total // capacity
        tail = [1 << bit for bit in range(capacity.bit_length(), -1, -1) if total % capacity >> bit & 1]
        self.tail = np.cumsum([self.full * capacity, *tail])

    def spans(self, length: int, rank: int) -> list[tuple[int, int, int, int]]:
        """Parts of a piece of the row: tokens before it in the piece, length, sequence and offset."""
        position = int(self.begin[length]) + (rank - int(self.first_rank[length])) * length
        parts, done = [], 0
        while done < length:
            at = position + done
            window = at // self.capacity
            start, end = window * self.capacity, (window + 1) * self.capacity
            if window >= self.full:
                step = int(np.searchsorted(self.tail, at, side="right")) - 1
                window, start, end = self.full + step, int(self.tail[step]), int(self.tail[step + 1])
            size = min(length - done, end - at)
            parts.append((done, size, self.places.sequences + window, at - start))
            done += size
        return parts


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Ids of whole texts, each closed by ``end_id``, in pieces of at most ``capacity``.

    All pieces but the last are full. ``piece`` tells rows apart once written.
    """
    worker: dict = {}
    end = np.array([end_id], dtype="<u4").tobytes()

    def rows(batch: pa.RecordBatch) -> list:
        if not worker:
            worker["ids"] = WordIds(tokenizer_path)
        lookup = worker["ids"].__getitem__
        out: list[tuple] = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
            ids = b"".join(map(lookup, text.split())) + end
            total = len(ids) // 4
            for start in range(0, total, capacity):
                own = ids[4 * start:4 * (start + capacity)]
                out.append((doc_id, start, len(own) // 4, zlib.crc32(own), total, own))
        kinds = (*[pa.int64()] * 5, pa.binary())
        return [pa.array(column, kind) for column, kind in zip(zip(*out), kinds)]

    pieces = map_batches(id_and_text(docs), rows, "doc_id long, start long, length long, ids_crc32 long, "
                                                  "doc_tokens long, ids binary")
    return pieces.withColumn("piece", F.monotonically_increasing_id())


def fill_windows(docs: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = 4096,
                 folder: str | None = None) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` that need no padding.

    Sequences are full or, at the very end, as long as a power of two. Returns one
    row per part of a document: where it starts there, its sequence, its offset in
    that and the checksum of its ids (little-endian, 32 bits). The ids themselves
    are written to ``pieces`` and all places to ``placed`` under ``folder``, which
    must be new. Null and empty texts hold only the closing id. Repeated rows are
    packed each for itself; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = folder or job_dir(spark, "window_fill", fresh=True)
    tokenize(docs, tokenizer_path, end_id, capacity).write.option("compression", "zstd").parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    windows = Windows(length_counts(pieces, capacity), capacity)
    shared = spark.sparkContext.broadcast(windows)

    def place(batch: pa.RecordBatch) -> list:
        table = shared.value
        length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
        whole = rank < table.first_rank[length]
        at = np.flatnonzero(whole)
        parts = [(at, np.zeros(len(at), np.int64), length[at], *table.places.of(length[at], rank[at]))]
        cut = [(i, *part) for i in np.flatnonzero(~whole).tolist() for part in table.spans(int(length[i]), int(rank[i]))]
        if cut:
            parts.append(tuple(np.array(cut, dtype=np.int64).T))
        row, skipped, size, sequence, offset = map(np.concatenate, zip(*parts))
        same = size == length[row]
        start, crc, tokens, piece = (batch[c].to_numpy()[row] for c in ("start", "ids_crc32", "doc_tokens", "piece"))
        return [batch["doc_id"].take(pa.array(row)), start + skipped, size, pa.array(crc, mask=~same), tokens,
                sequence, offset, piece, skipped]

    placed = map_batches(ranked(pieces.drop("ids"), "piece"), place,
                         "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                         "sequence_id long, offset long, piece long, skipped long")
    placed.write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    cut = placed.where("ids_crc32 is null").drop("ids_crc32")
    if windows.rest <= MOST_BROADCAST:
        cut = F.broadcast(cut)
    own = F.substring("ids", F.col("skipped").cast("int") * 4 + 1, F.col("length").cast("int") * 4)
    cut = pieces.select("piece", "ids").join(cut, "piece").withColumn("ids_crc32", F.crc32(own))
    return placed.where("ids_crc32 is not null").unionByName(cut.drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def filled_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 4,096-token training sequences without padding."""
    return fill_windows(read_documents(spark, folder), tokenizer_file("word_bpe_49k.json"))
