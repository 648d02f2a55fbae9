"""Byte-level BPE as a finite-state transducer, and streaming decoding.

A sequence of tokens is the BPE encoding of its bytes exactly when each two
neighbours are the encoding of their own bytes. So an encoder can read bytes
from left to right and keep every split into tokens that may still turn out
right: the tokens so far, the last of them, and the bytes of a token not yet
complete. Sets of such splits are the states of a transducer; they are built
when a text first needs them. Tokens on which all splits of a state agree are
emitted, which happens a few bytes after they end.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.llm.common import id_and_text, map_batches, read_documents, split_pieces, tokenizer_file

MAX_STATES = 300_000
MAX_PIECES = 400_000
LONGEST_CACHED = 48
DECODE_CHUNK = 8192


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to id from a rank file (base64 token and id on each line)."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(i) for token, i in map(bytes.split, file)}


class BpeTransducer:
    """Encodes byte strings by merge ranks with a lazily determinised transducer.

    A state is the last token emitted and the splits still open: for each the
    tokens not yet emitted and the bytes of the token not yet complete. Steps
    are keyed by state number * 256 + byte; a negative target marks a step that
    emits tokens.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.prefixes = {part: part for token in ranks for n in range(1, len(token))
                         for part in (token[:n],)}
        self._reset()

    def _reset(self) -> None:
        start = (-1, (((), b""),))
        self.numbers = {start: 0}
        self.states = [start]
        self.ends: list[tuple[int, ...]] = [()]
        self.steps: dict[int, int] = {}
        self.emits: dict[int, tuple[int, ...]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def merge(self, data: bytes) -> list[int]:
        """Plain BPE of a short byte string: join the lowest-ranked neighbours until none is left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            best, at = min((self.ranks.get(a + b, 1 << 60), i)
                           for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _follows(self, last: int, token: int) -> bool:
        """Whether ``token`` can stand right after ``last`` (-1: at the start)."""
        known = self.pairs.get((last, token))
        if known is None:
            before = [] if last < 0 else [last]
            data = b"".join(self.tokens[i] for i in (*before, token))
            known = self.pairs[last, token] = self.merge(data) == [*before, token]
        return known

    def _build(self, at: int) -> int:
        """Add the step ``at`` (state * 256 + byte) and return its target."""
        last, splits = self.states[at >> 8]
        after = []
        for out, part in splits:
            part += bytes((at & 255,))
            token = self.ranks.get(part)
            if token is not None and self._follows(out[-1] if out else last, token):
                after.append(((*out, token), b""))
            if part in self.prefixes:
                after.append((out, self.prefixes[part]))
        agreed = len(os.path.commonprefix([out for out, _ in after]))
        if agreed:
            self.emits[at] = after[0][0][:agreed]
            last = self.emits[at][-1]
        if all(out[agreed:] for out, _ in after):
            last = -1  # each split has its own last token, so states can be shared
        key = (last, tuple(sorted((out[agreed:], part) for out, part in after)))
        number = self.numbers.get(key)
        if number is None:
            number = self.numbers[key] = len(self.states)
            self.states.append(key)
            self.ends.append(next(out for out, part in key[1] if not part))
        self.steps[at] = target = -(number << 8) if agreed else number << 8
        return target

    def encode(self, data: bytes) -> tuple[int, ...]:
        """Token ids of one piece of text, in time linear in its length."""
        if len(self.states) > MAX_STATES:
            self._reset()
        state, ids, step = 0, [], self.steps.get
        for byte in data:
            at = state | byte
            state = step(at) or self._build(at)
            if state < 0:
                state = -state
                ids += self.emits[at]
        return (*ids, *self.ends[state >> 8])


class PieceEncoder(dict):
    """Token ids by piece of text: a bounded cache in front of the transducer."""

    def __init__(self, transducer: BpeTransducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.transducer.encode(piece.encode())
        if len(piece) <= LONGEST_CACHED:
            if len(self) >= MAX_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.__getitem__, split_pieces(text))))


def decode_stream(ids: Iterable[int], tokens: dict[int, bytes]) -> Iterator[str]:
    """Decode token ids to text chunk by chunk.

    Characters whose bytes are spread over tokens or chunks wait in the state of
    an incremental UTF-8 decoder; bytes that are no UTF-8 give U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    ids = list(ids)
    for start in range(0, len(ids), DECODE_CHUNK):
        yield decoder.decode(b"".join(map(tokens.__getitem__, ids[start:start + DECODE_CHUNK])))
    yield decoder.decode(b"", final=True)


_worker: dict[str, PieceEncoder] = {}


def _encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker, kept between its tasks."""
    if path not in _worker:
        _worker[path] = PieceEncoder(BpeTransducer(load_ranks(path)))
    return _worker[path]


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids (array ``ids``) of every whole text; a null or empty text has none."""
    def rows(batch: pa.RecordBatch) -> list:
        encode = _encoder(ranks_path).encode
        return [batch["doc_id"],
                pa.array([encode(t) for t in batch["text"].to_pylist()], pa.list_(pa.int32()))]

    return map_batches(id_and_text(docs), rows, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Text of every row of token ids (column ``ids``; null: no tokens)."""
    def rows(batch: pa.RecordBatch) -> list:
        tokens = _encoder(ranks_path).transducer.tokens
        return [batch["doc_id"], pa.array(
            ["".join(decode_stream(ids or (), tokens)) for ids in batch["ids"].to_pylist()], pa.string())]

    return map_batches(encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids"), rows,
                       "doc_id long, text string")


def encoding_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every whole text; return token counts and SHA-256 digests of both.

    ``ids_sha256`` is over the decimal ids joined by spaces, ``decoded_sha256``
    over the UTF-8 bytes of the decoded text. Null texts count as empty;
    repeated rows give repeated results.
    """
    def rows(batch: pa.RecordBatch) -> list:
        encoder = _encoder(ranks_path)
        tokens = encoder.transducer.tokens
        counts, encoded, decoded = [], [], []
        for text in batch["text"].to_pylist():
            ids = encoder.encode(text)
            digest = hashlib.sha256()
            for chunk in decode_stream(ids, tokens):
                digest.update(chunk.encode())
            counts.append(len(ids))
            encoded.append(hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
            decoded.append(digest.hexdigest())
        return [batch["doc_id"], pa.array(counts, pa.int64()), encoded, decoded]

    return map_batches(id_and_text(docs), rows,
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Round trip of every document through the byte-level encoder, as digests to compare runs by."""
    return encoding_digests(read_documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken"))
