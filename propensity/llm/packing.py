"""Packing of tokenised documents into sequences of fixed length.

Only the histogram of piece lengths (one count per length, whatever the number
of documents) reaches the driver. There the configuration linear program is
solved: a configuration is a multiset of lengths that fits one sequence, and the
program asks for the fewest configurations that hold all pieces. Multiplicative
weights price the lengths, a knapsack dynamic program finds the most valuable
configuration, and the fractional solution is rounded down; best fit places what
rounding leaves over. Pieces then find their places by their rank among the
pieces of the same length.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from propensity.llm.common import TextEncoder, id_and_text, map_batches, read_documents, tokenizer_file
from propensity.llm.sequences import Configuration, Places, length_counts, ranked
from propensity.session import work_dir

END_ID = 0
STEP = 0.5
DISCOUNT = 0.25


def best_configuration(values: np.ndarray, capacity: int) -> np.ndarray:
    """Unbounded knapsack: pieces per length (index) of the most valuable configuration.

    ``values[n]`` is the value of a piece of length n; zero excludes the length.
    """
    offered = np.flatnonzero(values)
    worth = values[offered]
    best = np.zeros(capacity + 1)
    taken = np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        fitting = np.searchsorted(offered, room, side="right")
        best[room] = best[room - 1]
        if fitting:
            total = best[room - offered[:fitting]] + worth[:fitting]
            at = int(total.argmax())
            if total[at] > best[room]:
                best[room], taken[room] = total[at], offered[at]
    pieces = np.zeros(len(values), dtype=np.int64)
    room = capacity
    while room > 0:
        if taken[room]:
            pieces[taken[room]] += 1
            room -= taken[room]
        else:
            room -= 1
    return pieces


def solve_fractional(counts: np.ndarray, capacity: int, rounds: int) -> list[tuple[np.ndarray, float]]:
    """Multiplicative weights for the configuration program: configurations with their amounts.

    A length starts with a value equal to itself, so that full sequences win;
    pieces beyond half a sequence, of which each needs its own, start with half a
    sequence more. Values are discounted as the pieces get covered.
    """
    start = np.arange(len(counts), dtype=float)
    start[capacity // 2 + 1:] += capacity / 2
    present = counts > 0
    covered = np.zeros(len(counts))
    amounts: dict[bytes, float] = {}
    for _ in range(rounds):
        share = np.divide(covered, counts, out=np.ones(len(counts)), where=present)
        values = np.where(present & (share < 1), start * np.exp(-DISCOUNT * share), 0)
        if not values.any():
            break
        pieces = best_configuration(values, capacity)
        used = pieces > 0
        amount = max(STEP * (counts[used] / pieces[used]).min(), 1.0)
        covered += amount * pieces
        key = pieces.tobytes()
        amounts[key] = amounts.get(key, 0) + amount
    return [(np.frombuffer(key, np.int64), amount) for key, amount in amounts.items()]


def fill_best(left: np.ndarray, capacity: int) -> np.ndarray:
    """Best fit from the remaining counts: the longest piece, then what fills the gap most closely."""
    pieces = np.zeros(len(left), dtype=np.int64)
    left = left.copy()
    room = capacity
    while room > 0:
        fitting = np.flatnonzero(left[:room + 1])
        if not len(fitting):
            break
        chosen = [fitting[-1]]
        if pieces.any() and fitting[-1] < room:
            # two pieces may close the gap where one does not
            partner = np.searchsorted(fitting, room - fitting, side="right") - 1
            sums = np.where(partner >= 0, fitting + fitting[partner], 0)
            sums[(partner == np.arange(len(fitting))) & (left[fitting] < 2)] = 0
            at = int(sums.argmax())
            if sums[at] > fitting[-1]:
                chosen = [fitting[at], fitting[partner[at]]]
        for length in chosen:
            pieces[length] += 1
            left[length] -= 1
            room -= int(length)
    return pieces


def plan_configurations(counts: np.ndarray, capacity: int, rounds: int = 300) -> list[Configuration]:
    """Configurations that hold exactly ``counts[n]`` pieces of every length n."""
    left = counts.astype(np.int64).copy()
    left[0] = 0
    plan = []

    def use(pieces: np.ndarray, most: float) -> None:
        used = np.flatnonzero(pieces)
        times = int(min(most, (left[used] // pieces[used]).min()))
        if times > 0:
            left[used] -= times * pieces[used]
            plan.append(Configuration(used, pieces[used], times))

    full = np.zeros(len(left), dtype=np.int64)
    full[capacity] = 1
    use(full, np.inf)
    solution = solve_fractional(left, capacity, rounds)
    for pieces, amount in sorted(solution, key=lambda x: -x[1]):
        use(pieces, amount)
    while left.any():
        use(fill_best(left, capacity), np.inf)
    return plan


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """Tokenise whole texts, end each with id 0, and cut those beyond ``capacity``.

    All pieces but the first are full, so a long document leaves one odd piece.
    """
    worker: dict = {}

    def rows(batch: pa.RecordBatch) -> list:
        if not worker:
            worker["encode"] = TextEncoder(tokenizer_path)
        encode = worker["encode"]
        out: list[tuple] = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            ids = np.append(encode(text), END_ID).astype("<u4")
            start, piece = 0, 0
            end = len(ids) % capacity or capacity
            while start < len(ids):
                out.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end])))
                start, end, piece = end, end + capacity, piece + 1
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        return [pa.array(column, kind) for column, kind in zip(zip(*out), kinds)]

    return map_batches(id_and_text(docs), rows,
                       "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens, as few as it can.

    Returns one row per piece with its sequence and offset there. A null or empty
    text is one piece that holds only the closing id. Repeated rows are packed
    each for itself; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    work_dir(spark)
    pieces = tokenized_pieces(docs, tokenizer_path, capacity).checkpoint()
    plan = plan_configurations(length_counts(pieces, capacity), capacity)
    places = spark.sparkContext.broadcast(Places(plan))

    def place(batch: pa.RecordBatch) -> list:
        return [*batch.columns[:5], *places.value.of(batch["length"].to_numpy(), batch["rank"].to_numpy())]

    return map_batches(ranked(pieces, "doc_id", "piece"), place,
                       "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2,048-token training sequences with little padding."""
    return pack_documents(read_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))
