"""Places of pieces in sequences, found by rank from a plan that knows only how many pieces have each length."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class Configuration:
    """How many pieces of each length share a sequence, and how many sequences do so."""

    lengths: np.ndarray
    pieces: np.ndarray
    times: int


class Places:
    """For each length and configuration: the ranks it takes, its first sequence and its offset there.

    Sorted by length and first rank. A rank counts the pieces of one length from
    0; ``times`` sequences share a configuration.
    """

    def __init__(self, plan: list[Configuration]):
        rows, self.sequences = [], 0
        next_rank: dict[int, int] = {}
        for configuration in plan:
            offset = 0
            for length, pieces in zip(configuration.lengths.tolist(), configuration.pieces.tolist()):
                rank = next_rank.get(length, 0)
                rows.append((length, rank, configuration.times, self.sequences, offset))
                next_rank[length] = rank + pieces * configuration.times
                offset += length * pieces
            self.sequences += configuration.times
        rows.sort()
        self.length, self.rank, self.times, self.first, self.offset = np.array(rows, dtype=np.int64).reshape(-1, 5).T

    def of(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces by length and rank."""
        # one number orders places by length, then rank; a table holds fewer than 2**48 pieces
        at = np.searchsorted((self.length << 48) + self.rank, (length << 48) + rank, side="right") - 1
        row, sequence = np.divmod(rank - self.rank[at], self.times[at])
        return self.first[at] + sequence, self.offset[at] + row * length


def length_counts(pieces: DataFrame, longest: int) -> np.ndarray:
    """Number of pieces by length, from 0 to ``longest``."""
    counts = np.zeros(longest + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    return counts


def ranked(pieces: DataFrame, *order: str) -> DataFrame:
    """Append ``rank``, the place of a piece among those of its length, counted from 0.

    Ranks are dealt by bucket, so a frequent length is spread over tasks. Pieces
    must come from a written table, as ties fall as they are read.
    """
    buckets = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = (dealt.groupBy("length", "bucket").count()
              .withColumn("before", F.sum("count").over(
                  Window.partitionBy("length").orderBy("bucket")) - F.col("count"))
              .drop("count"))
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy(*order))
    return (dealt.withColumn("within", within).join(before, ["length", "bucket"])
            .withColumn("rank", F.col("within") - 1 + F.col("before"))
            .select(*pieces.columns, "rank"))
