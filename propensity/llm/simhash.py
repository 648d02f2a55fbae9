"""Near-duplicate documents by SimHash fingerprints searched with BK-trees.

Two fingerprints that differ in at most three bits agree in one of four 16-bit
blocks. Each block value is therefore a shard of its own: its fingerprints form
a BK-tree, and a search follows only the edges whose distance can lead to a
match. A fingerprint is looked up in its four shards and in no other, so the
work follows the number of fingerprints; shards that grow large are split again
by the bits that are left.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.llm.common import id_and_text, map_batches, read_documents
from propensity.llm.components import connected_components
from propensity.session import work_dir

SEED = 42
LARGE_SHARD = 2_000
CHUNK = 1 << 16


def simhash(text: bytes, shingle: int = 3) -> int:
    """64-bit fingerprint of a text: a bit is set if over half of its word shingles' hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    hashed, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([hashed(join(words[i:i + shingle]), SEED)
                       for i in range(max(1, len(words) - shingle + 1))], dtype="<u8")
    ones = sum(np.unpackbits(hashes[i:i + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
               .sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), CHUNK))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


class BkTree:
    """Fingerprints in a tree whose children are keyed by Hamming distance to their parent."""

    def __init__(self, root: int):
        self.root = root
        self.children: dict[int, dict[int, int]] = {root: {}}

    def add(self, item: int) -> None:
        node = self.root
        while True:
            distance = (node ^ item).bit_count()
            if not distance:
                return
            after = self.children[node].get(distance)
            if after is None:
                self.children[node][distance] = item
                self.children[item] = {}
                return
            node = after

    def within(self, item: int, radius: int) -> list[int]:
        """All stored fingerprints at most ``radius`` bits from ``item``."""
        found, open_nodes = [], [self.root]
        while open_nodes:
            node = open_nodes.pop()
            distance = (node ^ item).bit_count()
            if distance <= radius:
                found.append(node)
            open_nodes += [child for edge, child in self.children[node].items() if abs(edge - distance) <= radius]
        return found


def spanning_links(items: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join all fingerprints of a shard which chains of close ones connect, without cycles."""
    leader = {items[0]: items[0]}

    def find(item: int) -> int:
        while leader[item] != item:
            leader[item] = item = leader[leader[item]]
        return item

    tree = BkTree(items[0])
    for item in items[1:]:
        leader[item] = item
        for near in tree.within(item, radius):
            if find(near) != find(item):
                leader[find(near)] = find(item)
                yield near, item
        tree.add(item)


def _block(value: Column, width: int, number: int) -> Column:
    return F.shiftrightunsigned(value, width * number).bitwiseAND(F.lit((1 << width) - 1))


def _shards(prints: DataFrame) -> DataFrame:
    """Each fingerprint once per shard: four 16-bit blocks, large ones split by four 12-bit blocks of the rest."""
    value = F.col("fingerprint")
    blocks = F.array(*[F.lit(k << 16).cast("long") + _block(value, 16, k) for k in range(4)])
    dealt = prints.select("fingerprint", F.posexplode(blocks).alias("place", "shard"))
    # at most 4 * 65,536 shards exist, so this list is bounded
    large = dealt.groupBy("shard").count().where(F.col("count") > LARGE_SHARD).select("shard", F.lit(True).alias("large"))
    low = (F.lit(1).cast("long") * F.expr("shiftleft(1L, place * 16)")) - 1
    rest = value.bitwiseAND(low).bitwiseOR(
        F.expr("shiftleft(shiftrightunsigned(shiftrightunsigned(fingerprint, place * 16), 16), place * 16)"))
    dealt = dealt.join(F.broadcast(large), "shard", "left").withColumn("rest", rest)
    parts = F.array(*[(F.col("shard") + 1) * (1 << 20) + (k << 12) + _block(F.col("rest"), 12, k) for k in range(4)])
    return dealt.select("fingerprint", F.explode(F.when(F.col("large"), parts).otherwise(F.array("shard"))).alias("shard"))


def link_fingerprints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` (at most 3) bits of each other."""
    if not 0 <= radius <= 3:
        raise ValueError("four blocks find fingerprints up to 3 bits apart")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, items = None, []
        for batch in chain(batches, [None]):
            found: list[tuple[int, int]] = []
            rows = zip(batch["shard"].to_pylist(), batch["fingerprint"].to_pylist()) if batch else [(None, 0)]
            for key, item in rows:
                if key != shard:
                    if len(items) > 1:
                        found += spanning_links(items, radius)
                    shard, items = key, []
                items.append(item & 0xFFFFFFFFFFFFFFFF)
            pairs = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return (_shards(prints).repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(links, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Fingerprint and component of every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked; a
    component is named by its smallest doc_id. Texts without words (null ones
    too) have fingerprint zero and are linked like any other. Rows without a
    doc_id get the component of the documents that share their fingerprint.
    """
    work_dir(docs.sparkSession)

    def rows(batch: pa.RecordBatch) -> list:
        prints = [simhash(text, shingle) for text in batch["text"].cast(pa.binary()).to_pylist()]
        return [batch["doc_id"], np.array(prints, dtype=np.uint64).view(np.int64)]

    hashed = map_batches(id_and_text(docs), rows, "doc_id long, fingerprint long").checkpoint()
    groups = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    nodes = groups.where("first is not null")
    links = (link_fingerprints(nodes.select("fingerprint"), radius)
             .join(nodes.toDF("a", "first_a"), "a").join(nodes.toDF("b", "first_b"), "b")
             .select(F.col("first_a").alias("a"), F.col("first_b").alias("b")))
    named = (groups.join(connected_components(links), F.col("first") == F.col("node"), "left")
             .select("fingerprint", F.coalesce("component", "first").alias("component_id")).checkpoint())
    return hashed.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, to keep one of each in a training corpus."""
    return near_duplicates(read_documents(spark, folder))
