"""Language model score of every text by Katz backoff, with contexts of two words.

A word's probability after its context comes from their Good-Turing discounted
count. What the discounts set aside goes to the words never seen there, in
proportion to their probability after the context without its first word, and
so on down to single words. Backoff weights make every context sum to one.

Documents are read in blocks of about ``BLOCK_TOKENS`` tokens, written once as
word numbers. One exchange adds up the words over all blocks and numbers them by
frequency. Then each block sends its distinct triples of words, once each, to the
partition of their middle word. This partition has all that the triple ``a b c``
backs off to: the pairs ``b c``, and the words seen after ``a b`` and after ``b``.
It answers with a sum for each document, not with a number for each triple.

A word too frequent for one partition is spread over many by the word before it.
Its pairs are then added up in an exchange of their own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from propensity.llm.common import fold, read_documents
from propensity.session import job_dir

LARGEST_DISCOUNTED = 5
BLOCK_TOKENS = 400_000
#: A partition adds up about this many keys at most, however few shuffle partitions the session sets.
KEYS_PER_PART = 2_000_000
#: Rows hold up to megabytes; small row groups bound what a task reads at once.
ROW_GROUP_BYTES = 16 << 20
#: Once a table is written, the shuffle files it came from only take up disk.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Stands for the end of a text, as a token and as the context of its first word; no word holds white space.
END = b"\n"
#: Word numbers fill half a key; the last one stands for no word, before the END that leads a text.
HALF = np.uint64(32)
NONE = np.uint64(2 ** 32 - 1)
_BLOCKS = "docs array<long>, held array<boolean>, sizes array<long>, words binary, codes binary"
_REQUESTS = "part int, block long, keys binary, amounts binary"
_ANSWERS = "block long, part int, sums binary, word long, kinds array<double>"
_TRIPLES = "part int, block long, triples binary, last_counts binary, places binary"
_PLAIN = "block long, docs array<long>, n_tokens array<long>, n_known array<long>, base array<double>"


def pack(*columns: np.ndarray) -> bytes:
    """Compress columns of whole numbers byte by byte: most counts are small, most words frequent."""
    numbers = np.stack([c.astype(np.uint64) for c in columns])
    width = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    planes = np.stack([(numbers >> np.uint64(8 * i)).astype(np.uint8) for i in range(width)])
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes, columns: int = 1) -> np.ndarray:
    """What ``pack`` was given, as one row of unsigned numbers for each column."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(packed[0], columns, -1)
    numbers = planes[0].astype(np.uint64)
    for i, plane in enumerate(planes[1:], start=1):
        numbers |= plane.astype(np.uint64) << np.uint64(8 * i)
    return numbers


def _begins(ordered: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    return np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)]


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of two numbers, to spread keys evenly."""
    mixed = (first ^ (first >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + second
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(31))


def good_turing(kinds: np.ndarray) -> np.ndarray:
    """Factor for counts 1 to LARGEST_DISCOUNTED; ``kinds[r]`` is how many n-grams occur r times.

    Where the counts of counts are too thin for Good-Turing, a constant is
    subtracted from each count instead.
    """
    k = LARGEST_DISCOUNTED
    r = np.arange(1, k + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        rest = (k + 1) * kinds[k + 1] / kinds[1]
        factors = ((r + 1) * kinds[r + 1] / kinds[r] / r - rest) / (1 - rest)
    if not (np.isfinite(factors).all() and (factors > 0).all() and (factors < 1).all()):
        factors = 1 - max(kinds[1], 1) / (max(kinds[1], 1) + 2 * max(kinds[2], 1)) / r
    return factors


class Counts:
    """How often n-grams of one length occur: all together, distinct ones, and those of each small count."""

    SIZE = LARGEST_DISCOUNTED + 3

    def __init__(self, kinds: np.ndarray):
        self.tokens, self.distinct = float(kinds[0]), float(kinds[1])
        self.kinds = np.append(0.0, kinds[2:])
        self.factors = np.append(1.0, good_turing(self.kinds))

    def kept(self, counts: np.ndarray) -> np.ndarray:
        """Discounted counts."""
        return counts * self.factors[np.where(counts <= LARGEST_DISCOUNTED, counts, 0).astype(np.int64)]

    @staticmethod
    def of(counts: np.ndarray) -> np.ndarray:
        small = np.bincount(counts[counts <= LARGEST_DISCOUNTED + 1].astype(np.int64), minlength=LARGEST_DISCOUNTED + 2)
        return np.concatenate([[counts.sum(), np.count_nonzero(counts)], small[1:]]).astype(float)


def normalised(total: np.ndarray, kept: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Divisor of the counts after each context and weight of the words unseen there.

    ``kept`` sums the discounted counts and ``below`` the shorter-context
    probabilities of the words seen. A context without a discounted count sets
    aside one occurrence; after a context never seen, the shorter one decides.
    """
    divisor = np.where(total - kept < 1e-6, total + 1, total)
    return divisor, np.where(total > 0, (1 - kept / divisor) / np.maximum(1 - below, 1e-12), 1.0)


def word_probabilities(counts: np.ndarray, model: Counts) -> np.ndarray:
    """Probability of words on their own; all words unseen in training count as one."""
    r = np.arange(1, LARGEST_DISCOUNTED + 1)
    kept = model.tokens - ((1 - model.factors[1:]) * r * model.kinds[r]).sum()
    divisor, unseen = normalised(np.array([max(model.tokens, 1.0)]), np.array([kept]), np.zeros(1))
    return np.where(counts > 0, model.kept(counts) / divisor, unseen)


def after_contexts(contexts: np.ndarray, counts: np.ndarray, below: np.ndarray, model: Counts,
                   spread: dict[int, np.ndarray]) -> np.ndarray:
    """Probability of the last word of n-grams, whose shorter-context probabilities are ``below``.

    Each distinct n-gram stands there once. ``spread`` has the sums of those
    contexts whose n-grams are only partly here.
    """
    names, which = np.unique(contexts, return_inverse=True)
    kept = model.kept(counts)
    sums = np.stack([np.bincount(which, s, len(names)) for s in (counts, kept, below * (counts > 0))])
    for i in np.flatnonzero(np.isin(names, np.array(list(spread), dtype=np.uint64))):
        sums[:, i] = spread[int(names[i])]
    divisor, weight = normalised(*sums)
    return np.where(counts > 0, kept / divisor[which], weight[which] * below)


class Block:
    """Documents that are read together, each led by an END that is only a context."""

    def __init__(self, row: dict):
        self.block, self.docs = row["block"], row["docs"]
        sizes = np.array(row["sizes"], dtype=np.int64)
        self.starts = np.cumsum(sizes) - sizes
        self.place = np.arange(sizes.sum()) - np.repeat(self.starts, sizes)
        self.doc = np.repeat(np.arange(len(sizes)), sizes)
        self.training = ~np.repeat(np.array(row["held"], dtype=bool), sizes)
        self.codes = unpack(row["codes"])[0].astype(np.int64)


class NumberedBlock(Block):
    """A block that knows the count and number of its words over all documents, in the order of their numbers."""

    def __init__(self, row: dict):
        super().__init__(row)
        self.counts, self.numbers = unpack(row["words"], 2)

    def plain_scores(self, words: Counts) -> list[np.ndarray]:
        """By document: tokens, known tokens and base score."""
        counts = self.counts[self.codes].astype(float)
        own = (self.place > 0) * np.stack([np.ones(len(counts)), counts > 0,
                                           np.log10((counts + 1) / (words.tokens + words.distinct + 1))])
        return list(np.add.reduceat(own, self.starts, axis=1))

    def find_triples(self) -> None:
        """Find the distinct triples (first, middle, last word), their training counts and the documents they are in."""
        n, at = len(self.numbers), np.flatnonzero(self.place > 0)
        first = np.where(self.place[at] > 1, self.codes[at - 2], n)
        middle, last = self.codes[at - 1], self.codes[at]
        _, context = np.unique(middle * (n + 1) + first, return_inverse=True)
        _, example, triple = np.unique(context * n + last, return_index=True, return_inverse=True)
        self.own = np.bincount(triple, self.training[at])
        found, self.times = np.unique(triple * len(self.docs) + self.doc[at], return_counts=True)
        self.holder, self.held_by = np.divmod(found, len(self.docs))
        self.first = np.append(self.numbers, NONE)[first[example]]
        self.middle, self.last = self.numbers[middle[example]], self.numbers[last[example]]
        self.last_count = self.counts[last[example]]
        self.counts_of_middle = self.counts[middle[example]]

    def frequent_pairs(self, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs whose first word occurs more than ``most`` times: keys, training counts and those of the last words."""
        at = np.flatnonzero((self.place > 0) & (np.roll(self.counts[self.codes], 1) > most))
        keys, example, which = np.unique(self.numbers[self.codes[at - 1]] << HALF | self.numbers[self.codes[at]],
                                         return_index=True, return_inverse=True)
        return keys, np.bincount(which, self.training[at], len(keys)), self.counts[self.codes[at[example]]]

    def requests(self, pairs: list[bytes], parts: int, most: int) -> Iterator[tuple]:
        """The triples for each partition, with the documents that hold them."""
        pair_counts = np.zeros(len(self.own), dtype=np.uint64)
        frequent = self.counts_of_middle > most
        if frequent.any():
            keys, *_ = self.frequent_pairs(most)
            asked = np.searchsorted(keys, self.middle[frequent] << HALF | self.last[frequent])
            pair_counts[frequent] = in_key_order(keys, pairs, 1, parts)[0][asked]
        beside = np.where(self.first == NONE, self.last, self.first) + np.uint64(1)
        part, order, starts = _by_part(_mixed(self.middle, np.where(frequent, beside, np.uint64(0))), parts)
        columns = np.stack([self.middle, self.first, self.last, self.own.astype(np.uint64), pair_counts,
                            np.bincount(self.holder, minlength=len(self.own)).astype(np.uint64)])
        by_part = np.argsort(part[self.holder], kind="stable")
        ends = np.cumsum(np.bincount(part[self.holder], minlength=parts))
        for own in np.split(order, starts[1:]):
            p = int(part[own[0]])
            places = by_part[ends[p - 1] if p else 0:ends[p]]
            _, example = np.unique(self.last[own], return_index=True)
            yield (p, self.block, pack(*columns[:, own]), pack(self.last_count[own][example]),
                   pack(self.held_by[places], self.times[places]))


def _by_part(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Partition of each key, the order that brings those of a partition together, and where each begins there."""
    part = (keys % np.uint64(parts)).astype(np.min_scalar_type(parts))
    order = np.argsort(part, kind="stable")
    return part, order, np.flatnonzero(_begins(part[order]))


def in_key_order(keys: np.ndarray, sums: list[bytes], columns: int, parts: int) -> np.ndarray:
    """Sums that came back partition by partition, in the order of the keys that were sent."""
    result = np.zeros((columns, len(keys)), dtype=np.uint64)
    if sums:
        result[:, _by_part(keys, parts)[1]] = np.concatenate([unpack(s, columns) for s in sums], axis=1)
    return result


def _key_requests(block: int, keys: np.ndarray, parts: int, *amounts: np.ndarray) -> Iterator[tuple]:
    """Keys and their amounts for each partition."""
    part, order, starts = _by_part(keys, parts)
    for own in np.split(order, starts[1:]) if len(keys) else ():
        yield int(part[own[0]]), block, keys[own].tobytes(), pack(*(a[own] for a in amounts))


def _schema(ddl: str) -> pa.Schema:
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
             "array<boolean>": pa.list_(pa.bool_()), "array<double>": pa.list_(pa.float64())}
    return pa.schema([(name, types[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def _batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    schema = _schema(ddl)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one at a time; each may be large."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _answers(rows: list[dict], *sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Send the sums of the keys back to the blocks that asked for them."""
    start = 0
    for row in rows:
        end = start + len(row["keys"]) // 8
        yield _batch([(row["block"], row["part"], pack(*(s[start:end] for s in sums)), None, None)], _ANSWERS)
        start = end


def add_up_words(batches: Iterator[pa.RecordBatch], parts: int, most: int) -> Iterator[pa.RecordBatch]:
    """Count the words of a partition over all blocks and number them, the most frequent first.

    One more row has the counts of counts and how many words occur more than ``most`` times.
    """
    rows = [row for batch in batches for row in batch.to_pylist()]
    for part in {row["part"] for row in rows}:
        own = [row for row in rows if row["part"] == part]
        distinct, at = np.unique(np.concatenate([np.frombuffer(r["keys"], np.uint64) for r in own]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([unpack(r["amounts"])[0] for r in own]))
        numbers = np.empty(len(distinct), dtype=np.int64)
        numbers[np.argsort(-counts, kind="stable")] = np.arange(len(distinct)) * parts + part
        if numbers.max() >= int(NONE):
            raise ValueError("more than four billion different words")
        yield _batch([(None, None, None, None, [*Counts.of(counts), (counts > most).sum()])], _ANSWERS)
        yield from _answers(own, counts[at], numbers[at])


def add_up_pairs(batches: Iterator[pa.RecordBatch], words: Counts) -> Iterator[pa.RecordBatch]:
    """Count the pairs of a partition over all blocks.

    More rows tell, for each first word, the counts of its pairs here and the
    probability of the words seen after it.
    """
    rows = [row for batch in batches for row in batch.to_pylist()]
    if not rows:
        return
    pairs, example, at = np.unique(np.concatenate([np.frombuffer(r["keys"], np.uint64) for r in rows]),
                                   return_index=True, return_inverse=True)
    own, last = np.concatenate([unpack(r["amounts"], 2) for r in rows], axis=1)
    counts, below = np.bincount(at, own), word_probabilities(last[example].astype(float), words)
    first = pairs >> HALF
    for word in np.unique(first):
        here = first == word
        yield _batch([(None, None, None, int(word), [*Counts.of(counts[here]), below[here & (counts > 0)].sum()])], _ANSWERS)
    yield from _answers(rows, counts[at])


def to_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Number the words of the texts, in blocks of about ``size`` tokens; a text is never divided."""
    def empty() -> tuple:
        numbers: defaultdict = defaultdict()
        numbers.default_factory = numbers.__len__
        return numbers, [], [], []

    def packed() -> pa.RecordBatch:
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in numbers], dtype=np.uint64)
        return _batch([(docs, held, [len(c) for c in codes], hashes.tobytes(), pack(np.concatenate(codes)))], _BLOCKS)

    (numbers, docs, held, codes), tokens = empty(), 0
    for batch in batches:
        for doc_id, text, out in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()), batch["held"].to_pylist()):
            words = (END, *text.as_py().lower().split(), END)
            codes.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
            docs.append(doc_id)
            held.append(out)
            tokens += len(words)
            if tokens >= size:
                yield packed()
                (numbers, docs, held, codes), tokens = empty(), 0
    if docs:
        yield packed()


class Triples:
    """All distinct triples of a partition, ordered by middle, first and last word.

    ``context`` is the key of the middle and the first word, ``counts`` are those in training.
    """

    def __init__(self, requests: Iterable[Row]):
        tables, waiting = [np.zeros((5, 0), dtype=np.uint64)], 0
        for request in requests:
            tables.append(self.table(request))
            waiting += tables[-1].shape[1]
            if waiting > KEYS_PER_PART:
                tables, waiting = [self._merged(tables)], 0
        self.context, last, counts, self.last_count, pair_counts = self._merged(tables)
        self.counts = counts.astype(float)
        begins = _begins(self.context)
        self.contexts = self.context[begins]
        self.keys = (np.cumsum(begins) - 1).astype(np.uint64) << HALF | last
        self.pairs, example, self.pair = np.unique((self.context >> HALF) << HALF | last, return_index=True, return_inverse=True)
        self.example, self.elsewhere = example, pair_counts[example].astype(float)
        self.pair_counts = np.maximum(np.bincount(self.pair, self.counts, len(self.pairs)), self.elsewhere)

    @staticmethod
    def table(request: Row) -> np.ndarray:
        middle, first, last, own, pair_count, _ = unpack(request.triples, 6)
        last_count = unpack(request.last_counts)[0][np.unique(last, return_inverse=True)[1]]
        return np.stack([middle << HALF | first, last, own, last_count, pair_count])

    @staticmethod
    def _merged(tables: list[np.ndarray]) -> np.ndarray:
        table = np.concatenate(tables, axis=1)
        keys = np.unique(table[0], return_inverse=True)[1].astype(np.uint64) << HALF | table[1]
        order = np.argsort(keys)
        starts = np.flatnonzero(_begins(keys[order]))
        merged = table[:, order[starts]]
        if len(starts):
            merged[2] = np.add.reduceat(table[2][order], starts)
        return merged

    def kinds(self) -> np.ndarray:
        """Counts of the pairs that are added up here, and of the triples."""
        return np.stack([Counts.of(self.pair_counts[self.elsewhere == 0]), Counts.of(self.counts[self.context & NONE != NONE])])

    def scores(self, model: list[Counts], spread: dict[int, np.ndarray]) -> np.ndarray:
        """log10 probability of each last word; that of a text's first word only has the END before it."""
        words = word_probabilities(self.last_count[self.example].astype(float), model[0])
        pairs = after_contexts(self.pairs >> HALF, self.pair_counts, words, model[1], spread)[self.pair]
        triples = after_contexts(self.context, self.counts, pairs, model[2], {})
        return np.log10(np.where(self.context & NONE == NONE, pairs, triples))

    def find(self, request: Row) -> np.ndarray:
        """Where the triples of a request are among all, once for each document that holds them."""
        middle, first, last, *_, holders = unpack(request.triples, 6)
        context = np.searchsorted(self.contexts, middle << HALF | first).astype(np.uint64)
        return np.repeat(np.searchsorted(self.keys, context << HALF | last), holders.astype(np.int64))


def katz_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """log10 probability of every whole text, learned from the documents that aren't held out.

    Words are runs without ASCII white space, A-Z in lower case; the end of a
    text counts as a token. ``n_known`` counts tokens seen in training,
    ``base_score`` sums their plain frequencies. Null texts count as empty. Every
    row is scored for itself, also where rows share a doc_id or have none. The
    numbered texts are kept as a table in the work folder.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "katz_scores", fresh=True)
    size, most = BLOCK_TOKENS, KEYS_PER_PART
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                        F.coalesce(held_out, F.lit(False)).alias("held"))

    def stored(frame: DataFrame, name: str) -> DataFrame:
        before = spark.conf.get(SHUFFLE_CLEANUP)
        spark.conf.set(SHUFFLE_CLEANUP, True)
        try:
            (frame.write.option("compression", "zstd").option("parquet.block.size", ROW_GROUP_BYTES)
             .parquet(f"{folder}/{name}"))
        finally:
            spark.conf.set(SHUFFLE_CLEANUP, before)
        return spark.read.parquet(f"{folder}/{name}")

    def drop(*names: str) -> None:
        """Remove tables that this call wrote and no longer reads."""
        for name in names:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def with_answers(blocks: DataFrame, answers: DataFrame) -> DataFrame:
        told = answers.where("block is not null").groupBy("block").agg(
            F.sort_array(F.collect_list(F.struct("part", "sums"))).alias("answers"))
        return blocks.join(told, "block", "left")

    def kinds_of(answers: DataFrame) -> dict[int | None, np.ndarray]:
        found: dict = defaultdict(lambda: np.zeros(Counts.SIZE + 1))
        for row in (answers.where("kinds is not null").select("word", F.posexplode("kinds"))
                    .groupBy("word", "pos").agg(F.sum("col").alias("n")).collect()):
            found[row["word"]][row["pos"]] = row["n"]
        return found

    blocks = stored(texts.mapInArrow(lambda batches: to_blocks(batches, size), _BLOCKS).withColumn("block", F.monotonically_increasing_id()), "blocks")
    tokens = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(tokens // most))

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block, words = Block(row), np.frombuffer(row["words"], np.uint64)
            own = np.bincount(block.codes, block.training & (block.place > 0), len(words))
            yield _batch(list(_key_requests(block.block, words, parts, own)), _REQUESTS)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words = in_key_order(np.frombuffer(row["words"], np.uint64), [a["sums"] for a in row["answers"]], 2, parts)
            order = np.argsort(words[1])
            codes = np.argsort(order)[unpack(row["codes"])[0].astype(np.int64)]
            yield _batch([(row["docs"], row["held"], row["sizes"], pack(*words[:, order]), pack(codes), row["block"])],
                         f"{_BLOCKS}, block long")

    words = stored(blocks.mapInArrow(ask_words, _REQUESTS).repartitionById(parts, F.col("part"))
                   .mapInArrow(lambda batches: add_up_words(batches, parts, most), _ANSWERS), "words")
    *word_kinds, frequent = kinds_of(words)[None]
    model = [Counts(np.array(word_kinds))]
    numbered = stored(with_answers(blocks, words).mapInArrow(number, f"{_BLOCKS}, block long"), "numbered")
    drop("blocks", "words")
    pair_kinds, spread = np.zeros(Counts.SIZE), {}

    if frequent:
        def ask_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in _rows(batches):
                block = NumberedBlock(row)
                keys, own, last_count = block.frequent_pairs(most)
                if len(keys):
                    yield _batch(list(_key_requests(block.block, keys, parts, own, last_count)), _REQUESTS)

        pairs = stored(numbered.mapInArrow(ask_pairs, _REQUESTS).repartitionById(parts, F.col("part"))
                       .mapInArrow(lambda batches: add_up_pairs(batches, model[0]), _ANSWERS), "pairs")
        by_word = kinds_of(pairs)
        pair_kinds = sum(kinds[:-1] for kinds in by_word.values())
        numbered = stored(with_answers(numbered, pairs), "informed")
        drop("numbered", "pairs")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = NumberedBlock(row)
            block.find_triples()
            yield _batch(list(block.requests([a["sums"] for a in row.get("answers") or ()], parts, most)), _TRIPLES)

    # Read twice, for the counts of counts and for the scores; the rows are exchanged once.
    requests = numbered.mapInArrow(ask, _TRIPLES).repartitionById(parts, F.col("part")).rdd
    kinds = requests.mapPartitions(lambda rows: [Triples(rows).kinds()]).fold(np.zeros((2, Counts.SIZE)), np.add)
    model += [Counts(kinds[0] + pair_kinds), Counts(kinds[1])]
    if frequent:
        r = np.arange(1, LARGEST_DISCOUNTED + 1)
        spread = {word: np.array([k[0], k[0] - ((1 - model[1].factors[1:]) * r * k[r + 1]).sum(), k[-1]])
                  for word, k in by_word.items()}

    def score(rows: Iterator[Row]) -> Iterator[tuple]:
        rows = list(rows)
        triples = Triples(rows)
        scores = triples.scores(model, spread)
        for row in rows:
            doc, times = unpack(row.places, 2).astype(np.int64)
            sums = np.bincount(doc, scores[triples.find(row)] * times)
            held = np.unique(doc)
            yield row.block, row.part, bytearray(pack(held)), bytearray(pack(sums[held].view(np.uint64)))

    def plain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            n_tokens, n_known, base = NumberedBlock(row).plain_scores(model[0])
            yield _batch([(row["block"], row["docs"], n_tokens.astype(np.int64), n_known.astype(np.int64), base)], _PLAIN)

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            total = np.zeros(len(row["docs"]))
            for told in row["told"]:
                total[unpack(told["docs"])[0].astype(np.int64)] += unpack(told["sums"])[0].view(np.float64)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(row[c], pa.int64()) for c in ("docs", "n_tokens", "n_known")), pa.array(row["base"]), pa.array(total)],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    told = (spark.createDataFrame(requests.mapPartitions(score), "block long, part int, docs binary, sums binary", verifySchema=False)
            .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "docs", "sums"))).alias("told")))
    return (numbered.mapInArrow(plain, _PLAIN).join(told, "block")
            .mapInArrow(together, "doc_id long, n_tokens long, n_known long, base_score double, score double")
            .select("doc_id", "n_tokens", "n_known", F.lit(int(model[0].tokens)).cast("long").alias("train_tokens"),
                    "base_score", "score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language model score of every document; a seventh of them is held out from the counts."""
    held_out = fold("doc_id", 7) == 2
    return katz_scores(read_documents(spark, folder), held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
