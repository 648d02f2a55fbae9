"""Toxicity scores from a learned lexicon, misspellings included.

The lexicon holds word stems that mark toxic documents in a bounded sample of
labelled rows. A trie of the stems is intersected with Levenshtein automata of
distance one, state by state as words need them. Each hit is then judged by the
words around it: quotation marks and reporting verbs mark a term that is cited
rather than used. A logistic model turns the weighted hits into a score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.llm.common import fold, id_and_text, map_batches, read_documents

SHORTEST_STEM, LONGEST_STEM = 3, 12
FUZZY_FROM = 5
EVIDENCE = 12.0
WINDOW = 4
CACHE_WORDS = 1_000_000
EDGES = " \t.,;:!?()[]{}<>*_~#%&$|/\\-+=\"'`«»“”„‘’…"
QUOTES = "\"«»“”„"
#: Words that report speech or talk about a word, in the corpus's four languages.
REPORTING = frozenset({
    "said", "says", "called", "quoted", "word", "term", "wrote",
    "sagte", "nannte", "wort", "zitierte", "dit", "appelé", "mot", "cité",
    "dijo", "llamó", "palabra", "citó",
})


class StemAutomaton:
    """Finds words that begin with a stem, or are one edit away from a stem of some length."""

    def __init__(self, stems: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.stem: list[str | None] = [None]
        for stem in stems:
            node = 0
            for letter in stem:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.stem.append(None)
                node = self.children[node][letter]
            self.stem[node] = stem
        self.letters = {letter for node in self.children for letter in node}
        start = self._skipping({(0, 0)})
        self.numbers = {start: 0}
        self.states = [start]
        self.steps: dict[tuple[int, str], int] = {}

    def _skipping(self, places: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Add the places reached by leaving out one letter of a stem."""
        return frozenset(places | {(child, 1) for node, edits in places if not edits
                                   for child in self.children[node].values()})

    def _step(self, state: int, letter: str) -> int:
        after = set()
        for node, edits in self.states[state]:
            if letter in self.children[node]:
                after.add((self.children[node][letter], edits))
            if not edits:
                after.add((node, 1))
                after.update((child, 1) for child in self.children[node].values())
        places = self._skipping(after)
        target = self.numbers.setdefault(places, len(self.states)) if places else -1
        if target == len(self.states):
            self.states.append(places)
        self.steps[state, letter] = target
        return target

    def find(self, word: str) -> tuple[str, int] | None:
        """The stem that ``word`` begins with (0) or that it misspells (1)."""
        state = 0
        for letter in word:
            letter = letter if letter in self.letters else ""
            target = self.steps.get((state, letter))
            state = self._step(state, letter) if target is None else target
            if state < 0:
                return None
            for node, edits in self.states[state]:
                if not edits and self.stem[node]:
                    return self.stem[node], 0
        near = sorted(self.stem[node] for node, edits in self.states[state]
                      if edits and self.stem[node] and len(self.stem[node]) >= FUZZY_FROM)
        return (near[0], 1) if near else None


@dataclass
class ToxicityModel:
    """Stems, words near a stem that clean texts use, and the weights of the score."""

    stems: list[str]
    harmless: frozenset[str] = frozenset()
    weights: np.ndarray = field(default_factory=lambda: np.array([-3.0, 2.0, 1.5, 0.0]))


class HitFinder:
    """Toxic terms of a text with their context; remembers words it has looked up."""

    def __init__(self, model: ToxicityModel):
        self.automaton = StemAutomaton(model.stems)
        self.harmless = model.harmless
        self.known: set[str] = set()
        self.hits: dict[str, tuple[str, int]] = {}

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
            self.hits.clear()
            self.automaton = StemAutomaton([s for s in self.automaton.stem if s])
        for word in words - self.known:
            bare = word.strip(EDGES)
            hit = self.automaton.find(bare)
            if hit and not (hit[1] and bare in self.harmless):
                self.hits[word] = (bare, hit[1])
        self.known |= words

    def find(self, text: str) -> list[tuple[str, int, bool]]:
        """(word, distance to its stem, whether it is cited) for every hit in the whole text."""
        words = text.lower().split()
        distinct = set(words)
        self._learn(distinct)
        if self.hits.keys().isdisjoint(distinct):
            return []
        return [(*self.hits[word], self._cited(words, at))
                for at, word in enumerate(words) if word in self.hits]

    @staticmethod
    def _cited(words: list[str], at: int) -> bool:
        before, after = words[max(0, at - WINDOW):at + 1], words[at:at + WINDOW + 1]
        if not REPORTING.isdisjoint(w.strip(EDGES) for w in before[:-1]):
            return True
        return any(w[0] in QUOTES for w in before) and any(w.rstrip(".,;:!?")[-1:] in set(QUOTES) for w in after)


def _features(hits: list[tuple[str, int, bool]]) -> tuple[float, float, float]:
    """Damped counts of exact, misspelled and cited terms."""
    cited = sum(c for _, _, c in hits)
    near = sum(1 for _, d, c in hits if d and not c)
    return math.log1p(len(hits) - cited - near), math.log1p(near), math.log1p(cited)


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic weights by Newton steps, drawn towards plain defaults where data is scarce."""
    prior = ToxicityModel([]).weights
    pull = np.array([0.1, 0.5, 2.0, 2.0])
    x = np.column_stack([np.ones(len(x)), x])
    weights = prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (y - p) - pull * (weights - prior)
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), gradient)
    return weights


def _prefix_counts(sample: DataFrame) -> DataFrame:
    """In how many toxic and clean documents each word beginning occurs."""
    def rows(batch: pa.RecordBatch) -> list:
        counts: dict[str, list[int]] = {}
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            words = {w.strip(EDGES) for w in set(text.lower().split())}
            for part in {w[:n] for w in words for n in range(SHORTEST_STEM, min(len(w), LONGEST_STEM) + 1)}:
                counts.setdefault(part, [0, 0])[toxic] += 1
        return [pa.array(list(counts), pa.string()), pa.array([c[1] for c in counts.values()], pa.int64()),
                pa.array([c[0] for c in counts.values()], pa.int64())]

    parts = map_batches(sample.select("text", "toxic"), rows, "part string, toxic long, clean long")
    return parts.groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _choose_stems(parts: list, share: float) -> list[str]:
    """Shortest telling beginnings, each extended as long as nearly all its documents agree."""
    toxic = {row["part"]: row["toxic"] for row in parts}
    stems: set[str] = set()
    for part in sorted(toxic, key=lambda p: (len(p), p)):
        if any(part[:n] in stems for n in range(SHORTEST_STEM, len(part) + 1)):
            continue
        stems.add(part)
    longer: dict[str, list[str]] = {}
    for part in toxic:
        longer.setdefault(part[:-1], []).append(part)
    chosen = []
    for stem in stems:
        while (best := max(longer.get(stem, []), key=toxic.get, default=None)) and toxic[best] >= share * toxic[stem]:
            stem = best
        chosen.append(stem)
    return sorted(chosen)


def _labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """At most about ``most`` labelled documents, one of each group of near-identical texts.

    Copies would make every word of a copied toxic text look toxic; documents
    with the same smallest hash of three-word runs count once, by the one with
    the smallest doc_id. A document with both labels counts as toxic.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    total = labels.count()
    part = F.pmod(F.xxhash64("doc_id"), F.lit(max(total, 1))) < most
    chosen = id_and_text(docs).join(
        F.broadcast(labels.where(part).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))), "doc_id")

    def rows(batch: pa.RecordBatch) -> list:
        sketches = []
        for text in batch["text"].to_pylist():
            words = text.lower().split()
            sketches.append(min(xxhash.xxh32_intdigest(" ".join(words[i:i + 3]))
                                for i in range(max(1, len(words) - 2))))
        return [batch["doc_id"], batch["toxic"], batch["text"], pa.array(sketches, pa.int64())]

    return (map_batches(chosen.select("doc_id", "toxic", "text"), rows, "doc_id long, toxic int, text string, sketch long")
            .groupBy("sketch").agg(F.min(F.struct("doc_id", "toxic", "text")).alias("first")).select("first.*"))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> ToxicityModel:
    """Learn stems and weights from at most about ``max_labelled`` labelled documents.

    Without toxic or without clean labels the model has no stems and scores
    every text alike.
    """
    sample = _labelled_sample(docs, labels, max_labelled).persist()
    size = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(size) < 2:
        sample.unpersist()
        return ToxicityModel([])
    rate = size[1] / (size[0] + size[1])
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    evidence = F.col("toxic") * F.log(share / rate) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - rate))).otherwise(0)
    telling = _prefix_counts(sample).where((F.col("toxic") > 0) & (share >= 0.8)).where(evidence >= EVIDENCE)
    model = ToxicityModel(_choose_stems(telling.collect(), 0.95))

    def rows(batch: pa.RecordBatch) -> list:
        finder = HitFinder(model)
        hits = [finder.find(text) for text in batch["text"].to_pylist()]
        return [batch["toxic"], pa.array([[w for w, _, _ in h] for h in hits], pa.list_(pa.string())),
                pa.array([[d for _, d, _ in h] for h in hits], pa.list_(pa.int32())),
                pa.array([[c for _, _, c in h] for h in hits], pa.list_(pa.bool_()))]

    found = [(row.toxic, list(zip(row.words, row.distances, row.cited))) for row in map_batches(
        sample, rows, "toxic int, words array<string>, distances array<int>, cited array<boolean>").collect()]
    sample.unpersist()
    uses: dict[str, list[int]] = {}
    for toxic, hits in found:
        for word in {w for w, d, _ in hits if d}:
            uses.setdefault(word, [0, 0])[toxic] += 1
    model.harmless = frozenset(word for word, (clean, toxic) in uses.items() if clean and toxic < 3 * clean)
    x = np.array([_features([h for h in hits if not (h[1] and h[0] in model.harmless)]) for _, hits in found])
    model.weights = _fit(x, np.array([toxic for toxic, _ in found], dtype=float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Probability that a text is toxic, read from the whole text.

    Null and empty texts get the score of a text without hits. One row per input
    row, repeated rows included.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    worker: dict = {}

    def rows(batch: pa.RecordBatch) -> list:
        finder = worker.setdefault("finder", None) or HitFinder(shared.value)
        worker["finder"] = finder
        base, *slopes = shared.value.weights
        scores = [1 / (1 + math.exp(-base - sum(map(float.__mul__, map(float, slopes), _features(finder.find(text))))))
                  for text in batch["text"].to_pylist()]
        return [batch["doc_id"], pa.array(scores, pa.float64())]

    return map_batches(id_and_text(docs), rows, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out to judge the scores."""
    docs = read_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold("doc_id", 4) != 2)
    return score_toxicity(docs, train_toxicity(docs, labels)).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
