"""Fingerprints, near-duplicates, repeated spans, language, toxicity, model scores and search."""

import hashlib
import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from propensity.llm import katz, language, repeated_spans, simhash, top_scores, toxicity, weighted_sampling
from propensity.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, runs int"


def invented(seed, n, words="river stone quiet lamp forest window seven bridge copper meadow harbour violet".split()):
    """Made-up sentences for the tests."""
    draw = random.Random(seed)
    return " ".join(" ".join(draw.choice(words) + str(draw.randrange(40)) for _ in range(9)).capitalize() + "."
                    for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, copies, a near copy and a passage shared by two otherwise different texts."""
    passage = invented(99, 7)
    near = invented(1, 60)
    rows = [(1, None), (2, ""), (3, "!!!"), (4, near), (5, near), (6, near + " extra"), (7, invented(2, 5) + " " + passage),
            (8, invented(3, 6) + " " + passage + " " + invented(4, 3)), (9, invented(5, 2000)), (10, "one two"), (10, "one two")]
    return spark.createDataFrame([(i, t, "en", 0) for i, t in rows], SCHEMA)


def test_near_duplicates_match_brute_force(docs):
    rows = simhash.near_duplicates(docs).collect()
    prints = [(r.doc_id, int(r.fingerprint, 16)) for r in rows]
    component = {i: i for i, _ in prints}
    for _ in prints:
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= 3:
                    component[a] = component[b] = min(component[a], component[b])
    assert len(rows) == 11
    assert all(r.component_id == component[r.doc_id] for r in rows)
    assert component[4] == component[5] and component[1] == component[2] == 1
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("large", [2_000, 1])
def test_fingerprint_links_lose_no_connection(spark, monkeypatch, large):
    monkeypatch.setattr(simhash, "LARGE_SHARD", large)
    draw = random.Random(7)
    items = [draw.getrandbits(64) for _ in range(40)]
    for item in list(items):
        for _ in range(3):
            for bit in draw.sample(range(64), draw.randrange(1, 6)):
                item ^= 1 << bit
            items.append(item)
    values = sorted(set(items))
    signed = np.array(values, dtype=np.uint64).view(np.int64).tolist()
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    found = connected_components(links).collect()

    def groups(pairs):
        leader = {v: v for v in signed}
        for _ in range(12):
            for a, b in pairs:
                leader[a] = leader[b] = min(leader[a], leader[b])
        return leader

    close = [(signed[i], signed[j]) for i in range(len(values)) for j in range(i)
             if (values[i] ^ values[j]).bit_count() <= 3]
    assert groups([(r.node, r.component) for r in found]) == groups(close)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(900, 901)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 201)} | {901: 900}


def test_repeated_passage_goes_from_all_but_the_first(docs):
    cut = repeated_spans.remove_repeated_spans(docs)
    assert cut.columns == docs.columns
    before = {r.doc_id: r.text for r in docs.collect()}
    after = {r.doc_id: r.text for r in cut.collect()}
    passage = invented(99, 7)
    assert after[7] == before[7] and passage in after[7]
    assert passage not in after[8] and after[8] == invented(3, 6) + " " + invented(4, 3)
    assert not after[5].strip()
    assert {i for i in before if after[i] == before[i]} == {1, 2, 3, 4, 7, 9, 10}
    assert cut.count() == 11 and repeated_spans.remove_repeated_spans(docs.limit(0)).count() == 0


@pytest.mark.parametrize("before", range(1, 16))
def test_passage_that_begins_inside_a_sentence_is_cut(before):
    words = invented(98, 60).replace(".", "").lower().split()
    passage, lead = words[:60], words[100:100 + before]
    kept = repeated_spans.sentence_runs(" ".join(passage))[-1]
    left = repeated_spans.cut_runs(" ".join(lead + passage + words[200:220]), kept).split()
    assert len(set(left) & set(passage) - set(lead + words[200:220])) < 30
    assert left[:before] == lead and left[-15:] == words[205:220]


def test_every_sentence_of_a_repeated_run_goes():
    run = "A quiet river. Seven old bridges. One violet lamp. "
    assert repeated_spans.cut_runs(run + "Something else. " + run, np.zeros(0, dtype=np.int64)) == run + "Something else. "


def test_sentence_parts_join_to_the_text():
    for text in (" " * 40 + "\n", "a\tb\t" * 30, "a. b!\n\n c", "x " * 100, "a | b | " * 30 + "\nend", "...", "\n"):
        assert "".join(repeated_spans.split_sentences(text)) == text


def test_no_document_is_lost_whatever_its_id(spark):
    ids = [*range(-(1 << 62), -(1 << 62) + 200), *range((1 << 60) + 1, (1 << 60) + 401), 5]
    texts = {i: f"text {i % 1013} é " * (i % 7) for i in ids}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    rows = {r.doc_id: r for r in weighted_sampling.compare_with_following(frame).collect()}
    order = sorted(ids)
    assert sorted(rows) == order
    for own, following in zip(order, order[1:] + order[:1]):
        half = len(texts[own]) // 2
        edited = texts[own][:len(texts[own]) - half] + texts[following][:half]
        assert rows[own].n_chars == len(texts[own])
        assert rows[own].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_toxicity_sample_does_not_depend_on_row_order(spark):
    # made-up texts: copies whose labels disagree, and one document labelled twice
    texts = spark.createDataFrame([(i, f"some words of text {i // 4}") for i in range(80)], "doc_id long, text string")
    labels = spark.createDataFrame([*((i, i % 2) for i in range(1, 80)), (2, 1)], "doc_id long, toxic int")
    samples = [sorted(map(tuple, toxicity._labelled_sample(texts.repartition(n), labels.repartition(n), 1000).collect()))
               for n in (1, 7)]
    assert samples[0] == samples[1] and len(samples[0]) < 80


def test_fingerprint_likeness_is_the_weighted_jaccard(docs):
    rows = {r.doc_id: r for r in weighted_sampling.compare_with_following(docs.where("doc_id < 10")).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.where("doc_id < 10").collect()}
    assert rows[4].fingerprint == rows[5].fingerprint and rows[4].near_next == 1
    assert rows[1].fingerprint == rows[2].fingerprint
    for i, row in rows.items():
        edited = weighted_sampling.edit(texts[i], texts[i % 9 + 1])
        assert str(weighted_sampling.fingerprint(edited)) == row.edited_fingerprint

    def bag(text):
        return Counter(weighted_sampling.shingle_hashes(text).tolist())

    errors = []
    for seed in range(60):
        common = invented(seed, 4)
        a, b = common + " " + common + invented(seed + 100, 3), common + " " + invented(seed + 200, 3)
        exact = sum((bag(a) & bag(b)).values()) / sum((bag(a) | bag(b)).values())
        errors.append(weighted_sampling.fingerprint(a).likeness(weighted_sampling.fingerprint(b)) - exact)
    assert abs(np.mean(errors)) < 0.03


def test_context_trees_give_exact_probabilities():
    texts = {"a": b"the cat sat on the mat", "b": b"der hund und die katze"}
    trees = language.build_trees({k: np.unique(language.context_bytes(t), return_counts=True) for k, t in texts.items()})
    for context in (b"the", b"und", b"xyz", b" th", bytes(3)):
        grams = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], dtype=np.uint32)
        assert np.exp2(-trees.code_lengths(grams)).sum(axis=0) == pytest.approx([1, 1], abs=1e-4)


def test_languages_of_held_out_documents(spark, sf01):
    rows = language.document_languages(spark, sf01)
    known = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    share = rows.where("held_out").join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert share > 0.97


def test_language_of_odd_texts(docs):
    found = {r.doc_id: r for r in language.identify_language(docs, language.train_languages(docs)).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["und", "und", "und", "en"]
    nothing = language.train_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert nothing is None
    assert {r.lang_pred for r in language.identify_language(docs, nothing).collect()} == {"und"}


def test_stem_automaton_finds_misspellings():
    stems = ["fiend", "rotter"]
    automaton = toxicity.StemAutomaton(stems)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, before = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        return row[-1]

    draw = random.Random(3)
    words = ["".join(draw.choice("fiendrot") for _ in range(draw.randrange(3, 8))) for _ in range(3000)]
    for stem in stems:
        words += [stem[:i] + x + stem[j:] for i in range(len(stem)) for j in (i, i + 1) for x in ("", "x", "e")]
    for word in [*words, "fiendish", "rotters", ""]:
        begins = any(word.startswith(s) for s in stems)
        near = any(distance(word, s) <= 1 for s in stems)
        found = automaton.find(word)
        assert (found is not None) == (begins or near), word
        assert found is None or (found[1] == 0) == begins


def test_cited_terms_count_less(spark):
    # invented lines for the test
    model = toxicity.ToxicityModel(["fiend"])
    rows = spark.createDataFrame([(1, "you are a fiend"), (2, 'the word "fiend" is old'), (3, "you feind fend fiendd"),
                                  (4, None), (5, "a friend came")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(rows, model).collect()}
    assert scores[1] > scores[2] == scores[4] and scores[3] > scores[4]


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = str(Path(data_root) / "sf0.1")
    rows = (toxicity.document_toxicity(spark, folder).where("held_out")
            .join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"))
    counts = {(r.toxic, r.predicted): r["count"] for r in rows.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 0.8 * (counts[1, 1] + counts[1, 0])
    assert counts.get((0, 1), 0) < 0.02 * counts[0, 0]


class PlainKatz:
    """Katz backoff written out over dictionaries of whole n-grams."""

    def __init__(self, texts):
        self.counts = [Counter(), Counter(), Counter()]
        for words in texts:
            padded = ["\n", *words, "\n"]
            for size in (1, 2, 3):
                self.counts[size - 1].update(tuple(padded[i - size + 1:i + 1]) for i in range(max(1, size - 1), len(padded)))
        self.factors = [katz.good_turing(np.array([0, *(list(c.values()).count(r) for r in range(1, 7))], dtype=float))
                        for c in self.counts]

    def chance(self, *gram):
        size, context = len(gram), gram[:-1]
        if not size:
            return 1.0
        seen = {g[-1]: n for g, n in self.counts[size - 1].items() if g[:-1] == context}
        if not seen:
            return self.chance(*gram[1:])
        kept = {w: n * (self.factors[size - 1][n - 1] if n <= 5 else 1) for w, n in seen.items()}
        total = sum(seen.values())
        total += total - sum(kept.values()) < 1e-6
        if gram[-1] in seen:
            return kept[gram[-1]] / total
        below = sum(self.chance(*context[1:], w) for w in seen) if context else 0
        return (1 - sum(kept.values()) / total) / (1 - below) * self.chance(*gram[1:])

    def score(self, words):
        padded = ["\n", *words, "\n"]
        return sum(math.log10(self.chance(*padded[max(0, i - 2):i + 1])) for i in range(1, len(padded)))


@pytest.mark.parametrize("block, keys", [(60, 50), (1_000_000, 1_000_000)])
def test_katz_scores_match_brute_force(spark, monkeypatch, block, keys):
    monkeypatch.setattr(katz, "BLOCK_TOKENS", block)
    monkeypatch.setattr(katz, "KEYS_PER_PART", keys)
    draw = random.Random(3)
    words = [f"w{i}" for i in range(40)]
    texts = [draw.choices(words, [1 / (i + 1) for i in range(40)], k=draw.randrange(12)) for _ in range(150)]
    texts += [texts[0]] * 5 + [["never", "seen", "w1", "w2"], []]
    plain = PlainKatz([t for i, t in enumerate(texts) if i % 5 and i < 155])
    for context in ((), ("w0",), ("w0", "w1"), ("w3",), ("w1", "w0"), ("never", "w2")):
        every = [*(g[0] for g in plain.counts[0]), "unknown"]
        assert sum(plain.chance(*context, w) for w in every) == pytest.approx(1)
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.score for r in
             katz.katz_scores(rows, (F.col("doc_id") % 5 == 0) | (F.col("doc_id") >= 155)).collect()}
    assert found == {i: pytest.approx(plain.score(t)) for i, t in enumerate(texts)}


def test_katz_scores_leave_less_than_the_texts_on_disk(spark, monkeypatch, tmp_path):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(20_000)]
    texts = [" ".join(draw.choices(words, [1 / (i + 1) for i in range(20_000)], k=500)) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    rows.write.parquet(str(tmp_path / "texts"))
    monkeypatch.setattr(katz, "job_dir", lambda *_, **__: str(tmp_path / "scores"))
    assert katz.katz_scores(spark.read.parquet(str(tmp_path / "texts")), F.lit(False)).count() == 300
    texts, kept = (sum(f.stat().st_size for f in (tmp_path / name).rglob("*.parquet")) for name in ("texts", "scores"))
    assert kept < texts


def test_katz_scores_of_odd_texts(docs):
    rows = {r.doc_id: r for r in katz.katz_scores(docs, F.col("doc_id") == 9).collect()}
    counts = Counter(w for r in docs.where("doc_id <> 9").collect() for w in [*(r.text or "").lower().split(), "\n"])
    total = sum(counts.values())
    base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in [*rows_text(docs, 9), "\n"])
    assert rows[9].base_score == pytest.approx(base) and rows[9].train_tokens == total
    assert rows[1].n_tokens == rows[2].n_tokens == 1
    assert rows[4].score > rows[4].base_score
    assert katz.katz_scores(docs.limit(0), F.lit(False)).count() == 0


def test_katz_scores_do_not_depend_on_the_partitions(docs, monkeypatch):
    def scores():
        return {r.doc_id: (r.n_tokens, r.n_known, pytest.approx(r.score)) for r in
                katz.katz_scores(docs, F.col("doc_id") == 9).collect()}

    few = scores()
    monkeypatch.setattr(katz, "KEYS_PER_PART", 2_000)
    monkeypatch.setattr(katz, "BLOCK_TOKENS", 300)
    assert scores() == few


def rows_text(docs, doc_id):
    return docs.where(F.col("doc_id") == doc_id).first().text.lower().split()


def test_top_scores_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_scores, "BLOCK", 40)
    draw = np.random.default_rng(5)
    vectors = [[float(x) for x in draw.normal(size=8)] for _ in range(150)]
    vectors[20:60] = [vectors[0]] * 40
    odd = [(200, None), (201, [float("nan")] * 8), (202, [None] * 8), (203, [float("inf")] * 8)]
    table = top_scores.integer_vectors(spark.createDataFrame(
        [*enumerate(vectors), *odd], "vec_id long, embedding array<float>"))
    whole = np.floor(256 * np.array(vectors, dtype=np.float32).astype(float)).astype(int)
    found = {}
    for r in top_scores.top_scores(table.where("vec_id % 10 = 0"), table).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 150, 10))
    for query, got in found.items():
        scores = whole @ whole[query]
        others = [(int(-s), i) for i, s in enumerate(scores) if i != query]
        assert got == [(i, -s) for s, i in sorted(others)[:5]]
    assert top_scores.top_scores(table.limit(0), table.limit(0)).count() == 0
    few = table.where("vec_id < 3")
    assert top_scores.top_scores(few, few).count() == 6


def test_top_scores_over_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(top_scores, "BLOCK", 20)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, False)
    try:
        table = spark.range(100).select(F.col("id").alias("vec_id"), F.array("id").alias("vector"))
        found = top_scores.top_scores(table.where("vec_id in (0, 50)"), table).where("query_id = 50")
        assert [r.vec_id for r in found.orderBy("rank").collect()] == [99, 98, 97, 96, 95]
    finally:
        spark.conf.set(setting, before)
