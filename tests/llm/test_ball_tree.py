"""Ranked search against scores computed word by word."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from propensity.llm import ball_tree as B

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def _plain(docs, items, k):
    counts = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    total, words = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = set()
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * sum(c.values()) * total // words
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(_terms(text)))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], start=1)}
    return out


@pytest.mark.parametrize("block_terms", [100_000, 12])
def test_results_equal_plain_scores(spark, monkeypatch, block_terms):
    monkeypatch.setattr(B, "BLOCK_TERMS", block_terms)
    rng = np.random.default_rng(3)
    words = np.array([f"w{i}" for i in range(60)] + ["Été", "İx", "数字", "A_b", "x-Y"])
    texts = [" ".join(rng.choice(words, rng.integers(1, 40), p=None)) for _ in range(300)]
    docs = [*enumerate(texts, start=-5), *((1000 + i, texts[0]) for i in range(50)),
            (None, texts[1]), (7, texts[1]), (2000, None), (2001, ""), (2002, " -- "), (2003, "w1 " * 50_000)]
    items = [(i, " ".join(rng.choice(words, 8))) for i in range(20)] + [(30, None), (31, "?"), (32, "unseen"), (None, "W1 w2")]
    # the columns "rank" and "n" clash with names the operator uses itself
    frame = spark.createDataFrame([(*d, "x", "y") for d in docs], "doc_id long, text string, rank string, n string")
    asked = spark.createDataFrame([(*i, "x") for i in [*items, items[0]]], "item_id long, text string, score string")
    found = B.ranked_search(frame.repartition(3), asked, 10).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == _plain(docs, items, 10)
    assert B.ranked_search(frame.limit(0), asked).count() == 0 == B.ranked_search(frame, asked.limit(0)).count()


def test_balls_hold_their_documents_and_spare_scores():
    rng = np.random.default_rng(4)
    # documents on forty subjects with ten terms each
    values = np.zeros((2000, 400), dtype=np.int32)
    for row, subject in zip(values, rng.integers(0, 40, 2000)):
        row[subject * 10 + rng.choice(10, 8, replace=False)] = rng.integers(400_000, 600_000, 8)
    weights = rng.integers(1000, 9000, 400)
    tree = B.BallTree(values, weights)
    scored = 0
    for subject in range(40):
        terms = np.arange(subject * 10, subject * 10 + 10)
        scores = values[:, terms].astype(np.int64) @ weights[terms]
        for (start, end), bound in zip(tree.spans, tree.bounds(terms)):
            assert scores[tree.order[start:end]].max() <= bound
        best = B.Best(5)
        best.doc_ids = np.arange(2000)
        scored += tree.search(terms, weights[terms], best)
        assert best.docs.tolist() == np.lexsort((np.arange(2000), -scores))[:5].tolist()
    assert scored < 0.5 * 40 * 2000
