"""Packing without padding, and texts with very long runs of white space, against the tokenizer library."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from propensity.llm import packing, token_counts, window_fill
from propensity.llm.common import tokenizer_file

LONG_SPACES = ["a" + " " * 2_000_000 + "b", " " * 2_000_000, "<|endoftext|>" + "\n " * 600_000 + "x<|endoftext|>"]
TEXTS = [None, "", "one word", "It's  NAÏVE, isn't\tit? İ.", "<|endoftext|> ends", "数字 123½ 🙂...", "so " * 700,
         "so " * 700, "x" * 3000, *["Three more words."] * 40, *LONG_SPACES]


@settings(max_examples=300, deadline=None)
@given(text=st.text() | st.text(alphabet="aeinBÉñİΣς's.,;!<|> \n½1", max_size=40))
def test_words_are_encoded_like_the_library(word_ids, text):
    ids = b"".join(map(word_ids.__getitem__, text.encode().split()))
    assert np.frombuffer(ids, "<u4").tolist() == word_ids.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def word_ids():
    return window_fill.WordIds(tokenizer_file("word_bpe_49k.json"))


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(window_fill, "CACHED_WORDS", 3)
    words = window_fill.WordIds(tokenizer_file("word_bpe_49k.json"))
    texts = [b"a", b"bc", b"def", b"gh", b"a", b"ij", b"k", b"def", b"a"] * 2
    plain = [np.array(words.tokenizer.encode(t.decode(), add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert [words[t] for t in texts] == plain


def test_every_token_lies_in_one_place_without_padding(spark):
    # the column "rank" clashes with a name the operator uses itself; ids are null or shared
    docs = spark.createDataFrame([(None if i == 2 else min(i, 30), t, "x") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, rank string")
    path, capacity = tokenizer_file("word_bpe_49k.json"), 64
    library = Tokenizer.from_file(path)
    rows = window_fill.fill_windows(docs, path, capacity=capacity).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end & (end - 1) == 0 and end <= capacity
    expected = [np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for t in TEXTS]
    assert sum(r.length for r in rows) == sum(map(len, expected))
    for i, ids in enumerate(expected[:30]):
        own = sorted((r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == (None if i == 2 else i))
        assert [start for start, _, _ in own] == [0, *np.cumsum([length for _, length, _ in own])[:-1].tolist()]
        assert all(crc == zlib.crc32(ids[start:start + length].tobytes()) for start, length, crc in own)
    assert window_fill.fill_windows(docs.limit(0), path).count() == 0


@settings(max_examples=100, deadline=None)
@given(counts=st.lists(st.integers(0, 6), min_size=13, max_size=13), room=st.integers(1, 12))
def test_closest_fill_is_the_best_subset(counts, room):
    left = np.array([0, *counts[1:]])
    sums = {0}
    for length, copies in enumerate(left):
        sums |= {s + length * n for s in sums for n in range(copies + 1)}
    pieces, slack = window_fill.closest_fill(left, room)
    assert (pieces <= left).all() and room - slack == (pieces * np.arange(13)).sum() == max(s for s in sums if s <= room)


def test_plan_fills_windows_exactly():
    counts = np.random.default_rng(1).poisson(3000, 257)
    counts[0] = 0
    plan, rest = window_fill.plan_windows(counts, 256)
    held = rest.copy()
    for configuration in plan:
        assert (configuration.lengths * configuration.pieces).sum() == 256
        held[configuration.lengths] += configuration.pieces * configuration.times
    assert (held == counts).all() and rest.sum() < 0.01 * counts.sum()


def test_long_white_space_is_counted_and_packed_like_the_library(spark):
    docs = spark.createDataFrame(list(enumerate(LONG_SPACES)), "doc_id long, text string")
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()}
    pieces = packing.pack_documents(docs, path).collect()
    for i, text in enumerate(LONG_SPACES):
        ids = library.encode(text, add_special_tokens=False).ids
        assert counts[i] == len(ids)
        packed = np.array([*ids, 0], "<u4")
        own = [r for r in pieces if r.doc_id == i]
        assert sum(r.length for r in own) == len(packed)
        assert all(r.ids_crc32 == zlib.crc32(packed[r.start:r.start + r.length].tobytes()) for r in own)
