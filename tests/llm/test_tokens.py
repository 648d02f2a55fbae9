"""Encoding, token counts and packing against the tokenizer libraries."""

import hashlib
import os
import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from propensity.llm import bpe, packing, token_counts
from propensity.llm.common import SPLIT_PATTERN, split_pieces, tokenizer_file

ODD_TEXTS = [
    None, "", " ", "  a   b\n\n c\t", "it's we'll 'Tis", "naïve façade 12½ ²", "数字 123 और पाठ 🙂👩‍👩‍👧", "࢏՘x",
    "a" * 5000, "word " * 3000, "<|endoftext|> ends <|endoftext|>", "  　x", "word " * 3000,
]


@pytest.fixture(scope="module")
def encoder():
    return bpe._encoder(tokenizer_file("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference(encoder):
    return tiktoken.Encoding("reference", pat_str=SPLIT_PATTERN, mergeable_ranks=encoder.transducer.ranks,
                             special_tokens={})


@pytest.fixture(scope="module")
def docs(spark):
    # the column "ids" clashes with a name the encoder uses itself
    return spark.createDataFrame([(i, text, "x") for i, text in enumerate(ODD_TEXTS)],
                                 "doc_id long, text string, ids string")


@settings(max_examples=300, deadline=None)
@given(text=st.text() | st.text(alphabet="aeinrst '.\n", max_size=60))
def test_transducer_encodes_like_the_library(encoder, reference, text):
    ids = encoder.encode(text)
    assert ids == reference.encode_ordinary(text)
    assert "".join(bpe.decode_stream(ids, encoder.transducer.tokens)) == text
    assert "".join(split_pieces(text)) == text


def test_state_limit_does_not_change_results(encoder, reference, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_STATES", 50)
    small = bpe.BpeTransducer(encoder.transducer.ranks)
    for word in ("tokenization", "unbelievable", "aaaaaaaaab", "straightforwardly"):
        assert list(small.encode(word.encode())) == reference.encode_ordinary(word)


def test_round_trip_and_digests(docs, reference):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = {r.doc_id: r.text for r in bpe.decode_documents(bpe.encode_documents(docs, path), path).collect()}
    digests = {r.doc_id: r for r in bpe.encoding_digests(docs, path).collect()}
    for i, text in enumerate(ODD_TEXTS):
        ids = reference.encode_ordinary(text or "")
        assert decoded[i] == (text or "")
        assert digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert bpe.encoding_digests(docs.limit(0), path).count() == 0


def test_token_counts_match_the_library(docs):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = {r.doc_id: r for r in token_counts.count_tokens(docs, path, limit=100, frequent=5).collect()}
    for i, text in enumerate(ODD_TEXTS):
        expected = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (rows[i].n_tokens, rows[i].n_bytes) == (expected, len((text or "").encode()))
        assert rows[i].over_limit == (expected > 100)
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_packing_holds_every_token_once(docs):
    path, capacity = tokenizer_file("byte_bpe_50k.json"), 256
    library = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, capacity).collect()
    places = {}
    for row in rows:
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    tokens = 0
    for i, text in enumerate(ODD_TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        tokens += len(ids)
        assert [p[0] for p in own] == list(range(len(own))) and sum(p[2] for p in own) == len(ids)
        assert all(length == capacity for _, _, length, _ in own[1:])
        assert all(crc == zlib.crc32(ids[start:start + length].tobytes()) for _, start, length, crc in own)
    assert len(places) <= -(-tokens // capacity) + 2
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_configurations_hold_all_counts_in_few_sequences():
    counts = np.random.default_rng(1).poisson(40, 257)
    counts[0] = 0
    plan = packing.plan_configurations(counts, 256)
    held = np.zeros(257, dtype=int)
    for configuration in plan:
        assert (configuration.lengths * configuration.pieces).sum() <= 256
        held[configuration.lengths] += configuration.pieces * configuration.times
    assert (held == counts).all()
    least = -(-(counts * np.arange(257)).sum() // 256)
    assert sum(c.times for c in plan) <= 1.02 * least


def test_tokenizer_folder_comes_from_the_environment():
    assert tokenizer_file("x").startswith(os.environ["TOKENIZER_DIR"])
    assert tokenizer_file("x", "/folder") == "/folder/x"
