"""The BPE transducer against a tokenizer library and against plain merging, and its round trip."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from moldcost.llm import bpe_transducer
from moldcost.llm.bpe_transducer import PIECES, Decoder, Transducer, decode_tokens, encode_texts
from moldcost.llm.token_shards import read_ranks

ODD = [None, "", " ", " \n\n  x", "one", "one", "naïve café — 日本語 🙂🙂", "it's we'll 'S", "x" * 50_000, " " * 3_000 + "y", "\x00\x1c\x85　", "a b\n" * 9_000]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    import tiktoken

    return tiktoken.Encoding("test", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


def plain_merges(text: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [bytes([b]) for b in text]
    while True:
        found = min(((ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks), default=None)
        if found is None:
            return [ranks[p] for p in parts]
        i = found[1]
        parts[i:i + 2] = [parts[i] + parts[i + 1]]


def test_small_vocabularies_match_plain_merging():
    """Merges drawn at random over three letters make many overlapping tokens."""
    for seed in range(60):
        rng = random.Random(seed)
        tokens = [b"a", b"b", b"c"]
        while len(tokens) < 25:
            pair = rng.choice(tokens) + rng.choice(tokens)
            # A new pair is only ever merged in training if its parts stand side by side after all earlier merges.
            if pair not in tokens and len(plain_merges(pair, {t: i for i, t in enumerate(tokens)})) == 2:
                tokens.append(pair)
        ranks = {t: i for i, t in enumerate(tokens)}
        transducer = Transducer(ranks)
        for _ in range(200):
            text = bytes(rng.choice(b"abc") for _ in range(rng.randrange(1, 30)))
            assert transducer.encode(text) == plain_merges(text, ranks)


def test_texts_cut_on_the_way_match_the_library(ranks, library, monkeypatch):
    monkeypatch.setattr(bpe_transducer, "CUT_CHARS", 7)
    encoder = bpe_transducer._Encoder(Transducer(ranks))
    for text in ODD[1:]:
        assert np.frombuffer(encoder.text_ids(text), "<u4").tolist() == library.encode_ordinary(text)


def test_texts_match_the_library(spark, ranks, library):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice(["the", " ", "  ", "\n", "ing", "é", "7", "!", "ß", "'re", "中"]) for _ in range(300)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "own", 7) for i, t in enumerate(texts)], "doc_id long, text string, tokens string, n long")
    encoded = encode_texts(docs, ranks)
    assert encoded.columns == ["doc_id", "text", "n", "tokens"]
    for row in encoded.collect():
        assert np.frombuffer(row.tokens, "<u4").tolist() == library.encode_ordinary(texts[row.doc_id] or "")
    decoded = decode_tokens(encoded, ranks)
    assert {r.doc_id: r.text for r in decoded.collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert encode_texts(docs.limit(0), ranks).count() == 0


def test_states_start_afresh_when_full(ranks, library, monkeypatch):
    monkeypatch.setattr(bpe_transducer, "KEPT_STATES", 20)
    monkeypatch.setattr(bpe_transducer, "PASSING_STEPS", 20)
    transducer = Transducer(ranks)
    for word in ["unbelievable", "tokenisation", "incremental", "unbelievably", "xyzzyx"] * 3:
        assert transducer.encode(word.encode()) == library.encode_ordinary(word)
        assert len(transducer.states) <= 20 and transducer.passing < 40


def test_decoder_keeps_back_incomplete_characters(ranks):
    decoder, ids = Decoder(ranks), [ranks[bytes([b])] for b in "é🙂".encode()]
    assert [decoder.feed([i]) for i in ids] == ["", "é", "", "", "", "🙂"]
    assert decoder.feed(ids[:1], last=True) == "�"
    assert decoder.feed([ranks[b"a"]], last=True) == "a"
