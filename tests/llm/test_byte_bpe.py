"""Byte-level BPE against tiktoken, through edits, and back again."""

import base64
import hashlib
import os
import random

import pytest
import tiktoken

from fareflow.llm.byte_bpe import EditedText, PrefixTokens, TextEncoder, encode_documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD_TEXTS = [
    "", " ", "\n\n  x", "It's  they'RE\t\tfine", "a" * 5000, "=" * 300 + " " * 300 + "x", "日本語 und Ünïcode 🎉🎉", "\x00\x1c\x85  ﻿", "١٢٣ ½ x²", "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def expected(ranks):
    with open(ranks, "rb") as file:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}).encode_ordinary


def _random_text(rng, size):
    letters = rng.choice(["ab", "abc ", "the qu", "aeiou nst'", "=-_ ", "é中文 a", " \n\t", "0123", "AbC'sre "])
    return "".join(rng.choices(letters, k=size))


def test_ids_match(ranks, expected):
    rng, encoder = random.Random(1), TextEncoder(ranks)
    for text in [*ODD_TEXTS, *(_random_text(rng, rng.randrange(80)) for _ in range(3000))]:
        ids = encoder.encode(text)
        assert ids == expected(text)
        assert encoder.vocabulary.decode(ids) == text.encode()


def test_long_texts_are_cut_where_parts_end(ranks, expected, monkeypatch):
    monkeypatch.setattr("fareflow.llm.byte_bpe.WINDOW_CHARS", 7)
    rng, encoder = random.Random(2), TextEncoder(ranks)
    for text in (_random_text(rng, 200) for _ in range(300)):
        assert encoder.encode(text) == expected(text)


def test_appending_bytes(ranks):
    """Bytes that come one by one give the tokens of the whole, at every length."""
    vocabulary = TextEncoder(ranks).vocabulary
    for data in (b"internationalisation", b"aaaaaaaaaaaaaaaa", "日本語日本".encode(), bytes(range(256))):
        grown = PrefixTokens(vocabulary)
        for n in range(len(data)):
            grown.append(data[n : n + 1])
            assert grown.ids() == vocabulary.merge(data[: n + 1])
        grown.truncate(5)
        grown.append(data[5:])
        assert grown.ids() == vocabulary.merge(data)


def test_edits_encode_only_what_is_near(ranks, expected):
    rng = random.Random(3)
    text = EditedText(TextEncoder(ranks), "Hello  world, it's   fine. " * 200)
    for _ in range(1500):
        start = rng.randrange(len(text.text) + 1)
        cut = text.replace(start, min(len(text.text), start + rng.randrange(4)), "".join(rng.choices("ab 're1\n ", k=rng.randrange(5))))
        assert cut < 20
    assert text.ids() == expected(text.text)


def test_documents(spark, ranks, expected):
    rows = [(i, t, "x") for i, t in enumerate([*ODD_TEXTS, None, "same", "same"])] + [(None, "no id", "x"), (3, "repeated id", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids_sha256 string")
    sha = lambda data: hashlib.sha256(data).hexdigest()
    want = [(i, len(expected(t or "")), sha(" ".join(map(str, expected(t or ""))).encode()), sha((t or "").encode())) for i, t, _ in rows]
    got = encode_documents(docs.repartition(3), ranks, keep_ids=True).collect()
    assert sorted([tuple(r)[:4] for r in got], key=str) == sorted(want, key=str)
    assert all(len(r.ids) == r.n_tokens for r in got)
    assert encode_documents(docs.limit(0), ranks).count() == 0
