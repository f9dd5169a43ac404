"""Cached word encoding against the tokenizer itself."""

import os
from functools import lru_cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fareflow.llm import tokens
from fareflow.llm.tokens import encoder


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache
def tokenizer(path):
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    return whole


def check(path, text):
    whole = tokenizer(path)
    assert np.frombuffer(encoder(path).encode(["a b", text])[1], "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_odd_texts(path):
    for text in ["", " \n\t ", "It's THE end.\r\nNo?", "Éléphant café straße İstanbul ΣΊΣΥΦΟΣ", "a\x1fb \x00 \x1c x", "日本語 text　wide",
                 "<|endoftext|> <|startoftext|>", "x" * 5000, "12345 3.14e-9 $$$ ***a***", "a b   c", "don't 'S 'Ll 'velo", "ª º ² ß ŉ ǰ"]:
        check(path, text)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.characters(max_codepoint=0x24F), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_any_text(path, text):
    check(path, text)


def test_forgotten_runs_come_back(path, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_RUNS", 3)
    own = tokens.RunEncoder(path)
    for text in ["a b c d", "c d e f", "a f", "a b c d e f"]:
        assert own.encode([text]) == encoder(path).encode([text])
