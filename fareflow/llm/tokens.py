"""Token ids of whole texts under a BPE vocabulary with word ends.

The vocabulary is a ``tokenizers`` JSON file whose pre-tokenizer never joins
text across white space, so the ids of a text are the ids of its white-space
runs, one after another. Runs repeat a great deal, so each worker keeps the
ids of the ones it met last. Runs made of Latin letters, digits and
punctuation are encoded by ``tiktoken`` with the same merges (several times
faster); any other run goes through the tokenizer itself.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import numpy as np

# Marks the end of a word for tiktoken; runs that hold it go to the tokenizer.
_END = "\x1f"
# Runs kept per generation; two generations are alive, about 100 MB in all.
CACHED_RUNS = 250_000
# The last code point of Latin text, after which runs go to the tokenizer.
_LATIN = "ɏ"


def _byte_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable
    Latin-1 stands for itself, the other bytes for code points from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class RunEncoder:
    """The ids of texts as little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str):
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split).findall
        alphabet, suffix, vocab = _byte_alphabet(), spec["model"]["end_of_word_suffix"], spec["model"]["vocab"]
        ranks, self.ends_word = {}, np.zeros(max(vocab.values()) + 1, bool)
        for token, rank in vocab.items():
            self.ends_word[rank] = ended = token.endswith(suffix)
            ranks[bytes(alphabet[c] for c in token.removesuffix(suffix)) + (_END.encode() if ended else b"")] = rank
        self.words = tiktoken.Encoding(
            "words", pat_str=f"[^{_END}]*{_END}", mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        # Ids by run: those met since the last change of generation, and before.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def learn(self, runs: set[str]) -> None:
        """Adds the ids of new runs, all in one call where that is possible."""
        marked, owners, words = [], [], []
        for run in runs:
            if run in self.older:
                self.known[run] = self.older[run]
            elif _END in run or (not run.isascii() and max(run) > _LATIN):
                ids = self.tokenizer.encode(run, add_special_tokens=False).ids
                self.known[run] = np.array(ids, "<u4").tobytes()
            else:
                text = (run if run.isascii() else unicodedata.normalize("NFC", run)).lower()
                pieces = [text] if text.isalpha() else self.pieces(text)
                marked += pieces
                owners.append(run)
                words.append(len(pieces))
        if owners:
            ids = np.array(self.words(_END.join(marked) + _END) if marked else [], "<u4")
            ends = np.append(0, np.flatnonzero(self.ends_word[ids]) + 1)[np.cumsum([0, *words])] * 4
            data = ids.tobytes()
            self.known.update(zip(owners, [data[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of whole texts (null and empty: none)."""
        split = [_runs(t) if t else [] for t in texts]
        if len(self.known) >= CACHED_RUNS:
            self.older, self.known = self.known, {}
        self.learn({run for runs in split for run in runs}.difference(self.known, [""]))
        known = self.known
        return [b"".join([known[run] for run in runs if run]) for runs in split]


_WHITE = re.compile("[ \t\n\v\f\r]+")


def _runs(text: str) -> list[str]:
    """A text cut at white space. Python also splits at four control characters
    that the vocabulary's pattern takes for symbols; texts with them are cut at
    plain white space only, and the pattern deals with other kinds."""
    if "\x1c" in text or "\x1d" in text or "\x1e" in text or "\x1f" in text:
        return _WHITE.split(text)
    return text.split()


@lru_cache(maxsize=2)
def encoder(path: str) -> RunEncoder:
    """One encoder per vocabulary and worker process."""
    return RunEncoder(path)
