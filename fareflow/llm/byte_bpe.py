"""Byte-level BPE: exact encoding that can go on where it stopped, and decoding.

Every prefix of a byte string has one BPE encoding, hence one last token. The
encoder stores that token for each prefix: a token can end a longer prefix only
if it forms a valid pair with the last token of the prefix before it, and
exactly one does. Reading the stored tokens backwards gives the encoding.

So bytes can be appended without encoding the earlier ones again
(``PrefixTokens``), and after an edit in a text only the parts around it are
encoded (``EditedText``). The merges themselves are applied to pairs of tokens
only, and their outcome is remembered.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.text import slices

#: How texts are cut into parts that are encoded one by one. White space is
#: spelled out, since libraries disagree on a few control characters.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Parts and pairs that a worker remembers.
KEPT_PARTS, KEPT_PAIRS = 300_000, 1_000_000
# Characters of a text that are cut into parts at a time.
WINDOW_CHARS = 1 << 20


class Vocabulary:
    """Tokens, their ranks, and which pairs of them stand next to each other."""

    def __init__(self, path: str):
        self.ranks: dict[bytes, int] = {}
        with open(path, "rb") as file:
            for line in file:
                if line.strip():
                    token, rank = line.split()
                    self.ranks[base64.b64decode(token)] = int(rank)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        # Ranks of tokens, and -1 for what only begins one.
        self.steps = {token[:n]: -1 for token in self.ranks for n in range(1, len(token))} | self.ranks
        self.pairs: dict[tuple[int, int], bool] = {}

    def merge(self, data: bytes) -> list[int]:
        """The encoding by definition: the pair with the lowest rank, the first
        of equal ones, is merged until none can be."""
        none, rank = len(self.ranks), self.ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        joined = [rank(data[i : i + 2], none) for i in range(len(data) - 1)]
        while joined and (lowest := min(joined)) < none:
            i = joined.index(lowest)
            parts[i] += parts.pop(i + 1)
            del joined[i]
            if i:
                joined[i - 1] = rank(parts[i - 1] + parts[i], none)
            if i < len(joined):
                joined[i] = rank(parts[i] + parts[i + 1], none)
        return [self.ranks[p] for p in parts]

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens' bytes together encode as just these two."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= KEPT_PAIRS:
                self.pairs.clear()
            known = self.pairs[left, right] = self.merge(self.tokens[left] + self.tokens[right]) == [left, right]
        return known

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class PrefixTokens:
    """The last token of every prefix of a byte string that may grow."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Adds bytes. Only tokens that reach into them are looked for."""
        old, self.data = len(self.data), self.data + more
        self.last += [-1] * len(more)
        data, last, n, v = self.data, self.last, len(self.data), self.vocabulary
        step, pairs = v.steps.get, v.pairs.get
        for start in range(max(0, old - v.longest + 1), n):
            before = last[start]
            for end in range(start + 1, n + 1):
                rank = step(data[start:end])
                if rank is None:
                    break
                # Only one token fits, so a prefix that has its own is done.
                if rank >= 0 and last[end] < 0:
                    fits = pairs((before, rank)) if start else True
                    if v.fits(before, rank) if fits is None else fits:
                        last[end] = rank

    def truncate(self, length: int) -> None:
        """Keeps the first ``length`` bytes; nothing has to be encoded."""
        self.data = self.data[:length]
        del self.last[length + 1 :]

    def ids(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class TextEncoder:
    """Ids of whole texts under a vocabulary and a split pattern."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        self.vocabulary = Vocabulary(path)
        self.split = regex.compile(pattern)
        # Ids by part: those met since the last change of generation, and before.
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def part(self, part: str) -> tuple[int, ...]:
        """The ids of one part of a text."""
        ids = self.known.get(part)
        if ids is None:
            ids = self.older.get(part)
            if ids is None:
                data = part.encode("utf-8", "replace")
                whole = self.vocabulary.ranks.get(data)
                ids = (whole,) if whole is not None else tuple(PrefixTokens(self.vocabulary, data).ids())
            if len(part) <= 64:
                if len(self.known) >= KEPT_PARTS:
                    self.older, self.known = self.known, {}
                self.known[part] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        own = self.part
        return [i for window in windows(text) for part in self.split.findall(window) for i in own(part)]


def windows(text: str) -> Iterator[str]:
    """A text in windows of about ``WINDOW_CHARS`` characters, cut in front of
    white space that follows something else, where parts end anyway."""
    start = 0
    while len(text) - start > WINDOW_CHARS:
        cut = _GAP.search(text, start + WINDOW_CHARS)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


_GAP = regex.compile(r"(?<=\P{White_Space})\p{White_Space}")


class EditedText:
    """A text with its ids, kept up to date through edits.

    A part depends on its own characters and the two after it, so parts that
    end two characters before an edit stay as they are. From there on the text
    is cut again until a cut falls on an old one behind the edit.
    """

    def __init__(self, encoder: TextEncoder, text: str):
        self.encoder, self.text = encoder, text
        self.parts = encoder.split.findall(text)

    def replace(self, start: int, end: int, new: str) -> int:
        """Puts ``new`` in place of ``text[start:end]``; returns how many parts
        were cut anew."""
        first, at = 0, 0
        while first < len(self.parts) and at + len(self.parts[first]) + 2 <= start:
            at += len(self.parts[first])
            first += 1
        shift, old, old_at = len(new) - (end - start), first, at
        self.text = self.text[:start] + new + self.text[end:]
        fresh = []
        while at < len(self.text):
            # Old cuts behind the edit lie ``shift`` further on now.
            while old < len(self.parts) and (old_at < end or old_at + shift < at):
                old_at += len(self.parts[old])
                old += 1
            if old_at >= end and old_at + shift == at:
                break
            part = self.encoder.split.match(self.text, at).group()
            fresh.append(part)
            at += len(part)
        else:
            old = len(self.parts)
        self.parts[first:old] = fresh
        return len(fresh)

    def ids(self) -> list[int]:
        return [i for part in self.parts for i in self.encoder.part(part)]


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per vocabulary and worker process."""
    return TextEncoder(path)


def encode_documents(docs: DataFrame, ranks: str, keep_ids: bool = False) -> DataFrame:
    """Every whole text encoded, and decoded again from its ids.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``ranks``
    is a file of base64 tokens and their ranks. Returns one row per input row:
    ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids with single
    spaces between them) and ``decoded_sha256`` (of the decoded bytes); with
    ``keep_ids`` also ``ids``. A null text counts as empty and has no ids.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + (", ids array<int>" if keep_ids else "")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(ranks)
        for batch in slices(batches):
            encoded = [encoder.encode(text) if text else [] for text in batch.column(1).to_pylist()]
            columns = [
                batch.column(0), pa.array(map(len, encoded), pa.int64()),
                pa.array([hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest() for ids in encoded], pa.string()),
                pa.array([hashlib.sha256(encoder.vocabulary.decode(ids)).hexdigest() for ids in encoded], pa.string()),
            ]
            if keep_ids:
                columns.append(pa.array(encoded, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"][: len(columns)])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)
