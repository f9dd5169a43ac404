"""Phrase mining against counting in plain Python."""

import collections
import random
import re

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from fareflow.llm import phrases
from fareflow.llm.phrases import collocations

SCHEMA = "lang string, text string, rank string"


def brute_force(rows, least, top, percent=50):
    counts, totals, found = collections.defaultdict(collections.Counter), collections.Counter(), []
    for lang, text, _ in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in candidates.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= percent * f[q]}
        scored = []
        for p, a in candidates.items():
            if p not in covered:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: one word and one language hold a third of everything,
    one text is long, and some are odd."""
    rng = random.Random(4)
    word = lambda: "the" if rng.random() < 0.3 else rng.choice(["The", "new", "york", "city", "hall", "a", "a\x01b", "ß", "Ünit", "x", "日本", "-"])
    text = lambda n: "".join(word() + rng.choice([" ", " ", " ", "  \t", ". ", ",", "\r\n", "\x1c"]) for _ in range(n))
    texts = [(rng.choice(["en", "en", "de", None, "und"]), text(rng.randrange(40)), "") for _ in range(400)]
    return texts + [("en", text(5000), ""), ("en", None, ""), ("de", "", ""), ("fr", " ., ", ""), ("en", "new york city " * 100, "")] * 2


@pytest.mark.parametrize("partitions", [1, 7])
def test_matches_brute_force(spark, rows, monkeypatch, partitions):
    monkeypatch.setattr(phrases, "GROUP_BYTES", 10_000)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    assert sorted(map(tuple, collocations(docs, 10, 50).collect())) == brute_force(rows, 10, 50)


def test_counting_in_small_stretches(rows, monkeypatch):
    """Phrases across the cuts of a long text count once."""
    monkeypatch.setattr(phrases, "STRETCH_WORDS", 64)
    monkeypatch.setattr(phrases, "_WINDOW", 200)
    stretch, counts = phrases._Stretch(3), collections.Counter()
    batches = [b for lang, text, _ in rows for b in stretch.add(lang or "und", text or "")] + list(stretch.counts())
    assert len(batches) > 100
    runs = pa.Table.from_batches(batches)
    for group in range(3):
        own = phrases._add_up(runs.filter(pc.equal(runs["group"], group)), 1).to_pylist()
        counts.update({(r["lang"], *[r[w] for w in ("w1", "w2", "w3") if r[w] is not None]): r["f"] for r in own})
    expected = collections.Counter()
    for lang, text, _ in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", "".join(c.lower() if c < "\x80" else c for c in text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            expected.update((lang or "und", *words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
            expected[(lang or "und",)] += len(words)
    assert counts == expected


def test_without_phrases(spark):
    docs = spark.createDataFrame([("en", "too few words", ""), (None, None, "")], SCHEMA)
    assert collocations(docs).count() == 0
    assert collocations(docs.limit(0)).count() == 0
