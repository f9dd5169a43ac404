"""A toxicity classifier that doesn't react to who is mentioned.

Logistic regression on which words and word beginnings a text holds. Training
adds *counterfactuals*: each labelled text that names a group is compared with
itself after swapping the group for another, and a difference in score is
penalised, so the model can't learn that naming a group is toxic.

The model is fitted from a bounded number of labelled texts; scoring reads
every whole text once, in parallel, and only looks at each word once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.text import slices

#: Labelled texts that a model is fitted on, about; chosen by a hash of the id.
TRAINING_TEXTS = 12_000
#: Words and word beginnings that a model weighs at most.
FEATURES = 4000
# Weight of the penalty on large weights.
L2 = 1e-4
#: Neutral words for groups of people, each of which may stand for any other.
IDENTITY_TERMS = (
    "women", "men", "muslims", "christians", "jews", "hindus", "atheists", "immigrants", "refugees", "foreigners",
    "black", "white", "asian", "latino", "gay", "lesbian", "straight", "transgender", "disabled", "deaf", "blind", "old", "young",
)
# Words and beginnings are numbered by a hash below this.
_NUMBERS = 1 << 21
_BEGINNINGS = (4, 5, 6)
_PUNCTUATION = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»“”‘’„…¿¡"
_KEPT_WORDS = 300_000


def word_features(word: str) -> tuple[int, ...]:
    """Numbers of a word without surrounding punctuation, and of its beginnings."""
    word = word.strip(_PUNCTUATION)
    parts = (word, *(word[:n] + "*" for n in _BEGINNINGS if len(word) >= n)) if word else ()
    return tuple(xxhash.xxh32_intdigest(p) % _NUMBERS for p in parts)


def text_features(text: str | None) -> np.ndarray:
    """The distinct features of a text, sorted."""
    found: set[int] = set()
    for word in set((text or "").lower().split()):
        found.update(word_features(word))
    return np.array(sorted(found), np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature, and the score's offset."""

    weights: dict[int, float]
    offset: float

    def scorer(self):
        """A function from text to score that remembers the words it has met."""
        weights, offset, known = self.weights, self.offset, {}

        def score(text: str | None) -> float:
            found: set[int] = set()
            for word in set((text or "").lower().split()):
                own = known.get(word)
                if own is None:
                    if len(known) >= _KEPT_WORDS:
                        known.clear()
                    own = known[word] = tuple(f for f in word_features(word) if f in weights)
                if own:
                    found.update(own)
            return float(1 / (1 + np.exp(-np.clip(offset + sum(weights[f] for f in sorted(found)), -30, 30))))

        return score


def fit(found: list[np.ndarray], toxic: list[int], identity_terms: tuple[str, ...] = IDENTITY_TERMS,
        swap_penalty: float = 10.0, steps: int = 600) -> ToxicityModel:
    """Fits the model to the features of labelled texts; ``swap_penalty``
    weighs score changes under swaps."""
    y = np.array(toxic, float)
    counts = np.zeros((2, _NUMBERS), np.int32)
    for own, label in zip(found, toxic):
        counts[label, own] += 1
    n = np.maximum([len(y) - y.sum(), y.sum()], 1)
    share = [(counts[k] + 0.5) / (n[k] + 1) for k in (0, 1)]
    strength = np.abs(np.log(share[1] / share[0])) * np.sqrt(counts[0] + counts[1]) * (counts[0] + counts[1] >= 3)
    terms = {t: word_features(t) for t in identity_terms}
    strongest = np.argsort(-strength, kind="stable")[:FEATURES]
    index = np.unique(np.concatenate([strongest[strength[strongest] > 0], *terms.values()]).astype(np.int64))
    place = np.full(_NUMBERS, -1, np.int32)
    place[index] = np.arange(len(index))
    known = [place[own[place[own] >= 0]] for own in found]
    rows, columns = np.repeat(np.arange(len(found)), [len(x) for x in known]), np.concatenate([np.empty(0, np.int32), *known])

    swaps, compared = [], 0  # (comparison, feature, change)
    order = list(terms)
    for own in found:
        for at, term in enumerate(order):
            if terms[term][0] in own:
                other = order[(at + 1 + compared % (len(order) - 1)) % len(order)]
                swaps += [(compared, place[f], -1.0) for f in terms[term]]
                swaps += [(compared, place[f], 1.0) for f in terms[other] if f in terms[term] or f not in own]
                compared += 1
    pair, feature, change = np.array(swaps, float).reshape(-1, 3).T
    pair, feature = pair.astype(np.int64), feature.astype(np.int64)

    w, offset = np.zeros(len(index)), float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    mean, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        z = np.clip(offset + np.bincount(rows, w[columns], len(y)), -30, 30)
        error = (1 / (1 + np.exp(-z)) - y) / max(len(y), 1)
        slope = np.bincount(columns, error[rows], len(w)) + L2 * w
        if compared:
            moved = np.bincount(pair, w[feature] * change, compared)
            slope += swap_penalty / compared * np.bincount(feature, moved[pair] * change, len(w))
        slope = np.append(slope, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, offset = w - move[:-1], offset - float(move[-1])
    return ToxicityModel({int(f): float(x) for f, x in zip(index, w) if abs(x) > 1e-3}, offset)


def train(labelled: DataFrame, **how) -> ToxicityModel:
    """Fits on about ``TRAINING_TEXTS`` rows of ``doc_id``, ``text`` and
    ``toxic`` (0 or 1; rows with another label are left out)."""
    labelled = labelled.where("toxic in (0, 1)")
    share = TRAINING_TEXTS / max(labelled.count(), 1)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            own = [text_features(t).tobytes() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.binary()), batch.column(1)], ["features", "toxic"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # In a fixed order, so that reruns give the same weights.
        rows = sorted((toxic, own) for batch in batches for own, toxic in zip(*(c.to_pylist() for c in batch.columns)))
        model = fit([np.frombuffer(own, np.int32) for _, own in rows], [toxic for toxic, _ in rows], **how)
        features, weights = [None, *model.weights], [model.offset, *model.weights.values()]
        yield pa.RecordBatch.from_arrays([pa.array(features, pa.int32()), pa.array(weights, pa.float64())], ["feature", "weight"])

    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    found = chosen.select("text", F.col("toxic").cast("int")).mapInArrow(extract, "features binary, toxic int")
    # The sample is bounded, so one task can fit; only the weights come back.
    weights = {r.feature: r.weight for r in found.repartition(1).mapInArrow(learn, "feature int, weight double").collect()}
    offset = weights.pop(None)
    return ToxicityModel(weights, offset)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, 0 to 1 (replaced if there is one already).

    Only ``text`` is looked at. A null or empty text gets the score of a text
    without known words. All rows and other columns come back as they are.
    """
    own = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in docs.columns if c.lower() != "score"]
    schema = docs.select(*names).schema.add("score", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = own.value.scorer()
        for batch in slices(batches):
            scores = [of(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    return docs.select(*names).mapInArrow(score, schema)
