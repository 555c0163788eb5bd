"""Tagging toxic words with a linear-chain conditional random field.

Documents are labelled as a whole, so the words that make them toxic are found
first: those words and word beginnings that explain the most toxic documents
and hardly occur in others. A chain with the states clean and toxic is then
trained on the words around them. A document's score is its most toxic word's
marginal probability, from the forward and backward passes over all its words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mentorloom.llm.texts import shingles, text_slices
from mentorloom.plans.lineage import cut_lineage

#: Labelled documents that the field is fitted on, at most.
SAMPLE_ROWS = 20_000
#: Features that are weighed as signs of toxicity: the most frequent in toxic texts.
MOST_FEATURES = 100_000
#: A sign is in this many toxic texts, and this share of the texts that have it are toxic.
LEAST_TEXTS, LEAST_SHARE = 4, 0.8
#: Words to either side of a sign that the field is trained on.
REACH = 5

_WORD = re.compile(r"[^\W\d_]+")

FOUND = T.StructType([T.StructField("score", T.DoubleType()),
                      T.StructField("spans", T.ArrayType(T.ArrayType(T.IntegerType())))])


def features(word: str) -> list[str]:
    """The word itself and its beginnings of three to seven letters."""
    return ["=" + word, *("^" + word[:k] for k in range(3, min(len(word), 7) + 1))]


def _text_features(text: str | None) -> set[str]:
    return {f for w in set(_WORD.findall((text or "").lower())) for f in features(w)}


def _count(batches: Iterable[pa.RecordBatch], among: set[str] | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: Counter[str] = Counter()
        for text in batch.column(0).to_pylist():
            found = _text_features(text)
            seen.update(found if among is None else found & among)
        yield pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["feature", "n"])


def _signs(toxic: DataFrame, clean: DataFrame) -> set[str]:
    """The fewest features, roughly, that explain the toxic texts: again and again
    the one that is in the most texts not yet explained. Copies of one toxic text
    so add no signs of their own."""
    count = "feature string, n long"
    often = dict(toxic.mapInArrow(lambda b: _count(b, None), count).groupBy("feature").agg(F.sum("n").alias("n"))
                 .where(F.col("n") >= LEAST_TEXTS).orderBy(F.desc("n"), "feature").limit(MOST_FEATURES).collect())
    among = toxic.sparkSession.sparkContext.broadcast(set(often))
    also = dict(clean.mapInArrow(lambda b: _count(b, among.value), count).groupBy("feature").agg(F.sum("n")).collect())
    good = {f for f, n in often.items() if n >= LEAST_SHARE * (n + also.get(f, 0))}
    good_shared = toxic.sparkSession.sparkContext.broadcast(good)

    def present(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([sorted(_text_features(t) & good_shared.value) for t in
                                             batch.column(0).to_pylist()], pa.list_(pa.string()))], ["found"])

    left = [set(r[0]) for r in toxic.mapInArrow(present, "found array<string>").collect()]
    signs: set[str] = set()
    while True:
        counts = Counter(f for found in left for f in found)
        # A clean text with the sign weighs against four toxic ones.
        best = max(counts, key=lambda f: (counts[f] - 4 * also.get(f, 0), -len(f), f), default=None)
        if best is None or counts[best] - 4 * also.get(best, 0) < LEAST_TEXTS:
            return signs
        signs.add(best)
        left = [found for found in left if best not in found]


class ToxicField:
    """Weights of the field; words without a known feature all weigh ``bias``."""

    def __init__(self, names: list[str]):
        self.names = {f: i for i, f in enumerate(names)}
        self.weights = np.zeros(len(names))
        self.bias = 0.0
        self.moves = np.zeros((2, 2))
        self.words: dict[str, float | None] = {}

    def train(self, ids: np.ndarray, at: np.ndarray, states: np.ndarray, steps: int = 200, pull: float = 1e-4) -> None:
        """Gradient ascent on the likelihood of ``states`` (windows x places);
        feature ``ids[i]`` is present at flat place ``at[i]``."""
        n, length = states.shape
        vector = np.zeros(len(self.weights) + 5)
        speed, size = np.zeros_like(vector), np.zeros_like(vector)
        for step in range(1, steps + 1):
            weights, moves = vector[:-5], np.exp(vector[-4:].reshape(2, 2))
            toxic = (np.bincount(at, weights[ids], minlength=n * length) + vector[-5]).reshape(n, length)
            local = np.stack([np.ones_like(toxic), np.exp(toxic.clip(-30, 30))], axis=2)
            forward, backward = np.empty_like(local), np.ones_like(local)
            forward[:, 0] = local[:, 0]
            for i in range(1, length):
                forward[:, i] = forward[:, i - 1] @ moves * local[:, i]
                forward[:, i] /= forward[:, i].sum(axis=1, keepdims=True)
            for i in range(length - 2, -1, -1):
                backward[:, i] = (backward[:, i + 1] * local[:, i + 1]) @ moves.T
                backward[:, i] /= backward[:, i].sum(axis=1, keepdims=True)
            each = forward * backward
            miss = states - each[..., 1] / each.sum(axis=2)
            pairs = forward[:, :-1, :, None] * moves * (local * backward)[:, 1:, None, :]
            pairs = (pairs / pairs.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))
            real = np.bincount((2 * states[:, :-1] + states[:, 1:]).astype(int).ravel(), minlength=4)
            slope = np.concatenate([np.bincount(ids, miss.ravel()[at], minlength=len(weights)), [miss.sum()],
                                    real - pairs.ravel()]) / n - pull * vector
            speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
            vector += 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
        self.weights, self.bias, self.moves = vector[:-5], float(vector[-5]), vector[-4:].reshape(2, 2)
        self.finish()

    def finish(self) -> None:
        """Passing a run of words without features multiplies by powers of one
        matrix; after 64 of them, nothing is left of where the run began."""
        moves = np.exp(self.moves)
        self.runs, now = [], moves
        for _ in range(65):
            self.runs.append((now / now.sum()).tolist())
            now = now * np.exp([0.0, self.bias]) @ moves
            now = now / now.sum()

    def weight(self, word: str) -> float | None:
        """Log odds that the word's features add up to; None if it has none."""
        if word not in self.words:
            if len(self.words) > 300_000:
                self.words.clear()
            known = [self.names[f] for f in features(word) if f in self.names]
            self.words[word] = float(self.weights[known].sum()) + self.bias if known else None
        return self.words[word]

    def marginals(self, text: str) -> list[tuple[float, int, int]]:
        """(probability of toxic, start, end) of each word that has a known feature."""
        found = []
        words = _WORD.findall(text.lower())
        if all(self.weight(w) is None for w in set(words)):
            return []
        for i, m in enumerate(_WORD.finditer(text)):
            weight = self.weight(m[0].lower())
            if weight is not None:
                found.append((i, math.exp(min(weight, 30.0)), m.start(), m.end()))
        total = i + 1
        ahead, state, last = [], (0.5, 0.5), -1
        for i, odds, _, _ in found:
            run = self.runs[min(i - last - 1, 64)]
            a = state[0] * run[0][0] + state[1] * run[1][0]
            b = (state[0] * run[0][1] + state[1] * run[1][1]) * odds
            state, last = (a / (a + b), b / (a + b)), i
            ahead.append(state)
        out, state, last = [], (0.5, 0.5), total
        for (i, odds, start, end), (a, b) in zip(reversed(found), reversed(ahead), strict=True):
            run = self.runs[min(last - i - 1, 64)]
            c = run[0][0] * state[0] + run[0][1] * state[1]
            d = run[1][0] * state[0] + run[1][1] * state[1]
            out.append((b * d / (a * c + b * d), start, end))
            state, last = (c / (c + d * odds), d * odds / (c + d * odds)), i
        return out[::-1]


@F.arrow_udf(T.LongType())
def _least_shingle(texts: pa.Array) -> pa.Array:
    out = np.full(len(texts), 2**64 - 1, np.uint64)
    for first, part in text_slices(texts):
        hashes, row = shingles(part, 5)
        np.minimum.at(out, first + row, hashes)
    return pa.array(out.astype(np.int64))


def fit(labelled: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicField:
    """A field fitted on at most ``rows`` rows of (``text``, ``toxic``); rows without
    a label are left out. Without toxic texts it finds nothing toxic."""
    known = labelled.where("toxic is not null and text is not null").select("text", "toxic")
    # Near copies mostly share their least shingle, so of a group of copies few are left.
    sample = cut_lineage(known.orderBy(F.xxhash64("text"), "toxic").limit(rows).withColumn("copy", _least_shingle("text"))
                         .dropDuplicates(["copy", "toxic"]).drop("copy"))
    signs = _signs(sample.where("toxic = 1").select("text"), sample.where("toxic = 0").select("text"))
    shared = sample.sparkSession.sparkContext.broadcast(signs)

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Words around all signs and around all words that look like them."""
        near = {s[:4] for s in shared.value}
        for batch in batches:
            out = []
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words, last = _WORD.findall(text.lower()), -REACH - 1
                for i, word in enumerate(words):
                    if i > last + REACH and ("^" + word[:3] in near or "=" + word[:3] in near):
                        out.append([f"{int(bool(toxic and shared.value.intersection(features(w))))}{w}"
                                    for w in words[max(0, i - REACH):i + REACH + 1]])
                        last = i
            yield pa.record_batch([pa.array(out, pa.list_(pa.string()))], ["words"])

    rows_ = [r[0] for r in sample.mapInArrow(windows, "words array<string>").collect()]
    toxic_words = {w[1:] for r in rows_ for w in r if w[0] == "1"}
    field = ToxicField(sorted({f for w in toxic_words for f in features(w)} - {"=" + w for w in toxic_words} | signs))
    length = 2 * REACH + 1
    ids, at, states = [], [], np.zeros((max(len(rows_), 1), length))
    for r, words in enumerate(rows_):
        for i, word in enumerate(words):
            states[r, i] = word[0] == "1"
            for f in features(word[1:]):
                if f in field.names:
                    ids.append(field.names[f])
                    at.append(r * length + i)
    field.train(np.array(ids, np.int64), np.array(at, np.int64), states)
    return field


def toxicity(text: Column, field: ToxicField, spark) -> Column:
    """``score`` (0 to 1) of a text and the ``spans`` [start, end) of its toxic words,
    in characters. A text without any word like a toxic one, a null or empty text
    included, scores 0."""
    shared = spark.sparkContext.broadcast(field)

    @F.arrow_udf(FOUND)
    def judge(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts.to_pylist():
            found = shared.value.marginals(value or "")
            out.append({"score": max((p for p, _, _ in found), default=0.0),
                        "spans": [[a, b] for p, a, b in found if p >= 0.5]})
        return pa.array(out, pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.list_(pa.int32())))]))

    return judge(text)
