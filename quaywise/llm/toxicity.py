"""Toxicity scores from subword embeddings.

Every word is the mean of the vectors of its character n-grams, a text the mean of its
different words, and a softmax over that
mean tells toxic texts from others. Vectors and softmax are trained together. A misspelt insult shares most n-grams with
the known spelling, so it scores alike without having been seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaywise.llm.shingles import byte_table, words_of
from quaywise.llm.tokens import word_encoder

BUCKETS = 1 << 17
SIZES = (3, 4, 5)
DIMENSIONS = 4
#: Texts of each class to learn from, at most. Bounds what the driver trains on; scoring covers all rows.
SAMPLE = 2500
#: Insults are few among a text's words, so means are enlarged before the softmax.
SCALE = 50.0
#: Neutral words added to every text, so that one odd word doesn't decide over a short one.
NEUTRAL = 5

_TABLE = byte_table(b"0123456789abcdefghijklmnopqrstuvwxyz'*@$#")
_GROUP_BYTES = 1 << 20


def subwords(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For some texts: the bucket of each n-gram, its word's number, and how many different words each text has.

    N-grams include the space before and after a word, so beginnings and endings differ from middles.
    """
    parts = [b" " + b" ".join(dict.fromkeys(words_of(t, _TABLE))) for t in texts]
    octets = np.frombuffer(b"".join(parts) + b" " * max(SIZES), np.uint8).astype(np.uint32)
    spaces = octets == 0x20
    begins = spaces[:-1] & ~spaces[1:]
    word = np.cumsum(begins) - 1  # of the byte after each place
    # Of two places with as many spaces up to them, none lies between.
    passed = np.cumsum(spaces)
    ends = np.cumsum([len(p) for p in parts])
    counted = np.concatenate([[0], np.cumsum(begins)])[ends]
    buckets, words = [], []
    mixed = octets.copy()
    for n in range(2, max(SIZES) + 1):
        mixed = mixed[:-1] * np.uint32(0x01000193) + octets[n - 1 :]
        if n in SIZES:
            at = np.flatnonzero((passed[n - 2 : len(mixed) + n - 2] == passed[: len(mixed)]) & ~spaces[1 : len(mixed) + 1])
            buckets.append((mixed[at] * np.uint32(0x9E3779B1) + np.uint32(n)) >> np.uint32(32 - 17))
            words.append(word[at])
    return np.concatenate(buckets), np.concatenate(words), np.diff(counted, prepend=0)


def grouped(texts: list[str]) -> Iterator[list[str]]:
    """The texts in groups of about a megabyte, which bounds the memory of their n-grams."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= _GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model, folded into one number for each n-gram bucket, as all its steps before the softmax are linear."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is toxic; a text without words gets the share of toxic ones among all."""
        out = []
        for group in grouped(texts):
            buckets, word, n_words = subwords(group)
            total = int(n_words.sum())
            means = np.bincount(word, self.weights[buckets], total) / np.maximum(np.bincount(word, minlength=total), 1)
            sums = np.diff(np.concatenate([[0.0], np.cumsum(means)])[np.cumsum([0, *n_words])])
            out.append(1 / (1 + np.exp(-np.clip(SCALE * sums / (n_words + NEUTRAL) + self.bias, -30, 30))))
        return np.concatenate(out) if out else np.zeros(0)


def features(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct buckets and their shares in the mean of its words."""
    for text in texts:
        buckets, word, n_words = subwords([text])
        found, place = np.unique(buckets, return_inverse=True)
        share = 1 / (np.bincount(word)[word] * (n_words[0] + NEUTRAL)) if len(word) else np.zeros(0)
        yield found.astype(np.int32), np.bincount(place, share, len(found)).astype(np.float32)


def train(rows: list[tuple[int, np.ndarray, np.ndarray]], prior: float, steps: int = 600, batch: int = 128, rate: float = 0.05, decay: float = 1.0, least: float = 0.003) -> ToxicityModel:
    """Fit vectors and softmax to (label, buckets, shares) by Adam over balanced batches; ``prior`` is the share of toxic texts.

    N-grams of fewer texts than the share ``least`` (three at least) would be learnt by heart; they keep a zero vector.
    """
    by_class = [[r for r in rows if r[0] == label] for label in (0, 1)]
    if not all(by_class):
        return ToxicityModel(np.zeros(BUCKETS), 30.0 if by_class[1] else -30.0)
    known = np.flatnonzero(np.bincount(np.concatenate([r[1] for r in rows]), minlength=BUCKETS) >= max(3, least * len(rows)))
    place = np.full(BUCKETS, len(known))
    place[known] = np.arange(len(known))
    rng = np.random.default_rng(17)
    params = [np.zeros((len(known) + 1, DIMENSIONS)), rng.normal(0, 1, (DIMENSIONS, 2))]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        some = [own[i] for own in by_class for i in rng.integers(0, len(own), batch // 2)]
        labels = np.array([r[0] for r in some])
        text = np.repeat(np.arange(len(some)), [len(r[1]) for r in some])
        at, shares = place[np.concatenate([r[1] for r in some])], SCALE * np.concatenate([r[2] for r in some])
        vectors, softmax = params
        means = np.stack([np.bincount(text, shares * vectors[at, k], len(some)) for k in range(DIMENSIONS)], axis=1)
        logits = means @ softmax
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(len(some)), labels] -= 1
        p /= len(some)
        back = p @ softmax.T
        to_vectors = np.stack([np.bincount(at, shares * back[text, k], len(known) + 1) for k in range(DIMENSIONS)], axis=1)
        to_vectors[-1] = 0
        pace = rate * (1 - (step - 1) / steps)
        for i, slope in enumerate((to_vectors, means.T @ p)):
            first[i] += 0.1 * (slope - first[i])
            second[i] += 0.01 * (slope**2 - second[i])
            params[i] = params[i] * (1 - decay * pace * (i == 0)) - pace * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    vectors, softmax = params
    weights = np.zeros(BUCKETS, np.float32)
    weights[known] = vectors[:-1] @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(weights, float(np.log(prior / (1 - prior))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Train on up to ``SAMPLE`` labelled texts of each class, those with the smallest hashes of their keys.

    Rows without a key, label or text teach nothing.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("key is not null and label in (0, 1)")
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    order = [F.xxhash64("key"), "key"]
    chosen = known.where("label = 0").orderBy(*order).limit(SAMPLE).unionByName(known.where("label = 1").orderBy(*order).limit(SAMPLE))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null").join(F.broadcast(chosen), "key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker that has encoded texts before still remembers their words.
        word_encoder.cache_clear()
        for batch in batches:
            found = [(b.tobytes(), s.tobytes()) for b, s in features(batch.column(1).to_pylist())]
            yield pa.record_batch([batch.column(0), pa.array([b for b, _ in found], pa.binary()), pa.array([s for _, s in found], pa.binary())], ["label", "buckets", "shares"])

    found = rows.select("label", "text").mapInArrow(run, "label int, buckets binary, shares binary").toLocalIterator()
    # Sorted, as the order in which rows arrive must not change the model.
    sample = sorted((r.label, bytes(r.buckets), bytes(r.shares)) for r in found)
    total = sum(counts.values())
    prior = (counts.get(1, 0) + 0.5) / (total + 1)
    return train([(y, np.frombuffer(b, np.int32), np.frombuffer(s, np.float32)) for y, b, s in sample], prior)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", to: str = "score") -> DataFrame:
    """Add ``to``, the probability that the text is toxic. Null counts as empty; a column already named ``to`` is replaced."""
    kept = [c for c in docs.columns if c != to]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker that has encoded texts before still remembers their words.
        word_encoder.cache_clear()
        for batch in batches:
            scores = model.scores([t or "" for t in batch.column("__text").to_pylist()])
            yield pa.record_batch([*batch.columns[:-1], pa.array(scores, pa.float64())], [*kept, to])

    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField(to, T.DoubleType())])
    return docs.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").alias("__text")).mapInArrow(run, schema)
