"""Toxicity scores from a linear model over hashed word n-grams.

The model is a logistic regression trained with FTRL-proximal: every
coordinate has a learning rate of its own, and the L1 term keeps the weights
of all but the telling features at exactly zero, so the fitted model is a few
thousand numbers that every task can hold. Features are the distinct words,
word pairs, word triples and skip-grams (two words with one or two between
them) of the whole text, hashed to ``2**FEATURE_BITS`` coordinates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.text_jobs import add_text_columns, fit_in_task, training_part
from tablescope.llm.word_hashing import WordHasher, mix, text_chunks

FEATURE_BITS = 20
#: Labelled documents to learn from; those with the smallest hash of their id are taken.
TRAINING_DOCUMENTS = 20_000
EPOCHS = 4
ALPHA, BETA, L1 = 2.0, 1.0, 6.0

#: Features by the distances of their further words from the first.
_SHAPES = [(), (1,), (1, 2), (2,), (3,)]


@dataclass
class LinearModel:
    """Non-zero weights by coordinate, and the weight of the constant feature."""

    coordinates: np.ndarray
    weights: np.ndarray
    bias: float


def features(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates of all features of the texts whose words lie between
    ``offsets``, and the text of each, repeats included."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    found, owners = [], []
    for k, shape in enumerate(_SHAPES):
        n = max(0, len(words) - max(shape, default=0))
        h = words[:n] + np.uint64(k)
        for i in shape:
            h = mix(h * np.uint64(31)) + words[i : i + n]
        inside = owner[:n] == owner[len(words) - n :]
        found.append((h >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)[inside])
        owners.append(owner[:n][inside])
    return np.concatenate(found), np.concatenate(owners)


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray) -> LinearModel:
    """Fits the model to the feature sets ``rows``, one row at a time."""
    z, n = np.zeros(2**FEATURE_BITS + 1), np.zeros(2**FEATURE_BITS + 1)
    bias = 2**FEATURE_BITS

    def weights(at: np.ndarray) -> np.ndarray:
        l1 = np.where(at == bias, 0, L1)
        zs = z[at]
        return np.where(np.abs(zs) <= l1, 0, -(zs - np.sign(zs) * l1) / (BETA + np.sqrt(n[at])) * ALPHA)

    for _ in range(EPOCHS):
        for own, label in zip(rows, labels):
            at = np.append(own, bias)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += gradient**2
    w = weights(np.arange(2**FEATURE_BITS + 1))
    at = np.flatnonzero(w[:-1])
    return LinearModel(at, w[at], float(w[-1]))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LinearModel:
    """Learns from the texts of ``docs`` that ``labels.toxic`` marks 0 or 1.

    Only documents outside the held-out fifth are used, at most ``most`` of
    them. Rows without a label, and labels of unknown documents, are passed
    over; of repeated labels for one document the larger counts. Without any
    usable label every score is 0.5.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & training_part()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``most`` ids

    def take(batch: pa.RecordBatch) -> tuple[list, list, list[np.ndarray]]:
        """Ids, labels and 32-bit feature sets; the texts are let go."""
        hasher, rows = WordHasher(), []
        for _, part in text_chunks(batch.column(1)):
            at, owner = features(*hasher.words(part))
            pairs = np.sort(owner << FEATURE_BITS | at)
            pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)]]
            ends = np.searchsorted(pairs >> FEATURE_BITS, np.arange(len(part) + 1))
            rows += [(pairs[a:b] & (2**FEATURE_BITS - 1)).astype(np.int32) for a, b in zip(ends, ends[1:])]
        return batch.column(0).to_pylist(), batch.column(2).to_pylist(), rows

    def fit(taken: list) -> dict:
        ids, labels, rows = ([x for part in taken for x in part[i]] for i in range(3))
        by_id = np.argsort(np.array(ids), kind="stable")
        order = by_id[np.random.default_rng(0).permutation(len(rows))]
        return vars(fit_ftrl([rows[i] for i in order], np.array(labels)[order]))

    fitted = fit_in_task(texts.select("doc_id", "text", "toxic"), fit, take)
    return LinearModel(**fitted) if fitted else LinearModel(np.zeros(0, np.int64), np.zeros(0), 0.0)


def score_toxicity(docs: DataFrame, model: LinearModel, into: str = "toxicity", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with each text's probability of being toxic. A null or empty
    text gets the probability of a text without features."""

    def start():
        hasher = WordHasher()
        table = np.zeros(2**FEATURE_BITS)
        table[model.coordinates] = model.weights

        def run(texts: pa.Array) -> list[pa.Array]:
            at, owner = features(*hasher.words(texts))
            telling = table[at] != 0
            pairs = np.unique(owner[telling] << FEATURE_BITS | at[telling])
            sums = np.bincount(pairs >> FEATURE_BITS, table[pairs & (2**FEATURE_BITS - 1)], len(texts))
            return [pa.array(1 / (1 + np.exp(-np.clip(sums + model.bias, -700, 700))))]

        return run

    return add_text_columns(docs, start, {into: "double"}, keep=keep)
