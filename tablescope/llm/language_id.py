"""Language identification by a convolutional network over bytes.

Texts are cut into windows of ``WINDOW`` bytes, the last one padded. In each
window every byte becomes a small vector, filters of several widths slide over
them, the strongest response of each filter goes to a softmax over the
languages, and a text's prediction is the mean over all of its windows. The
network is trained here, in numpy, on labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.llm.text_jobs import add_text_columns, fit_in_task, training_part
from tablescope.llm.word_hashing import text_bytes, text_chunks

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
DEPTH = 6
#: Labelled documents of each language to learn from, and windows of each document.
TRAINING_DOCUMENTS = 400
TRAINING_WINDOWS = 4
EPOCHS = 12

UNDETERMINED = "und"


def cut_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The windows of a slice of texts, padded with zeros, and the text of each.
    An empty text has one window of zeros."""
    data, offsets = text_bytes(texts)
    counts = np.maximum(1, -(-np.diff(offsets) // WINDOW))
    owner = np.repeat(np.arange(len(texts)), counts)
    start = offsets[owner] + WINDOW * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))
    at = start[:, None] + np.arange(WINDOW)
    padded = np.append(data, np.uint8(0))
    return np.where(at < offsets[owner + 1][:, None], padded[np.minimum(at, len(data))], 0), owner


@dataclass
class ByteConvNet:
    """Byte vectors, one filter matrix (narrow filters end in zeros), and the softmax layer."""

    languages: list[str]
    bytes: np.ndarray
    filters: np.ndarray
    shifts: np.ndarray
    out: np.ndarray
    out_shifts: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], seed: int = 0) -> ByteConvNet:
        r = np.random.default_rng(seed)
        n = FILTERS * len(WIDTHS)
        draw = lambda *shape: r.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        filters = draw(max(WIDTHS) * DEPTH, n) * cls.mask()
        return cls(languages, draw(256, DEPTH) * 16, filters, np.zeros(n, np.float32), draw(n, len(languages)), np.zeros(len(languages), np.float32))

    @staticmethod
    def mask() -> np.ndarray:
        """1 where a filter of a given width has a weight."""
        byte = np.repeat(np.arange(max(WIDTHS)), DEPTH)
        return (byte[:, None] < np.repeat(WIDTHS, FILTERS)[None, :]).astype(np.float32)

    def slide(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every filter's response at every position, and what it looked at."""
        vectors = self.bytes[windows]
        n = windows.shape[1] - max(WIDTHS) + 1
        seen = np.concatenate([vectors[:, i : i + n] for i in range(max(WIDTHS))], axis=2)
        return seen.reshape(-1, seen.shape[2]) @ self.filters, seen

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Each window's probability of each language."""
        parts = []
        for i in range(0, len(windows), 32):
            part = windows[i : i + 32]
            responses, _ = self.slide(part)
            parts.append(responses.reshape(len(part), -1, responses.shape[1]).max(axis=1))
        logits = np.maximum(np.concatenate(parts) + self.shifts, 0) @ self.out + self.out_shifts
        e = np.exp(logits - logits.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def fit(self, windows: np.ndarray, labels: np.ndarray, seed: int = 0) -> None:
        """Trains by Adam on batches of 64 windows."""
        weights = [self.bytes, self.filters, self.shifts, self.out, self.out_shifts]
        first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        r, mask = np.random.default_rng(seed), self.mask()
        for _ in range(EPOCHS):
            for at in np.array_split(r.permutation(len(windows)), max(1, len(windows) // 64)):
                batch, step = windows[at], step + 1
                responses, seen = self.slide(batch)
                responses = responses.reshape(len(at), -1, responses.shape[1])
                best = responses.argmax(axis=1)
                pooled = np.maximum(np.take_along_axis(responses, best[:, None], 1)[:, 0] + self.shifts, 0)
                logits = pooled @ self.out + self.out_shifts
                error = np.exp(logits - logits.max(axis=1, keepdims=True))
                error /= error.sum(axis=1, keepdims=True)
                error[np.arange(len(at)), labels[at]] -= 1
                error /= len(at)
                back = (error @ self.out.T) * (pooled > 0)
                looked = seen[np.arange(len(at))[:, None], best]  # window, filter, what it looked at
                to_filters = np.einsum("wfs,wf->sf", looked, back) * mask
                to_seen = (back[:, :, None] * self.filters.T[None]).reshape(-1, max(WIDTHS), DEPTH)
                to_bytes = np.zeros_like(self.bytes)
                rows = batch[np.arange(len(at))[:, None, None], best[:, :, None] + np.arange(max(WIDTHS))]
                np.add.at(to_bytes, rows.reshape(-1), to_seen.reshape(-1, DEPTH))
                for w, g, m, v in zip(weights, [to_bytes, to_filters, back.sum(0), pooled.T @ error, error.sum(0)], first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def train_language_model(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> ByteConvNet | None:
    """A network for the languages that ``docs.lang`` names, or None without any.

    It learns from at most ``most`` documents of each language, those with the
    smallest hash of their id outside the held-out fifth, and from at most
    ``TRAINING_WINDOWS`` windows of each, spread over its whole text.
    """
    labelled = docs.where(F.col("lang").isNotNull() & training_part()).select("doc_id", "lang")
    # Only ids with a low hash are ranked, about twice as many as needed, so that few rows meet in a language's task.
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("_size"))
    place = (F.xxhash64("doc_id").cast("double") + 2.0**63) / 2.0**64
    low = labelled.join(F.broadcast(sizes), "lang").where(place * F.col("_size") <= 2 * most + 100)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = low.select("doc_id", "lang").withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= most)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def fit(table: pa.Table) -> dict:
        table = table.sort_by([("doc_id", "ascending"), ("lang", "ascending")])
        languages = sorted(set(table["lang"].to_pylist()))
        labels = np.searchsorted(languages, table["lang"].to_pylist())
        windows, owners = [], []
        for first, part in text_chunks(table["text"]):
            found, owner = cut_windows(part)
            starts = np.searchsorted(owner, np.arange(len(part) + 1))
            for a, b in zip(starts, starts[1:]):
                at = np.unique(np.linspace(a, b - 1, TRAINING_WINDOWS).astype(int))
                windows.append(found[at])
                owners.append(first + owner[at])
        net = ByteConvNet.untrained(languages)
        net.fit(np.concatenate(windows), labels[np.concatenate(owners)])
        return vars(net)

    fitted = fit_in_task(texts, fit)
    return ByteConvNet(**fitted) if fitted else None


def identify_language(docs: DataFrame, model: ByteConvNet | None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the predicted language of each
    whole text and its probability. A null text, one without any letter, and
    every text when there is no model get ``und`` with score 0."""

    def start():
        def run(texts: pa.Array) -> list[pa.Array]:
            if model is None:
                return [pa.array([UNDETERMINED] * len(texts)), pa.array(np.zeros(len(texts)))]
            windows, owner = cut_windows(texts)
            p = model.probabilities(windows)
            counts = np.bincount(owner, minlength=len(texts))
            mean = np.stack([np.bincount(owner, p[:, i], len(texts)) / counts for i in range(p.shape[1])], axis=1)
            return [pa.array([model.languages[i] for i in mean.argmax(axis=1)]), pa.array(np.minimum(mean.max(axis=1), 1.0))]

        return run

    lettered = docs.withColumn("_lettered", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    kept = docs.columns if keep is None else keep
    found = add_text_columns(lettered, start, {"lang_pred": "string", "score": "double"}, keep=[*kept, "_lettered"])
    return found.withColumns({
        "lang_pred": F.when(F.col("_lettered"), F.col("lang_pred")).otherwise(UNDETERMINED),
        "score": F.when(F.col("_lettered"), F.col("score")).otherwise(0.0),
    }).drop("_lettered")
