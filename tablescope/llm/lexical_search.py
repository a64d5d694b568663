"""Ranked lexical search: for each item the documents that share its terms best.

A document is a sparse vector: for every term a whole number that grows with
the term's share of the document. An item's score for it is the inner product
with the item's term weights. The highest inner products are found with ball
trees: a ball has a centre and a radius around it that holds all of its
documents, so no document in it can score more than ``item . centre + |item| *
radius``. Few terms of a ball are an item's, so the ball's reach along each term
bounds most scores more closely; the lower bound of the two counts. An item
opens the most promising ball first and stops once no ball left can reach its
results. Bounds are rounded up and documents scored in whole numbers, so the
results are those of a search through every document.

Each task holds trees over a bounded number of documents and returns its best
documents for each item; the best of these are the result.
"""

from __future__ import annotations

import heapq
import math
import string
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.llm.text_jobs import add_text_columns, saved
from tablescope.llm.word_hashing import text_bytes

#: A term is a run of ASCII letters, digits and characters beyond ASCII.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Items are searched for in blocks with about so many terms.
BLOCK_TERMS = 200_000
#: Documents, and their terms, in one tree.
TREE_DOCUMENTS, TREE_ENTRIES = 20_000, 4_000_000
LEAF_DOCUMENTS = 8

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> list[pa.Array]:
    """For each text the number of its terms and, for those in ``vocabulary``,
    their places in it and how often they occur."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    inside = _IN_TERM[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = inside[1:] != inside[:-1]
    cut[offsets] = True
    bounds = np.flatnonzero(cut)
    starts = bounds[:-1]  # of terms and of the gaps between them, which are in no vocabulary
    runs = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    owner = np.searchsorted(offsets, starts, "right") - 1
    totals = np.bincount(owner[inside[starts]], minlength=len(texts))
    places = pc.fill_null(pc.index_in(runs, value_set=vocabulary), -1).to_numpy()
    known = places >= 0
    pairs, counts = np.unique(owner[known] * len(vocabulary) + places[known], return_counts=True)
    ends = pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) * len(vocabulary)), pa.int32())
    terms = pa.array(pairs % max(1, len(vocabulary)), pa.int32())
    return [pa.array(totals), pa.ListArray.from_arrays(ends, terms), pa.ListArray.from_arrays(ends, pa.array(counts))]


class BallTree:
    """Balls within balls over sparse vectors: vector i has the ``values`` of
    ``terms`` from ``ends[i]`` to ``ends[i + 1]``, at least one."""

    def __init__(self, ends: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int):
        self.lengths = np.add.reduceat(values.astype(float) ** 2, ends[:-1])
        self.inside: list[tuple] = []  # two balls, or None and the range of a leaf
        self.radii: list[float] = []
        self.order: list[np.ndarray] = []
        self.weights = np.zeros(width, np.int64)  # of the item that is searched for
        self._done, self._parts = 0, []
        self._grow(np.arange(len(ends) - 1), ends, terms, values)
        self.rows = np.concatenate(self.order)
        at, counts = self._entries(self.rows, ends)
        self.terms, self.values = terms[at], values[at]
        self.ends = np.concatenate([[0], np.cumsum(counts)])
        # The balls' centres and reach, term by term: an item needs those along its own terms only.
        along, ball, centre, reach = (np.concatenate(c) for c in zip(*self._parts))
        del self._parts
        by_term = np.argsort(along, kind="stable")
        self.ball, self.centre, self.reach = ball[by_term], centre[by_term], reach[by_term]
        self.starts = np.searchsorted(along[by_term], np.arange(width + 1))

    @staticmethod
    def _entries(rows: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the entries of ``rows`` lie, and how many each has."""
        counts = ends[rows + 1] - ends[rows]
        until = np.cumsum(counts)
        return np.arange(until[-1]) + np.repeat(ends[rows] - until + counts, counts), counts

    def _grow(self, rows: np.ndarray, ends: np.ndarray, terms: np.ndarray, values: np.ndarray) -> int:
        """Adds the ball around ``rows`` and all balls inside, and returns its number."""
        at, counts = self._entries(rows, ends)
        t, v = terms[at], values[at].astype(float)
        firsts = np.cumsum(counts) - counts
        squares = self.lengths[rows]

        def distances(point: np.ndarray) -> np.ndarray:
            return squares - 2 * np.add.reduceat(v * point[t], firsts) + point @ point

        def vector(i: int) -> np.ndarray:
            point = np.zeros(len(self.weights))
            point[t[firsts[i] : firsts[i] + counts[i]]] = v[firsts[i] : firsts[i] + counts[i]]
            return point

        centre = np.bincount(t, v, len(self.weights)) / len(rows)
        far = distances(centre)
        # Sums of rounded numbers: the slack is far above their error.
        self.radii.append(math.sqrt(max(far.max(), 0) + 1e-9 * (squares.max() + centre @ centre)))
        reach = np.zeros(len(self.weights), np.int32)
        np.maximum.at(reach, t, values[at].astype(np.int32))
        held, ball = np.flatnonzero(reach).astype(np.int32), len(self.inside)
        self._parts.append((held, np.full(len(held), ball, np.int32), centre[held].astype(np.float32), reach[held]))
        self.inside.append(())
        if len(rows) <= LEAF_DOCUMENTS:
            self.order.append(rows)
            self.inside[ball] = (None, self._done, self._done + len(rows))
            self._done += len(rows)
        else:
            one = distances(vector(int(far.argmax())))
            other = distances(vector(int(one.argmax())))
            nearer = np.argsort(one - other, kind="stable")
            half = len(rows) // 2
            self.inside[ball] = tuple(self._grow(rows[part], ends, terms, values) for part in (nearer[:half], nearer[half:]))
        return ball

    def _bounds(self, terms: np.ndarray, weights: np.ndarray) -> list[float]:
        """What a document in each ball can score at most, rounded up."""
        at, counts = self._entries(terms, self.starts)
        ball, weight = self.ball[at], np.repeat(weights.astype(float), counts)
        centres = np.bincount(ball, weight * self.centre[at], len(self.radii))
        around = (centres + math.sqrt(float((weights.astype(float) ** 2).sum())) * np.array(self.radii)) * (1 + 1e-5) + 1
        return np.minimum(around, np.bincount(ball, weight * self.reach[at], len(self.radii))).tolist()

    def search(self, terms: np.ndarray, weights: np.ndarray, best: "Best") -> int:
        """Adds to ``best`` the vectors with the highest inner products with the
        item that has ``weights`` at ``terms``; returns how many were scored."""
        bounds, scored = self._bounds(terms, weights), 0
        self.weights[terms] = weights
        waiting = [(-bounds[0], 0)]
        while waiting and -waiting[0][0] >= best.least:
            inside = self.inside[heapq.heappop(waiting)[1]]
            if inside[0] is not None:
                for ball in inside:
                    if bounds[ball] >= best.least:
                        heapq.heappush(waiting, (-bounds[ball], ball))
                continue
            _, a, b = inside
            ends = self.ends[a : b + 1]
            entries = slice(ends[0], ends[-1])
            best.add(np.add.reduceat(self.weights[self.terms[entries]] * self.values[entries], ends[:-1] - ends[0]), self.rows[a:b])
            scored += b - a
        self.weights[terms] = 0
        return scored


class Best:
    """An item's highest scores so far and their documents, equal scores by ascending id."""

    def __init__(self, most: int):
        self.most, self.least = most, 1
        self.scores = self.ids = np.zeros(0, np.int64)
        self.names: np.ndarray = self.ids  # doc_ids of the tree that is searched

    def add(self, scores: np.ndarray, rows: np.ndarray) -> None:
        good = scores >= self.least
        if not good.any():
            return
        scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, self.names[rows[good]])
        first = np.lexsort((ids, -scores))[: self.most]
        self.scores, self.ids = scores[first], ids[first]
        if len(first) == self.most:
            self.least = int(self.scores[-1])


def _blocks(items: DataFrame) -> Iterator[dict]:
    """Items with their distinct terms, in blocks."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    terms = F.explode(F.regexp_extract_all(lower, F.lit(TERM_PATTERN), F.lit(0))).alias("term")
    pairs = items.select("item_id", terms).distinct().orderBy("item_id").toLocalIterator()
    block, held = {}, 0
    for item, rows in groupby(pairs, key=lambda r: r.item_id):
        block[item] = [r.term for r in rows]
        held += len(block[item])
        if held >= BLOCK_TERMS:
            yield block
            block, held = {}, 0
    if block:
        yield block


def search_documents(docs: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """The ``most`` best documents for each item: item_id, rank (from 1), doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text. Terms compare
    with A-Z as a-z. A rare term weighs more, and a term's part of a score
    grows with its occurrences, the less the longer the document is. Documents
    that share no term with an item, null and empty texts among them, are not
    in its results; an item without results has no row. Equal scores are ranked
    by doc_id. Rows of ``items`` with one item_id, null included, are one item
    with the terms of all. Each row of ``docs`` is a document of its own; one
    without a doc_id counts in the statistics and is not returned.
    """
    parts = [_search_block(docs, block, items.schema["item_id"].dataType, most) for block in _blocks(items)]
    kind = items.schema["item_id"].dataType.simpleString()
    found = docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    for part in parts:
        found = found.union(part)
    return found


def _search_block(docs: DataFrame, block: dict, id_type, most: int) -> DataFrame:
    words = sorted({t.encode() for terms in block.values() for t in terms})
    place = {t: i for i, t in enumerate(words)}
    vocabulary = pa.array(words, pa.large_binary())
    fields = {"n_terms": "bigint", "terms": "array<int>", "counts": "array<bigint>"}
    ids = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    vectors = saved(add_text_columns(ids, lambda: lambda texts: count_terms(texts, vocabulary), fields, keep=["doc_id"]), "term-vectors")

    rows, n, total = vectors.agg(F.count("*"), F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    holding = {r.term: r.n for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect()}
    rarity = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(words))], np.int64)
    wanted = [np.array([place[t.encode()] for t in terms]) for terms in block.values()]

    def values(batch: pa.RecordBatch) -> np.ndarray:
        lengths, counts = batch.column(1).to_numpy(), batch.column(3).flatten().to_numpy()
        m = 100 - 50 + (50 * lengths * n) // total
        return (1_000_000_000 * counts) // (1000 * counts + 20 * np.repeat(m, pc.list_value_length(batch.column(3)).to_numpy()))

    def search(batches: list[pa.RecordBatch], best: list[Best]) -> None:
        ends = np.concatenate([[0], np.cumsum(np.concatenate([pc.list_value_length(b.column(2)).to_numpy() for b in batches]))])
        tree = BallTree(ends, np.concatenate([b.column(2).flatten().to_numpy() for b in batches]), np.concatenate([values(b) for b in batches]), len(words))
        names = np.concatenate([b.column(0).to_numpy() for b in batches])
        for own, terms in zip(best, wanted):
            own.names = names
            tree.search(terms, rarity[terms], own)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, held, size, entries = [Best(most) for _ in wanted], [], 0, 0
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                held.append(part)
                size, entries = size + len(part), entries + len(part.column(2).flatten())
                if size >= TREE_DOCUMENTS or entries >= TREE_ENTRIES:
                    search(held, best)
                    held, size, entries = [], 0, 0
        if held:
            search(held, best)
        found = [np.repeat(np.arange(len(best)), [len(b.ids) for b in best])] + [np.concatenate([getattr(b, c) for b in best]) for c in ("ids", "scores")]
        yield pa.RecordBatch.from_arrays([pa.array(f, pa.int64()) for f in found], ["item", "doc_id", "score"])

    matching = vectors.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0))
    found = matching.coalesce(max(1, -(-rows // TREE_DOCUMENTS))).mapInArrow(run, "item bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    names = docs.sparkSession.createDataFrame([(i, item) for i, item in enumerate(block)], f"item bigint, item_id {id_type.simpleString()}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
