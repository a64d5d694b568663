"""Benchmark items found inside documents.

An item counts as contained when at least ``threshold`` of its distinct word
shingles occur in the document. The search is a MinHash containment search
over items partitioned by size: an item's signature is its k smallest shingle
hashes, and k depends only on the size class of the item, one more than the
number of shingles that a contained item of that class may lack. So at least
one signature hash of every contained item occurs in the document, however
long the document is, and no contained item is missed. Each candidate is then
checked against all of the item's shingles.

An item of fewer words than a shingle is looked up as a whole among the
documents' word sequences of the same length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.text_jobs import add_text_columns, saved
from tablescope.llm.word_hashing import SHINGLE_WORDS, WordHasher, shingle_hashes

THRESHOLD = 0.75
#: Item shingles sent to the tasks at once (8 bytes each); more items take more passes over the documents.
BLOCK_SHINGLES = 2_000_000


def find_contained_items(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = THRESHOLD,
    into: str = "items",
    keep: list[str] | None = None,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """``docs`` with a column ``into``: the benchmark items that each text contains.

    ``docs`` needs a column text, ``items`` the columns item_id and text. Each
    element has item_id, n_shared (the item's distinct shingles that occur in
    the text) and n_shingles (all of them). No row is added or dropped; a null
    or empty text contains nothing, an item without words is contained
    nowhere, and an item of fewer than five words wherever the same words
    follow each other; it counts as one shingle. Items may repeat; each row of ``items`` is reported.
    """
    item_type = items.schema["item_id"].dataType.simpleString()
    shingled = saved(add_text_columns(items, _item_shingles, {"shingles": "array<bigint>", "n_words": "bigint"}, keep=["item_id"]), "items")
    total = shingled.agg(F.sum(F.size("shingles"))).first()[0] or 0
    blocks = max(1, -(-total // block_shingles))
    found_type = f"array<struct<item_id: {item_type}, n_shared: int, n_shingles: int>>"
    parts = [f"{into}_{i}" for i in range(blocks)]
    for i, part in enumerate(parts):
        rows = shingled.where((F.size("shingles") > 0) & (F.pmod(F.xxhash64("shingles"), F.lit(blocks)) == i)).toArrow()
        search = _Search(rows, threshold)
        kept = None if keep is None else list(dict.fromkeys([*keep, *parts[:i], *(["text"] if i + 1 < blocks else [])]))
        docs = add_text_columns(docs, search.start, {part: found_type}, keep=kept)
    wanted = [c for c in (docs.columns if keep is None else keep) if c not in parts and c.lower() != into.lower()]
    return docs.select(*[F.col(f"`{c}`") for c in wanted], F.concat(*parts).alias(into))


def _item_shingles():
    hasher = WordHasher()

    def run(texts: pa.Array) -> list[pa.Array]:
        words, bounds = hasher.words(texts)
        shingles, offsets = shingle_hashes(words, bounds)
        return [pa.array([np.unique(shingles[a:b]).view(np.int64) for a, b in zip(offsets, offsets[1:])], pa.list_(pa.int64())), pa.array(np.diff(bounds))]

    return run


def _meetings(values: np.ndarray, owners: np.ndarray, hashes: np.ndarray, texts: np.ndarray) -> set[tuple[int, int]]:
    """Pairs of a text and an item that have a hash in common; ``values`` are the
    items' hashes, ascending, and ``texts`` has the text of each of ``hashes``."""
    first, last = (np.searchsorted(values, hashes, side) for side in ("left", "right"))
    met = last > first
    return {(d, i) for d, a, b in zip(texts[met], first[met], last[met]) for i in owners[a:b]}


class _Search:
    """The signatures and shingles of one block of items."""

    def __init__(self, items: pa.Table, threshold: float):
        self.ids = items["item_id"].combine_chunks()
        self.shingles = [np.array(x, np.int64).view(np.uint64) for x in items["shingles"].to_pylist()]
        self.threshold = threshold
        sizes = items["n_words"].to_numpy()
        self.short = {}  # by number of words: hashes of whole items, ascending, and their items
        for size in range(1, SHINGLE_WORDS):
            if len(own := np.flatnonzero(sizes == size)):
                values = np.array([self.shingles[i][0] for i in own], np.uint64)
                order = np.argsort(values, kind="stable")
                self.short[size] = values[order], own[order]
        signatures = []
        for own, size in zip(self.shingles, sizes):
            if size < SHINGLE_WORDS:
                signatures.append(own[:0])
                continue
            largest = (1 << len(own).bit_length()) - 1  # of the item's size class
            signatures.append(np.sort(own)[: int((1 - threshold) * largest + 1e-9) + 1])
        values = np.concatenate([np.zeros(0, np.uint64), *signatures])
        owners = np.repeat(np.arange(len(signatures)), [len(s) for s in signatures])
        order = np.argsort(values, kind="stable")
        self.values, self.owners = values[order], owners[order]
        self.maybe = np.zeros(1 << 22, bool)  # by the first 22 bits of a signature hash
        self.maybe[self.values >> np.uint64(42)] = True

    def start(self):
        hasher = WordHasher()

        def run(texts: pa.Array) -> list[pa.Array]:
            words, bounds = hasher.words(texts)
            shingles, offsets = shingle_hashes(words, bounds)
            at = np.flatnonzero(self.maybe[shingles >> np.uint64(42)])
            pairs = _meetings(self.values, self.owners, shingles[at], np.searchsorted(offsets, at, "right") - 1)
            whole = set()
            for size, (values, owners) in self.short.items():
                sequences, ends = shingle_hashes(words, bounds, size)
                whole |= _meetings(values, owners, sequences, np.repeat(np.arange(len(texts)), np.diff(ends)))
            found = [[] for _ in range(len(texts))]
            for d, i in sorted(pairs | whole):
                own = self.shingles[i]
                shared = 1 if (d, i) in whole else int(np.isin(own, shingles[offsets[d] : offsets[d + 1]]).sum())
                if shared >= self.threshold * len(own) - 1e-9:
                    found[d].append({"item_id": self.ids[i].as_py(), "n_shared": shared, "n_shingles": len(own)})
            kind = pa.struct([("item_id", self.ids.type), ("n_shared", pa.int32()), ("n_shingles", pa.int32())])
            return [pa.array(found, pa.list_(kind))]

        return run
