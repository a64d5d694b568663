"""Passages that occur more than once in the corpus, to the byte or to the word.

A text is a sequence of units, its bytes or its words. Every string of a given
number of units that also starts anywhere else is found, by prefix-free
parsing. Triggers, short strings whose rolling hash is divisible by one of
``one_in``, cut the texts into phrases; they depend on the units alone, so
repeated text is cut alike wherever it stands. The strings that start in one
phrase all cover the units around the trigger which ends it (its core).
In the suffix order of the corpus equal strings are neighbours, and that order
is made up of the order of phrase ends and the order of what follows them.
Only which neighbours are equal matters here, so hashes stand in for ranks,
and grouping for sorting:

* a core that occurs once rules out all strings of its phrase;
* if all phrases with a core, and what follows them, are equal, all of their
  strings are repeated;
* only where phrases with one core differ, at the edges of repeated passages,
  are the single strings compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.text_jobs import saved
from tablescope.llm.word_hashing import PrefixHash, text_bytes, text_chunks, word_bounds

LENGTH = 400
#: Documents are told apart by at most so many hash values in the filter before a join.
FILTER_VALUES = 1 << 20


@dataclass(frozen=True)
class Strings:
    """The strings to compare: ``length`` bytes or, with ``words``, ``length`` words."""

    length: int
    words: bool = False

    @property
    def trigger(self) -> int:
        """Units in a trigger."""
        return 2 if self.words else 16

    @property
    def one_in(self) -> tuple[int, ...]:
        """Triggers are rare; text that has none for long is cut by more frequent ones."""
        return (24, 6) if self.words else (128, 32, 8)

    @property
    def step(self) -> int:
        """Strings that start in one phrase at most so far apart are handled together."""
        return max(1, self.length * 3 // 8)

    def load(self, texts: pa.Array, hasher: PrefixHash) -> np.ndarray:
        """Gives the units of a slice from ``text_chunks`` to ``hasher`` and
        returns the offsets of its texts in them."""
        data, offsets = text_bytes(texts)
        hasher.load(data)
        if not self.words:
            return offsets
        starts, ends = word_bounds(data, offsets, ideographs=True)
        hasher.load_values(hasher.of(starts, ends))
        return np.searchsorted(starts, offsets)

    def in_bytes(self, data: bytes, spans: np.ndarray) -> np.ndarray:
        """``spans`` (start, end) of the text ``data``, from units to bytes."""
        if not self.words:
            return spans
        starts, ends = word_bounds(np.frombuffer(data, np.uint8), np.array([0, len(data)]), ideographs=True)
        return np.stack([starts[spans[:, 0]], ends[spans[:, 1] - 1]], axis=1)


def parse(texts: pa.Array, hasher: PrefixHash, strings: Strings) -> tuple[np.ndarray, ...]:
    """The phrases of ``texts`` as ranges of string starts: text, first and last
    start, hash of the core, and hash of the whole stretch that the strings
    cover. Long phrases are cut at multiples of ``strings.step`` before their
    trigger. Texts shorter than a string have no phrase, and a string without
    any trigger is one of its own."""
    length, most = strings.length, strings.step
    offsets = strings.load(texts, hasher)
    starts = np.flatnonzero(np.arange(offsets[-1]) + length <= np.repeat(offsets[1:], np.diff(offsets)))
    if not len(starts):
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    rolling = hasher.windows(strings.trigger)
    trigger = np.full(len(starts), -1)
    for one_in in reversed(strings.one_in):
        at = np.append(np.flatnonzero(rolling % np.uint64(one_in) == 0), 2**62)
        following = at[np.searchsorted(at, starts)]
        trigger = np.where(following - starts <= length - strings.trigger, following, trigger)
    found = trigger >= 0
    step = np.where(found, (trigger - starts) // most, 0)
    new = np.ones(len(starts), bool)
    new[1:] = (trigger[1:] != trigger[:-1]) | (step[1:] != step[:-1]) | (starts[1:] != starts[:-1] + 1) | ~found[1:]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    a, b, found = starts[first], starts[last], found[first]
    stretch = hasher.of(a, b + length)
    shared = np.where(found, trigger[first] - most * step[first], a)  # the last place where a string of the phrase can start
    core = np.where(found, hasher.of(shared, np.where(found, shared + length - most + 1, a)), stretch)
    text = np.searchsorted(offsets, a, "right") - 1
    return text, a - offsets[text], b - offsets[text], core, stretch


def phrases(docs: DataFrame, strings: Strings) -> DataFrame:
    """The phrases of all documents: doc_id, span (first start * 2**32 + last
    start), core, and the hash of the stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = PrefixHash()
        for batch in batches:
            for start, texts in text_chunks(batch.column(1)):
                text, a, b, core, stretch = parse(texts, hasher, strings)
                ids = batch.column(0).take(pa.array(text + start))
                yield pa.RecordBatch.from_arrays([ids, pa.array(a << 32 | b), pa.array(core.view(np.int64)), pa.array(stretch.view(np.int64))], ["doc_id", "span", "core", "stretch"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, span bigint, core bigint, stretch bigint")


def _split(docs: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` in two parts: all documents whose doc_id is in ``rows``, with few
    others, and the rest. Only the first part needs a join with ``rows``, so
    fewer texts are shuffled. Ids are told apart by a broadcast of at most
    ``FILTER_VALUES`` hash values."""
    value = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_VALUES))
    values = F.broadcast(rows.select(value.alias("_value")).distinct())
    valued = docs.withColumn("_value", value)
    return valued.join(values, "_value", "left_semi").drop("_value"), valued.join(values, "_value", "left_anti").drop("_value")


def _string_hashes(rows: DataFrame, strings: Strings) -> DataFrame:
    """doc_id, at and hash of each string that starts in the ``spans`` of ``rows``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = PrefixHash()
        for batch in batches:
            for start, texts in text_chunks(batch.column(1)):
                offsets = strings.load(texts, hasher)
                spans = batch.column(2).slice(start, len(texts))
                text = np.repeat(np.arange(len(texts)), spans.value_lengths().to_numpy())
                a, b = np.divmod(spans.flatten().to_numpy(), 2**32)
                counts = b - a + 1
                at = np.repeat(a - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                text = np.repeat(text, counts)
                hashes = hasher.of(offsets[text] + at, offsets[text] + at + strings.length)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text + start)), pa.array(at, pa.int32()), pa.array(hashes.view(np.int64))], ["doc_id", "at", "hash"])

    return rows.select("doc_id", "text", "spans").mapInArrow(run, "doc_id bigint, at int, hash bigint")


def repeated_spans(docs: DataFrame, strings: Strings) -> DataFrame:
    """For each document (unique doc_id) with repeated strings: doc_id and
    ``spans``, where they start: an array of first * 2**32 + last position."""
    found = phrases(docs, strings)
    cores = found.groupBy("core").agg(F.count("*").alias("n"), F.min("stretch").alias("lo"), F.max("stretch").alias("hi")).where("n > 1")
    equal = F.col("lo") == F.col("hi")
    shared = found.join(cores.select("core", equal.alias("whole")), "core")
    alone = lambda c: F.when(~F.col("whole"), F.col(c)).alias(c)
    shared = saved(shared.select("doc_id", "span", "whole", alone("core"), alone("stretch")), "shared-phrases")

    # Among phrases that differ, equal ones are repeated as a whole; one of each kind stands for them.
    mixed = shared.where("not whole")
    kinds = saved(mixed.groupBy("core", "stretch").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "span")).alias("one")), "phrase-kinds")
    equal_ones = mixed.join(kinds.where("n > 1"), ["core", "stretch"], "left_semi")
    compared = kinds.select("one.*").groupBy("doc_id").agg(F.collect_list("span").alias("spans"))  # a text's own phrases
    texts = saved(_split(docs.select("doc_id", "text"), kinds.select("one.doc_id"))[0].join(compared, "doc_id"), "compared-texts")
    hashes = _string_hashes(texts, strings)
    again = hashes.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    single = hashes.join(again, "hash").select("doc_id", (F.col("at").cast("bigint") * (2**32 + 1)).alias("span"))
    every = shared.where("whole").select("doc_id", "span").union(equal_ones.select("doc_id", "span")).union(single)
    return every.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))


def remove_repeated_passages(docs: DataFrame, as_text: bool = False, length: int = LENGTH, words: bool = False) -> DataFrame:
    """``docs`` with every byte taken out of ``text`` that a repeated string of
    ``length`` bytes covers, wherever else it starts, in the same text included.

    With ``words`` the strings are ``length`` whole words instead. Words are
    equal to the byte, the white space between them does not matter, and each
    character of a script without spaces counts as a word. The new text is binary, as a cut may fall inside a character; with
    ``as_text`` it is a string and such a character goes whole. Two columns follow: n_bytes, the length before, and spans, the removed runs as (start,
    end) pairs. All copies of a passage go. Strings are judged on the texts as
    given and never reach over two texts. ``docs`` needs unique integer doc_ids;
    a null text counts as empty.
    """
    strings = Strings(length, words)
    new = {"text", "n_bytes", "spans"}
    kept = [c for c in docs.columns if c.lower() not in new]
    types = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
    spans = saved(repeated_spans(docs, strings).withColumnRenamed("spans", "_spans"), "repeated-spans")
    rest = [f"_kept{i}" for i in range(len(kept))]  # a column may have any name
    named = docs.select("doc_id", "text", *[F.col(f"`{c}`").alias(r) for c, r in zip(kept, rest)])
    touched, untouched = _split(named, spans)
    none = F.lit(None).cast("array<bigint>").alias("_spans")
    rows = touched.join(spans, "doc_id", "left").select("text", "_spans", *rest).union(untouched.select("text", none, *rest))
    names = ["text", "n_bytes", "spans", *kept]

    def cut(text: str | None, pairs: list | None) -> tuple[bytes, int, list]:
        data = (text or "").encode()
        if not pairs:
            return data, len(data), []
        a, b = np.divmod(np.sort(np.array(pairs, np.int64)), 2**32)
        reach = np.maximum.accumulate(b + length)
        opens = np.append(True, a[1:] > reach[:-1])
        spans = np.stack([a[opens], reach[np.append(np.flatnonzero(opens)[1:] - 1, len(a) - 1)]], axis=1)
        spans = strings.in_bytes(data, spans).tolist()
        left = [data[i:j].decode("utf-8", "ignore").encode() if as_text else data[i:j] for i, j in zip([0, *[s[1] for s in spans]], [*[s[0] for s in spans], len(data)])]
        return b"".join(left), len(data), [{"start": i, "end": j} for i, j in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string() if as_text else pa.binary(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                done = zip(*[cut(t, r) for t, r in zip(part.column(0).to_pylist(), part.column(1).to_pylist())])
                yield pa.RecordBatch.from_arrays([*[pa.array(list(c), k) for c, k in zip(done, kinds)], *part.columns[2:]], names)

    return rows.mapInArrow(run, ", ".join([f"text {'string' if as_text else 'binary'}, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>", *types]))
