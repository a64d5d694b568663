"""Jaccard join of documents on their word shingles, by vertical partitioning.

All shingles stand in one global order: rare ones by their hash, then frequent
ones from the least frequent on. Texts whose sets have a Jaccard similarity of
at least ``PERCENT`` share a shingle among the first quarter of each set, so
only pairs that meet there are looked at. The order is cut into fragments;
each pair's overlap is counted in every fragment on its own and then summed.

Texts with equal sets are one class and only their first document is joined.
The join runs twice. First each shingle's documents are compared with one of
them, the one that has the fewest rarer shingles. In a large group of near
copies that links nearly all, without pairs between them. Then only those
pairs are compared that the links found so far do not connect, and of which the smaller
set has the shingle early in its order. Pages that share a long footer have it late, so
they form no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.llm.components import connected_components
from tablescope.llm.text_jobs import add_text_columns, saved
from tablescope.llm.word_hashing import WordHasher, text_chunks

PERCENT = 75
#: A shingle is frequent when at least one in so many documents has it. So the
#: table of frequent shingles has at most this many times the mean set size.
FREQUENT_ONE_IN = 2_000
FRAGMENTS = 4
_COUNTED_AT_ONCE = 4_000_000


def frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the frequent shingles, ascending, and how often they were
    counted. A shingle that is frequent overall is frequent in some part of the
    documents, so each task counts its documents and reports only such ones."""
    total = docs.count()

    def report(shingles: list[np.ndarray], texts: int) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(shingles), return_counts=True)
        often = counts >= max(4, texts / FREQUENT_ONE_IN)
        return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size, n = WordHasher(), [], 0, 0
        for batch in batches:
            for _, texts in text_chunks(batch.column(0)):
                shingles, offsets = hasher.shingles(texts)
                held += [np.unique(shingles[a:b]) for a, b in zip(offsets, offsets[1:])]
                size, n = size + len(shingles), n + len(texts)
                if size >= _COUNTED_AT_ONCE:
                    yield report(held, n)
                    held, size, n = [], 0, 0
        if held:
            yield report(held, n)

    counted = docs.select(F.col("text").cast("string")).mapInArrow(run, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    table = counted.where(F.col("n") >= total / FREQUENT_ONE_IN).toArrow().sort_by("shingle")
    hashes, counts = table["shingle"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(hashes)
    return hashes[order], counts[order]


def shingle_sets(docs: DataFrame) -> DataFrame:
    """For each document: n_shingles, a 128-bit digest of its shingle set, the
    set's ``first`` shingles in the global order, and ``parity``: for each of
    about n_shingles buckets, whether it holds an odd number of shingles."""
    frequent, counts = frequent_shingles(docs)

    def start():
        hasher = WordHasher()

        def describe(own: np.ndarray) -> tuple:
            n = len(own)
            if not n:
                return 0, 0, 0, [], []
            size = max(64, 1 << (n - 1).bit_length())
            parity = np.packbits((np.bincount((own & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1).astype(np.uint8), bitorder="little").view(np.int64)
            at = np.minimum(np.searchsorted(frequent, own), max(0, len(frequent) - 1))
            often = frequent[at] == own if len(frequent) else np.zeros(n, bool)
            ordered = np.concatenate([own[~often], own[often][np.argsort(counts[at[often]], kind="stable")]]) if often.any() else own
            first = ordered[: n - -(-n * PERCENT // 100) + 1]
            squares = own * own ^ (own >> np.uint64(32))
            return n, int(own.sum(dtype=np.uint64).view(np.int64)), int(squares.sum(dtype=np.uint64).view(np.int64)), first.view(np.int64), parity

        def run(texts: pa.Array) -> list[pa.Array]:
            shingles, offsets = hasher.shingles(texts)
            rows = zip(*[describe(np.unique(shingles[a:b])) for a, b in zip(offsets, offsets[1:])])
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            return [pa.array(list(column), kind) for column, kind in zip(rows, kinds)]

        return run

    fields = {"n_shingles": "bigint", "digest": "bigint", "digest2": "bigint", "first": "array<bigint>", "parity": "array<bigint>"}
    return add_text_columns(docs, start, fields, keep=["doc_id"])


def fragments(docs: DataFrame) -> DataFrame:
    """Each document's shingles cut into ``FRAGMENTS`` ranges of the hash: doc_id,
    fragment, and the ascending 32 bits that follow the range in each hash."""

    def start():
        hasher = WordHasher()
        edges = np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64(2**64 // FRAGMENTS)
        shift = np.uint64(64 - 32 - (FRAGMENTS - 1).bit_length())

        def run(texts: pa.Array) -> list[pa.Array]:
            shingles, offsets = hasher.shingles(texts)
            rows = []
            for a, b in zip(offsets, offsets[1:]):
                own = np.unique(shingles[a:b])
                bits = (own >> shift).astype("<u4")
                cuts = [0, *np.searchsorted(own, edges), len(own)]
                rows.append([bits[i:j].tobytes() for i, j in zip(cuts, cuts[1:])])
            return [pa.array(rows, pa.list_(pa.binary()))]

        return run

    cut = add_text_columns(docs, start, {"parts": "array<binary>"}, keep=["doc_id"])
    return cut.select("doc_id", F.posexplode("parts").alias("fragment", "part"))


def _most_different(n: Column, m: Column) -> Column:
    """The most shingles that only one of two linked sets of n and m has."""
    return (n + m) * (100 - PERCENT) / (100 + PERCENT)


def _likely(p: Column, q: Column, n: Column, m: Column) -> Column:
    """Whether sets of n and m shingles with these parities can be linked.

    A bucket of unlike parity holds a shingle that only one set has, so there
    are at least as many of those as unlike buckets. Of tables of two lengths
    the longer one folds to the shorter.
    """
    shorter = F.least(F.size(p), F.size(q))
    fold = lambda x: F.when(F.size(x) == shorter, x).otherwise(F.zip_with(F.slice(x, 1, shorter), F.slice(x, shorter + 1, shorter), lambda a, b: a.bitwiseXOR(b)))
    unlike = F.aggregate(F.zip_with(fold(p), fold(q), lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda s, x: s + x)
    return unlike <= _most_different(n, m)


def _fits(own: str, other: str) -> Column:
    """Whether two sets that first meet at these places of the order can be linked."""
    n, m, i, j = (F.col(f"{x}.{c}") for c in ("n", "at") for x in (own, other))
    shared = F.least(n - i, m - j)
    return (100 * F.least(n, m) >= PERCENT * F.greatest(n, m)) & (n + m - 2 * shared <= _most_different(n, m))


def _meets_early(own: str) -> Column:
    """Whether a set can meet a linked one of its own size or larger at this place for
    the first time: it lacks few of the other's shingles, so that happens within its first seventh."""
    return F.col(f"{own}.at") * (100 + PERCENT) <= F.col(f"{own}.n") * (100 - PERCENT)


def _verified(pairs: DataFrame, classes: DataFrame, parts: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose similarity reaches the threshold."""
    narrow = classes.select("doc_id", "n", "parity")
    sides = pairs.join(narrow.select(F.col("doc_id").alias("a"), F.col("n").alias("n"), F.col("parity").alias("p")), "a").join(
        narrow.select(F.col("doc_id").alias("b"), F.col("n").alias("m"), F.col("parity").alias("q")), "b"
    )
    likely = saved(sides.where(_likely(F.col("p"), F.col("q"), F.col("n"), F.col("m"))).select("a", "b", "n", "m"), "likely-pairs")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (batch.column(i).to_pylist() for i in (4, 5))
            shared = [len(np.intersect1d(np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4"), assume_unique=True)) for x, y in zip(one, other)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(shared, pa.int64())], ["a", "b", "n", "m", "shared"])

    needed = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    parts = saved(parts.join(needed, "doc_id", "left_semi"), "fragments")
    of_a = likely.join(parts.select(F.col("doc_id").alias("a"), "fragment", F.col("part").alias("one")), "a")
    of_both = of_a.join(parts.select(F.col("doc_id").alias("b"), "fragment", F.col("part").alias("other")), ["b", "fragment"])
    counted = of_both.select("a", "b", "n", "m", "one", "other").mapInArrow(count, "a bigint, b bigint, n bigint, m bigint, shared bigint")
    summed = counted.groupBy("a", "b", "n", "m").agg(F.sum("shared").alias("shared"))
    return saved(summed.where(100 * F.col("shared") >= PERCENT * (F.col("n") + F.col("m") - F.col("shared"))).select("a", "b"), "verified-pairs")


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_shingles and
    component_id, the smallest doc_id reachable over links between documents.

    A document without words has no shingle and is linked with nothing. Rows
    with a null doc_id take no part and are not returned.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").where(F.col("doc_id").isNotNull())
    sets = saved(shingle_sets(docs), "shingle-sets")
    same = ["n_shingles", "digest", "digest2"]
    members = sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("head"))
    member_of = saved(sets.join(members, same, "left").select("doc_id", "n_shingles", F.coalesce("head", "doc_id").alias("head")), "classes")
    heads = member_of.where("doc_id = head and n_shingles > 0").select("doc_id").distinct()
    classes = sets.join(heads, "doc_id", "left_semi").dropDuplicates(["doc_id"]).withColumnRenamed("n_shingles", "n")

    place = F.struct("at", "n", "doc_id")
    postings = classes.select("doc_id", "n", F.posexplode("first").alias("at", "shingle")).repartition("shingle")
    lead = postings.groupBy("shingle").agg(F.min(place).alias("lead"), F.count("*").alias("size")).where("size > 1")
    met = saved(postings.join(lead, "shingle").select("shingle", "size", place.alias("own"), "lead"), "postings")

    first = met.where("own.doc_id <> lead.doc_id").where(_fits("own", "lead"))
    parts = fragments(docs)
    pairs = first.select(F.col("lead.doc_id").alias("a"), F.col("own.doc_id").alias("b")).distinct()
    links = _verified(pairs, classes, parts)
    known = connected_components(links)

    labels = known.select(F.col("id"), F.col("component"))
    open_ = met.where("size > 2").select("shingle", "own").join(labels, F.col("own.doc_id") == F.col("id"), "left")
    open_ = open_.select("shingle", "own", F.coalesce("component", "own.doc_id").alias("component"))
    apart = open_.groupBy("shingle").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.some(_meets_early("own")).alias("early"))
    apart = apart.where("lo <> hi and early").select("shingle")
    parity = classes.select(F.col("doc_id").alias("id"), "parity")
    open_ = saved(open_.join(apart, "shingle", "left_semi").join(parity, F.col("own.doc_id") == F.col("id")).drop("id"), "open-postings")
    one, other = open_.where(_meets_early("own")).alias("x"), open_.alias("y")
    apart = (F.struct("x.own.n", "x.own.doc_id") < F.struct("y.own.n", "y.own.doc_id")) & (F.col("x.component") != F.col("y.component"))
    possible = _fits("x.own", "y.own") & _likely(F.col("x.parity"), F.col("y.parity"), F.col("x.own.n"), F.col("y.own.n"))
    rest = one.join(other, (F.col("x.shingle") == F.col("y.shingle")) & apart & possible)
    rest = rest.select(F.least("x.own.doc_id", "y.own.doc_id").alias("a"), F.greatest("x.own.doc_id", "y.own.doc_id").alias("b")).distinct()
    rest = rest.join(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti")
    components = connected_components(links.union(_verified(rest, classes, parts)))

    found = member_of.join(components.select(F.col("id").alias("head"), "component"), "head", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "head").alias("component_id"))
