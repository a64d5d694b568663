"""Lexical search, whitening and WARC archives against plain restatements, on
small made-up rows with odd ones among them."""

import gzip
import hashlib
import io
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescope.llm import lexical_search, warc, whitening

ODD = [None, "", " \t", "...", "Straße STRASSE Ünï 日本語", "a" * 5000, "A a A b", "a a a b", "a a a b"]


def texts(seed, n, most=60):
    r = random.Random(seed)
    words = ["".join(r.choices("abcdeé", k=r.randint(1, 4))) for _ in range(200)]
    return [" ".join(r.choices(words, weights=[1 / (i + 1) for i in range(200)], k=r.randint(1, most))) for _ in range(n)]


def ranked(docs, items, most):
    """The scores as defined, for every document and item."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(lower))
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    found = set()
    for item, text in items:
        scores = []
        for doc_id, c in counted:
            m = 50 + 50 * sum(c.values()) * n // total
            own = [(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))), c[t]) for t in set(terms(text)) if c[t]]
            score = sum(w * (10**9 * tf // (1000 * tf + 20 * m)) for w, tf in own)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:most], 1)}
    return found


@pytest.mark.parametrize("tree, block", [(20_000, 200_000), (150, 30)])
def test_search_equals_scoring_every_document(spark, monkeypatch, tree, block):
    monkeypatch.setattr(lexical_search, "TREE_DOCUMENTS", tree)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block)
    docs = [*enumerate(ODD + texts(1, 400))] + [(None, "a b c")] + [(1000 + i, "copy of a b") for i in range(30)]
    items = [*enumerate(texts(2, 12, 20))] + [(50, None), (51, "nowhere"), (None, "a b"), (52, "A a B")]
    rows = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id bigint, text string, terms string")
    found = lexical_search.search_documents(rows, spark.createDataFrame(items, "item_id bigint, text string"), most=7)
    assert {tuple(r) for r in found.collect()} == ranked(docs, items, 7)


def test_search_without_documents_or_items(spark):
    docs, items = spark.createDataFrame([(1, None)], "doc_id bigint, text string"), spark.createDataFrame([("q", "a b")], "item_id string, text string")
    assert lexical_search.search_documents(docs, items).count() == 0
    assert lexical_search.search_documents(docs.limit(0), items).count() == 0
    assert lexical_search.search_documents(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_ball_tree_passes_over_documents_that_cannot_rank():
    """Two groups of documents with terms of their own: an item of one group never opens the other's balls."""
    r = np.random.default_rng(0)
    terms = np.concatenate([np.sort(r.choice(50, 10, replace=False)) + 50 * (i % 2) for i in range(2000)])
    tree = lexical_search.BallTree(np.arange(2001) * 10, terms, r.integers(1, 1000, 20_000), 100)
    best = lexical_search.Best(5)
    best.names = np.arange(2000)
    assert 0 < tree.search(np.arange(8), np.ones(8, np.int64), best) < 1000


def test_whitened_vectors_equal_a_plain_decomposition(spark):
    r = np.random.default_rng(3)
    raw = (r.normal(size=(3000, 6)) @ r.normal(size=(6, 6))).astype(np.float32)
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    rows = [(i, v.tolist()) for i, v in enumerate(raw)] + [(7, raw[7].tolist())] + [(None, o) for o in odd[:1] + odd[2:]]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").repartition(3)
    vectors = table.where(whitening.finite_vectors(F.col("embedding"))).select("vec_id", whitening.whole_numbers(F.col("embedding")).alias("vector"))
    found = whitening.whiten(vectors, components=4).orderBy("vec_id").collect()
    x = np.floor(1024 * np.vstack([raw[:8], raw[7:]]).astype(float)).astype(np.int64) + 100_000
    centred = x - x.mean(0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(x))
    want = (centred @ directions / np.sqrt(variances))[:, ::-1][:, :4]
    got = np.array([f.whitened for f in found])
    assert [f.vec_id for f in found] == [*range(8), *range(7, 3000)]
    assert np.allclose(got, want * np.sign((got * want).sum(0)), atol=1e-9)
    assert [f.deviation for f in found] == ((len(x) * x - x.sum(0)) ** 2).sum(1).tolist()
    assert np.allclose(found[0].explained, variances[::-1][:4] / variances.sum())
    assert all(f.n == len(x) and f.identity_error < 1e-9 for f in found)


def test_whitening_of_equal_vectors_and_of_none(spark):
    same = spark.createDataFrame([(i, [5, 6]) for i in range(4)], "vec_id bigint, vector array<bigint>")
    assert [(r.whitened, r.deviation) for r in whitening.whiten(same).collect()] == [([0.0, 0.0], 0)] * 4
    assert whitening.whiten(same.limit(0)).count() == 0
    with pytest.raises(ValueError):
        whitening.whiten(same.union(spark.createDataFrame([(9, [1])], same.schema)))


def test_pages_return_from_archives(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 3000)
    copied, long = "<p>copied page é</p>" * 20, "".join(random.Random(1).choices("abc \r\n", k=700_000))
    html = [None, "", "short", "short", copied, copied, copied, long, "WARC/1.1\r\n\r\n" * 30]
    pages = [(f"p {i}/é", None if i == 2 else f"http://x.test/{i}?q=a b\r\nc", h) for i, h in enumerate(html)] + [(None, "http://x.test", copied)]
    table = spark.createDataFrame(pages, "page_id string, url string, html string").repartition(2)
    archives = warc.write_warc(warc.mark_revisits(table), str(tmp_path / "archives"))
    found = {r.page_id: r for r in warc.read_warc(archives).collect()}
    assert archives.count() > 1 and len(found) == len(pages)
    for page_id, _, text in pages:
        row, payload = found[page_id], (text or "").encode()
        again = text == copied and page_id in ("p 5/é", "p 6/é")
        assert (row.record_type, row.refers_to) == (("revisit", "p 4/é") if again else ("response", None))
        assert (row.payload_bytes, row.payload_digest, row.problem) == (len(payload), hashlib.sha256(payload).hexdigest(), None)
        assert row.payload == (None if again else payload)
    assert found["p 2/é"].url is None and found["p 0/é"].url == "http://x.test/0?q=a%20b%0D%0Ac"
    assert warc.read_warc(warc.write_warc(table.limit(0).withColumn("refers_to", F.lit(None)), str(tmp_path / "none"))).count() == 0


def test_damaged_archives_keep_their_good_records():
    """Archives deliberately corrupted for the test."""
    good = warc.record("a", "http://x.test", "<p>text</p>", None, "2026-01-01T00:00:00Z")
    changed, short = good.replace(b"<p>text", b"<p>test"), good.replace(b"Content-Length: ", b"Content-Length: 9")
    packed = b"".join(map(gzip.compress, [good, changed, short, b"no headers", good]))
    problems = lambda data: [r["problem"] for r in warc.read_records(io.BytesIO(data))]
    assert problems(packed) == [None, "digest", "framing", "framing", None]
    assert problems(packed[:-60]) == [None, "digest", "framing", "framing", "compression"]
    assert problems(b"") == []
