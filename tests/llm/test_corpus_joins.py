"""Operators that compare documents with each other, against brute force."""

import random

import numpy as np
import pytest

from tablescope.llm import repeated_passages
from tablescope.llm.components import connected_components
from tablescope.llm.ngram_join import near_duplicate_components
from tablescope.llm.repeated_passages import LENGTH, remove_repeated_passages


def copies(seed, groups, each):
    """Made-up documents: groups of texts with more and more words changed."""
    r = random.Random(seed)
    word = lambda: "".join(r.choices("abcdefgh", k=r.randint(2, 6)))
    texts = []
    for _ in range(groups):
        base = [word() for _ in range(r.choice([4, 30, 150]))]
        for _ in range(each):
            own = list(base)
            for _ in range(r.choice([0, 0, 1, 2, 4])):
                own[r.randrange(len(own))] = word()
            texts.append(" ".join(own))
    return [*texts, None, "", " ", "One two", "one  TWO"]


def brute_components(texts):
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= 75 * len(one | sets[j]) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, label))}


def test_near_duplicates_equal_brute_force(spark):
    texts = copies(1, 12, 14)
    found = near_duplicate_components(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(texts)


def test_near_duplicates_among_pages_with_one_footer(spark):
    # Made-up pages: own words of many lengths before a footer that all pages share.
    r = random.Random(5)
    footer = " ".join(f"footer{i}" for i in range(160))
    texts = [" ".join(f"own{r.randrange(10**6)}" for _ in range(n)) + " " + footer for n in (*range(8, 60, 2), *[40] * 20)]
    texts += [t.replace("own", f"new{i}", 1 + i % 4) for i, t in enumerate(texts) if i % 3 == 0]
    found = near_duplicate_components(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(texts)


def test_no_documents_have_no_components(spark):
    assert near_duplicate_components(spark.createDataFrame([], "doc_id bigint, text string")).isEmpty()


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(99, i) for i in range(50, 60)] + [(7, 7)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {i: 50 for i in [*range(50, 60), 99]}


def test_repeated_passages_equal_brute_force(spark):
    r = random.Random(2)
    text = lambda n: "".join(r.choices("abcdé ", k=n))
    passage, edge = text(900), text(LENGTH)
    texts = [text(300) + passage + text(50), passage[100:700] + text(500), text(20) + passage, "a" * 1000, text(700), None, "", edge, edge, text(500) + edge[:-1]]
    data = [(t or "").encode() for t in texts]
    starts = {}
    for d, own in enumerate(data):
        for i in range(len(own) - LENGTH + 1):
            starts.setdefault(own[i : i + LENGTH], []).append((d, i))
    gone = [set() for _ in data]
    for places in starts.values():
        if len(places) > 1:
            for d, i in places:
                gone[d].update(range(i, i + LENGTH))
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, spans string")
    for row in remove_repeated_passages(rows).collect():
        own = data[row.doc_id]
        assert bytes(row.text) == bytes(b for i, b in enumerate(own) if i not in gone[row.doc_id])
        assert row.n_bytes == len(own) and sum(s.end - s.start for s in row.spans) == len(gone[row.doc_id])


def test_repeated_runs_of_words_equal_brute_force(spark):
    r = random.Random(3)
    words = lambda n: ["".join(r.choices("abcdé", k=r.randint(1, 6))) for _ in range(n)]
    passage, short, long = words(51), words(50), words(200)
    texts = [words(90) + passage + words(60), words(70) + passage, short + words(80), words(30) + short, long + words(9), words(5) + long[20:150], ["a"] * 60, [], words(300)]
    starts = {}
    for d, own in enumerate(texts):
        for i in range(len(own) - 50):
            starts.setdefault(tuple(own[i : i + 51]), []).append((d, i))
    gone = {(d, i + k) for places in starts.values() if len(places) > 1 for d, i in places for k in range(51)}
    rows = [(d, r.choice([" ", "\n", "  "]).join(own)) for d, own in enumerate(texts)]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"), as_text=True, length=51, words=True)
    assert {x.doc_id: x.text.split() for x in found.collect()} == {d: [w for i, w in enumerate(own) if (d, i) not in gone] for d, own in enumerate(texts)}


def test_repeated_runs_are_found_in_scripts_without_spaces(spark):
    r = random.Random(4)
    text = lambda n: "".join(chr(r.randint(0x4E00, 0x9FFF)) for _ in range(n))
    passage, one, other = text(51), text(80), text(70)
    rows = spark.createDataFrame([(1, one + passage), (2, passage + "abc" + other)], "doc_id bigint, text string")
    found = remove_repeated_passages(rows, as_text=True, length=51, words=True)
    assert {x.doc_id: x.text for x in found.collect()} == {1: one, 2: "abc" + other}


@pytest.mark.parametrize("as_text", [False, True])
def test_empty_table_stays_empty(spark, as_text):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string"), as_text).isEmpty()


def test_short_texts_and_clashing_columns_stay_as_they_are(spark):
    rows = spark.createDataFrame([(1, "short", 7, "x", 1), (2, "short", 8, "y", 2), (3, None, 9, "z", 3)], "doc_id bigint, text string, _spans int, _value string, _kept0 int")
    found = remove_repeated_passages(rows, as_text=True)
    assert {(r.doc_id, r.text, r._spans, r._value, r._kept0) for r in found.collect()} == {(1, "short", 7, "x", 1), (2, "short", 8, "y", 2), (3, "", 9, "z", 3)}


def test_texts_whose_hashes_differ_in_their_upper_half_only_are_not_repeated(spark, monkeypatch):
    """A common passage just too short, in texts whose hashes are made to collide in 32 bits."""

    class Halved(repeated_passages.PrefixHash):
        def of(self, starts, ends):
            return super().of(starts, ends) & np.uint64(0xFFFFFFFF00000000)

    monkeypatch.setattr(repeated_passages, "PrefixHash", Halved)
    r = random.Random(4)
    word = lambda n: "".join(r.choices("abcdefgh", k=n))
    common = word(380)
    rows = spark.createDataFrame([(i, word(300) + common + word(300)) for i in range(40)], "doc_id bigint, text string")
    assert all(row.n_bytes == 980 and not row.spans for row in remove_repeated_passages(rows).collect())
