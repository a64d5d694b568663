"""Operators that add columns to texts, on small made-up rows with odd ones among them."""

import math
import os
import random
import zlib
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescope.llm import decontamination, fingerprints, language_id, piece_tokenizer, token_counts, token_files, toxicity, url_filters

ODD = [None, "", " ", "a", "  two  spaces ", "İstanbul, 日本語 😀\t\n", "▁ mark", "don't I'LL 12.5", "x" * 5000, "same text", "same text", "don't can' l' 's a-b- (é_ _ a..b ,. ΑΣ."]
# Two made-up words that any polynomial hash modulo 2**64 takes for one.
ALIKE = ["".join(letters[i.bit_count() % 2] for i in range(1024)) for letters in ("ab", "ba")]
ODD += [" ".join(ALIKE), ALIKE[1]]


def docs(spark, texts, extra=()):
    rows = [(i, t, "kept", *extra) for i, t in enumerate(texts)]
    names = "doc_id bigint, text string, score string" + "".join(f", c{i} string" for i in range(len(extra)))
    return spark.createDataFrame(rows, names)


def words(seed, n):
    r = random.Random(seed)
    return ["".join(r.choices("abcdefghij", k=r.randint(2, 7))) for _ in range(n)]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    from sentencepiece import SentencePieceProcessor

    texts = ODD + [" ".join(words(i, 40)) for i in range(20)] + [" " * n + "é" for n in range(40)]
    path = tokenizer("piece_bpe_32k.model")
    library, model = SentencePieceProcessor(model_file=path), piece_tokenizer.PieceModel.load(path)
    encoded = piece_tokenizer.encode_pieces(docs(spark, texts), model).withColumn("ids", F.col("piece_ids"))
    for row in piece_tokenizer.decode_pieces(encoded, model, ids="ids", into="decoded").collect():
        want = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.piece_ids, "<u4").tolist() == want
        assert row.decoded == library.decode(want)


def test_token_files_return_the_library_ids_in_order(spark, tmp_path):
    from tokenizers import Tokenizer

    texts = ODD + [" ".join(words(i, 30)) for i in range(50)]
    path = tokenizer("word_bpe_49k.json")
    token_files.write_token_files(docs(spark, texts).orderBy(F.desc("doc_id")), path, 1, str(tmp_path / "files"))
    rows = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("doc_id").collect()
    library, start = Tokenizer.from_file(path), 0
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for row in rows:
        want = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert (row.start, row.n_tokens) == (start, len(want))
        start += len(want)


def test_token_counts_equal_a_plain_forward_pass(spark):
    scores = {piece: -math.log(20 * rank) for rank, piece in enumerate(["▁", "a", "b", "c", "ab", "abc", "▁a", "bc", "cab"], 1)}

    def count(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            ways = [(best[-1][0] - 50.0 * size, best[-1][1] - size)]
            ways += [(best[i][0] + scores[word[i:end]], best[i][1] - 1) for i in range(end) if word[i:end] in scores]
            best.append(max(ways))
        return -best[-1][1]

    texts = [*ODD, "abcabc cabab bca a abc", "abc é"]
    for row in token_counts.count_tokens(docs(spark, texts), scores).collect():
        parts = [w for w in (texts[row.doc_id] or "").translate({i: " " for i in range(9, 14)}).split(" ") if w]
        assert (row.n_words, row.n_tokens) == (len(parts), sum(count("▁" + w) for w in parts))
        assert row.score == "kept"


def test_piece_scores_follow_counts_over_all_texts(spark):
    from sentencepiece import SentencePieceProcessor

    texts, path = [*ODD, *["the tea and the eel"] * 30], tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    used = Counter(library.id_to_piece(i) for t in texts for i in library.encode(t or ""))
    scores = token_counts.learn_scores(docs(spark, texts).repartition(3), path)
    total = sum(used[piece] + 1 for piece in scores)
    assert scores == pytest.approx({piece: math.log((used[piece] + 1) / total) for piece in scores})
    assert scores["▁the"] > scores["▁tea"] > scores["▁cat"]
    assert not token_counts.learn_scores(docs(spark, []), path).keys() - scores.keys()


def test_contained_items_are_found_in_long_texts_in_any_number_of_blocks(spark):
    items = [" ".join(words(100 + i, n)) for i, n in enumerate([6, 9, 20, 40, 70, 3])]
    filler = " ".join(words(1, 3000))
    texts = [f"{filler} {items[3].upper()} end", items[5], filler, None, "", " ".join(items[2].split()[:19]), " ".join([*items[4].split()[:40], *words(5, 30)])]
    table = spark.createDataFrame([*enumerate(items), (6, None), (7, "")], "item_id int, text string")
    for size in (2_000_000, 20):
        found = decontamination.find_contained_items(docs(spark, texts), table, block_shingles=size).collect()
        assert {r.doc_id: [i.item_id for i in r["items"]] for r in found} == {0: [3], 1: [5], 2: [], 3: [], 4: [], 5: [2], 6: []}
    assert decontamination.find_contained_items(docs(spark, texts), table.limit(0)).where(F.size("items") > 0).isEmpty()


def test_items_of_few_words_are_found_inside_long_texts(spark):
    filler = " ".join(words(1, 500))
    items = spark.createDataFrame([(1, "Zebra"), (2, "lazy zebra"), (3, "the lazy zebra sleeps"), (4, "zebra lazy"), (5, "")], "item_id int, text string")
    texts = [f"{filler} The lazy  zebra sleeps {filler}", f"{filler} lazy", "lazy zebra", "zebra", None]
    for size in (2_000_000, 1):
        found = decontamination.find_contained_items(docs(spark, texts), items, block_shingles=size).collect()
        assert {r.doc_id: sorted(i.item_id for i in r["items"]) for r in found} == {0: [1, 2, 3], 1: [], 2: [1, 2], 3: [1], 4: []}


def test_fingerprint_likeness_follows_jaccard_similarity(spark):
    base = words(3, 400)
    pairs = [(" ".join(base), " ".join(base[:n] + words(n, 400 - n))) for n in (0, 100, 200, 300, 400)]
    pairs += [(None, ""), ("", "a"), ("one two", "one two")]
    likeness = fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))
    got = [r.l for r in spark.createDataFrame(pairs, "a string, b string").select(likeness.alias("l")).collect()]
    want = [0, 96 / 696, 196 / 596, 296 / 496, 1, 1, 0, 1]
    assert got == pytest.approx(want, abs=0.13)


def test_toxicity_learns_the_telling_words(spark):
    r = random.Random(5)  # made-up insults mark the toxic texts
    texts, labels = [], []
    for i in range(600):
        toxic = i % 4 == 0
        own = words(i, 40) + (r.choices(["blorft", "zankle"], k=3) if toxic else [])
        r.shuffle(own)
        texts.append(" ".join(own))
        labels.append((i, int(toxic)))
    table, marked = docs(spark, [*texts, None, ""]), spark.createDataFrame([*labels, (3, None), (9999, 1)], "doc_id bigint, toxic int")
    model = toxicity.train_toxicity_model(table, marked)
    scored = {row.doc_id: row.toxicity for row in toxicity.score_toxicity(table, model).collect()}
    held = [i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([(scored[i] >= 0.5) == (i % 4 == 0) for i in held]) > 0.95
    assert scored[600] == scored[601] < 0.5
    assert toxicity.train_toxicity_model(table, marked.limit(0)).bias == 0


def test_language_model_tells_alphabets_apart(spark):
    r = random.Random(6)
    make = lambda letters: " ".join("".join(r.choices(letters, k=5)) for _ in range(60))
    rows = [(i, make("abcdefé" if i % 2 else "mnopqrß"), "one" if i % 2 else "two") for i in range(200)] + [(200, None, "one"), (201, "12 34", "two"), (202, "abc", None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = {x.doc_id: x for x in language_id.identify_language(table, language_id.train_language_model(table)).collect()}
    assert np.mean([found[i].lang_pred == ("one" if i % 2 else "two") for i in range(200)]) > 0.95
    assert found[200].lang_pred == found[201].lang_pred == "und"
    assert language_id.train_language_model(table.limit(0)) is None


def test_captures_are_judged_by_the_lists_of_their_day(spark):
    changes = spark.createDataFrame(
        [("l", "bad.example", date(2026, 1, 10), True), ("l", "Bad.example/", date(2026, 2, 1), False), ("l", "ok.example/ads", date(2026, 1, 1), True), ("l", None, date(2026, 1, 1), True)],
        "list string, entry string, changed_on date, listed boolean",
    )
    asked = [
        ("http://www.bad.example/x", date(2026, 1, 9), False), ("http://www.bad.example/x", date(2026, 1, 10), True), ("https://bad.example:80?q", date(2026, 1, 31), True),
        ("http://bad.example", date(2026, 2, 1), False), ("http://ok.example/ads/1?x", date(2026, 3, 1), True), ("http://ok.example/adsense", date(2026, 3, 1), False),
        (None, date(2026, 1, 20), False), ("http://bad.example", None, False), ("http://notbad.example", date(2026, 1, 20), False),
    ]
    captures = spark.createDataFrame([(i, url, day) for i, (url, day, _) in enumerate(asked)], "page_id int, url string, fetched_on date")
    got = {r.page_id: r.blocked for r in url_filters.judge_captures(captures, changes).collect()}
    assert got == {i: blocked for i, (*_, blocked) in enumerate(asked)}
