"""Stages of the corpus pipeline on small made-up documents."""

import random

import corpus_pipeline


def prose(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 6))) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, text, len(text)) for i, text in rows], "doc_id bigint, text string, n_chars bigint")


def test_a_passage_of_51_words_in_two_documents_is_cut(spark):
    passage, short = prose(1, 51), prose(2, 50)
    assert len(passage) < 400
    docs = documents(spark, [(1, f"{prose(3, 90)} {passage}"), (2, f"{passage} {prose(4, 80)}"), (3, f"{short} {prose(5, 70)}"), (4, f"{prose(6, 70)} {short}")])
    kept = {r.doc_id: r.text.strip() for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert kept == {1: prose(3, 90), 2: prose(4, 80), 3: f"{short} {prose(5, 70)}", 4: f"{prose(6, 70)} {short}"}


def test_a_repeated_row_is_kept_once_and_whole(spark):
    text = prose(7, 120)
    assert len(text) > 400
    docs = documents(spark, [(1, text), (2, prose(8, 90)), (1, text)])
    once = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    kept = corpus_pipeline.cut_repeated_passages(spark, once, "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, text), (2, prose(8, 90))]


def test_documents_without_an_id_are_compared_and_kept(spark):
    copied, passage = prose(9, 100), prose(10, 60)
    docs = documents(spark, [(None, copied), (5, copied), (None, f"{prose(11, 90)} {passage}"), (None, f"{prose(12, 90)} {passage}"), (None, "")])
    once = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    kept = corpus_pipeline.cut_repeated_passages(spark, once, "").collect()
    assert sorted((r.doc_id or 0, r.text.strip()) for r in kept) == sorted([(5, copied), (0, prose(11, 90)), (0, prose(12, 90)), (0, "")])
