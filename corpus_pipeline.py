"""From raw documents to training data, in five stages.

Each stage takes the documents that the one before it kept, and its result is
written before the next one starts, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.decontamination import find_contained_items
from tablescope.llm.ngram_join import near_duplicate_components
from tablescope.llm.piece_tokenizer import PieceModel, decode_pieces, encode_pieces
from tablescope.llm.queries import tokenizer_file
from tablescope.llm.repeated_passages import remove_repeated_passages
from tablescope.llm.text_jobs import saved
from tablescope.llm.toxicity import score_toxicity, train_toxicity_model
from tablescope.sources.tables import read_table


def document_key() -> Column:
    """The doc_id or, for a document without one, a number made of its text. Such
    numbers are 2**62 or more, so documents with an id come first."""
    made = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(2**62)
    return F.coalesce(F.col("doc_id").cast("bigint"), made)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose toxicity is below one half."""
    model = train_toxicity_model(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model, into="_toxicity").where("_toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    A doc_id names one document: of repeated rows with the same doc_id one is kept.
    Documents without a doc_id are compared like all others, and a near copy
    that has an id is kept before them.
    """
    keyed = docs.withColumn("_key", document_key())
    groups = near_duplicate_components(keyed.select(F.col("_key").alias("doc_id"), "text"))
    firsts = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_key"))
    return keyed.join(firsts, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages of over 50 words that occur more than once."""
    keyed = docs.withColumn("_doc_id", F.col("doc_id")).withColumn("doc_id", document_key())
    cut = remove_repeated_passages(keyed, as_text=True, length=51, words=True).withColumn("doc_id", F.col("_doc_id"))
    return cut.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that contain no benchmark item."""
    found = find_contained_items(docs, read_table(spark, folder, "benchmark"), into="_items")
    return found.where(F.size("_items") == 0).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their piece ids, and the text that the ids decode to."""
    model = PieceModel.load(tokenizer_file("piece_bpe_32k.model"))
    # Written in between, so that a task has one Python worker at a time and decoding never repeats encoding.
    encoded = saved(encode_pieces(docs, model, keep=[c for c in docs.columns if c != "text"]), "encoded")
    encoded = encoded.withColumn("_ids", F.col("piece_ids"))
    return decode_pieces(encoded, model, ids="_ids").withColumn("n_tokens", (F.length("piece_ids") / 4).cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the documents table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
