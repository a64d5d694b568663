"""The corpus operators applied to whole tables of the catalog.

Each query is a function of ``(spark, folder)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm import decontamination, language_id, lexical_search, ngram_join, piece_tokenizer, repeated_passages, token_counts, token_files, toxicity, warc, whitening
from tablescope.llm.text_jobs import training_part
from tablescope.session import new_output_path
from tablescope.sources.tables import read_table

#: The id that the token files put after each document.
END_ID = 1


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pre-tokens and unigram tokens of every document."""
    docs = read_table(spark, folder, "documents")
    return token_counts.count_tokens(docs, token_counts.learn_scores(docs, tokenizer_file("piece_bpe_32k.model")), keep=["doc_id"])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document and benchmark item that it contains."""
    found = decontamination.find_contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", F.explode("items").alias("item")).select("doc_id", "item.*", (F.col("item.n_shared") / F.col("item.n_shingles")).alias("containment"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, by a model that has not seen the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.train_toxicity_model(docs, read_table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(docs, model, into="score", keep=["doc_id"])
    return scored.select("doc_id", (~training_part()).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every document's token ids to files and checks what they hold."""
    path = new_output_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), END_ID, path)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's piece ids and of the text they decode to."""
    model = piece_tokenizer.PieceModel.load(tokenizer_file("piece_bpe_32k.model"))
    encoded = piece_tokenizer.encode_pieces(read_table(spark, folder, "documents"), model, keep=["doc_id"])
    digests = encoded.select("doc_id", (F.length("piece_ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("piece_ids", 256).alias("ids_sha256"), "piece_ids")
    decoded = piece_tokenizer.decode_pieces(digests, model)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, by a network that has not seen the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    found = language_id.identify_language(docs.select("doc_id", "text"), language_id.train_language_model(docs), keep=["doc_id"])
    return found.select("doc_id", (~training_part()).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shingles and the group of near copies it belongs to."""
    return ngram_join.near_duplicate_components(read_table(spark, folder, "documents"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is repeated text, and a digest of the rest."""
    cut = repeated_passages.remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("text")).alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), most=50)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every embedding, one in each row."""
    found = read_table(spark, folder, "embeddings").where(whitening.finite_vectors(F.col("embedding")))
    vectors = found.select("vec_id", whitening.whole_numbers(F.col("embedding")).alias("vector"))
    rows = whitening.whiten(vectors, components=8)
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c")
    rows = rows.select("vec_id", each, "n", "deviation", "identity_error")
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page to WARC archives and reads them back."""
    pages = read_table(spark, folder, "pages")
    archives = warc.write_warc(warc.mark_revisits(pages), new_output_path(spark, "warc"))
    page_id, refers_to = (F.col(c).cast(pages.schema["page_id"].dataType).alias(c) for c in ("page_id", "refers_to"))  # text in archives
    return warc.read_warc(archives, payloads=False).select(page_id, "payload_bytes", "payload_digest", "record_type", refers_to, "problem")
