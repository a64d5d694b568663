"""Token ids of documents in compressed blocks, readable document by document.

A block is a row of a Parquet dataset. It holds up to ``BLOCK_BYTES`` of
documents in ascending doc_id order, each compressed on its own with a shared
zstandard dictionary, and beside them the index: doc_ids, the byte offset
where each document ends, its number of ids, and the hash of the dictionary.
So one short document is read by slicing one block, and the dictionary makes
up for what short texts lose when they are compressed alone. Spark writes and
commits the files, so a repeated task leaves no second copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.llm.text_jobs import add_text_columns, fit_in_task, saved
from tablescope.llm.word_hashing import text_bytes, text_chunks
from tablescope.llm.word_memory import WordMemory, stretches

BLOCK_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10
#: Documents that the dictionary is trained on: those with the smallest hash of their id.
DICTIONARY_DOCUMENTS = 2_000
_COMPRESSION_LEVEL = 3


def word_encoder(tokenizer_json: str, end_id: int):
    """A function from a slice of texts to each one's ids and then ``end_id``,
    as little-endian integers of 16 bits, or 32 for larger vocabularies.

    For tokenizers that lower the case, drop white space, mark the last id of
    a word, and part letters from punctuation. So words between ASCII white
    space are encoded once and remembered, and words of letters alone go to
    the library many at a time, joined by spaces.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    vocabulary = tokenizer.get_vocab()
    kind = id_type(len(vocabulary))
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode_each(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.array([len(ids) for ids in found], np.int64)

    def encode_letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = []
        for first in range(0, len(words), 1000):
            some = words.slice(first, 1000)
            ids = np.array(tokenizer.encode_batch_fast([" ".join(some.to_pylist())], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(ends_word[ids]) + 1
            found.append((ids, np.diff(ends, prepend=0)) if len(ends) == len(some) else encode_each(some))
        return tuple(np.concatenate(x) for x in zip(*found))

    stems, tails = WordMemory(b"", encode_letters), WordMemory(b"", encode_each)

    def learn(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        stem = pc.utf8_rtrim(words, punctuation)
        # The one capital whose lower case is a letter and a mark is left to the library with all of its word.
        parted = pc.and_not(pc.utf8_is_alpha(stem), pc.match_substring(stem, "İ"))
        stem, is_parted = stem.filter(parted), parted.to_numpy(zero_copy_only=False)
        data, offsets = text_bytes(words.filter(parted))
        tail = stretches(data, offsets[:-1] + pc.binary_length(stem).to_numpy(), offsets[1:])
        other, other_sizes = encode_each(words.filter(pc.invert(parted)))
        (before, stem_ends), (after, tail_ends) = stems(pc.ascii_lower(stem)), tails(tail)
        stem_sizes, tail_sizes = np.diff(stem_ends), np.diff(tail_ends)
        sizes = np.empty(len(words), np.int64)
        sizes[is_parted], sizes[~is_parted] = stem_sizes + tail_sizes, other_sizes
        starts = np.cumsum(sizes) - sizes
        ids = np.empty(sizes.sum(), np.uint32)
        for own, own_sizes, to in [(before, stem_sizes, starts[is_parted]), (after, tail_sizes, starts[is_parted] + stem_sizes), (other, other_sizes, starts[~is_parted])]:
            ids[np.arange(len(own)) + np.repeat(to - np.cumsum(own_sizes) + own_sizes, own_sizes)] = own
        return ids, sizes

    memory = WordMemory(b" \t\n\v\f\r", learn)
    end = np.array([end_id], kind).tobytes()

    def run(texts: pa.Array) -> list[bytes]:
        ids, offsets = memory(texts)
        flat, at = ids.astype(kind).tobytes(), (offsets * np.dtype(kind).itemsize).tolist()
        return [flat[a:b] + end for a, b in zip(at, at[1:])]

    return run


def id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def train_dictionary(docs: DataFrame, tokenizer_json: str, end_id: int) -> bytes:
    """A zstandard dictionary for the ids of ``docs``; empty when there are too
    few documents to train one."""
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(DICTIONARY_DOCUMENTS)

    def fit(table: pa.Table) -> bytes:
        import zstandard

        encode = word_encoder(tokenizer_json, end_id)
        samples = [ids for _, texts in text_chunks(table.sort_by("doc_id")["text"]) for ids in encode(texts)]
        try:
            return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
        except zstandard.ZstdError:
            return b""

    return fit_in_task(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), fit) or b""


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, path: str) -> None:
    """Encodes every whole text of ``docs`` (doc_id, text) and writes the token
    files to ``path``, which must not exist yet.

    A null or empty text is a document of the end id alone. Rows with equal
    doc_id are all written, next to each other; a null doc_id comes first.
    """
    from tokenizers import Tokenizer

    tokenizer_json = Tokenizer.from_file(tokenizer_path).to_str()
    width = id_type(Tokenizer.from_str(tokenizer_json).get_vocab_size())
    dictionary = train_dictionary(docs, tokenizer_json, end_id)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark = docs.sparkSession

    def start():
        encode, compressor = word_encoder(tokenizer_json, end_id), _compressor(dictionary)
        size = np.dtype(width).itemsize

        def run(texts: pa.Array) -> list[pa.Array]:
            ids = encode(texts)
            return [pa.array([len(i) // size for i in ids], pa.int64()), pa.array([compressor.compress(i) for i in ids], pa.binary())]

        return run

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, begin = [], 0, 0
        for batch in batches:
            for part, *row in zip(*[c.to_pylist() for c in batch.columns]):
                rows.append(row)
                held += len(row[2])
                if held >= BLOCK_BYTES:
                    yield block(part, begin, rows)
                    begin, rows, held = begin + sum(r[1] for r in rows), [], 0
        if rows:
            yield block(part, begin, rows)

    def block(part: int, begin: int, rows: list) -> pa.RecordBatch:
        ids, counts, data = zip(*rows)
        return pa.RecordBatch.from_pylist(
            [{"part": part, "begin": begin, "doc_ids": ids, "n_tokens": counts, "ends": np.cumsum([len(d) for d in data]), "data": b"".join(data), "id_type": width, "dictionary": digest}],
            pa.schema([("part", pa.int32()), ("begin", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("data", pa.binary()), ("id_type", pa.string()), ("dictionary", pa.string())]),
        )

    # Written first, as dealing rows out by range reads them twice.
    encoded = saved(add_text_columns(docs, start, {"n_tokens": "bigint", "data": "binary"}, keep=["doc_id"]), "encoded")
    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "data")
    blocks = ordered.select(F.spark_partition_id().alias("part"), F.col("doc_id").cast("bigint"), "n_tokens", "data").mapInArrow(
        pack, "part int, begin bigint, doc_ids array<bigint>, n_tokens array<bigint>, ends array<bigint>, data binary, id_type string, dictionary string"
    )
    blocks.write.parquet(f"{path}/blocks")
    spark.createDataFrame([(digest, dictionary)], "dictionary string, data binary").write.parquet(f"{path}/dictionary")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the token files at ``path``: doc_id, ``start`` (the ids
    of all documents before it), ``n_tokens`` and ``ids``, little-endian 32-bit
    integers."""
    found = spark.read.parquet(f"{path}/dictionary").first()
    dictionary = bytes(found.data)
    if hashlib.sha256(dictionary).hexdigest() != found.dictionary:
        raise ValueError(f"the dictionary of {path} does not match its hash")
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row for each written partition: parts hold ascending ids, so a part starts where those before it end.
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("_before"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = _decompressor(dictionary)
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != found.dictionary:
                    raise ValueError("a block was written with another dictionary")
                counts = np.array(row["n_tokens"], np.int64)
                starts = row["_before"] + row["begin"] + np.cumsum(counts) - counts
                ends, data = row["ends"], row["data"]
                for first in range(0, len(ends), 500):
                    last = min(first + 500, len(ends))
                    ids = [np.frombuffer(decompressor.decompress(data[ends[i - 1] if i else 0 : ends[i]]), row["id_type"]).astype("<u4").tobytes() for i in range(first, last)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["doc_ids"][first:last], pa.int64()), pa.array(starts[first:last]), pa.array(counts[first:last]), pa.array(ids, pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )

    return blocks.join(F.broadcast(before), "part").mapInArrow(unpack, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def _compressor(dictionary: bytes):
    import zstandard

    shared = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
    return zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL, **shared)


def _decompressor(dictionary: bytes):
    import zstandard

    return zstandard.ZstdDecompressor(**({"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}))
