"""Encoding and decoding with a SentencePiece BPE model, vectorised.

The words of many texts are encoded together: their symbols lie in one flat
numpy array, each round finds the best-ranked adjacent pair of every word,
merges all its occurrences from the left, and closes the gaps, until no pair
is left. Words come back often, so each task keeps the pieces of those it has
seen. Results equal those of the sentencepiece library for models of its BPE
type without text normalization, with byte fallback and an added first space.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablescope.llm.text_jobs import add_text_columns
from tablescope.llm.word_memory import WordMemory, from_each

SPACE = "▁"

_NO_RANK = 2**62
#: Bytes that are not valid UTF-8, one by one.
_REPLACED = re.compile("[\udc80-\udcff]")


@dataclass
class PieceModel:
    """The tables of a model that encoding and decoding need."""

    pieces: list[bytes]  # what each id decodes to; nothing for control ids
    letters: np.ndarray  # id of each one-character piece by code point, -1 without one
    pairs: np.ndarray  # left id * 2**32 + right id of every pair that merges, ascending
    merged: np.ndarray  # the id it becomes
    ranks: np.ndarray  # by id: the lower, the earlier it is merged
    runs: list[int]  # lengths of the pieces of spaces only, by length (0 where there is none)
    byte: int  # id of the piece for byte 0
    begin: int
    end: int

    @classmethod
    def load(cls, path: str) -> PieceModel:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        normal = [i for i in range(size) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
        ids = {names[i]: i for i in normal}
        if any(SPACE in name.lstrip(SPACE) or name.startswith(SPACE * 2) and name.strip(SPACE) for name in ids):
            raise ValueError("the model has pieces that reach over a word's start")
        letters = np.full(0x110000, -1, np.int64)
        letters[[ord(x) for x in ids if len(x) == 1]] = [i for x, i in ids.items() if len(x) == 1]
        found = [(ids[x[:k]] << 32 | ids[x[k:]], i) for x, i in ids.items() if x.strip(SPACE) for k in range(1, len(x)) if x[:k] in ids and x[k:] in ids]
        pairs, merged = np.array(sorted(found), np.int64).reshape(-1, 2).T
        ranks = np.empty(size, np.int64)
        ranks[np.argsort([-model.get_score(i) for i in range(size)], kind="stable")] = np.arange(size)
        runs = [ids.get(SPACE * n, 0) for n in range(max(len(x) for x in ids if not x.strip(SPACE)) + 1)]
        surfaces = [x.replace(SPACE, " ").encode() for x in names]
        for i in range(size):
            if model.is_control(i):
                surfaces[i] = b""
            elif model.is_unknown(i):
                surfaces[i] = " ⁇ ".encode()
            elif model.is_byte(i):
                surfaces[i] = bytes([int(names[i][3:-1], 16)])
        return cls(surfaces, letters, pairs.copy(), merged.copy(), ranks, runs, model.piece_to_id("<0x00>"), model.bos_id(), model.eos_id())

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it, as little-endian 32-bit integers."""
        text = np.frombuffer("".join([SPACE + w for w in words]).encode("utf-32-le"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) + 1 for w in words])
        symbols = self.letters[text]
        symbols = np.where(symbols < 0, -1 - text, symbols)  # a character without a piece never merges
        done_symbols, done_words, by_rank = [], [], np.argsort(self.ranks)
        while len(symbols):
            rank = self._pair_ranks(symbols, word)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(rank, starts)
            sizes = np.diff(starts, append=len(word))
            left = np.repeat(best < _NO_RANK, sizes)
            done_symbols.append(symbols[~left])
            done_words.append(word[~left])
            chosen = ((rank == np.repeat(best, sizes)) & left)[left]
            symbols, word, rank = symbols[left], word[left], rank[left]
            # Of chosen pairs that overlap, every other one merges, from the left.
            at = np.arange(len(chosen))
            run_start = np.maximum.accumulate(np.where(chosen & ~np.concatenate([[False], chosen[:-1]]), at, 0))
            merges = np.flatnonzero(chosen & ((at - run_start) % 2 == 0))
            symbols[merges] = by_rank[rank[merges]]
            stays = np.ones(len(symbols), bool)
            stays[merges + 1] = False
            symbols, word = symbols[stays], word[stays]
        symbols, word = np.concatenate([*done_symbols, symbols]), np.concatenate([*done_words, word])
        order = np.argsort(word, kind="stable")
        symbols, ends = symbols[order], np.cumsum(np.bincount(word, minlength=len(words)))
        flat = symbols.astype("<u4").tobytes()
        ids = [flat[4 * a : 4 * b] for a, b in zip([0, *ends[:-1]], ends)]
        for i in np.unique(word[order][symbols < 0]):
            own = symbols[ends[i - 1] if i else 0 : ends[i]]
            spelled = [[s] if s >= 0 else [self.byte + b for b in chr(-1 - s).encode()] for s in own]
            ids[i] = np.array([x for part in spelled for x in part], "<u4").tobytes()
        return ids

    def _pair_ranks(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The rank of what each symbol and the next one of its word become."""
        rank = np.full(len(symbols), _NO_RANK)
        at = np.flatnonzero((word[:-1] == word[1:]) & (symbols[:-1] >= 0) & (symbols[1:] >= 0))
        keys = symbols[at] << 32 | symbols[at + 1]
        found = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        hit = self.pairs[found] == keys
        rank[at[hit]] = self.ranks[self.merged[found[hit]]]
        return rank

    def join_spaces(self, ids: np.ndarray) -> np.ndarray:
        """``ids`` with neighbouring single spaces merged into longer pieces:
        the leftmost pair that has a piece, again and again."""
        space, longest = int(self.letters[ord(SPACE)]), len(self.runs) - 1
        alone = np.concatenate([[False], ids == space, [False]])
        starts, ends = np.flatnonzero(~alone[:-1] & alone[1:]), np.flatnonzero(alone[:-1] & ~alone[1:])
        out, last = [], 0
        for a, b in zip(starts, ends):
            if b - a > 1:
                full, rest = divmod(b - a, longest)
                if rest and full:  # the last full piece may still trade spaces with the rest
                    full, rest = full - 1, rest + longest
                run = [1] * int(rest)
                k = 0
                while k + 1 < len(run):
                    size = run[k] + run[k + 1]
                    if size <= longest and self.runs[size]:
                        run[k : k + 2] = [size]
                        k = max(k - 1, 0)
                    else:
                        k += 1
                out += [ids[last:a], np.full(full, self.runs[longest]), np.array([self.runs[n] for n in run], np.int64)]
                last = b
        return np.concatenate([*out, ids[last:]])

    def encoder(self):
        """A function from a slice of texts to the ids of each, as little-endian
        32-bit integers between the begin and the end id."""
        memory = WordMemory(b" ", from_each(self.encode_words))
        begin, end = np.array([self.begin], "<u4").tobytes(), np.array([self.end], "<u4").tobytes()
        space = int(self.letters[ord(SPACE)])

        def run(texts: pa.Array) -> list[bytes]:
            texts = pc.replace_substring(texts, SPACE, " ")
            ids, offsets = memory(texts)
            flat, at = ids.astype("<u4").tobytes(), (offsets * 4).tolist()
            found = [flat[a:b] for a, b in zip(at, at[1:])]
            pairs = np.flatnonzero((ids[1:] == space) & (ids[:-1] == space))
            for i in np.unique(np.searchsorted(offsets, pairs, "right") - 1):
                found[i] = self.join_spaces(ids[offsets[i] : offsets[i + 1]].astype(np.int64)).astype("<u4").tobytes()
            for i in np.flatnonzero(pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)):
                found[i] = b""
            return [begin + f + end for f in found]

        return run

    def decoder(self):
        """A function from the flat ids of many texts and their offsets to the texts."""
        size = np.array([len(p) for p in self.pieces])
        start = np.cumsum(size) - size
        blob = np.frombuffer(b"".join(self.pieces), np.uint8)
        spaced = np.array([p.startswith(b" ") for p in self.pieces]) & (np.arange(len(size)) != self._unknown())

        def run(ids: np.ndarray, offsets: np.ndarray) -> list[str]:
            sizes = size[ids]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            data = blob[np.arange(ends[-1]) + np.repeat(start[ids] - ends[:-1], sizes)].tobytes()
            texts = []
            for a, b in zip(offsets, offsets[1:]):
                while a < b and not sizes[a]:
                    a += 1
                first = ends[a] + (1 if a < b and spaced[ids[a]] else 0)  # the added first space
                texts.append(data[first : ends[b]].decode("utf-8", "surrogateescape"))
            return [_REPLACED.sub("�", t) if not t.isascii() else t for t in texts]

        return run

    def _unknown(self) -> int:
        return next((i for i, p in enumerate(self.pieces) if p == " ⁇ ".encode()), -1)


def encode_pieces(docs: DataFrame, model: PieceModel, into: str = "piece_ids", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with each whole text's ids, begin and end ids included, as
    little-endian 32-bit integers in a binary column. A null or empty text has
    the begin and end ids alone."""

    def start():
        encode = model.encoder()
        return lambda texts: [pa.array(encode(texts), pa.binary())]

    return add_text_columns(docs, start, {into: "binary"}, keep=keep)


def decode_pieces(encoded: DataFrame, model: PieceModel, ids: str = "piece_ids", into: str = "text") -> DataFrame:
    """``encoded`` with the text that each row's ids stand for in place of the
    ids. Null ids give null; bytes that form no character give one U+FFFD each."""
    kept = [c for c in encoded.columns if c.lower() not in (ids.lower(), into.lower())]
    types = [f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in kept]
    names = [*kept, into]

    def run(batches):
        decode = model.decoder()
        for batch in batches:
            step = max(1, len(batch) * (1 << 20) // max(1, batch.column(0).nbytes))
            for first in range(0, len(batch), step):
                part = batch.slice(first, step)
                rows = part.column(0).to_pylist()
                flat = np.frombuffer(b"".join(r or b"" for r in rows), "<u4").astype(np.int64)
                offsets = np.concatenate([[0], np.cumsum([len(r or b"") // 4 for r in rows])])
                texts = [t if r is not None else None for t, r in zip(decode(flat, offsets), rows)]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(texts, pa.string())], names)

    return encoded.select(ids, *kept).mapInArrow(run, ", ".join([*types, f"`{into}` string"]))
