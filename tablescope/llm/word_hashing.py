"""Words and word shingles of many texts at once, as 64-bit hashes.

A word is a run of bytes other than the space and the control characters
0x09 to 0x0D; the letters A-Z count as a-z. A shingle is ``SHINGLE_WORDS``
consecutive words; a text with fewer words has its whole word sequence as its
one shingle, and a text without words has none. Hashes are taken over whole
Arrow buffers with numpy, so no Python object is made for a text or a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
#: Bytes of text hashed at once; the arrays over them take about 50 times as much memory.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_WORD_STEP = np.uint64(0xD1342543DE82EF95)
_IS_GAP = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of each 64-bit value over the whole value."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of whole texts with about ``limit`` bytes each (a longer text is
    a slice of its own), with the position of their first text. A null is an
    empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield first, texts.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a slice from ``text_chunks`` and the offsets of its texts."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray, ideographs: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of the texts between ``offsets`` start and end. With
    ``ideographs`` each character from U+3000 to U+9FFF, of scripts that put no
    spaces between words, is a word of its own."""
    inside = ~_IS_GAP[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    opens = offsets[:-1][offsets[:-1] < offsets[1:]]  # a text's first byte begins a word even after another text's word
    first[opens] = inside[opens]
    if ideographs:
        own = (data >= 0xE3) & (data <= 0xE9)  # the first of such a character's three bytes
        first |= own
        first[3:] |= own[:-3] & inside[3:]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


class PrefixHash:
    """Hashes of any substring of a byte array from one running sum.

    The hash of bytes s..e is the sum of table[byte] * base**(position - s),
    modulo 2**64, so equal substrings have equal hashes wherever they stand.
    """

    def __init__(self, seed: int = 1, lower_case: bool = False):
        self.table = np.random.default_rng(seed).integers(1, 2**64, 256, np.uint64)
        if lower_case:
            self.table[65:91] = self.table[97:123]
        self.base = np.uint64(_BASE)
        self.inverse = np.uint64(pow(_BASE, -1, 2**64))
        self.up = self.down = np.ones(1, np.uint64)
        self.sums = np.zeros(1, np.uint64)

    def load(self, data: np.ndarray) -> None:
        """Takes the running sum of ``data``; later calls refer to it."""
        self.load_values(self.table[data])

    def load_values(self, values: np.ndarray) -> None:
        """As ``load``, for a sequence of 64-bit hashes in place of bytes."""
        if len(self.up) <= len(values):
            size = max(len(values) + 1, CHUNK_BYTES + 1)
            self.up = np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size, self.base)]))
            self.down = np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size, self.inverse)]))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[: len(values)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the substrings from ``starts`` up to ``ends``."""
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all substrings of ``size`` bytes, one for each start."""
        n = max(0, len(self.sums) - size)
        return mix((self.sums[size:] - self.sums[:n]) * self.down[:n])


class WordHasher:
    """Word and shingle hashes of slices of texts; make one for each task."""

    def __init__(self) -> None:
        self.hashes = PrefixHash(lower_case=True)

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words, and the offsets of each text's words in them."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
        starts, ends = word_bounds(data, offsets)
        self.hashes.load(data)
        return self.hashes.of(starts, ends), np.searchsorted(starts, offsets)

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all shingles in text order, repeats included, and the
        offsets of each text's shingles in them."""
        words, offsets = self.words(texts)
        return shingle_hashes(words, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of ``size`` words of the texts whose word hashes lie between ``offsets``."""
    counts = np.diff(offsets)
    sums = np.zeros(len(words), np.uint64)
    short = np.zeros(len(words), np.uint64)
    step = np.uint64(1)
    for i in range(size):
        sums[: max(0, len(words) - i)] += words[i:] * step
        of_short = offsets[:-1][(counts > i) & (counts < size)]
        short[of_short] += words[of_short + i] * step
        step = np.uint64((int(step) * int(_WORD_STEP)) % 2**64)
    is_short = offsets[:-1][(counts > 0) & (counts < size)]
    sums[is_short] = short[is_short]
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    position = np.arange(len(words)) - np.repeat(offsets[:-1], counts)
    return mix(sums[position < np.repeat(n, counts)]), np.concatenate([[0], np.cumsum(n)])
