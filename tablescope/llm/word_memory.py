"""What each distinct word stands for, computed once in a task.

Tokenizers give a word the same ids wherever it stands, and most words of a
text have been seen before. ``WordMemory`` finds the distinct words of many
texts by their hashes, has the new ones encoded together, and puts the numbers
of all words in a row, without a Python object for a word seen before. Every
word is also compared with the remembered one byte by byte, so two words
with the same hash never share their numbers.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tablescope.llm.word_hashing import PrefixHash, text_bytes

#: Bytes of known words after which a task forgets them.
MEMORY_BYTES = 32 << 20


def stretches(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts that stand between these places of a byte array."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    flat = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(flat)])


def same_bytes(one: np.ndarray, a: np.ndarray, other: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the ``sizes`` bytes from each place ``a`` of one array equal those
    from ``b`` of the other. Both arrays go on for 8 bytes after the last place compared."""
    eights = -(-sizes // 8)
    word = np.repeat(np.arange(len(sizes)), eights)
    step = 8 * (np.arange(len(word)) - np.repeat(np.cumsum(eights) - eights, eights))
    read = lambda data, at: np.ndarray(max(0, len(data) - 7), "<u8", data, strides=(1,))[at[word] + step]
    beyond = np.maximum(0, 8 - (sizes[word] - step)).astype(np.uint64)  # bytes read past the word's end
    same = np.ones(len(sizes), bool)
    same[word[(read(one, a) ^ read(other, b)) << (beyond * np.uint64(8)) != 0]] = False
    return same


def from_each(encode: Callable[[list[str]], list[bytes]]) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """What ``WordMemory`` learns with, from a function that gives each word's
    numbers as little-endian 32-bit integers."""

    def learn(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = encode(words.to_pylist())
        return np.frombuffer(b"".join(found), "<u4"), np.array([len(f) // 4 for f in found], np.int64)

    return learn


class WordMemory:
    """``learn`` turns new words into their numbers, one after the other, and how
    many each word has; ``gaps`` are the bytes that end a word. Two gaps in a row
    have an empty word between them. After ``most`` words the memory is emptied.
    """

    def __init__(self, gaps: bytes, learn: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], most: int = 600_000):
        self.learn, self.most, self.hasher = learn, most, PrefixHash()
        self.is_gap = np.isin(np.arange(256), list(gaps))
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # of the known words, ascending
        self.slots = np.zeros(0, np.int64)  # their places in the arrays below
        self.starts = self.sizes = np.zeros(0, np.int64)  # of each word's numbers in ``values``
        self.values = np.zeros(0, np.uint32)
        self.spelled = self.lengths = np.zeros(0, np.int64)  # of each word's bytes in ``text``
        self.text = np.zeros(8, np.uint8)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words of a slice of texts, and each text's offsets
        in them."""
        data, offsets = text_bytes(texts)
        gaps = np.flatnonzero(self.is_gap[data])
        starts = np.sort(np.concatenate([offsets[:-1], gaps + 1]), kind="stable")
        ends = np.sort(np.concatenate([gaps, offsets[1:]]), kind="stable")
        words = np.searchsorted(gaps, offsets) + np.arange(len(offsets))  # each text's first word
        self.hasher.load(data)
        distinct, first, which = np.unique(self.hasher.of(starts, ends), return_index=True, return_inverse=True)
        if len(self.sizes) + len(distinct) > self.most or len(self.text) > MEMORY_BYTES:
            self.forget()
        at = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != distinct[inside]
        if new.any():
            slots = self._add(stretches(data, starts[first[new]], ends[first[new]]))
            self.hashes = np.insert(self.hashes, at[new], distinct[new])
            self.slots = np.insert(self.slots, at[new], slots)
            at = np.searchsorted(self.hashes, distinct)
        slots = self.slots[at][which]
        same = self.lengths[slots] == ends - starts
        same[same] = same_bytes(np.append(data, np.zeros(8, np.uint8)), starts[same], self.text, self.spelled[slots[same]], (ends - starts)[same])
        if not same.all():  # words whose hash belongs to another word
            slots[~same] = self._add(stretches(data, starts[~same], ends[~same]))
        sizes = self.sizes[slots]
        until = np.concatenate([[0], np.cumsum(sizes)])
        values = self.values[np.arange(until[-1]) + np.repeat(self.starts[slots] - until[:-1], sizes)]
        return values, until[words]

    def _add(self, words: pa.Array) -> np.ndarray:
        """Learns ``words`` and returns their places."""
        values, sizes = self.learn(words)
        data, offsets = text_bytes(words)
        slots = len(self.sizes) + np.arange(len(words))
        self.starts = np.concatenate([self.starts, len(self.values) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.values = np.concatenate([self.values, values])
        self.spelled = np.concatenate([self.spelled, len(self.text) - 8 + offsets[:-1]])
        self.lengths = np.concatenate([self.lengths, np.diff(offsets)])
        self.text = np.concatenate([self.text[:-8], data, np.zeros(8, np.uint8)])
        return slots
