"""Token counts under a unigram language model over a vocabulary's pieces.

A pre-token (a run of characters other than ASCII white space, with a space
marker before it) splits into the pieces with the greatest product of probabilities;
a text's count is the sum over its pre-tokens. The distinct pre-tokens go into
a trie. Each trie node keeps the best score of the text from the root to it,
so the forward pass runs once for every shared prefix, and the node where a
pre-token ends keeps its number of tokens.

Piece probabilities come from how often the vocabulary's own merges use each
piece in all texts. Characters outside the vocabulary count one token for each UTF-8 byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.piece_tokenizer import PieceModel
from tablescope.llm.text_jobs import add_text_columns
from tablescope.llm.word_hashing import text_chunks
from tablescope.llm.word_memory import WordMemory, from_each

SPACE = "▁"
#: Trie nodes that a task keeps before it starts a new trie.
TRIE_NODES = 2_000_000
#: What a byte outside the vocabulary adds to the score; any piece adds more.
_BYTE_SCORE = -50.0
#: Taken off each piece's score, so that of equally probable splits the shorter one is best.
_TIE = 1e-9


def learn_scores(docs: DataFrame, path: str) -> dict[str, float]:
    """Log-probabilities of the text pieces of the SentencePiece model file at
    ``path``, from their counts over every whole text of ``docs``.

    Each piece counts once more than it occurs, so one that no text uses still has a
    score. A task reports one number for each piece, and the sums are as many as the pieces.
    """
    from sentencepiece import SentencePieceProcessor

    library, model = SentencePieceProcessor(model_file=path), PieceModel.load(path)
    size = library.get_piece_size()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, counts = model.encoder(), np.zeros(size, np.int64)
        for batch in batches:
            for _, texts in text_chunks(batch.column(0)):
                counts += np.bincount(np.frombuffer(b"".join(encode(texts)), "<u4"), minlength=size)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["piece", "n"])

    counts = np.ones(size)
    for row in docs.select(F.col("text").cast("string")).mapInArrow(count, "piece bigint, n bigint").groupBy("piece").agg(F.sum("n").alias("n")).collect():
        counts[row.piece] += row.n
    texts = [i for i in range(size) if not (library.is_control(i) or library.is_byte(i) or library.is_unknown(i))]
    scores = np.log(counts / counts[texts].sum())
    return {library.id_to_piece(i): float(scores[i]) for i in texts}


class CountingTrie:
    """Pre-tokens by their letters. Each node has its children, its best score
    and the tokens which that takes."""

    def __init__(self, scores: dict[str, float]):
        self.scores = {piece: score - _TIE for piece, score in scores.items()}
        self.longest = max(map(len, scores), default=1)
        self.restart()

    def restart(self) -> None:
        """Forgets every pre-token."""
        self.children: list[dict[str, int]] = [{}]
        self.forward = [0.0]
        self.tokens = [0]

    def insert(self, word: str) -> int:
        """Adds a pre-token and returns its number of tokens."""
        if not word:
            return 0
        marked, path, node = SPACE + word, [0], 0
        for end, letter in enumerate(marked, 1):
            below = self.children[node].get(letter)
            if below is None:
                below = self.children[node][letter] = len(self.forward)
                self.children.append({})
                self._score(marked, end, path)
            path.append(below)
            node = below
        return self.tokens[node]

    def _score(self, text: str, end: int, path: list[int]) -> None:
        """Appends the best score of the first ``end`` letters of ``text``, whose
        shorter beginnings are the nodes of ``path``."""
        forward, piece_score = self.forward, self.scores.get
        size = len(text[end - 1].encode())
        best, tokens = forward[path[-1]] + size * _BYTE_SCORE, self.tokens[path[-1]] + size
        for start in range(max(0, end - self.longest), end):
            own = piece_score(text[start:end])
            if own is not None and forward[path[start]] + own > best:
                best, tokens = forward[path[start]] + own, self.tokens[path[start]] + 1
        forward.append(best)
        self.tokens.append(tokens)


def count_tokens(docs: DataFrame, scores: dict[str, float], keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_words`` and ``n_tokens``, the pre-tokens and tokens of
    each whole text; both are 0 for a null or empty text. Of equally probable
    splits the one with fewer tokens counts."""

    def start():
        trie = CountingTrie(scores)

        def learn(words: list[str]) -> list[bytes]:
            if len(trie.forward) > TRIE_NODES:
                trie.restart()
            return [trie.insert(word).to_bytes(4, "little") for word in words]

        memory = WordMemory(b" \t\n\v\f\r", from_each(learn))

        def run(texts: pa.Array) -> list[pa.Array]:
            counts, offsets = memory(texts)
            sums = np.stack([np.concatenate([[0], np.cumsum(x, dtype=np.int64)]) for x in (counts > 0, counts)])
            return [pa.array(n) for n in np.diff(sums[:, offsets])]

        return run

    return add_text_columns(docs, start, {"n_words": "bigint", "n_tokens": "bigint"}, keep=keep)
