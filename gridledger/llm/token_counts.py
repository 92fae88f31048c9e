"""Linear-time greedy WordPiece token counting, without constructing the tokens.

Longest-match-first tokenization normally backtracks after each token. Here the vocabulary is a trie
in which each node stores how to handle a mismatch: the number of tokens completed (failure pops)
and the node for the remaining suffix (failure link). See Song et al., "Fast WordPiece
tokenization", 2021. Counting is a map-only operation with no shuffle.
"""

import string
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridledger.llm.arrays import rechunk_batches, split_words, sum_segments
from gridledger.llm.tables import map_batches, share, texts
from gridledger.llm.vocabularies import WordPieces

_WORD_START, _INSIDE_WORD, _STUCK = 0, 1, -1

# Each distinct word is tokenized once per chunk, so larger chunks are more efficient.
_CHUNK_BYTES = 8 << 20


class PieceAutomaton:
    """A WordPiece trie with failure links and the number of tokens popped by each link."""

    def __init__(self, pieces: WordPieces) -> None:
        self._children: list[dict[int, int]] = [{}, {}]
        terminals = {self._insert(_WORD_START, piece) for piece in pieces.initial}
        terminals |= {self._insert(_INSIDE_WORD, piece) for piece in pieces.continuing}
        self._failure = [_STUCK] * len(self._children)
        self._pops = [0] * len(self._children)

        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for byte, child in self._children[parent].items():
                link = (
                    (_INSIDE_WORD, 1)
                    if child in terminals
                    else self._fall_back(parent, byte)
                )
                self._failure[child], self._pops[child] = link
                queue.append(child)

    def count(self, word: bytes) -> int:
        """Return the number of tokens in ``word``, or 0 if greedy tokenization fails."""
        children = self._children
        failure = self._failure
        pops = self._pops
        node, n_tokens = _WORD_START, 0
        for byte in word:
            while (child := children[node].get(byte)) is None:
                n_tokens += pops[node]
                if (node := failure[node]) == _STUCK:
                    return 0
            node = child
        while node != _INSIDE_WORD:
            n_tokens += pops[node]
            if (node := failure[node]) == _STUCK:
                return 0
        return n_tokens

    def _insert(self, node: int, piece: bytes) -> int:
        for byte in piece:
            node = self._children[node].setdefault(byte, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _fall_back(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links until ``byte`` matches; return the target node and the pop count."""
        n_popped = 0
        while self._failure[node] != _STUCK:
            node, n_popped = self._failure[node], n_popped + self._pops[node]
            if byte in self._children[node]:
                return self._children[node][byte], n_popped
        return _STUCK, 0


def count_tokens(docs: DataFrame, pieces: WordPieces, lower: bool = False) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row.

    Words are split on ASCII whitespace, and each ASCII punctuation mark is a separate word. There
    is no word length limit; a word that cannot be tokenized counts as one unknown token. All counts
    are zero for null or empty text. Null and duplicate ids pass through.

    Args:
        lower: Lowercase A-Z before tokenizing, for uncased vocabularies.
    """
    automaton = share(docs.sparkSession, PieceAutomaton(pieces))

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, _CHUNK_BYTES):
            words = split_words(
                chunk["text"], lower=lower, solitary=string.punctuation.encode()
            )
            vocab_token_counts = map(
                automaton.value.count, words.vocabulary.to_numpy(zero_copy_only=False)
            )
            token_counts = np.fromiter(vocab_token_counts, np.int32)[words.codes]
            n_unknown = sum_segments(token_counts == 0, words.bounds)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_words": np.diff(words.bounds),
                    "n_tokens": sum_segments(token_counts, words.bounds) + n_unknown,
                    "n_unknown": n_unknown,
                }
            )

    schema = "doc_id long, n_words long, n_tokens long, n_unknown long"
    return map_batches(texts(docs), count_partition_tokens, schema)
