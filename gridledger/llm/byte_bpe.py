"""Linear-time byte-level BPE encoding and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes. Instead of merging, the encoder therefore picks the longest token compatible with
the previous one and backtracks when there is none. Each prefix has only one valid sequence, so no
position is tried twice (van Antwerpen and Neubeck, 2024).

Longest-match lookups use an Aho-Corasick trie. They run only at positions the encoder visits, with
lookahead limited to the maximum token length. The trie requires strings, so bytes are represented
as Latin-1 characters. Encoding and decoding are both map-only and need no shuffle.
"""

from array import array
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridledger.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    rechunk_batches,
    list_array,
    slice_by_size,
    to_bytes_and_offsets,
)
from gridledger.llm.pieces import SPLIT_PATTERN, split_pieces
from gridledger.llm.tables import doc_id_column, map_batches, share, texts

# Keep chunks small: intermediate arrays use many times the chunk size, in addition to the caches.
_BYTES_AT_ONCE, _TOKENS_AT_ONCE = 1 << 19, 1 << 18
_MEMO_ENTRIES = 160_000
_MAX_CACHE_KEY_LENGTH = 64
_NO_MERGE = 1 << 62


class _BoundedCache(dict):
    """A size-limited cache that memoizes a function's results for short keys.

    When full, it evicts the newest eighth of its entries, since frequent keys are cached early.
    """

    def __init__(self, function: Callable) -> None:
        self._function = function

    def __missing__(self, key):
        result = self._function(key)
        if len(self) >= _MEMO_ENTRIES:
            for _ in range(_MEMO_ENTRIES // 8):
                self.popitem()
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = result
        return result


class ByteBpe:
    """A byte-level BPE tokenizer for the given merge ranks. Lookup tables are built lazily."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks, self._pattern = dict(ranks), pattern

    def __reduce__(self) -> tuple:
        return type(self), (self._ranks, self._pattern)

    def encode(self, text: str) -> np.ndarray:
        """Encode ``text`` as token ids. Special token strings are treated as ordinary text."""
        return self.encode_all(pa.array([text], pa.string())).values.to_numpy()

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of non-null texts, looking up each distinct piece only once."""
        pieces = split_pieces(texts, self._pattern)
        distinct_pieces = pieces.vocabulary.to_numpy(zero_copy_only=False)
        encoded = pa.array(
            [self._encoded[piece] for piece in distinct_pieces], pa.large_binary()
        )
        data, piece_offsets = to_bytes_and_offsets(encoded.take(pieces.codes))
        ids = np.frombuffer(data, np.int32)
        return list_array(ids, piece_offsets[pieces.bounds] // ids.itemsize)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes. Null lists give empty bytes; unknown ids raise."""
        tokens = self._spellings.take(ids.flatten())
        if tokens.null_count:
            raise IndexError("A token id is null or not in the vocabulary")
        data, token_offsets = to_bytes_and_offsets(tokens)
        return binary_array(data, token_offsets[sizes_to_offsets(_list_lengths(ids))])

    @cached_property
    def _spellings(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )

    @cached_property
    def _ids(self) -> dict[str, int]:
        return {
            token.decode("latin-1"): rank
            for token, rank in self._ranks.items()
            if token
        }

    @cached_property
    def _reach(self) -> int:
        return max(map(len, self._ranks))

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token in self._ids:
            automaton.add_word(token, token)
        return automaton

    @cached_property
    def _encoded(self) -> _BoundedCache:
        return _BoundedCache(self._encode_piece)

    @cached_property
    def _compatible(self) -> _BoundedCache:
        """Cache of whether a token pair is a valid BPE encoding. An empty token marks the start."""
        return _BoundedCache(
            lambda pair: self._merge(pair[0] + pair[1]) == tuple(filter(None, pair))
        )

    @cached_property
    def _longest(self) -> _BoundedCache:
        """Cache of the longest token at the start of a trie prefix; empty if there is none."""
        get_token = self._automaton.get
        return _BoundedCache(
            lambda prefix: prefix
            and (get_token(prefix, "") or self._longest[prefix[:-1]])
        )

    def _merge(self, text: str) -> tuple[str, ...]:
        """Apply naive BPE merging. Only called on token pairs, so the input length is bounded."""
        parts, get_rank = list(text), self._ids.get
        ranks = [get_rank(left + right, _NO_MERGE) for left, right in pairwise(parts)]
        while (min_rank := min(ranks, default=_NO_MERGE)) < _NO_MERGE:
            pos = ranks.index(min_rank)
            parts[pos] += parts.pop(pos + 1)
            del ranks[pos]
            for i in range(max(pos - 1, 0), min(pos + 1, len(ranks))):
                ranks[i] = get_rank(parts[i] + parts[i + 1], _NO_MERGE)
        return tuple(parts)

    def _encode_piece(self, piece: bytes) -> bytes:
        text = piece.decode("latin-1")
        tokens = [text] if text in self._ids else self._backtrack(text)
        return array("i", map(self._ids.__getitem__, tokens)).tobytes()

    def _backtrack(self, text: str) -> list[str]:
        compatible = self._compatible
        longest_match = self._longest
        max_token_length = self._reach
        get_prefix_length = self._automaton.longest_prefix
        tokens, dead_ends, pos = [""], set(), 0
        while lookahead := text[pos : pos + max_token_length]:
            token = longest_match[lookahead[: get_prefix_length(lookahead)]]
            while pos + len(token) in dead_ends or not compatible[tokens[-1], token]:
                while len(token) == 1:
                    dead_ends.add(pos)
                    token = tokens.pop()
                    pos -= len(token)
                token = longest_match[token[:-1]]
            tokens.append(token)
            pos += len(token)
        return tokens[1:]


def encode_documents(
    docs_df: DataFrame, tokenizer: ByteBpe, round_trip: bool = False
) -> DataFrame:
    """Tokenize each document in full, returning ``doc_id`` and ``token_ids``.

    Null or empty texts produce no tokens. Null and duplicate document ids are preserved.

    Args:
        round_trip: Also decode the token ids into a binary ``decoded`` column.
    """
    shared_tokenizer = share(docs_df.sparkSession, tokenizer)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A reused worker's Arrow pool retains memory freed by earlier tasks, which the caches cannot use.
        pa.default_memory_pool().release_unused()
        for chunk in rechunk_batches(batches, _BYTES_AT_ONCE):
            ids = shared_tokenizer.value.encode_all(chunk["text"])
            decoded = (
                {"decoded": shared_tokenizer.value.decode(ids)} if round_trip else {}
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "token_ids": ids, **decoded}
            )

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded binary" if round_trip else ""
    )
    return map_batches(texts(docs_df), encode_batches, schema)


def decode_documents(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``decoded``.

    ``decoded`` is binary because a partial token sequence may not be valid UTF-8. A null list
    decodes to empty bytes, and an out-of-vocabulary id fails the job.
    """
    shared_tokenizer = share(encoded_df.sparkSession, tokenizer)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                _list_lengths(batch["token_ids"]), _TOKENS_AT_ONCE
            ):
                doc_ids, token_ids = batch[row_slice].columns
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "decoded": shared_tokenizer.value.decode(token_ids),
                    }
                )

    input_df = encoded_df.select(
        doc_id_column(encoded_df), encoded_df["token_ids"].cast("array<int>")
    )
    return map_batches(input_df, decode_batches, "doc_id long, decoded binary")


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()
