"""Vectorized helpers shared by operator tasks: chunking, ragged arrays and word tokenization."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
ASCII_WHITESPACE = string.whitespace.encode()

# Per-row overhead added to the text size, so that chunks of very short texts are also bounded.
_ROW_BYTES = 256


class TokenizedTexts(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts.

    Attributes:
        codes: Each word's index in ``vocabulary``.
        vocabulary: The distinct words, as bytes.
        bounds: Offsets into ``codes``. Text ``i`` has the words ``codes[bounds[i]:bounds[i + 1]]``.
    """

    codes: np.ndarray
    vocabulary: pa.BinaryArray
    bounds: np.ndarray


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment, returning 0 for empty ones. ``offsets`` must cover all of ``values``."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of total size up to ``max_size``; an oversized item gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to about ``max_bytes`` of ``text``. An oversized text gets its own batch."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        *full_slices, last_slice = slice_by_size(
            pc.binary_length(combined["text"]).to_numpy() + _ROW_BYTES, max_bytes
        )
        yield from (combined[row_slice] for row_slice in full_slices)
        pending = [combined[last_slice]]
    yield from pending


def to_bytes_and_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of an array of non-null strings."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets. Inverse of ``to_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray | list[int]
) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def byte_isin(data: bytes, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``members``."""
    return np.frombuffer(
        data.translate(bytes(byte in members for byte in range(256))), bool
    )


def split_words(
    texts: pa.Array,
    separators: bytes = ASCII_WHITESPACE,
    lower: bool = True,
    solitary: bytes = b"",
) -> TokenizedTexts:
    """Split non-null texts into words on ASCII ``separators``.

    Each character in ``solitary`` becomes a separate word. ``lower`` lowercases A-Z only.
    """
    data, offsets = to_bytes_and_offsets(texts)
    in_word = ~byte_isin(data, separators)
    is_joinable = ~byte_isin(data, separators + solitary) if solitary else in_word
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~(is_joinable[1:] & is_joinable[:-1])
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = in_word[text_starts]

    word_bytes = (data.lower() if lower else data).translate(None, separators)
    words = binary_array(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    encoded = words.dictionary_encode()
    word_offsets = np.searchsorted(np.flatnonzero(is_word_start), offsets)
    return TokenizedTexts(encoded.indices.to_numpy(), encoded.dictionary, word_offsets)
