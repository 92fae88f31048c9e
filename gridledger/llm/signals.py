"""Language-agnostic surface features of text for the quality classifier."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from gridledger.llm.arrays import (
    TokenizedTexts,
    byte_isin,
    to_bytes_and_offsets,
    split_words,
    sum_segments,
)

_PUNCTUATION = b".,;:?'\"()-"
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "sentence_marks": _PUNCTUATION,
    "symbols": string.punctuation.encode().translate(None, _PUNCTUATION),
    "line_breaks": b"\n",
}
_LETTERS = string.ascii_letters.encode() + bytes(range(128, 256))

SIGNALS = (
    *_BYTE_CLASSES,
    "words_without_letters",
    "words_with_symbols",
    "words_with_digits",
    "shouted_words",
    "short_words",
    "long_words",
    "stuttered_words",
    "repeated_word_pairs",
    "commonest_word",
    "brevity",
)

# Smoothing terms added to text lengths, so one unusual word cannot dominate a very short text.
_SPARE_WORDS, _SPARE_BYTES = 4, 24


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    """Return one row of ``SIGNALS`` in [0, 1] for each full text. Texts must be non-null."""
    data, offsets = to_bytes_and_offsets(texts)
    n_bytes = np.diff(offsets) + _SPARE_BYTES
    columns = [
        sum_segments(byte_isin(data, byte_class), offsets) / n_bytes
        for byte_class in _BYTE_CLASSES.values()
    ]

    words = split_words(texts, lower=False)
    counts = [
        sum_segments(mask[words.codes], words.bounds) for mask in _classify_words(words)
    ]
    n_words = np.diff(words.bounds) + _SPARE_WORDS
    columns += [
        count / n_words for count in (*counts, *_compute_repetition_signals(words), 1)
    ]
    return np.column_stack(columns).astype(np.float32)


def _classify_words(words: TokenizedTexts) -> Iterator[np.ndarray]:
    data, offsets = to_bytes_and_offsets(words.vocabulary)

    def count_bytes(byte_class: bytes) -> np.ndarray:
        return sum_segments(byte_isin(data, byte_class), offsets)

    yield count_bytes(_LETTERS) == 0
    yield count_bytes(_BYTE_CLASSES["symbols"]) > 0
    yield count_bytes(_BYTE_CLASSES["digits"]) > 0
    yield count_bytes(_BYTE_CLASSES["capitals"]) > 1 + count_bytes(
        string.ascii_lowercase.encode()
    )
    yield np.diff(offsets) <= 3
    yield np.diff(offsets) >= 20


def _compute_repetition_signals(words: TokenizedTexts) -> Iterator[np.ndarray]:
    """Count adjacent duplicate words, duplicate bigrams and repeats of the top word, per text."""
    n_texts = len(words.bounds) - 1
    text_ids = np.repeat(np.arange(n_texts), np.diff(words.bounds))
    codes = words.codes.astype(np.int64)
    same_text = text_ids[1:] == text_ids[:-1]
    yield np.bincount(
        text_ids[1:][same_text & (codes[1:] == codes[:-1])], minlength=n_texts
    )

    bigrams = pa.array((codes[:-1] << 32 | codes[1:])[same_text]).dictionary_encode()
    sorted_keys = np.sort(text_ids[1:][same_text] << 32 | bigrams.indices.to_numpy())
    yield np.bincount(
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 32, minlength=n_texts
    )

    word_keys, frequencies = np.unique(text_ids << 32 | codes, return_counts=True)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, word_keys >> 32, frequencies - 1)
    yield max_repeats
