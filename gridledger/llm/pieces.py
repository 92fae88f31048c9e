"""Pre-tokenize texts into the pieces that byte-level BPE encodes independently.

With the default pattern, piece boundaries depend only on nearby characters, so a whole batch is
split with a few vectorized comparisons and no Python object per piece. Any other pattern falls back
to regex matching on each text.
"""

import unicodedata

import numpy as np
import pyarrow as pa
import regex

from gridledger.llm.arrays import TokenizedTexts, binary_array, to_bytes_and_offsets

# The split pattern of the 50k vocabularies, and the contraction suffixes it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Letters and numbers follow Unicode 16 to match tiktoken. These code points were added after 15.0
# and may be missing from Python's Unicode database.
_RECENT_LETTERS = """
    1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B
    1138E 11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF
    1E5D0-1E5ED 1E5F0 2EBF0-2EE5D
"""
_RECENT_NUMBERS = """
    10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA
"""
_LAST_LETTER = 0x323AF

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_ASCII = bytes(range(128))


def _build_code_point_classes() -> np.ndarray:
    """Build a character class lookup by code point. The last entry covers all higher code points."""
    class_by_category = {"L": _LETTER, "N": _NUMBER, "Z": _SPACE}
    categories = (
        unicodedata.category(chr(code_point))[0]
        for code_point in range(_LAST_LETTER + 1)
    )
    classes = np.array(
        [*(class_by_category.get(category, _OTHER) for category in categories), _OTHER],
        np.uint8,
    )
    classes[list(b"\t\n\v\f\r\x85")] = _SPACE
    for hex_ranges, char_class in (
        (_RECENT_LETTERS, _LETTER),
        (_RECENT_NUMBERS, _NUMBER),
    ):
        for bounds in (hex_range.split("-") for hex_range in hex_ranges.split()):
            classes[int(bounds[0], 16) : int(bounds[-1], 16) + 1] = char_class
    return classes


_CODE_POINT_CLASSES = _build_code_point_classes()


def split_pieces(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> TokenizedTexts:
    """Split each text into the matches of ``pattern``. Texts must be non-null."""
    if pattern == SPLIT_PATTERN:
        data, text_offsets = to_bytes_and_offsets(texts)
        piece_offsets = np.flatnonzero(_find_piece_starts(data, text_offsets))
        pieces = binary_array(data, piece_offsets)
        list_offsets = np.searchsorted(piece_offsets, text_offsets)
    else:
        matches = (
            [match[0] for match in regex.finditer(pattern, text)]
            for text in texts.to_pylist()
        )
        piece_lists = pa.array(matches, pa.list_(pa.binary()))
        pieces = piece_lists.flatten()
        list_offsets = piece_lists.offsets.to_numpy()
    encoded = pieces.dictionary_encode()
    return TokenizedTexts(encoded.indices.to_numpy(), encoded.dictionary, list_offsets)


def _classify_bytes(data: bytes) -> np.ndarray:
    """Label each UTF-8 byte with the class of the character it belongs to."""
    multibyte_chars = np.frombuffer(
        data.translate(None, _ASCII).decode().encode("utf-32-le"), "<u4"
    )
    byte_lengths = 2 + (multibyte_chars >= 0x800) + (multibyte_chars >= 0x10000)
    classes = np.frombuffer(
        data.translate(_CODE_POINT_CLASSES[:256].tobytes()), np.uint8
    ).copy()
    is_non_ascii = np.frombuffer(data, np.uint8) >= len(_ASCII)
    classes[is_non_ascii] = np.repeat(
        _CODE_POINT_CLASSES.take(multibyte_chars, mode="clip"), byte_lengths
    )
    return classes


def _find_piece_starts(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a ``SPLIT_PATTERN`` match, plus a true end sentinel."""
    byte_values = np.frombuffer(data, np.uint8)
    classes = _classify_bytes(data)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[text_offsets] = True

    # A piece is a run of one character class, with an optional leading space.
    is_piece_start = is_text_start.copy()
    is_piece_start[1:-1] |= (classes[1:] != classes[:-1]) & (
        byte_values[:-1] != ord(" ")
    )

    # Split off the last character of a whitespace run if more text follows.
    is_space = classes == _SPACE
    last_space_pos = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1]
    )
    while (is_continuation_byte := byte_values[last_space_pos] >> 6 == 0b10).any():
        last_space_pos -= is_continuation_byte
    is_piece_start[last_space_pos] = True

    # An apostrophe that starts a piece consumes a contraction suffix, even from a longer word.
    apostrophes = np.flatnonzero(is_piece_start[:-1] & (byte_values == ord("'")))
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[~is_text_start[positions + offset]]
            positions = positions[byte_values[positions + offset] == letter]
        is_piece_start[positions + 1], is_piece_start[positions + 1 + len(suffix)] = (
            False,
            True,
        )
    return is_piece_start
