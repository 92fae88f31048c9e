"""Tokenizer vocabulary readers. Files are read on the driver."""

import base64
import os
from pathlib import Path
from typing import NamedTuple

import sentencepiece


class WordPieces(NamedTuple):
    """Word-initial and continuation pieces, with their prefix markers stripped."""

    initial: frozenset[bytes]
    continuing: frozenset[bytes]


def resolve_vocabulary_path(name: str, folder: str | os.PathLike | None = None) -> Path:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


def read_ranks(path: str | os.PathLike) -> dict[bytes, int]:
    """Read a byte-level BPE vocabulary with one base64 token and its rank (token id) per line."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def read_word_pieces(path: str | os.PathLike) -> WordPieces:
    """Read a SentencePiece ``.model``, or a text vocabulary with ``##`` continuation prefixes."""
    if Path(path).suffix == ".model":
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_token_checks = (model.is_control, model.is_unknown, model.is_byte)
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_token_checks)
        ]
        initial, continuing = _split_by_marker(model.id_to_piece(ids), "▁")
    else:
        continuing, initial = _split_by_marker(
            Path(path).read_text("utf-8").split("\n"), "##"
        )
    return WordPieces(initial, continuing)


def _split_by_marker(
    pieces: list[str], marker: str
) -> tuple[frozenset[bytes], frozenset[bytes]]:
    marked = {
        piece[len(marker) :].encode() for piece in pieces if piece.startswith(marker)
    }
    unmarked = {piece.encode() for piece in pieces if not piece.startswith(marker)}
    return frozenset(marked - {b""}), frozenset(unmarked - {b""})
