"""Test the token-counting automaton against greedy tokenization. All texts are synthetic."""

import re

from hypothesis import given
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from gridledger.llm.queries import WORD_PIECES
from gridledger.llm.token_counts import PieceAutomaton, count_tokens
from gridledger.llm.vocabularies import (
    WordPieces,
    read_word_pieces,
    resolve_vocabulary_path,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sample_rows
from tests.support import assert_rows_equal, to_sorted_tuples

PIECES = st.frozensets(
    st.text("abé", min_size=1, max_size=5).map(str.encode), max_size=14
)


def greedy_count(word, pieces):
    count, candidates = 0, pieces.initial
    while word:
        match_length = max(
            (len(piece) for piece in candidates if word.startswith(piece)), default=0
        )
        if not match_length:
            return 0
        count, word, candidates = count + 1, word[match_length:], pieces.continuing
    return count


@given(
    PIECES,
    PIECES,
    st.lists(st.text("abé", min_size=1, max_size=12), min_size=20, max_size=20),
)
def test_automaton_matches_greedy_count_for_any_vocabulary(initial, continuing, words):
    for base_pieces in (set(), {b"a", b"b"}):
        pieces = WordPieces(initial | base_pieces, continuing | base_pieces)
        automaton = PieceAutomaton(pieces)
        for word in map(str.encode, words):
            assert automaton.count(word) == greedy_count(word, pieces)


def test_token_counts_match_reference_tokenizer(spark):
    pieces = read_word_pieces(resolve_vocabulary_path(WORD_PIECES))
    # Words never contain spaces, so a space is safe to use as the continuing subword prefix.
    vocab_tokens = [
        b"[UNK]",
        *pieces.initial,
        *(b" " + piece for piece in pieces.continuing),
    ]
    token_to_id = {token.decode(): i for i, token in enumerate(vocab_tokens)}
    model = WordPiece(
        token_to_id, continuing_subword_prefix=" ", max_input_chars_per_word=1000
    )

    def compute_expected_counts(text):
        words = re.findall(r"[!-/:-@\[-`{-~]|[^!-/:-@\[-`{-~ \t-\r]+", text or "")
        token_ids = [token.id for word in words for token in model.tokenize(word)]
        return len(words), len(token_ids), token_ids.count(0)

    rows = sample_rows("documents", "doc_id", "text", scale="sf0.001")
    rows += [row for row in EDGE_CASE_ROWS if row[0] != 906]
    counts_df = count_tokens(documents(spark, rows), pieces)
    assert_rows_equal(
        to_sorted_tuples(counts_df),
        [(doc_id, *compute_expected_counts(text)) for doc_id, text in rows],
    )


def test_handles_plain_text_vocabulary_and_very_long_word(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("un\nz\n,\n##aff\n##able\n##zz\n##z\n")
    rows = [(1, "Unaffable, unknown"), (2, "z" * 200_001)]
    counts_df = count_tokens(
        documents(spark, rows), read_word_pieces(tmp_path / "vocab.txt"), True
    )
    assert to_sorted_tuples(counts_df) == [(1, 3, 5, 1), (2, 1, 100_001, 0)]
