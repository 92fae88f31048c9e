"""Test the backtracking BPE encoder against tiktoken. All texts are synthetic."""

import sys
from itertools import pairwise, product

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from gridledger.llm import byte_bpe
from gridledger.llm.byte_bpe import ByteBpe, decode_documents, encode_documents
from gridledger.llm.pieces import SPLIT_PATTERN, split_pieces
from gridledger.llm.queries import BYTE_RANKS
from gridledger.llm.vocabularies import read_ranks, resolve_vocabulary_path
from gridledger.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal, to_sorted_tuples

BYTES = [bytes([byte]) for byte in range(256)]
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [" ", "\n", "\x1c", "\x85", "\u00a0", "'s", "'LL", "<|endoftext|>", "12"]
)
ANY_CHARACTER = st.characters(exclude_categories=["Cs"])


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def expected():
    return make_tiktoken_encoding(
        read_ranks(resolve_vocabulary_path(BYTE_RANKS))
    ).encode_ordinary


@settings(max_examples=300)
@given(
    text=st.lists(
        EDGE_CASE_FRAGMENTS | ANY_CHARACTER | st.text("aeinrst", max_size=20)
    ).map("".join)
)
def test_encode_matches_tiktoken_for_any_text(tokenizer, expected, text):
    assert tokenizer.encode(text).tolist() == expected(text)


@settings(max_examples=200)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", min_size=1, max_size=30), min_size=5, max_size=5).map(
        "\n".join
    ),
)
@example(["aab"], "aaba")
def test_encode_matches_tiktoken_for_any_ranks(tokens, text):
    ranks = {
        token: rank
        for rank, token in enumerate(
            BYTES + [token_str.encode() for token_str in tokens]
        )
    }
    assert ByteBpe(ranks).encode(text).tolist() == make_tiktoken_encoding(
        ranks
    ).encode_ordinary(text)


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"(\w)\w|\s+|."])
def test_batch_split_matches_regex_for_all_short_texts(pattern):
    alphabet = "'slre1 \n\u2003"
    texts = [
        "".join(chars) for size in range(6) for chars in product(alphabet, repeat=size)
    ]
    split = split_pieces(pa.array(texts), pattern)
    pieces = split.vocabulary.take(split.codes).cast(pa.string()).to_pylist()
    expected = [[match[0] for match in regex.finditer(pattern, text)] for text in texts]
    assert [pieces[start:stop] for start, stop in pairwise(split.bounds)] == expected


@pytest.mark.parametrize("before", ["a", "1", "!"])
def test_piece_boundaries_match_tiktoken_across_unicode(before):
    # With these ranks, a character's first byte merges if and only if it continues the piece.
    tokens = BYTES + [before.encode() + byte for byte in BYTES]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0x40000, sys.maxunicode, 97),
    ]
    text = "".join(f"{before}{chr(code_point)}\n" for code_point in code_points)
    assert ByteBpe(ranks).encode(text).tolist() == make_tiktoken_encoding(
        ranks
    ).encode_ordinary(text)


def test_caches_stay_bounded_without_changing_tokens(expected, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_MEMO_ENTRIES", 16)
    encoder = ByteBpe(read_ranks(resolve_vocabulary_path(BYTE_RANKS)))
    text = generate_text(1, 2000)
    assert encoder.encode(text).tolist() == expected(text)
    assert max(len(encoder._encoded), len(encoder._compatible)) <= 16


@pytest.mark.parametrize("unit", ["a", " ", "=-", "\u8a9e", "0123456789"])
def test_encodes_very_long_piece(tokenizer, expected, unit):
    assert tokenizer.encode(unit * 5001).tolist() == expected(unit * 5001)


def test_edge_case_rows_round_trip(spark, tokenizer, expected):
    encoded = materialize(encode_documents(documents(spark, EDGE_CASE_ROWS), tokenizer))
    assert_rows_equal(
        to_sorted_tuples(encoded),
        [(doc_id, expected(text or "")) for doc_id, text in EDGE_CASE_ROWS],
    )
    with_null = encoded.union(spark.sql("SELECT 1L, CAST(NULL AS array<int>)"))
    originals = [
        (doc_id, (text or "").encode()) for doc_id, text in [*EDGE_CASE_ROWS, (1, None)]
    ]
    assert_rows_equal(
        to_sorted_tuples(decode_documents(with_null, tokenizer)), originals
    )


def test_rejects_unknown_token_id_and_incomplete_vocabulary(tokenizer):
    with pytest.raises(IndexError):
        tokenizer.decode(pa.array([[1, 50_256]]))
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})
