"""Test the properties of document fingerprints. All texts are synthetic."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from gridledger.llm.fingerprints import (
    EMPTY_FINGERPRINT,
    after_edit,
    edit_fingerprint,
    fingerprint_documents,
    fingerprint_of,
    likeness,
    likeness_of,
)
from gridledger.llm.neighbours import with_next_text
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal, to_sorted_tuples

PARAGRAPHS = st.lists(st.text("abé", min_size=1, max_size=2), max_size=5)
SKEWED_ID_ROWS = [(i**5, str(i)) for i in range(400)]


@given(PARAGRAPHS, PARAGRAPHS)
def test_fingerprints_are_equal_iff_paragraph_multisets_are_equal(left, right):
    is_equal = fingerprint_of("\n".join(left)) == fingerprint_of(
        "\n\n".join(reversed(right))
    )
    assert is_equal == (Counter(left) == Counter(right))


@given(PARAGRAPHS, PARAGRAPHS, PARAGRAPHS)
def test_incremental_update_matches_recomputed_fingerprint(
    unchanged, deleted, inserted
):
    before = fingerprint_of("\n".join(unchanged + deleted))
    after = after_edit(before, "\n".join(deleted), "\n".join(inserted))
    assert after == fingerprint_of("\n".join(inserted + unchanged))


def test_repeated_paragraphs_do_not_overflow_to_empty_fingerprint():
    assert (
        fingerprint_of("a\n" * (1 << 16)) != EMPTY_FINGERPRINT == fingerprint_of(None)
    )


@pytest.mark.parametrize("common", [0, 5, 10, 18, 20])
def test_similarity_estimates_fraction_of_shared_text(common):
    def make_fingerprint_pair(seed):
        lines = generate_text(seed, 12 * 40).split("\n")
        return (
            fingerprint_of("\n".join(lines[start : start + 20]))
            for start in (0, 20 - common)
        )

    estimates = [likeness_of(*make_fingerprint_pair(seed)) for seed in range(30)]
    assert np.mean(estimates) == pytest.approx(common / 20, abs=0.05)


def test_updates_and_compares_stored_fingerprints_without_source_text(spark):
    stored = col("fingerprint")
    extended = edit_fingerprint(stored, lit(None).cast("string"), lit("P.S."))
    fingerprints = fingerprint_documents(documents(spark, EDGE_CASE_ROWS))
    actual = fingerprints.select(
        "*", extended.alias("extended"), likeness(stored, stored).alias("likeness")
    )
    expected = [
        (doc_id, fingerprint_of(text), fingerprint_of(f"{text or ''}\nP.S."), 1.0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(to_sorted_tuples(actual), expected)


@pytest.mark.parametrize("rows", [[(5, "alone")], EDGE_CASE_ROWS + SKEWED_ID_ROWS])
def test_next_text_follows_descending_id_with_wraparound(spark, rows):
    filled = [(doc_id, text or "") for doc_id, text in rows]
    ordered = sorted(filled, key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))
    expected = [
        (*row, next_row[1]) for row, next_row in zip(ordered, ordered[1:] + ordered[:1])
    ]
    assert_rows_equal(
        to_sorted_tuples(with_next_text(documents(spark, rows))), expected
    )
