"""Test phrase and proximity search against brute force. All texts are synthetic."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from gridledger.llm.arrays import sizes_to_offsets
from gridledger.llm.decontamination import (
    contamination,
    find_passages,
    summarise_passages,
)
from gridledger.llm.postings import build_index, pack_positions, unpack_positions
from gridledger.operators.frames import literal_table
from gridledger.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal, to_sorted_tuples

REPORT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids")


def benchmark(spark, rows):
    return literal_table(spark, rows, "item_id long, text string")


@given(st.lists(st.sets(st.integers(0, 2**31 - 1), min_size=1).map(sorted)))
def test_packed_positions_round_trip(position_lists):
    flat = np.array(
        [position for positions in position_lists for position in positions], np.int32
    )
    sizes = np.array([len(positions) for positions in position_lists], np.int64)
    assert (
        unpack_positions(pack_positions(flat, sizes_to_offsets(sizes)), sizes).tolist()
        == flat.tolist()
    )


def test_contamination_handles_ngram_boundaries_short_items_and_edge_cases(spark):
    long_text = generate_text(1, 30)
    words = long_text.split()
    items = [(2, long_text), (10, long_text), (2, long_text), (3, "ONE")]
    items += [(4, None), (5, "?"), (None, "no id here")]
    rows = [
        (
            1,
            f"{generate_text(2, 20)} {long_text.replace(' ', '_-').replace('a', 'A')} {generate_text(3, 5)}",
        ),
        (2, " ".join(words[5:14])),
        (3, " ".join(words[5:15] * 2)),
        (4, "No id here, no id"),
        *EDGE_CASE_ROWS,
    ]
    report = contamination(documents(spark, rows), benchmark(spark, items))
    assert_rows_equal(
        to_sorted_tuples(report, *REPORT_COLUMNS),
        brute_force.contamination(rows, items),
    )
    assert to_sorted_tuples(
        report.filter("doc_id BETWEEN 1 AND 4"), *REPORT_COLUMNS, "contaminated"
    ) == [
        (1, 55, 30, ["10", "2"], True),
        (2, 9, 0, [], False),
        (3, 20, 20, ["10", "2"], True),
        (4, 5, 3, [], True),
    ]


def test_frequent_terms_match_brute_force_across_segments_and_blocks(spark):
    rng = random.Random(1)

    def random_text(max_words):
        return " ".join(rng.choices("abc", [6, 3, 1], k=rng.randint(0, max_words)))

    rows = [(doc_id, random_text(40)) for doc_id in range(150)]
    items = [(item_id, f"c {random_text(12)} b b") for item_id in range(20)]
    index = materialize(build_index(documents(spark, rows), segment_bytes=3000))
    passages = find_passages(index, benchmark(spark, items), 6, slop=3, block_bytes=300)
    report = summarise_passages(index, passages)
    assert_rows_equal(
        to_sorted_tuples(report, *REPORT_COLUMNS),
        brute_force.contamination(rows, items, width=6),
    )


def test_proximity_matches_are_ordered_and_within_one_document(spark):
    texts = [
        "x a b c d",
        "a x b c x d",
        "a x b x c x d",
        "a c b d",
        "x a b",
        "c d x",
        "d c b a",
    ]
    docs = literal_table(
        spark, list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(1)
    index = materialize(build_index(docs))
    passages = find_passages(index, benchmark(spark, [(7, "a b c d")]), slop=2)
    matches = to_sorted_tuples(passages, "doc_id", "item_id", "start", "end", "exact")
    assert matches == [(0, "7", 1, 5, True), (1, "7", 0, 6, False)]


def test_empty_benchmark_reports_no_contamination(spark):
    report = contamination(
        documents(spark, [(1, "some words"), (2, "")]), benchmark(spark, [])
    )
    assert to_sorted_tuples(report, *REPORT_COLUMNS, "contaminated") == [
        (1, 2, 0, [], False),
        (2, 0, 0, [], False),
    ]
