"""Test repeated-line removal against a brute-force reference. All texts are synthetic."""

from gridledger.llm.repeated_lines import build_keep_bitmaps, apply_keep_bitmaps
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal, to_sorted_tuples

NOTICE = "All rights reserved."


def assert_matches_brute_force(spark, rows):
    docs_df = documents(spark, rows)
    assert_rows_equal(
        to_sorted_tuples(apply_keep_bitmaps(docs_df, build_keep_bitmaps(docs_df))),
        brute_force.remove_repeated_lines(rows),
    )


def test_handles_thresholds_normalization_and_edge_cases(spark):
    short_line = NOTICE[1:]
    multibyte_line = "\U0001f600" * 19
    two_doc_line = "only two documents have this"
    shared_lines = "\n".join([short_line, multibyte_line, multibyte_line + "!"])
    rows = [
        (
            1,
            f"{NOTICE}\n{shared_lines}\n{two_doc_line}\n{two_doc_line}\nÉcole normale supérieure",
        ),
        (
            2,
            f" \t{NOTICE.upper()}\r\n\n{shared_lines}\n{two_doc_line}\nécole normale supérieure\n",
        ),
        (
            3,
            f"{NOTICE}\n{shared_lines}\n{NOTICE}\nécole normale supérieure\n\u00a0{NOTICE}",
        ),
        (0, NOTICE),
        (0, NOTICE),
        (0, f"other text\n{NOTICE}"),
        (None, f"{NOTICE}\nwithout an id"),
    ]
    assert_matches_brute_force(spark, rows + EDGE_CASE_ROWS)


def test_handles_skewed_line_frequencies(spark, nothing_broadcast):
    rows = [
        (doc_id, f"{NOTICE}\n{generate_text(doc_id % 150, 12)}\n{NOTICE}")
        for doc_id in range(400)
    ]
    rows += [
        (doc_id, "\n".join(["the same line, in two documents"] * 500))
        for doc_id in (500, 501)
    ]
    assert_matches_brute_force(spark, rows)


def test_bitmap_stores_only_64_bit_words_with_removed_lines(spark):
    lines = [NOTICE if i in (1, 191) else "" for i in range(300)]
    bitmaps_df = build_keep_bitmaps(
        documents(spark, [(1, "\n".join(lines)), (2, NOTICE), (3, NOTICE)])
    )
    assert to_sorted_tuples(bitmaps_df, "doc_id", "keep") == [
        (1, [(0, ~2), (2, (1 << 63) - 1)]),
        (2, [(0, ~1)]),
    ]
