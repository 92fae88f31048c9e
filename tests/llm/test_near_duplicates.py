"""Test near-duplicate grouping against an all-pairs comparison. All texts are synthetic."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from gridledger.llm import near_duplicates
from gridledger.llm.minhash import MinHash
from gridledger.llm.near_duplicates import near_duplicate_groups
from gridledger.llm.stars import star_components
from gridledger.operators.frames import literal_table
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal, to_sorted_tuples

COMPONENT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def make_near_duplicate_rows():
    """Generate noisy copies on both sides of the threshold, a chain, and shared boilerplate."""
    rng = random.Random(4)
    words = generate_text(4, 120).split()

    def make_noisy_copy():
        positions = rng.sample(range(0, 120, 10), rng.randint(1, 5))
        return " ".join("x" if i in positions else word for i, word in enumerate(words))

    texts = [make_noisy_copy() for _ in range(120)]
    texts += [numbered_words(start, start + 60) for start in range(0, 200, 5)]
    texts += [
        f"{generate_text(5, 30)} {generate_text(100 + i, 1 + i % 12)}"
        for i in range(80)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_signature_agreement_estimates_jaccard_similarity():
    minhash = MinHash(shingle_words=1)
    texts = [
        numbered_words(i + shift, i + shift + 90)
        for i in range(0, 9000, 100)
        for shift in (0, 10)
    ]
    signatures = minhash.signatures(list(minhash.shingle_sets(pa.array(texts))))
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx(
        np.sqrt(0.8 * 0.2 / minhash.hashes), rel=0.25
    )


def test_grouping_handles_threshold_boundary_short_texts_and_edge_cases(spark):
    rows = [
        # Documents 2 and 3 share 80 and 79 of document 1's 100 shingles, respectively.
        (1, numbered_words(0, 104)),
        (2, numbered_words(0, 84).upper()),
        (3, numbered_words(21, 104)),
        (4, "two words"),
        (5, " TWO\twords\n"),
        (6, "two words more"),
        (7, "words two"),
        (8, "ÉCOLE"),
        (9, "école"),
        (10, generate_text(909, 40)),
        *EDGE_CASE_ROWS,
    ]
    groups = near_duplicate_groups(documents(spark, rows))
    assert_rows_equal(
        to_sorted_tuples(groups, *COMPONENT_COLUMNS),
        brute_force.near_duplicates(rows, width=5),
    )
    assert to_sorted_tuples(groups.filter("NOT kept"), "doc_id") == [
        (None,),
        (2,),
        (5,),
        ((1 << 63) - 1,),
    ]


def test_tiled_comparison_finds_edges_missed_by_pivots(
    spark, nothing_broadcast, monkeypatch
):
    merge_counts = []

    def spy_star_components(edges):
        roots = star_components(edges)
        merge_counts.append(roots.count())
        return roots

    def pair_small_buckets_only(members, pivot_pairs=near_duplicates._pivot_pairs):
        return pivot_pairs(members.filter("mates < 3"))

    monkeypatch.setattr(near_duplicates, "_pivot_pairs", pair_small_buckets_only)
    monkeypatch.setattr(near_duplicates, "star_components", spy_star_components)
    rows = make_near_duplicate_rows()
    groups = near_duplicate_groups(documents(spark, rows), tile_shingles=5000)
    assert_rows_equal(
        to_sorted_tuples(groups, *COMPONENT_COLUMNS),
        brute_force.near_duplicates(rows, width=5),
    )
    pivot_merges, tile_merges = merge_counts
    assert pivot_merges and tile_merges


def test_star_components_converge_on_long_chain_and_hub(spark):
    chain = random.Random(2).sample(range(100), 100)
    hub = [(999, leaf) for leaf in range(500, 600)]
    edges = literal_table(
        spark, [*pairwise(chain), *hub, *hub, (300, 300)], "a long, b long"
    )
    expected = [(node, 0) for node in range(1, 100)]
    expected += [(node, 500) for node in [*range(501, 600), 999]]
    assert to_sorted_tuples(star_components(edges)) == expected
