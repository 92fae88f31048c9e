"""Test the quality classifier on unlabelled documents. All texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from gridledger.llm.quality import (
    QUALITY_THRESHOLD,
    apply_model,
    extract_features,
    quality_scores,
    train_model,
)
from gridledger.llm.signals import SIGNALS, compute_text_signals
from gridledger.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import to_sorted_tuples

WORD_CORRUPTIONS = [
    lambda word: word.upper() + "!!",
    lambda word: f"{word} $%",
    lambda word: " ".join([word] * 6),
]


def make_corrupted_text(doc_id):
    return " ".join(
        map(WORD_CORRUPTIONS[doc_id % 3], generate_text(doc_id, 60).split())
    )


def test_text_signals_match_hand_computed_values():
    empty_signals, signals = (
        compute_text_signals(pa.array(["", "go go go NOW! 42\n---"])) * 10
    )
    assert dict(zip(SIGNALS, signals.round(2).tolist())) == pytest.approx(
        {
            "capitals": 0.68,
            "digits": 0.45,
            "sentence_marks": 0.68,
            "symbols": 0.23,
            "line_breaks": 0.23,
            "words_without_letters": 2,
            "words_with_symbols": 1,
            "words_with_digits": 1,
            "shouted_words": 1,
            "short_words": 5,
            "long_words": 0,
            "stuttered_words": 2,
            "repeated_word_pairs": 1,
            "commonest_word": 2,
            "brevity": 1,
        }
    )
    assert np.flatnonzero(empty_signals).tolist() == [SIGNALS.index("brevity")]


@pytest.mark.parametrize("good_tenths", [3, 8])
def test_learns_prior_and_classes_without_negative_labels(spark, good_tenths):
    rows = [
        (i, generate_text(i, 60) if i % 10 < good_tenths else make_corrupted_text(i))
        for i in range(600)
    ]
    positives = [(i, None) for i in range(300) if i % 10 < good_tenths]
    features = materialize(extract_features(documents(spark, rows + EDGE_CASE_ROWS)))
    model = train_model(
        features, documents(spark, [*positives, *positives, (None, None), (-5, None)])
    )
    assert model.prior == pytest.approx(good_tenths / 10, abs=0.05)

    scores = to_sorted_tuples(apply_model(features, model), "doc_id", "score")
    assert len(scores) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    unlabelled = [(i, score) for i, score in scores if i in range(300, 600)]
    assert (
        np.mean(
            [
                (score >= QUALITY_THRESHOLD) == (i % 10 < good_tenths)
                for i, score in unlabelled
            ]
        )
        > 0.98
    )


def test_all_documents_pass_without_positive_labels(spark):
    scores = quality_scores(
        documents(spark, [(1, make_corrupted_text(1)), (2, None)]), documents(spark, [])
    )
    assert to_sorted_tuples(scores, "doc_id", "score") == [(1, 1.0), (2, 1.0)]
