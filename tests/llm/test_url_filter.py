"""Test URL rules on handwritten cases and URL models against a reference. All URLs are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from gridledger.llm.queries import URL_RULES
from gridledger.llm.url_filter import ALLOW, BLOCK, classify_urls
from gridledger.llm.url_models import compute_likelihood_ratios
from gridledger.operators.frames import literal_table
from tests.support import assert_rows_equal, to_sorted_tuples

CASES = {
    "https://A.Example.ORG/es/1?x=/y#z": ("a.example.org", "/es/1", "example.org/es/"),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
    "x://org/\n": ("org", "/\n", "org/"),
    "http://example.org": ("example.org", "", None),
    "http://example.org?/es/": ("example.org", "", None),
    "http://example.org:80/es/": ("example.org:80", "/es/", None),
    "http://É.example.com/de/http://b": ("É.example.com", "/de/http://b", "com/de/"),
    "http://example.net/" + "é" * 50_000: ("example.net", "/" + "é" * 50_000, None),
    "example.org/es/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def pages(spark, rows):
    df = literal_table(spark, list(rows), "page_id long, url string")
    return df.withColumns(
        {name: lit(0) for name in ("host", "path", "string", "verdict")}
    )


def witten_bell(strings, order):
    padded = ["\x02" * order + string + "\x03" for string in strings]
    ngrams = [
        text[i - order : i + 1] for text in padded for i in range(order, len(text))
    ]

    def compute_prob(context, character):
        lower_order_prob = compute_prob(context[1:], character) if context else 1 / 256
        char_counts = Counter(
            ngram[-1] for ngram in ngrams if ngram[:-1].endswith(context)
        )
        if not char_counts:
            return lower_order_prob
        return (char_counts[character] + len(char_counts) * lower_order_prob) / (
            char_counts.total() + len(char_counts)
        )

    def compute_mean_log_prob(string):
        text = "\x02" * order + string + "\x03"
        log_probs = [
            math.log(compute_prob(text[i - order : i], text[i]))
            for i in range(order, len(text))
        ]
        return sum(log_probs) / len(log_probs)

    return compute_mean_log_prob


def test_parses_host_and_path_and_matches_longest_rule(spark):
    rows = [*enumerate(CASES), (None, None), (0, next(iter(CASES)))]
    classified_rows = to_sorted_tuples(classify_urls(pages(spark, rows), URL_RULES))
    assert_rows_equal(
        [row[:4] for row in classified_rows],
        [(page_id, *CASES[url]) for page_id, url in rows],
    )
    for *_, rule, verdict, block_prob in classified_rows:
        assert verdict == URL_RULES.get(rule, BLOCK if block_prob > 0.5 else ALLOW)


def test_likelihood_ratios_match_witten_bell_reference(spark):
    labels = {
        "abab": False,
        "abc": False,
        "cca\U0001f600": True,
        "cab": True,
        "bz": None,
        "": None,
    }
    accepted_model, rejected_model = (
        witten_bell([string for string in labels if labels[string] is label], 2)
        for label in (False, True)
    )
    strings_df = literal_table(
        spark, list(labels.items()), "string string, rejected boolean"
    )
    expected = [
        (string, rejected_model(string) - accepted_model(string)) for string in labels
    ]
    assert_rows_equal(
        to_sorted_tuples(compute_likelihood_ratios(strings_df, order=2)), expected
    )


def test_unmatched_urls_are_classified_like_similar_labeled_urls(spark):
    rng = random.Random(3)
    words = {
        ALLOW: "library museum garden school".split(),
        BLOCK: "casino bets pills win".split(),
    }

    def make_url(verdict, tld):
        name, page = ("-".join(rng.sample(words[verdict], 2)) for _ in range(2))
        return f"https://{name}.example.{tld}/{page}/{rng.randrange(1000)}"

    matched_rows = [
        (0, make_url(*args)) for args in [(ALLOW, "org"), (BLOCK, "com")] * 150
    ]
    unmatched_rows = [
        (page_id, make_url(verdict, "net"))
        for page_id, verdict in [(1, ALLOW), (2, BLOCK)] * 50
    ]
    classified_df = classify_urls(
        pages(spark, matched_rows + unmatched_rows), {"org/": ALLOW, "com/": BLOCK}
    )
    predictions = to_sorted_tuples(
        classified_df.filter("rule IS NULL"), "page_id", "verdict"
    )
    assert Counter(predictions) == {(1, ALLOW): 50, (2, BLOCK): 50}


def test_unmatched_urls_are_allowed_with_single_class_training_data(spark):
    pages_df = pages(
        spark, [(1, "http://a.example.com/"), (2, "http://a.example.net/")]
    )
    classified_df = classify_urls(pages_df, {"com/": BLOCK})
    assert to_sorted_tuples(classified_df, "page_id", "verdict") == [
        (1, BLOCK),
        (2, ALLOW),
    ]
    assert classified_df.filter("block_chance IS NOT NULL").isEmpty()
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(pages_df, {"com/": "deny"})
