"""Test secret scanning against handwritten cases and brute force. All credentials are fake."""

import random

import pytest

from gridledger.llm.credentials import COMPLEMENTARY_ROLES, scan_credentials
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_rows_equal

ACCESS = "AKIA" + "X" * 12
HEX = "0f" * 16
BLOB = "Made/Up+" * 5
CASES = {
    f"\U0001f600 TOKEN = '{HEX}'": [("assign", HEX), ("hex", HEX)],
    f"{ACCESS} {ACCESS[:-1]} {HEX[1:]}": [("access", ACCESS)],
    'token=secret: "swallowed"': [],
    "to\u212aen=12345678": [],
    BLOB: [],
    f"{ACCESS} and {BLOB}": [("access", ACCESS), ("blob", BLOB)],
    f"{ACCESS}{' ' * 200}{BLOB}": [("access", ACCESS), ("blob", BLOB)],
    f"{ACCESS}{' ' * 201}{BLOB}": [("access", ACCESS)],
    "user=ann host=db.example.org": [],
    "user=ann\npwd=fake": [("login", "ann"), ("passphrase", "fake")],
    "user=ann\n \npwd=fake": [],
    "[one]\nuser=ann\n[two]\npwd=fake": [],
    "password=made-up-one, server: db.example.org:5432.": [
        ("assign", "made-up-one"),
        ("host", "db.example.org:5432"),
    ],
    "see https://example.org/page": [],
    "ftp://ann:fake@example.org/": [
        ("url_login", "ann"),
        ("url_password", "fake"),
        ("url_host", "example.org"),
    ],
}


@pytest.fixture(scope="module")
def found(spark):
    return dict(scan_credentials(documents(spark, enumerate(CASES))).collect())


@pytest.mark.parametrize("number, text", list(enumerate(CASES)), ids=range(len(CASES)))
def test_weak_matches_require_nearby_complement_in_same_scope(found, number, text):
    values = [(span.kind, text[span.value_start : span.end]) for span in found[number]]
    assert values == CASES[text]


def test_strong_spans_match_brute_force_on_random_dense_and_edge_case_rows(spark):
    rng = random.Random(6)
    fragments = ["token", "Api_Key", "secret", "=", ":", " ", '"', "é", "\n\n"]
    fragments += ["AKIA", "ab12" * 4, "Q7" * 6]
    rows = [(i, "".join(rng.choices(fragments, k=80))) for i in range(200)]
    rows += [
        *EDGE_CASE_ROWS,
        *rows[:3],
        (None, HEX),
        (7, f"user=a token={HEX} " * 5000),
    ]
    scanned = scan_credentials(documents(spark, rows)).collect()
    strong_spans = [
        (doc_id, [(span.kind, span.start, span.end) for span in spans if span.strong])
        for doc_id, spans in scanned
    ]
    assert_rows_equal(
        strong_spans,
        [(doc_id, brute_force.find_standalone_secrets(text)) for doc_id, text in rows],
    )


def test_linked_spans_match_all_pairs_comparison(spark):
    rng, max_distance = random.Random(7), 25
    prefixes = {"identifier": "user=", "secret": "pwd=", "endpoint": "host="}
    text, candidates = "", []
    for role in rng.choices(list(prefixes), k=400):
        assignment = prefixes[role] + "x" * rng.choice([4, 9, 70])
        text += " " * rng.randint(1, 40) + assignment
        candidates.append((role, len(text) - len(assignment), len(text)))

    def has_nearby_complement(role, start, end):
        complements = (
            span for span in candidates if span[0] in COMPLEMENTARY_ROLES[role]
        )
        return any(
            lo <= end + max_distance and hi >= start - max_distance
            for _, lo, hi in complements
        )

    ((_, spans),) = scan_credentials(
        documents(spark, [(1, text)]), reach=max_distance
    ).collect()
    expected = [span for span in candidates if has_nearby_complement(*span)]
    assert [(span.role, span.start, span.end) for span in spans] == expected
