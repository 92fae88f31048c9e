"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations

Row = tuple[int | None, str | None]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def ngrams(words: Sequence[str], width: int) -> list[tuple[str, ...]]:
    starts = range(max(len(words) - width + 1, bool(words)))
    return [tuple(words[start : start + width]) for start in starts]


def contamination(
    docs: Iterable[Row], items: Iterable[Row], width: int = 10
) -> list[tuple]:
    """Return each document's id, word count, matched word count and sorted matching item ids."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in ngrams(terms(text), width):
            item_ids_by_ngram[ngram].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    report = []
    for doc_id, text in docs:
        words = terms(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        report.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return report


def near_duplicates(
    docs: Sequence[Row], width: int, threshold_pct: int = 80
) -> list[tuple]:
    """Return each document's id, shingle count and the smallest id in its connected component."""
    shingle_sets = [
        set(ngrams(re.findall(r"[^ \t-\r]+", ascii_lower(text)), width))
        for _, text in docs
    ]
    components = [{idx} for idx in range(len(docs))]
    for i, j in combinations(
        sorted(range(len(docs)), key=lambda idx: len(shingle_sets[idx])), 2
    ):
        smaller, larger = shingle_sets[i], shingle_sets[j]
        if (
            smaller
            and 100 * len(smaller) >= threshold_pct * len(larger)
            and components[i] is not components[j]
        ):
            overlap = len(smaller & larger)
            if 100 * overlap >= threshold_pct * (len(smaller) + len(larger) - overlap):
                merged = components[i] | components[j]
                for idx in merged:
                    components[idx] = merged
    min_ids = [
        min({docs[idx][0] for idx in component} - {None}, default=None)
        for component in components
    ]
    return [
        (doc_id, len(shingles), min_id)
        for (doc_id, _), shingles, min_id in zip(docs, shingle_sets, min_ids)
    ]


def remove_repeated_lines(
    docs: Sequence[Row], min_chars: int = 20, min_documents: int = 3
) -> list[tuple]:
    """Return each document's id, line count, dropped line count and remaining text."""
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in ascii_lower(text).split("\n"):
            doc_ids_by_line[line.strip(" \t\v\f\r")].add(doc_id)

    def should_keep(doc_id: int | None, line: str) -> bool:
        key = ascii_lower(line).strip(" \t\v\f\r")
        is_repeated = (
            len(key) >= min_chars and len(doc_ids_by_line[key]) >= min_documents
        )
        return not is_repeated or doc_id == max(doc_ids_by_line[key] - {None})

    report = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        report.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return report


def find_standalone_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Return spans of secrets that need no complementary match, ordered by start, then kind."""
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_regex, re.IGNORECASE | re.ASCII), 2, 8),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
        ("hex", re.compile("[0-9a-f]+"), 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
