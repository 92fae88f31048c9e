"""Detect benchmark contamination in a corpus using a positional inverted index.

Each benchmark item is split into overlapping word n-grams, which are run as phrase queries. A query
starts from the posting list of its rarest term in the corpus and intersects it with the other
terms' lists in order of increasing frequency, each shifted by the term's offset in the phrase.
Matching compares full terms rather than hashes.

Only the postings for benchmark terms are shuffled. The benchmark is broadcast one size-bounded
block at a time, and the index is searched once per block.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gridledger.llm.arrays import (
    TokenizedTexts,
    sizes_to_offsets,
    slice_by_size,
    concat_ranges,
    split_words,
)
from gridledger.llm.postings import (
    SEPARATORS,
    build_index,
    indexed_documents,
    posting_keys,
    unpack_positions,
)
from gridledger.llm.tables import (
    ROW_KEY,
    materialize_and_clean_up,
    share,
    text_column,
    exclude_by_row_key,
)
from gridledger.scratch import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 2 << 20

_CANDIDATE_BATCH_SIZE = 500_000
_ITEM_BYTES = 16
_PASSAGE_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "slot": pa.int64(),
        "doc_id": pa.int64(),
        "item_id": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "exact": pa.bool_(),
    }
)


class _Phrases(NamedTuple):
    """The distinct phrases (word n-grams) in a block of benchmark items.

    Attributes:
        terms: One row of term codes per phrase, padded with -1.
        rarest_first: Each phrase's term offsets by ascending corpus frequency, with padding last.
        owners: Indices into ``item_ids`` of the items containing each phrase, delimited by the
            offsets in ``owner_bounds``.
    """

    terms: np.ndarray
    rarest_first: np.ndarray
    owners: np.ndarray
    owner_bounds: np.ndarray
    item_ids: pa.Array


def find_passages(
    index: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the word spans ``[start, end)`` where documents match benchmark items.

    Overlapping matches of the same item are merged. An item shorter than ``window_words`` words is
    a single phrase, an item with no words matches nothing, and duplicate items count once.

    Args:
        index: The materialized output of ``build_index``.
        items: The benchmark, with ``item_id`` (returned as a string) and ``text``.
        slop: Maximum total number of extra words allowed between a phrase's words. These proximity
            matches have ``exact`` set to false.
        block_bytes: Approximate size of the benchmark text in each broadcast.
    """
    if window_words < 1 or slop < 0:
        raise ValueError("window_words must be positive and slop must not be negative")
    items = items.select(
        items["item_id"].cast("string"), text_column(items).alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + _ITEM_BYTES)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    block_col = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    block_passages = (
        _search_block(
            index, items.where(block_col == block_id).toArrow(), window_words, slop
        )
        for block_id in range(num_blocks)
    )
    return reduce(lambda acc, df: acc.union(df), block_passages)


def contamination(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Index ``docs``, search for ``items`` and return match statistics for each row.

    ``n_hit`` counts the words covered by exact matches, and ``n_near`` those covered by proximity
    matches. ``item_ids`` lists the items with exact matches, sorted as strings; an item with a null
    id contributes to the counts but is not listed. Null and empty texts are never contaminated, nor
    is any row if ``items`` is empty. Rows with a null or duplicate ``doc_id`` are each evaluated on
    their own text.
    """

    def build_report() -> DataFrame:
        index = materialize(build_index(docs))
        return summarise_passages(
            index, find_passages(index, items, window_words, slop)
        )

    return materialize_and_clean_up(docs.sparkSession, build_report)


def summarise_passages(index: DataFrame, passages: DataFrame) -> DataFrame:
    """Build the ``contamination`` report from a materialized index and its matched passages."""
    span_window = Window.partitionBy("segment", "slot", "exact").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_word_count = greatest(col("end") - greatest("start", prev_max_end), lit(0))
    match_stats = (
        passages.repartition("segment", "slot")
        .withColumn("fresh", new_word_count)
        .groupBy("segment", "slot")
        .agg(
            expr("sum(fresh) FILTER (WHERE exact) AS n_hit"),
            expr("sum(fresh) FILTER (WHERE NOT exact) AS n_near"),
            expr("sort_array(collect_set(item_id) FILTER (WHERE exact)) AS item_ids"),
        )
    )
    report = indexed_documents(index).join(match_stats, ["segment", "slot"], "left")
    return report.selectExpr(
        *ROW_KEY,
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(n_near, 0) AS n_near",
        "coalesce(item_ids, array()) AS item_ids",
        "n_hit IS NOT NULL AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``docs`` that ``contamination`` does not flag, unchanged."""
    return exclude_by_row_key(
        docs, contamination(docs, items, window_words).where("contaminated")
    )


def _search_block(
    index: DataFrame, items: pa.Table, window_words: int, slop: int
) -> DataFrame:
    spark = index.sparkSession
    words = split_words(items["text"].combine_chunks(), SEPARATORS)
    codes = np.arange(len(words.vocabulary))
    vocabulary = spark.createDataFrame(
        pa.table({"term": words.vocabulary, "code": codes})
    )
    encoded_index = index.join(broadcast(vocabulary), "term", "left")

    term_counts = (
        encoded_index.where("code IS NOT NULL")
        .groupBy("code")
        .sum("occurrences")
        .toArrow()
    )
    term_freqs = np.zeros_like(codes)
    term_freqs[term_counts[0].to_numpy()] = term_counts[1].to_numpy()
    phrases = _build_phrases(
        words, items["item_id"].combine_chunks(), term_freqs, window_words
    )
    broadcast_phrases = share(spark, phrases)

    def search(rows: pa.Table) -> pa.Table:
        return _search_segment(rows, broadcast_phrases.value, slop)

    posting_lists = encoded_index.where("code IS NOT NULL OR term IS NULL").drop(
        "term", "text_keys"
    )
    passages = materialize(
        posting_lists.groupBy("segment").applyInArrow(
            search, from_arrow_schema(_PASSAGE_SCHEMA)
        )
    )
    broadcast_phrases.destroy()
    return passages


def _build_phrases(
    words: TokenizedTexts, item_ids: pa.Array, term_freqs: np.ndarray, window_words: int
) -> _Phrases:
    word_counts = np.diff(words.bounds)
    ngram_counts = np.maximum(word_counts - window_words + 1, word_counts > 0)
    item_idx = np.repeat(np.arange(len(word_counts)), ngram_counts)
    positions = concat_ranges(words.bounds[:-1], ngram_counts)[:, None] + np.arange(
        window_words
    )
    ngrams = np.append(words.codes, np.int32(-1))[
        np.where(positions < words.bounds[item_idx + 1, None], positions, -1)
    ]
    terms, phrase_idx = np.unique(ngrams, axis=0, return_inverse=True)
    phrase_idx, phrase_items = np.unique(
        np.column_stack([phrase_idx.ravel(), item_idx]), axis=0
    ).T
    rarest_first = np.argsort(np.append(term_freqs, np.inf)[terms], axis=1).astype(
        np.int32
    )
    return _Phrases(
        terms,
        rarest_first,
        phrase_items,
        sizes_to_offsets(np.bincount(phrase_idx)),
        item_ids,
    )


def _search_segment(rows: pa.Table, phrases: _Phrases, slop: int) -> pa.Table:
    segment_metadata = rows.filter(pc.field("code").is_null())
    doc_offsets = sizes_to_offsets(segment_metadata["word_counts"][0].values.to_numpy())
    posting_lists = rows.filter(pc.field("code").is_valid()).sort_by("code")
    list_sizes = posting_lists["occurrences"].to_numpy()
    positions = unpack_positions(posting_lists["gaps"].combine_chunks(), list_sizes)
    postings = posting_keys(
        np.repeat(posting_lists["code"].to_numpy(), list_sizes), positions
    )

    passages = np.empty((3, 0), np.int64)
    for phrase_idx, start, end, is_exact in _find_phrase_matches(
        postings, doc_offsets, phrases, slop
    ):
        # The lowest bit of a span's group key is the exact-match flag.
        group_key, start, end = _merged(2 * phrase_idx + is_exact, start, end)
        items_start = phrases.owner_bounds[group_key // 2]
        items_end = phrases.owner_bounds[group_key // 2 + 1]
        item_idx = phrases.owners[concat_ranges(items_start, items_end - items_start)]
        is_exact, start, end = np.repeat(
            [group_key % 2, start, end], items_end - items_start, axis=1
        )
        passages = _merged(
            *np.hstack([passages, [2 * item_idx + is_exact, start, end]])
        )

    group_key, start, end = passages
    slot = np.searchsorted(doc_offsets, start, "right") - 1
    columns = [
        np.full(len(slot), segment_metadata["segment"][0].as_py()),
        slot,
        segment_metadata["doc_ids"][0].values.take(slot),
        phrases.item_ids.take(group_key // 2),
        start - doc_offsets[slot],
        end - doc_offsets[slot],
        group_key % 2 == 1,
    ]
    return pa.table(columns, schema=_PASSAGE_SCHEMA)


def _find_phrase_matches(
    postings: np.ndarray, doc_offsets: np.ndarray, phrases: _Phrases, slop: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the phrase index, start, end and exact flag of every match in a segment, in batches."""
    terms = phrases.terms
    rarest_first = phrases.rarest_first
    postings = np.concatenate([[-(1 << 62)], postings, [1 << 62]])
    rarest_terms = terms[np.arange(len(terms)), rarest_first[:, 0]]
    list_offsets = np.searchsorted(
        postings, posting_keys(np.arange(rarest_terms.max(initial=0) + 2), 0)
    )
    list_sizes = np.diff(list_offsets)[rarest_terms]

    for batch in slice_by_size(list_sizes, _CANDIDATE_BATCH_SIZE):
        phrase_idx = np.repeat(np.arange(batch.start, batch.stop), list_sizes[batch])
        anchor = (
            postings[
                concat_ranges(list_offsets[rarest_terms[batch]], list_sizes[batch])
            ]
            & 0xFFFFFFFF
        )
        for rank in range(1, terms.shape[1]):
            offset = rarest_first[phrase_idx, rank]
            term = terms[phrase_idx, offset]
            shift = offset - rarest_first[phrase_idx, 0]
            min_key = posting_keys(term, anchor + shift - slop * (shift < 0))
            is_candidate = (term < 0) | (
                postings[np.searchsorted(postings, min_key)] <= min_key + slop
            )
            phrase_idx = phrase_idx[is_candidate]
            anchor = anchor[is_candidate]

        start, end = _find_shortest_span(
            postings, terms[phrase_idx], rarest_first[phrase_idx, 0], anchor
        )
        extra_words = end - start - (terms[phrase_idx] >= 0).sum(axis=1)
        doc_end = doc_offsets[np.searchsorted(doc_offsets, start, "right")]
        is_match = (extra_words <= slop) & (start >= 0) & (end <= doc_end)
        yield phrase_idx[is_match], start[is_match], end[is_match], extra_words[
            is_match
        ] == 0


def _find_shortest_span(
    postings: np.ndarray,
    terms: np.ndarray,
    anchor_offset: np.ndarray,
    anchor: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shortest span around each anchor that contains its phrase's terms in order."""
    first_pos, last_pos = anchor.copy(), anchor.copy()
    for offset in range(terms.shape[1]):
        is_after = (
            (offset > anchor_offset) & (terms[:, offset] >= 0) & (last_pos < 1 << 31)
        )
        base_key = posting_keys(terms[is_after, offset], 0)
        last_pos[is_after] = (
            postings[np.searchsorted(postings, base_key + last_pos[is_after], "right")]
            - base_key
        )
    for offset in reversed(range(terms.shape[1])):
        is_before = (offset < anchor_offset) & (first_pos >= 0)
        base_key = posting_keys(terms[is_before, offset], 0)
        first_pos[is_before] = (
            postings[np.searchsorted(postings, base_key + first_pos[is_before]) - 1]
            - base_key
        )
    return first_pos, last_pos + 1


def _merged(group_key: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Merge overlapping spans within each group."""
    start_keys = np.sort(posting_keys(group_key, start))
    end_keys = np.sort(posting_keys(group_key, end))
    is_boundary = np.ones(len(start_keys) + 1, bool)
    is_boundary[1:-1] = start_keys[1:] >= end_keys[:-1]
    start_keys = start_keys[is_boundary[:-1]]
    end_keys = end_keys[is_boundary[1:]]
    return np.array([start_keys >> 32, start_keys & 0xFFFFFFFF, end_keys & 0xFFFFFFFF])
