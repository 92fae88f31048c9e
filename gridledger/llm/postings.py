"""A positional inverted index of a corpus, stored as a regular table.

The corpus is split into segments of a few megabytes. Each segment has one row per term, holding
the term's word positions within the segment, and one row with a null term that lists the segment's
documents. This bounds the size of a posting list regardless of term frequency, and keeps all the
posting lists needed for a match in the same segment.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, posexplode
from pyspark.sql.pandas.types import from_arrow_schema

from gridledger.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    rechunk_batches,
    list_array,
    to_bytes_and_offsets,
    split_words,
)
from gridledger.llm.tables import ROW_KEY, keyed_texts, map_batches

SEGMENT_BYTES = 4 << 20

# Terms are delimited by any non-alphanumeric ASCII character.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.binary(),
        "occurrences": pa.int64(),
        "gaps": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "text_keys": pa.list_(pa.int64()),
        "word_counts": pa.list_(pa.int64()),
    }
)


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build the inverted index of ``docs``. Write it to a table, then query that table.

    A stored index can be reused across benchmarks. Each row of ``docs`` is a separate document,
    even if its id is null or duplicated. A null text has no words, and a text longer than
    ``segment_bytes`` gets its own segment.
    """
    build_segments = partial(_build_segments, segment_bytes=segment_bytes)
    return map_batches(
        keyed_texts(docs), build_segments, from_arrow_schema(_INDEX_SCHEMA)
    )


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return each document's ``segment``, ``slot`` within the segment, row key and ``n_words``."""
    entries = posexplode(arrays_zip("doc_ids", "text_keys", "word_counts"))
    exploded = index.where("term IS NULL").select("segment", entries)
    return exploded.select("segment", "pos", "col.*").toDF(
        "segment", "slot", *ROW_KEY, "n_words"
    )


def posting_keys(term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Pack postings into int64 keys that sort by term, then by position."""
    return (term_ids.astype(np.int64) << 32) + positions


def pack_positions(positions: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Delta-encode non-empty ascending lists as varints (7 data bits, high continuation bit)."""
    gaps = np.diff(positions, prepend=0)
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    widths = 1 + sum((gaps >= 1 << bits).view(np.uint8) for bits in (7, 14, 21, 28))
    byte_offsets = sizes_to_offsets(widths)
    packed = np.empty(byte_offsets[-1], np.uint8)
    write_indices = byte_offsets[:-1]
    while len(gaps):
        has_more = gaps > 0x7F
        packed[write_indices] = (
            gaps.astype(np.uint8) & 0x7F | has_more.view(np.uint8) << 7
        )
        gaps, write_indices = gaps[has_more] >> 7, write_indices[has_more] + 1
    return binary_array(packed, byte_offsets[offsets])


def unpack_positions(packed: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """Decode and concatenate the lists encoded by ``pack_positions``, given their ``sizes``."""
    data = np.frombuffer(to_bytes_and_offsets(packed)[0], np.uint8)
    end_indices = np.flatnonzero(data < 0x80)
    widths = np.diff(end_indices, prepend=-1)
    gaps = data[end_indices].astype(np.int64)
    for lookback in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > lookback)
        gaps[pending] = (
            gaps[pending] << 7 | data[end_indices[pending] - lookback] & 0x7F
        )
    prefix_sums = sizes_to_offsets(gaps)
    return prefix_sums[1:] - np.repeat(prefix_sums[sizes_to_offsets(sizes)[:-1]], sizes)


def _build_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    first_segment_id = TaskContext.get().partitionId() << 32
    for segment_id, chunk in enumerate(
        rechunk_batches(batches, segment_bytes), first_segment_id
    ):
        words = split_words(chunk["text"], SEPARATORS)
        list_offsets = [0, chunk.num_rows]
        yield _build_index_batch(
            segment_id,
            doc_ids=list_array(chunk["doc_id"], list_offsets),
            text_keys=list_array(chunk["text_key"], list_offsets),
            word_counts=list_array(np.diff(words.bounds), list_offsets),
        )
        postings = np.sort(posting_keys(words.codes, np.arange(len(words.codes))))
        occurrences = np.bincount(words.codes)
        gaps = pack_positions(postings.astype(np.int32), sizes_to_offsets(occurrences))
        yield _build_index_batch(
            segment_id, term=words.vocabulary, occurrences=occurrences, gaps=gaps
        )


def _build_index_batch(
    segment_id: int, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    null_columns = {field.name: pa.nulls(n_rows, field.type) for field in _INDEX_SCHEMA}
    return pa.record_batch(
        null_columns | columns | {"segment": np.full(n_rows, segment_id)},
        schema=_INDEX_SCHEMA,
    )
