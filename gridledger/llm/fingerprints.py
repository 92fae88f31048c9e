"""Additive document fingerprints that support incremental updates.

Each paragraph is hashed to a wide vector, and a document's fingerprint is the lane-wise sum of its
paragraph vectors modulo a power of two (Bellare and Micciancio, 1997). The result is independent of
paragraph order, and an edit only requires hashing the paragraphs it changes.

The ``equality`` lanes are uniform 32-bit integers, which make accidental collisions negligible. In
each ``likeness`` lane, a paragraph adds or subtracts the square root of its length. The cosine
similarity of two such vectors therefore estimates the fraction of text in shared paragraphs, with a
standard error of at most 0.07. This holds while the sums fit in 16 bits, or up to about 50 MB of
distinct paragraphs.
"""

import hashlib
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.types import BinaryType, DoubleType

from gridledger.llm.arrays import rechunk_batches
from gridledger.llm.tables import doc_id_column, map_batches, text_column, texts

_EQUALITY_LANES, _LIKENESS_LANES = 32, 192
_FINGERPRINT_DTYPE = np.dtype(
    [("equality", "<i4", _EQUALITY_LANES), ("likeness", "<i2", _LIKENESS_LANES)]
)
_DIGEST_DTYPE = np.dtype(
    [("equality", "<i4", _EQUALITY_LANES), ("signs", "u1", _LIKENESS_LANES // 8)]
)
_PARAGRAPH_BATCH_SIZE = 4096

EMPTY_FINGERPRINT = bytes(_FINGERPRINT_DTYPE.itemsize)


def count_paragraphs(text: str | None) -> Counter[str]:
    """Count the occurrences of each non-empty line in ``text``."""
    return Counter(filter(None, (text or "").split("\n")))


def updated(fingerprint: bytes, deltas: Mapping[str, int]) -> bytes:
    """Apply paragraph count deltas to ``fingerprint``: positive inserts, negative deletes."""
    lanes = np.frombuffer(fingerprint, _FINGERPRINT_DTYPE).copy()
    nonzero_deltas = (
        (paragraph, delta) for paragraph, delta in deltas.items() if delta
    )
    for batch in batched(nonzero_deltas, _PARAGRAPH_BATCH_SIZE):
        hashes = (
            hashlib.shake_128(text.encode()).digest(_DIGEST_DTYPE.itemsize)
            for text, _ in batch
        )
        digests = np.frombuffer(b"".join(hashes), _DIGEST_DTYPE)
        counts = np.array([delta for _, delta in batch])
        weights = counts * [math.isqrt(len(text)) for text, _ in batch]
        set_bit_weights = weights @ np.unpackbits(digests["signs"], axis=1)
        lanes["equality"] += (counts @ digests["equality"]).astype("<i4")
        lanes["likeness"] += (2 * set_bit_weights - weights.sum()).astype("<i2")
    return lanes.tobytes()


def fingerprint_of(text: str | None) -> bytes:
    """Fingerprint a full text. Return ``EMPTY_FINGERPRINT`` if it is null or has no paragraphs."""
    return updated(EMPTY_FINGERPRINT, count_paragraphs(text))


def after_edit(
    fingerprint: bytes | None, deleted: str | None, inserted: str | None
) -> bytes:
    """Return ``fingerprint`` with ``deleted`` paragraphs removed and ``inserted`` ones added."""
    deltas = count_paragraphs(inserted)
    deltas.subtract(count_paragraphs(deleted))
    return updated(fingerprint or EMPTY_FINGERPRINT, deltas)


def likeness_of(left: bytes | None, right: bytes | None) -> float:
    """Estimate similarity, from 0 (no shared paragraphs) to 1 (identical paragraphs).

    Null is treated as ``EMPTY_FINGERPRINT``.
    """
    left, right = left or EMPTY_FINGERPRINT, right or EMPTY_FINGERPRINT
    if left == right:
        return 1.0
    u, v = (
        np.frombuffer(fingerprint, _FINGERPRINT_DTYPE)["likeness"][0] * 1.0
        for fingerprint in (left, right)
    )
    return min(1.0, max(0.0, u @ v) / (math.sqrt((u @ u) * (v @ v)) or 1))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``. Null and duplicate ids are preserved."""
    fingerprint = _make_arrow_udf(fingerprint_of, BinaryType(), pa.binary())("text")
    return texts(docs).select("doc_id", fingerprint.alias("fingerprint"))


def edit_fingerprint(fingerprint: Column, deleted: Column, inserted: Column) -> Column:
    """Apply ``after_edit`` to columns, updating stored fingerprints without reading documents."""
    return _make_arrow_udf(after_edit, BinaryType(), pa.binary())(
        fingerprint, deleted, inserted
    )


def likeness(left: Column, right: Column) -> Column:
    """Compute the similarity of two fingerprint columns using ``likeness_of``."""
    return _make_arrow_udf(likeness_of, DoubleType(), pa.float64())(left, right)


def track_edits(edits: DataFrame) -> DataFrame:
    """Compute fingerprints and similarities for edits that insert text from another document.

    ``edits`` has ``doc_id``, ``text``, the ``edited`` text and the ``donor`` (source) text. Null
    texts are treated as empty. The output keeps ``doc_id``, ``text`` and ``edited``, and adds the
    original ``fingerprint``, the ``edited_fingerprint`` (derived by hashing only the changed
    paragraphs), and the original's similarity to the edited text (``near_edited``) and to the
    source text (``near_donor``).
    """
    extra_cols = (
        coalesce(edits[name], lit("")).alias(name) for name in ("edited", "donor")
    )
    input_df = edits.select(
        doc_id_column(edits).alias("doc_id"),
        text_column(edits).alias("text"),
        *extra_cols
    )
    return map_batches(
        input_df,
        _track_batches,
        "doc_id long, text string, edited string, fingerprint binary, edited_fingerprint binary,"
        " near_edited double, near_donor double",
    )


def _track_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches):
        old_texts, new_texts, source_texts = (
            chunk[name].to_pylist() for name in ("text", "edited", "donor")
        )
        old_fingerprints = list(map(fingerprint_of, old_texts))
        new_fingerprints = list(map(after_edit, old_fingerprints, old_texts, new_texts))
        yield pa.record_batch(
            {
                **{name: chunk[name] for name in ("doc_id", "text", "edited")},
                "fingerprint": old_fingerprints,
                "edited_fingerprint": new_fingerprints,
                "near_edited": list(
                    map(likeness_of, old_fingerprints, new_fingerprints)
                ),
                "near_donor": list(
                    map(
                        likeness_of, old_fingerprints, map(fingerprint_of, source_texts)
                    )
                ),
            }
        )


def _make_arrow_udf(func, spark_type, arrow_type):
    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *(column.to_pylist() for column in columns)), arrow_type
        )

    return arrow_udf(apply, spark_type)
