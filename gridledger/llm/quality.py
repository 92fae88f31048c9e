"""Text quality scoring trained on trusted examples only.

No negative labels are needed: the classifier contrasts trusted documents with the full corpus,
treated as an unlabelled mixture of high and low quality. The texts are scanned once to build a
narrow feature table, and training iterates over that entire table.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, expr, get, lit

from gridledger.llm.arrays import rechunk_batches, list_array
from gridledger.llm.positive_unlabelled import Model, fit
from gridledger.llm.signals import SIGNALS, compute_text_signals
from gridledger.llm.tables import (
    ROW_KEY,
    doc_id_column,
    keyed_texts,
    prepare_lookup,
    map_batches,
    exclude_by_row_key,
)
from gridledger.scratch import materialize

QUALITY_THRESHOLD = 0.7


def extract_features(docs: DataFrame) -> DataFrame:
    """Return each row's key and ``features`` (full-text ``SIGNALS``). Null text counts as empty."""
    schema = "doc_id long, text_key long, features array<float>"
    return map_batches(keyed_texts(docs), _extract_feature_batches, schema)


def train_model(
    features: DataFrame, trusted: DataFrame, prior: float | None = None
) -> Model:
    """Train on materialized ``extract_features`` output, using ``trusted`` documents as positives.

    Documents are matched on ``doc_id``; null, duplicate and unmatched ids have no effect. ``prior``
    is the fraction of high-quality documents, and is estimated if omitted.
    """
    trusted_ids = prepare_lookup(
        trusted.select(doc_id_column(trusted).alias("trusted_id")).distinct()
    )
    joined = features.join(trusted_ids, expr("doc_id = trusted_id"), "left")
    examples = materialize(
        joined.selectExpr("features", "trusted_id IS NOT NULL AS positive")
    )
    return fit(examples, len(SIGNALS), prior)


def apply_model(features: DataFrame, model: Model) -> DataFrame:
    """Return each row's key and ``score``, the probability that it is high quality."""
    bias, *weights = model.weights.tolist()
    logit = sum(
        (get("features", i) * weight for i, weight in enumerate(weights)), lit(bias)
    )
    return features.select(*ROW_KEY, (1 / (1 + exp(-logit))).alias("score"))


def quality_scores(
    docs: DataFrame, trusted: DataFrame, prior: float | None = None
) -> DataFrame:
    """Train on ``docs`` and return each row's key and a ``score`` between 0 and 1.

    The score depends only on the text, so duplicate rows get the same score. Null and empty texts
    are scored like any other. If the corpus contains no trusted document, every row scores 1.
    """
    features = materialize(extract_features(docs))
    return apply_model(features, train_model(features, trusted, prior))


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` with ``quality_scores`` of at least ``threshold``, unchanged."""
    return exclude_by_row_key(
        docs, quality_scores(docs, trusted).filter(col("score") < threshold)
    )


def _extract_feature_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches):
        signals = compute_text_signals(chunk["text"])
        features = list_array(
            signals.ravel(), np.arange(len(signals) + 1) * len(SIGNALS)
        )
        yield chunk.select(ROW_KEY).append_column("features", features)
