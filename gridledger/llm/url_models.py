"""Character-level Markov models for accepted and rejected strings, stored as DataFrames.

The models count every character n-gram of every labelled string, without pruning. Witten-Bell
smoothing weights each context by its observed counts and interpolates with the next lower order,
so the effective order varies per character. Scoring is a join on n-grams.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    expr,
    left,
    lit,
    md5,
    regexp_extract_all,
    right,
    try_divide,
    unhex,
)

from gridledger.llm.positive_unlabelled import sigmoid
from gridledger.llm.tables import prepare_lookup
from gridledger.scratch import materialize

ORDER = 4

_START, _END = "\x02", "\x03"
_CLASS_FILTERS = {"accepted": "NOT rejected", "rejected": "rejected"}

# Base backoff probability, which covers unseen characters.
_UNIFORM_PROBABILITY = 1 / 256

_BINS_PER_UNIT = 100
_NEWTON_STEPS = 50
_RIDGE = 1e-3


class Calibration(NamedTuple):
    """Logistic coefficients that map a log-likelihood ratio to a rejection probability."""

    bias: float
    slope: float

    def chance(self, ratio: Column) -> Column:
        """Return the rejection probability for a log-likelihood ``ratio``."""
        return 1 / (1 + exp(-self.bias - self.slope * ratio))


def compute_likelihood_ratios(strings: DataFrame, order: int = ORDER) -> DataFrame:
    """Compute each string's mean per-character log-likelihood ``ratio``, rejected over accepted.

    ``strings`` must hold distinct non-null strings. Rows with a non-null ``rejected`` label are
    used for training. ``order`` is the context length in characters.
    """
    padded = concat(lit(_START * order), "string", lit(_END))
    ngram_array = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    ngrams = strings.select("string", "rejected", explode(ngram_array).alias("gram"))
    counts = ngrams.groupBy("gram").agg(
        *(
            count_if(expr(predicate)).alias(label)
            for label, predicate in _CLASS_FILTERS.items()
        )
    )
    probabilities = _compute_smoothed_probabilities(materialize(counts), order)
    log_ratios = prepare_lookup(
        probabilities.selectExpr("gram", "ln(rejected / accepted) AS odds")
    )

    # Use a hash as the key to avoid copying the full string once per character.
    keyed = strings.select(unhex(md5("string")).alias("key"), "string")
    scored = keyed.select("key", explode(ngram_array).alias("gram")).join(
        log_ratios, "gram"
    )
    return keyed.join(
        scored.groupBy("key").agg(avg("odds").alias("ratio")), "key"
    ).drop("key")


def calibrate(examples: DataFrame) -> Calibration:
    """Fit Platt scaling on a histogram of all ``examples``, using ``ratio`` and ``rejected``.

    The examples should be held out from training. If either class is missing, the ratio is left
    unscaled (bias 0, slope 1).
    """
    binned = examples.groupBy(F.round(col("ratio") * _BINS_PER_UNIT) / _BINS_PER_UNIT)
    # Safe to collect: mean log ratios have a narrow range, giving a few thousand bins at most.
    histogram = binned.agg(
        *(count_if(expr(predicate)) for predicate in _CLASS_FILTERS.values())
    ).collect()
    ratio, accepted, rejected = np.array(sorted(histogram), float).reshape(-1, 3).T
    if not (accepted.any() and rejected.any()):
        return Calibration(0.0, 1.0)

    counts = accepted + rejected
    smoothed_targets = rejected * (1 - 1 / (rejected.sum() + 2)) + accepted / (
        accepted.sum() + 2
    )
    design = np.column_stack([np.ones_like(ratio), ratio])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(design @ weights)
        gradient = (counts * predicted - smoothed_targets) @ design + _RIDGE * weights
        hessian = design.T * (
            counts * predicted * (1 - predicted)
        ) @ design + _RIDGE * np.eye(2)
        weights -= np.linalg.solve(hessian, gradient) / 2
    return Calibration(*weights.tolist())


def _compute_smoothed_probabilities(counts: DataFrame, order: int) -> DataFrame:
    """Compute smoothed P(last character | context) per n-gram and class, lowest order first."""
    probabilities = None
    for context_length in range(order + 1):
        ngrams = counts.groupBy(
            right("gram", lit(context_length + 1)).alias("gram")
        ).agg(*(F.sum(label).alias(label) for label in _CLASS_FILTERS))
        if probabilities is None:
            ngrams = ngrams.withColumns(
                {
                    f"shorter_{label}": lit(_UNIFORM_PROBABILITY)
                    for label in _CLASS_FILTERS
                }
            )
        else:
            lower_order = probabilities.toDF(
                "suffix", *(f"shorter_{label}" for label in _CLASS_FILTERS)
            )
            ngrams = ngrams.join(
                lower_order, right("gram", lit(context_length)) == col("suffix")
            )

        # Each window partition has at most one row per character of the alphabet.
        context_window = Window.partitionBy(left("gram", lit(context_length)))
        smoothed = {}
        for label in _CLASS_FILTERS:
            total = F.sum(label).over(context_window)
            num_distinct = count_if(col(label) > 0).over(context_window)
            backoff = col(f"shorter_{label}")
            interpolated = try_divide(
                col(label) + num_distinct * backoff, total + num_distinct
            )
            smoothed[label] = coalesce(interpolated, backoff)
        probabilities = ngrams.withColumns(smoothed).select("gram", *_CLASS_FILTERS)
    return probabilities
