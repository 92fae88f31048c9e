"""URL filtering with allow/block rules and a model-based fallback for unmatched URLs.

URLs that match a rule are used to train two character language models, one on allowed URLs and one
on blocked URLs. An unmatched URL is blocked if the calibrated difference between its two
per-character log-likelihoods favours the blocked class.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from gridledger.llm.expressions import ascii_lower
from gridledger.llm.tables import prepare_lookup
from gridledger.llm.url_models import ORDER, calibrate, compute_likelihood_ratios
from gridledger.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_CALIBRATION_FOLDS = 5
_BYTES_PER_NARROW_ROW = 32


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    order: int = ORDER,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    A URL that is null or lacks ``://`` gets an empty host and path, matches no rule, and is scored
    normally. Host/path pairs are deduplicated before training so that frequent URLs do not bias the
    models. If either class has no training examples, ``block_chance`` is null and unmatched URLs
    are allowed. Null and duplicate ids are preserved.

    Args:
        rules: Mapping of ``host/path`` to verdict. A rule matches the host and its subdomains by
            path prefix. The longest rule takes precedence, and block rules win ties.
        order: Context length of the models, in characters.
        threshold: The ``block_chance`` above which an unmatched URL is blocked.

    Returns:
        One row per input row, with ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and
        ``block_chance``.
    """
    url = coalesce(pages["url"].cast("string"), lit(""))
    parsed_urls = pages.select(
        pages["page_id"],
        ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    ).withColumns({"decided": _match_rule(rules), "string": concat("host", "path")})

    labelled = parsed_urls.select(
        "string", (col("decided.verdict") == BLOCK).alias("rejected")
    )
    probabilities = _predict_block_probabilities(
        materialize(labelled.distinct()), order
    )
    probabilities = prepare_lookup(
        probabilities, 1 + octet_length("string") / _BYTES_PER_NARROW_ROW
    )
    predicted_verdict = when(col("block_chance") > threshold, BLOCK).otherwise(ALLOW)
    return parsed_urls.join(probabilities, "string").select(
        "page_id",
        "host",
        "path",
        "decided.rule",
        coalesce("decided.verdict", predicted_verdict).alias("verdict"),
        "block_chance",
    )


def _match_rule(rules: Mapping[str, str]) -> Column:
    """Return a struct of the best matching ``rule`` and its ``verdict``, or null if none match."""
    match_exprs = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    ):
        if rules[rule] not in (ALLOW, BLOCK):
            raise ValueError(f"Rule {rule} must {ALLOW} or {BLOCK}, not {rules[rule]}")
        host, slash, path = rule.partition("/")
        host_matches = concat(lit("."), "host").endswith(ascii_lower(lit(f".{host}")))
        outcome = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        match_exprs.append(
            when(host_matches & col("path").startswith(slash + path), outcome)
        )
    return coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _predict_block_probabilities(strings: DataFrame, order: int) -> DataFrame:
    """Train on the labelled strings, calibrate on a holdout fold, and score every string."""
    is_holdout = pmod(xxhash64("string"), lit(_CALIBRATION_FOLDS)) == 0
    training = strings.withColumn("rejected", when(~is_holdout, col("rejected")))
    if not training.agg(F.min("rejected") < F.max("rejected")).first()[0]:
        return strings.select("string", lit(None).cast("double").alias("block_chance"))
    ratios = materialize(compute_likelihood_ratios(training, order))
    calibration = calibrate(ratios.join(strings.filter(is_holdout), "string"))
    return ratios.select(
        "string", calibration.chance(col("ratio")).alias("block_chance")
    )
