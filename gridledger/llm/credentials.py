"""Detect secrets and related credential parts using built-in Spark functions.

Strong patterns indicate a credential on their own. Weak patterns, such as a username, a short
password or a host, are too common to report individually but together form a working credential.
Each match therefore has a role, and a weak match is only reported if a part with a complementary
role is within ``reach`` of it in the same scope. A scope ends at a blank line or a ``[section]``
header.

Only offsets are shuffled, never text. The range join uses pre-aggregated bins of width ``reach``,
so it stays linear regardless of match density.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count_if,
    create_map,
    explode,
    expr,
    floor,
    get,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from gridledger.llm.tables import materialize_and_clean_up, texts
from gridledger.scratch import materialize

MAX_LINK_DISTANCE = 200

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
COMPLEMENTARY_ROLES = {
    IDENTIFIER: [SECRET],
    SECRET: [IDENTIFIER, ENDPOINT],
    ENDPOINT: [SECRET],
}


class Detector(NamedTuple):
    """A detection rule for one kind of credential part.

    Attributes:
        pattern: A Java regular expression ending in its only capture group, which holds the value.
        min_chars: Minimum value length. Shorter matches are dropped but still consume their text.
        strong: Whether a match is reported even if it is not linked to another part.
        value_only: Whether the span covers only the value, excluding the context before it.
    """

    kind: str
    role: str | None
    pattern: str
    min_chars: int = 1
    strong: bool = False
    value_only: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_HOST_PATTERN = r"[A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?"
_URL_USER_PATTERN = r"[^\s/:@]"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        min_chars=8,
        strong=True,
    ),
    Detector("access", IDENTIFIER, r"(AKIA[A-Z0-9]{12,})", strong=True),
    Detector("hex", SECRET, r"([0-9a-f]{32,})", strong=True),
    Detector(
        "login",
        IDENTIFIER,
        rf"(?<![A-Za-z])(?i:user(?:_?name)?|login|(?:user|client|account|app|key)_?s?id){_ASSIGNMENT_PATTERN}"
        r"([\w.@+-]+)",
    ),
    Detector(
        "passphrase",
        SECRET,
        rf"""(?<![A-Za-z])(?i:pass(?:word|wd|phrase)?|pwd|pin|secret|key){_ASSIGNMENT_PATTERN}([^\s"',;]+)""",
        min_chars=4,
    ),
    Detector(
        "blob", SECRET, r"(?<![A-Za-z0-9/+])([A-Za-z0-9/+]{40})(?![A-Za-z0-9/+=])"
    ),
    Detector(
        "url_login",
        IDENTIFIER,
        rf"://({_URL_USER_PATTERN}++)(?=:[^\s/@]++@)",
        value_only=True,
    ),
    Detector(
        "url_password",
        SECRET,
        rf"://{_URL_USER_PATTERN}*+:([^\s/@]++)(?=@)",
        value_only=True,
    ),
    Detector(
        "url_host", ENDPOINT, rf"://(?:[^\s/@]*+@)?({_HOST_PATTERN})", value_only=True
    ),
    Detector(
        "host",
        ENDPOINT,
        rf"(?<![A-Za-z])(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?!\w++://)({_HOST_PATTERN})",
    ),
)

_SPAN_FIELDS = ("kind", "role", "start", "value_start", "end", "strong")
_SCOPE_BREAK = Detector("break", None, r"(\n)(?=[\t\x20\r]*+\n|\[[^\n\]]++\])")


def scan_credentials(
    docs_df: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id`` and credential ``spans``, sorted by start, then detector order.

    Each span has a ``kind``, a ``role`` and code point offsets ``start`` and ``end`` (exclusive).
    The value to redact begins at ``value_start``. ``strong`` flags matches from strong detectors,
    and ``linked`` flags those within ``reach`` code points of a complementary part. Matches of the
    same kind are leftmost and non-overlapping. Weak spans contained in a strong span are dropped.
    Null or empty texts have no spans. Rows with null or duplicate ids are scanned independently.
    """
    if reach < 1:
        raise ValueError("reach must be positive")

    def build_report() -> DataFrame:
        matches = array(
            *(_extract_matches(detector) for detector in (*detectors, _SCOPE_BREAK))
        )
        row_id = monotonically_increasing_id().alias("row")
        scanned_df = materialize(
            texts(docs_df).select(row_id, "doc_id", matches.alias("matches"))
        )
        parts_df = _flag_linked_parts(
            materialize(_explode_credential_parts(scanned_df, detectors)), reach
        )
        span = struct(*_SPAN_FIELDS, "linked").alias("span")
        sorted_spans = sort_array(collect_list(struct("start", "rank", span)))["span"]
        spans_df = (
            parts_df.filter("strong OR linked")
            .groupBy("row")
            .agg(sorted_spans.alias("spans"))
        )
        report_df = scanned_df.join(spans_df, "row", "left")
        return report_df.selectExpr("doc_id", "coalesce(spans, array()) AS spans")

    return materialize_and_clean_up(docs_df.sparkSession, build_report)


def _extract_matches(detector: Detector) -> Column:
    """Return each match's end offset relative to the previous end, span length and value length."""
    # Spark's regex functions don't return offsets, so include the preceding text to derive them.
    prefixed_pattern = lit(rf"\G(?s:.*?)({detector.pattern})")

    def get_lengths(group: int) -> Column:
        return transform(
            regexp_extract_all("text", prefixed_pattern, group), lambda x: length(x)
        )

    groups = {"advance": 0, "chars": 2 if detector.value_only else 1, "value_chars": 2}
    lengths = arrays_zip(
        *(get_lengths(group).alias(name) for name, group in groups.items())
    )
    return when(col("text").rlike(detector.pattern), lengths)


def _explode_credential_parts(
    scanned_df: DataFrame, detectors: Sequence[Detector]
) -> DataFrame:
    """Return one row per part with its detector ``rank`` and attributes, offsets and ``scope``."""
    detector_columns = {
        name: get(lit([getattr(detector, name) for detector in detectors]), col("rank"))
        for name in ("kind", "role", "min_chars", "strong")
    }
    by_detector_df = scanned_df.select(
        "row", posexplode("matches").alias("rank", "matches")
    )
    matches_df = by_detector_df.select(
        "row", "rank", posexplode("matches")
    ).repartition("row")
    end = F.sum("col.advance").over(Window.partitionBy("row", "rank").orderBy("pos"))
    offsets_df = matches_df.select(
        "row", "rank", "col.*", end.alias("end")
    ).withColumns(
        {
            "start": expr("end - chars"),
            "value_start": expr("end - value_chars"),
            **detector_columns,
        }
    )

    running_window = Window.partitionBy("row").orderBy("start")
    scoped_df = offsets_df.filter(
        "role IS NULL OR value_chars >= min_chars"
    ).withColumns(
        {
            "scope": count_if(isnull("role")).over(running_window),
            "covered_to": F.max(when(col("strong"), col("end")).otherwise(0)).over(
                running_window
            ),
        }
    )
    parts_df = scoped_df.filter("role IS NOT NULL AND (strong OR end > covered_to)")
    return parts_df.select("row", "scope", "rank", *_SPAN_FIELDS)


def _flag_linked_parts(parts_df: DataFrame, reach: int) -> DataFrame:
    """Add a ``linked`` flag for parts with a complementary part within ``reach`` in their scope.

    A span padded by ``reach`` is wider than a bin (``cell``), so it covers at least one edge of
    every bin it overlaps. It therefore overlaps a part in that bin if and only if it overlaps the
    range from the minimum start to the maximum end of the bin's parts.
    """

    def explode_bins(padding: int) -> Column:
        start = col("start") - padding
        end = col("end") + padding
        return explode(sequence(floor(start / reach), floor(end / reach)))

    bins_df = parts_df.withColumn("cell", explode_bins(0))
    bins_df = bins_df.groupBy("row", "scope", "cell", col("role").alias("wanted")).agg(
        F.min("start").alias("first"), F.max("end").alias("last")
    )
    complementary_roles = create_map(
        *(lit(item) for pair in COMPLEMENTARY_ROLES.items() for item in pair)
    )
    probe_df = parts_df.withColumn("wanted", explode(complementary_roles[col("role")]))
    joined_df = probe_df.withColumn("cell", explode_bins(reach)).join(
        bins_df, bins_df.columns[:4], "left"
    )
    in_range = (col("first") <= col("end") + reach) & (
        col("last") >= col("start") - reach
    )
    return joined_df.groupBy(*parts_df.columns).agg(
        (count_if(in_range) > 0).alias("linked")
    )
