"""Watermark-based change detection that finds changed months by reading only recent entries.

Each load saves its latest entry date as a watermark, plus a per-month digest of the rows that the
next load will re-read: those entered on the watermark date, and those whose entry time is null or
after the run date. The next load reads from the watermark onwards, including null entry times, and
compares digests. An erroneous future entry time therefore cannot advance the watermark or cause
its month to be rewritten on every run.

Deleted or backdated rows are only detected by a full comparison.
"""

from collections import Counter
from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, to_date, when, xxhash64

from gridledger.functions.clock import timestamp_literal
from gridledger.functions.periods import day_literal
from gridledger.sources.schemas import ENTERED_AT

_WATERMARK_KEY = "entered"


class LoadProgress(NamedTuple):
    """The changed months, and the load state to save once they have been written."""

    months: set[date]
    notes: dict[str, str]


def digest(*columns: str) -> Column:
    """Return an order-independent aggregate checksum over all rows, including duplicates."""
    null_flags = (isnull(column) for column in columns)
    return F.sum(xxhash64(*columns, *null_flags).cast("decimal(20)"))


def find_changed_months(
    old_state: Mapping[str, str], new_state: Mapping[str, str]
) -> set[date]:
    """Return the months that were added, removed or changed between two states."""
    changed_keys = {key for key, _ in old_state.items() ^ new_state.items()} - {
        _WATERMARK_KEY
    }
    return set(map(date.fromisoformat, changed_keys))


def filter_since_watermark(df: DataFrame, state: Mapping[str, str]) -> DataFrame:
    """Drop rows entered before the watermark, if any. The filter supports predicate pushdown."""
    if _WATERMARK_KEY not in state:
        return df
    watermark = timestamp_literal(date.fromisoformat(state[_WATERMARK_KEY]))
    return df.filter((col(ENTERED_AT) >= watermark) | isnull(ENTERED_AT))


def find_changes(
    df: DataFrame, month_col: Column, state: Mapping[str, str], run_date: date
) -> LoadProgress:
    """Detect changed months by comparing recent entries with the last load's ``state``, if any."""
    entry_day = when(to_date(ENTERED_AT) <= day_literal(run_date), to_date(ENTERED_AT))
    # One row per month and entry day.
    daily_digests = (
        filter_since_watermark(df, state)
        .groupBy(month_col, entry_day)
        .agg(digest(*df.columns))
    )
    daily_digests = [
        (str(month), day and str(day), int(day_digest))
        for month, day, day_digest in daily_digests.collect()
    ]

    watermark = max(
        (day for _, day, _ in daily_digests if day), default=state.get(_WATERMARK_KEY)
    )
    current_digests = Counter()
    overlap_digests = Counter()
    for month_key, day, day_digest in daily_digests:
        current_digests[month_key] += day_digest
        if day in (None, watermark):
            overlap_digests[month_key] += day_digest
    new_state = _digests_to_state(overlap_digests) | (
        {_WATERMARK_KEY: watermark} if watermark else {}
    )
    return LoadProgress(
        find_changed_months(state, _digests_to_state(current_digests)), new_state
    )


def _digests_to_state(digests: Mapping[str, int]) -> dict[str, str]:
    return {month: str(value) for month, value in digests.items()}
