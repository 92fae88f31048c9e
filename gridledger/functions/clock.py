"""Arithmetic on timezone-naive timestamps (``TIMESTAMP_NTZ``).

The sources record local time without a time zone. ``timestampdiff`` and ``date_trunc`` would
convert these values through the session time zone and shift any that fall in a daylight saving
gap, so this module uses timestamp subtraction instead.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    floor,
    lit,
    raise_error,
    to_date,
    try_to_timestamp,
    unix_micros,
    when,
)

from gridledger.functions.columns import ColumnOrName, as_column

DAY = timedelta(days=1)
_TIMESTAMP_ORIGIN = datetime.min
_EPOCH = date(1970, 1, 1)
_TIME_OF_DAY_DATE = date(1900, 1, 1)


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. A date is treated as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def interval(duration: timedelta) -> Column:
    """Return an interval literal for timestamp arithmetic and comparisons."""
    return expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def day_start(day: ColumnOrName) -> Column:
    """Return midnight at the start of ``day``."""
    return as_column(day).cast("timestamp_ntz")


def parse_timestamp(
    value: ColumnOrName, pattern: str | None = None, strict: bool = True
) -> Column:
    """Parse ``value`` as a ``TIMESTAMP_NTZ``, using ISO 8601 or a Spark datetime ``pattern``.

    A value must match in full and be a valid date and time. Invalid values fail the job if
    ``strict`` is set and become null otherwise. Nulls are preserved. The pattern must not include
    a time zone, and no time zone conversion is applied.
    """
    text = as_column(value).cast("string")
    if pattern is None:
        parsed = text.try_cast("timestamp_ntz")
    else:
        utc_timestamp = try_to_timestamp(concat(text, lit("|Z")), lit(f"{pattern}|X"))
        parsed = timestamp_literal(_EPOCH) + unix_micros(utc_timestamp) * interval(
            timedelta(microseconds=1)
        )
    if not strict:
        return parsed
    error_message = concat(
        lit(f"Not a time of the form {pattern or 'ISO 8601'}: "), text
    )
    return when(text.isNotNull(), coalesce(parsed, raise_error(error_message)))


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)").cast("double")


def elapsed_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional minutes from ``start`` to ``end``."""
    return elapsed_seconds(start, end) / 60


def elapsed_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return elapsed_seconds(start, end) / 3600


def whole_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the minutes from ``start`` to ``end``, truncated toward zero."""
    return ((as_column(end) - as_column(start)).cast("long") / 60).cast("long")


def time_of_day(timestamp: ColumnOrName) -> Column:
    """Return the time of day in whole seconds, dated 1900-01-01 as reporting tools expect."""
    seconds = _seconds_since_origin(timestamp) % int(DAY.total_seconds())
    return timestamp_literal(_TIME_OF_DAY_DATE) + seconds.cast("interval second")


def slot_number(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the clock-aligned slot of ``width`` (whole seconds) for ``timestamp``."""
    return floor(_seconds_since_origin(timestamp) / int(width.total_seconds()))


def slot_start(slot_index: ColumnOrName, width: timedelta) -> Column:
    """Return the start timestamp of a slot, given its index from ``slot_number``."""
    seconds = as_column(slot_index) * int(width.total_seconds())
    return timestamp_literal(_TIMESTAMP_ORIGIN) + seconds.cast("interval second")


def last_day_covered(end: ColumnOrName) -> Column:
    """Return the last date in an interval whose ``end`` is exclusive."""
    return to_date(as_column(end) - interval(timedelta(microseconds=1)))


def _seconds_since_origin(timestamp: ColumnOrName) -> Column:
    return (as_column(timestamp) - timestamp_literal(_TIMESTAMP_ORIGIN)).cast("long")
