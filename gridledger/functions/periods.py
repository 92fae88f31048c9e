"""Calendar period expressions and report labels for weeks, months and years."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    datediff,
    dayofmonth,
    expr,
    floor,
    last_day,
    lit,
    lpad,
    monthname,
    trunc,
    weekday,
    weekofyear,
)

from gridledger.functions.columns import ColumnOrName, as_column


def year_start_literal(year: int) -> Column:
    """Return 1 January of ``year`` as a literal comparable with dates and naive timestamps."""
    return day_literal(date(year, 1, 1))


def day_literal(day: date) -> Column:
    """Return ``day`` as a date literal."""
    return expr(f"DATE '{day.isoformat()}'")


def in_or_after_year(timestamp: ColumnOrName, year: int) -> Column:
    """Return whether ``timestamp`` falls in ``year`` or later.

    Uses a range predicate, which can be pushed down to files and databases, unlike
    ``year(timestamp) >= n``.
    """
    return as_column(timestamp) >= year_start_literal(year)


def in_months(column: str, months: Iterable[date]) -> Column:
    """Return whether ``column`` falls in any of ``months``, using ranges for predicate pushdown."""
    month_indices = {month.year * 12 + month.month - 1 for month in months}
    bounds = sorted(month_indices ^ {index + 1 for index in month_indices})
    dates = [f"DATE '{bound // 12:04}-{bound % 12 + 1}-1'" for bound in bounds]
    predicates = (
        f"{column} >= {start} AND {column} < {end}"
        for start, end in zip(dates[::2], dates[1::2])
    )
    return expr(" OR ".join(predicates) or "false")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday of the week."""
    return trunc(day, "week")


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(day, "month")


def year_start(day: ColumnOrName) -> Column:
    """Return the first day of the year."""
    return trunc(day, "year")


def year_start_weekday(day: ColumnOrName) -> Column:
    """Return the ISO weekday of the first day of the year (Monday is 1)."""
    return weekday(year_start(day)) + 1


def month_number(day: ColumnOrName) -> Column:
    """Return a sequential month index, for window frames measured in months."""
    return F.year(day) * 12 + F.month(day)


def hours_in_month(day: ColumnOrName) -> Column:
    """Return the number of hours in the month, assuming 24-hour days."""
    return dayofmonth(last_day(day)) * 24


def week_index(day: ColumnOrName, first_day: ColumnOrName) -> Column:
    """Return the 1-based week index relative to ``first_day``. Weeks without data leave gaps."""
    return floor(datediff(day, first_day) / 7) + 1


def month_name(day: ColumnOrName) -> Column:
    """Return the abbreviated month name, e.g. ``Jan``."""
    return monthname(day)


def month_label(day: ColumnOrName) -> Column:
    """Format the month and two-digit year, e.g. ``Jan-25``."""
    return concat(month_name(day), lit("-"), _zero_pad(F.year(day) % 100, 2))


def year_month(day: ColumnOrName, separator: str = "-") -> Column:
    """Format the year and month, e.g. ``2025-01``, or ``202501`` with an empty separator."""
    return concat(_zero_pad(F.year(day), 4), lit(separator), _zero_pad(F.month(day), 2))


def iso_week(day: ColumnOrName) -> Column:
    """Return the zero-padded ISO week number, e.g. ``07``."""
    return _zero_pad(weekofyear(day), 2)


def week_label(day: ColumnOrName) -> Column:
    """Format the ISO week, e.g. ``Sem 07``."""
    return concat(lit("Sem "), iso_week(day))


def year_week_label(day: ColumnOrName) -> Column:
    """Format the year and ISO week, e.g. ``2025 - S 07``.

    Uses the calendar year rather than the ISO year, so 2021-01-01 gives ``2021 - S 53``.
    """
    return concat(F.year(day).cast("string"), lit(" - S "), iso_week(day))


def _zero_pad(number: Column, digits: int) -> Column:
    return lpad(number.cast("string"), digits, "0")
