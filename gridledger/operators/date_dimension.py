"""Add calendar columns by joining a date dimension.

Formatting labels costs several times more than reading a row, so labels are computed once per
distinct date and joined back. The dimension has at most one row per day, so it is safe to broadcast.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, explode

from gridledger.operators.frames import join_preserving_column_order

CalendarColumnBuilder = Callable[[Column, Column], Mapping[str, Column]]


def with_calendar(
    df: DataFrame, dates: DataFrame, build_columns: CalendarColumnBuilder
) -> DataFrame:
    """Add the calendar columns returned by ``build_columns(day, first_day)`` to ``df``.

    ``dates`` must contain only the date column of ``df``, with the same distinct values; duplicates
    are allowed. It is passed separately because it can usually come from a much cheaper query plan.
    """
    (date_col,) = dates.columns
    date_dimension = (
        dates.distinct()
        .agg(collect_list(date_col).alias("_days"), F.min(date_col).alias("_first"))
        .select(explode("_days").alias(date_col), "_first")
        .withColumns(dict(build_columns(col(date_col), col("_first"))))
        .drop("_first")
    )
    return join_preserving_column_order(df, broadcast(date_dimension), date_col, "left")
