"""Deterministic ranking by floating-point sums.

Floating-point sums vary in their last digits with the order of addition. To keep that rounding
error from breaking ties differently between runs, totals within a relative tolerance are treated
as tied and ordered by a tiebreaker column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    greatest,
    lag,
    row_number,
    when,
)

from gridledger.operators.skew import join_group_summary
from gridledger.scratch import materialize

TIE_TOLERANCE = 1e-9


def rank_within_groups(
    df: DataFrame, keys: Sequence[str], metric_col: str, tiebreak_col: str
) -> DataFrame:
    """Add ``place``, the 1-based rank by descending ``metric_col``. Use only on small groups."""
    window = Window.partitionBy(*keys).orderBy(desc(metric_col))
    is_tied = _is_tied(lag(metric_col).over(window), col(metric_col))
    levels_df = df.withColumn("_level", when(is_tied, None).otherwise(col(metric_col)))
    return _with_rank(
        levels_df.withColumn("_level", F.min("_level").over(window)), keys, tiebreak_col
    )


def top(
    df: DataFrame, keys: Sequence[str], metric_col: str, tiebreak_col: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with their rank in ``place``, for groups of any size.

    The first pass finds the top totals and the second ranks every row that ties with one of them.
    In both, Spark limits each input partition to ``n`` rows per group before the shuffle.
    """
    df = materialize(df)
    window = Window.partitionBy(*keys).orderBy(desc(metric_col))
    top_values_df = (
        df.withColumn("_row", row_number().over(window))
        .filter(col("_row") <= n)
        .groupBy(*keys)
        .agg(collect_list(metric_col).alias("_leading"))
    )
    max_tied_value = array_max(
        F.filter("_leading", lambda x: _is_tied(x, col(metric_col)))
    )
    candidates_df = (
        join_group_summary(df, top_values_df, keys)
        .withColumn("_level", max_tied_value)
        .drop("_leading")
    )
    return _with_rank(
        candidates_df.filter("_level IS NOT NULL"), keys, tiebreak_col
    ).filter(col("place") <= n)


def _is_tied(left: Column, right: Column) -> Column:
    return F.abs(left - right) <= TIE_TOLERANCE * greatest(F.abs(left), F.abs(right))


def _with_rank(df: DataFrame, keys: Sequence[str], tiebreak_col: str) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(
        desc("_level"), asc_nulls_last(tiebreak_col)
    )
    return df.withColumn("place", row_number().over(window)).drop("_level")
