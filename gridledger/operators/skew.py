"""Skew handling that keeps a hot key, or too many regular keys, from overloading one task.

Sums and counts are safe on any key because Spark partially aggregates them before the shuffle.
Windows, medians and similar operations need a whole group in one partition. Jobs that use them go
through ``apply_with_skew_split``, which checks the group sizes first.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from gridledger.operators.frames import join_null_safe
from gridledger.scratch import materialize

GROUP_LIMIT_SETTING = "spark.gridledger.maxGroupRows"
DEFAULT_GROUP_LIMIT = 100_000
TASK_ROWS_SETTING = "spark.gridledger.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000


def apply_with_skew_split(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Apply ``transform(df, hot)`` to regular and hot groups separately and union the results.

    A group is hot if it has more rows than ``spark.gridledger.maxGroupRows``. Regular groups are
    passed already partitioned by ``keys``, so per-key operations need no further shuffle, with
    enough partitions to average at most ``spark.gridledger.rowsPerTask`` rows each. Hot groups
    are passed without repartitioning, and ``transform`` must keep them distributed across tasks.
    """
    max_group_rows = int(
        df.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT))
    )
    sizes_df = materialize(_group_sizes(df, keys, max_group_rows))
    row_counts = dict(sizes_df.groupBy("_hot").sum("_rows").collect())
    regular_count = row_counts.get(False, 0)
    hot_count = row_counts.get(True, 0)
    if not hot_count:
        return transform(_repartition_by_row_count(df, keys, regular_count), False)
    hot_keys_df = sizes_df.filter("_hot").select(*keys)
    regular_df = _repartition_by_row_count(
        join_null_safe(df, hot_keys_df, keys, "left_anti"), keys, regular_count
    )
    hot_df = join_null_safe(df, hot_keys_df, keys, "left_semi")
    return transform(regular_df, False).unionByName(transform(hot_df, True))


def join_group_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the per-group ``summary_df`` back onto ``df``, for groups of any size.

    Adaptive query execution cannot split a skewed join whose other side comes directly from an
    aggregation on the same keys. Once materialized, the summary is broadcast if its files are
    small and reshuffled otherwise, which lets Spark split the hot keys.
    """
    return join_null_safe(df, materialize(summary_df), keys, how)


def _group_sizes(df: DataFrame, keys: Sequence[str], max_group_rows: int) -> DataFrame:
    """Count ``_rows`` per ``_hot`` group, with one total for all regular groups under null keys."""
    is_hot = col("count") > max_group_rows
    return (
        df.groupBy(*keys)
        .count()
        .groupBy(
            is_hot.alias("_hot"), *(when(is_hot, col(key)).alias(key) for key in keys)
        )
        .agg(F.sum("count").alias("_rows"))
    )


def _repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys``, scaling with ``row_count`` in multiples of the core count.

    By default, Spark never exceeds the session's shuffle partition count and coalesces partitions
    by compressed size. Narrow rows need about 20 times that size in a task's hash tables and sorts.
    """
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    if row_count <= rows_per_task:
        return df.repartition(*keys)
    num_cores = spark.sparkContext.defaultParallelism
    return df.repartition(
        num_cores * math.ceil(row_count / (rows_per_task * num_cores)), *keys
    )
