"""Exact quantiles with linear interpolation, over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, floor, percentile, when

from gridledger.operators.frames import join_null_safe, filter_not_null
from gridledger.operators.running import with_range_buckets
from gridledger.operators.skew import join_group_summary
from gridledger.scratch import materialize


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *agg_exprs: Column,
    hot: bool,
) -> DataFrame:
    """Compute ``agg_exprs`` per group, followed by the named ``quantiles`` of ``value_col``."""
    if hot:
        df = materialize(df)
        quantiles_df = _compute_quantiles_by_rank(df, keys, value_col, quantiles)
        return join_null_safe(
            df.groupBy(*keys).agg(*agg_exprs), quantiles_df, keys, "left"
        )
    percentile_expr = percentile(value_col, list(quantiles.values())).alias(
        "_quantiles"
    )
    quantile_cols = {
        name: col("_quantiles")[index] for index, name in enumerate(quantiles)
    }
    return (
        df.groupBy(*keys)
        .agg(*agg_exprs, percentile_expr)
        .withColumns(quantile_cols)
        .drop("_quantiles")
    )


def with_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str, *, hot: bool
) -> DataFrame:
    """Add the group's median of ``value_col`` to each row as ``output_col``."""
    if hot:
        return join_group_summary(
            df,
            _compute_quantiles_by_rank(df, keys, value_col, {output_col: 0.5}),
            keys,
            "left",
        )
    return df.withColumn(
        output_col, percentile(value_col, 0.5).over(Window.partitionBy(*keys))
    )


def _compute_quantiles_by_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles without Spark's ``percentile``, which buffers a whole group in one task.

    Distinct values are range-partitioned into buckets. Cumulative bucket counts identify the few
    buckets that contain the target ranks, and only those are sorted.
    """
    counts_df = (
        filter_not_null(df, value_col)
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_copies"))
    )
    bucketed_df = with_range_buckets(counts_df, [*keys, value_col])
    positions = {
        name: (col("_size") - 1) * quantile for name, quantile in quantiles.items()
    }

    group_window = Window.partitionBy(*keys)
    target_buckets_df = (
        bucketed_df.groupBy(*keys, "_slice")
        .agg(F.sum("_copies").alias("_held"))
        .withColumn("_size", F.sum("_held").over(group_window))
        .withColumn(
            "_before",
            F.sum("_held").over(group_window.orderBy("_slice")) - col("_held"),
        )
        .withColumn("_positions", array(*positions.values()))
        .filter(
            "exists(_positions, at -> _before <= ceil(at) AND floor(at) < _before + _held)"
        )
    )
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy(value_col)
    ranked_df = join_group_summary(
        bucketed_df, target_buckets_df, [*keys, "_slice"]
    ).withColumn("_rank", col("_before") + F.sum("_copies").over(bucket_window))

    def value_at(position: Column) -> Column:
        return F.min(when(col("_rank") > position, col(value_col).cast("double")))

    def interpolate(position: Column) -> Column:
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return ranked_df.groupBy(*keys).agg(
        *(interpolate(position).alias(name) for name, position in positions.items())
    )
