"""Operators on time spans that avoid pairwise span-to-span and span-to-point range joins."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from gridledger.functions.clock import interval
from gridledger.operators.frames import append, scalar_aggregate
from gridledger.operators.running import with_running_aggregates
from gridledger.operators.skew import apply_with_skew_split
from gridledger.scratch import materialize


def with_chain_start(
    spans_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    *,
    hot: bool,
    gap: timedelta = timedelta(0),
) -> DataFrame:
    """Sessionize spans into chains and add ``chain_start``, the earliest start in each chain.

    Within each ``keys`` group, a span continues the current chain if it starts at most ``gap``
    after the maximum end of the preceding spans. Pass the same column as ``start_col`` and
    ``end_col`` to sessionize points. Rows must be distinct.
    """
    order_by = [
        start_col,
        *(name for name in spans_df.columns if name not in (*keys, start_col)),
    ]
    max_end_df = with_running_aggregates(
        spans_df.withColumn("_reach", col(end_col)),
        keys,
        order_by,
        {"_reach": F.max},
        hot=hot,
        inclusive=False,
    )
    is_new_chain = isnull("_reach") | (col(start_col) > col("_reach") + interval(gap))
    flagged_df = max_end_df.withColumn(
        "chain_start", when(is_new_chain, col(start_col))
    ).drop("_reach")
    return with_running_aggregates(
        flagged_df, keys, order_by, {"chain_start": F.max}, hot=hot
    )


def aggregate_active_spans(
    points_df: DataFrame, spans_df: DataFrame, key: str, subkey: str
) -> DataFrame:
    """Aggregate the spans with the same ``key`` that are active at each distinct point.

    ``points_df`` has ``key``, ``subkey`` and ``start``; ``spans_df`` also has an exclusive ``end``.
    No value may be null. Points with no active span are dropped. The result adds ``spans`` (the
    active span count), ``own_spans`` (how many also match ``subkey``) and ``latest_start``.

    A sweep line computes the counts as running sums of +1 at each start and -1 at each end. It
    also indexes the points, so each span covers an index range, and ``latest_start`` is the
    maximum start over the ranges that cover a point.
    """
    valid_spans_df = spans_df.filter(col("end") > col("start"))
    events_expr = """inline(IF(end IS NULL,
        array(struct(start AS at, 0 AS spans)),
        array(struct(start AS at, 1 AS spans), struct(end AS at, -1 AS spans))))"""
    order_by = ["at", "is_point", subkey, "start", "end"]

    def run_sweep_line(df: DataFrame, hot: bool) -> DataFrame:
        events_df = df.distinct().selectExpr(
            "*", "end IS NULL AS is_point", events_expr
        )
        events_df = events_df.selectExpr(
            "*", "spans AS own_spans", "int(is_point) AS points"
        )
        events_df = with_running_aggregates(
            events_df, [key], order_by, {"spans": F.sum, "points": F.sum}, hot=hot
        )
        events_df = events_df.filter("NOT is_point OR spans > 0")
        return with_running_aggregates(
            events_df, [key, subkey], order_by, {"own_spans": F.sum}, hot=hot
        )

    counts_df = materialize(
        apply_with_skew_split(
            append(points_df, valid_spans_df), [key], run_sweep_line
        ).drop("at", "end")
    )
    covered_points_df = counts_df.filter("is_point").select(
        key,
        subkey,
        "start",
        "spans",
        "own_spans",
        (col("points") - 1).alias("position"),
    )
    ranges_df = (
        counts_df.filter("NOT is_point")
        .groupBy(key, col("start").alias("latest_start"))
        .agg(F.min("points").alias("low"), F.max("points").alias("high"))
    )
    return with_max_over_ranges(covered_points_df, ranges_df, key, "latest_start").drop(
        "position"
    )


def with_max_over_ranges(
    positions_df: DataFrame, ranges_df: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Add the maximum ``value_col`` over the ranges that cover each distinct row's ``position``.

    Each range is the half-open integer interval ``[low, high)``. Rows not covered by any range
    with the same ``key`` are dropped.

    As in a segment tree, each range maps to at most two aligned blocks per power-of-two size, and
    each position joins to the one block of each size that contains it. The cost is logarithmic in
    the range length, regardless of how many ranges overlap.
    """
    blocks_df = materialize(
        ranges_df.filter("low < high")
        .selectExpr("*", "explode(sequence(0, length(bin(high - low)) - 1)) AS _level")
        .selectExpr(
            "*",
            "shiftright(low - 1, _level) + 1 AS _first",
            "shiftright(high, _level) AS _stop",
        )
        .filter("_first < _stop")
        .selectExpr("*", "explode(array(_first, _stop - 1)) AS _block")
        .groupBy(key, "_level", "_block")
        .agg(F.max(value_col).alias(value_col))
    )
    return (
        positions_df.withColumn("_top", scalar_aggregate(blocks_df, F.max("_level")))
        .selectExpr("*", "explode(sequence(0, _top)) AS _level")
        .selectExpr("*", "shiftright(position, _level) AS _block")
        .join(blocks_df, [key, "_level", "_block"])
        .groupBy(*positions_df.columns)
        .agg(F.max(value_col).alias(value_col))
    )
