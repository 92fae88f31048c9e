"""As-of join that finds the latest observation for each probe without a per-key cross join."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from gridledger.functions.clock import interval
from gridledger.operators.frames import append
from gridledger.operators.running import with_running_aggregates
from gridledger.operators.skew import apply_with_skew_split


def as_of(
    probes: DataFrame,
    observations: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Join each distinct probe on ``keys`` to the latest observation at or before its timestamp.

    Returns ``keys``, ``time_col`` and an ``observed`` struct holding the observation's timestamp
    and value columns, or null if there is no match within ``tolerance``. Timestamp ties go to the
    greatest observation, comparing the value columns in order.

    Implemented as a union of both inputs followed by a time-ordered running maximum per key.
    """
    value_cols = [
        name for name in observations.columns if name not in (*keys, time_col)
    ]
    timeline = append(
        observations.select(
            *keys,
            time_col,
            lit(False).alias("_probe"),
            struct(time_col, *value_cols).alias("observed")
        ),
        probes.select(*keys, time_col, lit(True).alias("_probe")),
    )

    def match_latest_observation(df: DataFrame, hot: bool) -> DataFrame:
        # Deduplicate hot keys: duplicates don't affect the max and can't be split across slices.
        df = df.distinct() if hot else df
        order_by = [time_col, "_probe", "observed"] if hot else [time_col, "_probe"]
        forward_filled = with_running_aggregates(
            df, keys, order_by, {"observed": F.max}, hot=hot
        )
        return forward_filled.filter("_probe").drop("_probe").distinct()

    within_tolerance = col(time_col) - col("observed")[time_col] <= interval(tolerance)
    return apply_with_skew_split(timeline, keys, match_latest_observation).withColumn(
        "observed", when(within_tolerance, col("observed"))
    )
