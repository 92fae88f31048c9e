"""Running aggregates over groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, spark_partition_id

from gridledger.operators.frames import append
from gridledger.scratch import materialize

AggregateFunction = Callable[[str], Column]


def with_range_buckets(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by`` into similarly sized buckets, with the ID in ``_slice``.

    Range boundaries are sampled, so the result is materialized to keep the bucket IDs stable.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, AggregateFunction],
    *,
    hot: bool,
    inclusive: bool = True,
) -> DataFrame:
    """Replace each column in ``aggregates`` with its running ``F.sum``, ``F.max`` or ``F.min``.

    The window is partitioned by ``keys`` and sorted ascending by ``order_by``. The frame ends at
    the current row if ``inclusive``, and at the previous row otherwise.

    With ``hot``, groups are split into similarly sized range buckets. Each bucket gets a seed row
    holding the aggregate of all earlier buckets and is then processed independently. No task
    handles more than one bucket, or one row per bucket.
    """
    if not hot:
        frame_end = Window.currentRow if inclusive else -1
        window = Window.partitionBy(*keys).orderBy(*order_by)
        window = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return df.withColumns(
            {name: agg_fn(name).over(window) for name, agg_fn in aggregates.items()}
        )

    bucketed_df = with_range_buckets(df, [*keys, *order_by])
    bucket_aggs_df = bucketed_df.groupBy(*keys, "_slice").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
    )
    seed_rows_df = with_running_aggregates(
        bucket_aggs_df, keys, ["_slice"], aggregates, hot=False, inclusive=False
    )
    # Assign one bucket per task; hash partitioning would give some tasks several and others none.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    seeded_df = append(
        bucketed_df.withColumn("_real", lit(True)),
        seed_rows_df.withColumn("_real", lit(False)),
    ).repartitionById(num_partitions, "_slice")
    running_df = with_running_aggregates(
        seeded_df,
        [*keys, "_slice"],
        ["_real", *order_by],
        aggregates,
        hot=False,
        inclusive=inclusive,
    )
    return running_df.filter("_real").drop("_slice", "_real")
