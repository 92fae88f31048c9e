"""Helpers for reading corpus tables and joining results back without overloading a single task."""

import pickle
from collections.abc import Callable, Sequence
from os import PathLike

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, struct, xxhash64
from pyspark.sql.types import StructType

from gridledger.llm.arrays import CHUNK_BYTES
from gridledger.scratch import materialize, new_folder, short_lived_files

BROADCAST_LIMIT_SETTING = "spark.gridledger.maxBroadcastRows"
DEFAULT_BROADCAST_LIMIT = 500_000
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Composite key that distinguishes rows even when ids are duplicated or null.
ROW_KEY = ("doc_id", "text_key")


def read_corpus(spark: SparkSession, folder: str | PathLike, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def doc_id_column(docs: DataFrame) -> Column:
    """Return the ``doc_id`` column cast to long."""
    return docs["doc_id"].cast("long")


def text_column(docs: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(docs["text"].cast("string"), lit(""))


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text`` column."""
    return docs.select(
        doc_id_column(docs).alias("doc_id"), text_column(docs).alias("text")
    )


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Return ``texts`` with the ``text_key`` hash that completes ``ROW_KEY``."""
    return texts(docs).withColumn("text_key", xxhash64("text"))


def row_key_condition(docs: DataFrame, keyed_df: DataFrame) -> Column:
    """Build the condition for joining documents to a table on ``ROW_KEY``."""
    same_id = doc_id_column(docs).eqNullSafe(keyed_df["doc_id"])
    return same_id & (xxhash64(text_column(docs)) == keyed_df["text_key"])


def exclude_by_row_key(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded`` on ``ROW_KEY``, preserving all document columns."""
    keys = prepare_lookup(excluded.select(*ROW_KEY).distinct())
    return docs.join(keys, row_key_condition(docs, keys), "left_anti")


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run ``mapInArrow`` on wide rows, setting a small session batch size if none is configured.

    Each task holds several copies of a batch off-heap, and Spark's default batch size is 64 MB.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, CHUNK_BYTES)
    return df.mapInArrow(func, schema)


def materialize_and_count(
    df: DataFrame, weight: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count, or the sum of ``weight`` if given."""
    materialized = materialize(df)
    if weight is None:
        return materialized, materialized.count()
    return materialized, materialized.agg(F.sum(weight.cast("long"))).first()[0] or 0


def broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if ``count`` (in narrow rows) is within the session's limit."""
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    return broadcast(df) if count <= int(limit) else df


def prepare_lookup(df: DataFrame, weight: Column | None = None) -> DataFrame:
    """Materialize the lookup side of a join, to be broadcast if small and shuffled otherwise.

    For variable-size rows, ``weight`` gives each row's size as an equivalent number of narrow rows.
    """
    return broadcast_if_small(*materialize_and_count(df, weight))


def aggregate_for_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(...)`` for a result that will be joined back to ``df``.

    Spark applies skew join optimization only if it shuffles both sides for that join. Grouping by
    a struct prevents it from reusing the aggregation's partitioning instead.
    """
    aggregated = df.groupBy(struct(*keys).alias("group")).agg(*aggregates)
    return aggregated.select("group.*", *aggregated.columns[1:])


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    folder = new_folder(spark, "result")
    with short_lived_files(spark):
        result = compute()
        result.write.parquet(folder)
    return spark.read.schema(result.schema).parquet(folder)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def share[Value](spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast a bounded-size object along with its class. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
