"""Pair each document with the next one without sorting the corpus in a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    desc_nulls_last,
    from_json,
    get,
    inline,
    lead,
    lit,
    struct,
    when,
)

from gridledger.llm.tables import get_shuffle_partitions, texts

_BLOCKS_PER_PARTITION = 16
_MAX_BLOCKS = 1 << 17
_MIN_ID = -(1 << 63)


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and ``next_text`` by descending id, wrapping around.

    Ids are range-partitioned into blocks of roughly equal size. The first document of each block is
    replicated to the preceding block, so a single shuffle is enough. Null texts are treated as
    empty, null ids sort last, and ties on id are broken by text. If there is only one document, it
    is paired with itself.
    """
    keyed_docs = texts(docs).withColumn("place", coalesce("doc_id", lit(_MIN_ID)))
    upper_bounds = _compute_block_upper_bounds(keyed_docs)
    block = col("block")
    primary = struct(block, lit(False).alias("guest"))
    replica = struct(
        ((block + 1) % len(upper_bounds)).alias("block"), lit(True).alias("guest")
    )
    is_boundary = col("place") == get(_array_literal(upper_bounds), block)
    replicated = keyed_docs.withColumn(
        "block", _count_below(upper_bounds, col("place"))
    ).select(
        *keyed_docs.columns,
        inline(when(is_boundary, array(primary, replica)).otherwise(array(primary)))
    )
    block_window = Window.partitionBy("block").orderBy(
        "guest", desc_nulls_last("doc_id"), "text"
    )
    paired = replicated.withColumn("next_text", lead("text").over(block_window))
    return paired.filter("NOT guest").select("doc_id", "text", "next_text")


def _compute_block_upper_bounds(df: DataFrame) -> list[int]:
    """Return each block's maximum id, ascending. The ids are exact; block sizes are approximate."""
    num_blocks = min(
        _BLOCKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession), _MAX_BLOCKS
    )
    splits = df.approxQuantile(
        "place", [i / num_blocks for i in range(num_blocks)], 0.5 / num_blocks
    )
    splits = sorted({min(int(split), -1 - _MIN_ID) for split in splits})
    upper_bounds = df.groupBy(_count_below(splits, col("place"))).agg(
        F.max("place").alias("top")
    )
    return sorted(row.top for row in upper_bounds.collect()) or [0]


def _array_literal(values: list[int]) -> Column:
    return from_json(lit(str(values)), "array<long>")


def _count_below(sorted_values: list[int], value: Column) -> Column:
    """Count the elements of ``sorted_values`` less than ``value`` using binary search."""
    steps = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]

    def advance(count: Column, step: Column) -> Column:
        next_count = (count + step).cast("int")
        return when(
            get(_array_literal(sorted_values), next_count - 1) < value, next_count
        ).otherwise(count)

    return aggregate(_array_literal(steps), lit(0), advance)
