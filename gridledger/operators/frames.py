"""Common DataFrame helpers with the null handling and streaming support that the jobs need."""

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    octet_length,
    sha2,
    spark_partition_id,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridledger.functions.columns import quoted


def literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), schema_ddl)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Blank strings are not treated as null.

    Equivalent to ``dropna``, whose predicate cannot be pushed down to a file or database source.
    """
    return df.where(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def select_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, dropping rows where any of them is null."""
    return filter_not_null(df, *columns).select(*columns)


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Convert all column names to lower case."""
    return df.toDF(*(name.lower() for name in df.columns))


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Keep the first column of each name, dropping duplicates left by a join or rename."""
    names = df.columns
    positional_df = df.toDF(*(f"_{position}" for position in range(len(names))))
    return positional_df.selectExpr(
        *(f"_{names.index(name)} AS {quoted(name)}" for name in dict.fromkeys(names))
    )


def append(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def scalar_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate of ``df`` as a scalar subquery, usable elsewhere without a join."""
    return df.agg(agg_expr).scalar()


def join_preserving_column_order(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on ``key``, preserving column order instead of moving the join key to the front."""
    lookup_columns = [name for name in lookup_df.columns if name != key]
    return df.join(lookup_df, key, how).selectExpr(
        *map(quoted, [*df.columns, *lookup_columns])
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns with null-safe equality, so nulls match as in ``groupBy``."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def sort_with_salt(df: DataFrame, *order_by: Column) -> DataFrame:
    """Sort globally, salting the sort key so that a frequent value is spread across tasks.

    The input partition ID breaks ties, which lets range partitioning split rows with equal keys.
    """
    return (
        df.withColumn("_split", spark_partition_id())
        .sort(*order_by, "_split")
        .drop("_split")
    )


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a batch or streaming DataFrame, treating nulls as equal.

    Spark deduplicates before the shuffle in batch queries but not in streaming ones, where a row
    that a source resends in bulk would overload one task, so that map-side step is added here.
    The streaming state stores a 32-byte hash per distinct row, regardless of row width.
    """
    if not df.isStreaming:
        return df.dropDuplicates()
    locally_deduped_df = df.mapInArrow(_deduplicate_batches, df.schema)
    hashed_df = locally_deduped_df.withColumn("_row_digest", row_hash(df.columns))
    return hashed_df.dropDuplicates(["_row_digest"]).drop("_row_digest")


def row_hash(columns: Sequence[str]) -> Column:
    """Return a row's SHA-256 hash. Values are length-prefixed to keep the encoding unambiguous."""
    string_cols = (F.col(quoted(name)).cast("string") for name in columns)
    fields = (concat_ws(":", octet_length(col), col) for col in string_cols)
    return unhex(sha2(concat_ws(",", *fields), 256))


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        unique = table.group_by(table.column_names, use_threads=False).aggregate([])
        yield from unique.cast(batch.schema).to_batches()
