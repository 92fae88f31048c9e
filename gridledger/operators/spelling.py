"""Fuzzy matching of names against a reference list by edit distance, using an equi-join.

Each reference name is split into ``max_edits + 1`` segments. The edits cannot affect every
segment, so any match contains one unchanged, near its original position (Li, Deng, Wang and Feng,
"Pass-Join", 2011). Only names that share such a segment are compared, with no false negatives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    lower,
    sequence,
    struct,
    substring,
)


def find_closest_names(
    names_df: DataFrame, reference_df: DataFrame, name_col: str, max_edits: int
) -> DataFrame:
    """Return each name's closest match within ``max_edits`` as ``suggestion`` and ``distance``.

    Both inputs store names in ``name_col``. Matching is case-insensitive, ties resolve to the
    lexicographically smallest reference name, and unmatched names are dropped.
    """
    offsets = sequence(lit(-max_edits), lit(max_edits))
    index_df = reference_df.select(
        col(name_col).alias("suggestion"), lower(name_col).alias("_listed")
    )
    index_df = index_df.withColumns({"_length": length("_listed"), "_shift": lit(0)})
    query_df = (
        names_df.select(
            name_col,
            lower(name_col).alias("_sought"),
            explode(offsets).alias("_longer"),
        )
        .withColumn("_length", length("_sought") + col("_longer"))
        .withColumn("_shift", explode(offsets))
    )
    candidates_df = _pieces(query_df, "_sought", max_edits + 1).join(
        _pieces(index_df, "_listed", max_edits + 1), ["_length", "_piece", "_text"]
    )
    return (
        candidates_df.withColumn("distance", levenshtein("_sought", "_listed"))
        .filter(col("distance") <= max_edits)
        .groupBy(name_col)
        .agg(F.min(struct("distance", "suggestion")).alias("_best"))
        .select(name_col, "_best.suggestion", "_best.distance")
    )


def _pieces(names_df: DataFrame, text_col: str, count: int) -> DataFrame:
    """Extract ``count`` segments, assuming a name of ``_length`` and offsetting by ``_shift``."""
    start = floor(col("_length") * col("_piece") / count)
    stop = floor(col("_length") * (col("_piece") + 1) / count)
    offset = start + col("_shift")
    return (
        names_df.withColumn("_piece", explode(sequence(lit(0), lit(count - 1))))
        .filter(offset >= 0)
        .withColumn("_text", substring(text_col, offset + 1, stop - start))
        .drop("_shift")
    )
