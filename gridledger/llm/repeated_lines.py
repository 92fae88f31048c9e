"""Line-level deduplication across documents, using only built-in Spark functions.

Each line is reduced to a 128-bit hash. The hashes are range-partitioned and sorted by document and
position, so a single streaming pass sees a line's first occurrence followed by its duplicates. The
result is a compressed bitmap per document, computed without shuffling any text.

A line that appears in much of the corpus would skew its partition. An exact histogram of the hash
space identifies the skewed buckets. Keys in those buckets are salted by document, and the first
rows of the salted groups are merged to get the global result for each line.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    bit_get,
    broadcast,
    btrim,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    expr,
    first,
    get,
    isnotnull,
    lag,
    length,
    lit,
    pmod,
    posexplode,
    row_number,
    shiftright,
    size,
    split,
    when,
    xxhash64,
)

from gridledger.llm.expressions import ascii_lower
from gridledger.llm.tables import (
    ROW_KEY,
    materialize_and_count,
    doc_id_column,
    keyed_texts,
    prepare_lookup,
    materialize_and_clean_up,
    row_key_condition,
    get_shuffle_partitions,
    aggregate_for_join,
    text_column,
)
from gridledger.scratch import materialize, unique_name

MIN_CHARS = 20
MIN_DOCUMENTS = 3

_HASH_COLUMNS = ("hash_high", "hash_low")
_CELLS_PER_RANGE = 8
_MAX_CELL_BITS = 18


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return the row key and ``keep`` bitmap of each document that has lines to drop.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing A-Z. A
    line of at least ``min_chars`` code points that appears in at least ``min_documents`` documents
    is kept only in the document with the largest id, which retains all its occurrences.

    ``keep`` maps ``line // 64`` to a 64-bit word in which bit ``line % 64`` is set if the line is
    kept. Words with all bits set are omitted, as are documents that have only such words.

    Rows with the same ``doc_id`` count as one document, with one bitmap per distinct text. The same
    applies to null ids, which rank below all others. A null text is treated as one empty line.
    """

    def compute_bitmaps() -> DataFrame:
        duplicates = _find_duplicate_occurrences(
            _hash_lines(docs, min_chars), min_documents
        )
        words = (
            duplicates.groupBy(*ROW_KEY, expr("shiftright(line, 6) AS word"))
            .agg(expr("~bit_or(shiftleft(1L, line & 63)) AS bits"))
            .groupBy(*ROW_KEY)
        )
        return words.agg(
            expr("map_from_entries(sort_array(collect_list((word, bits)))) AS keep")
        )

    return materialize_and_clean_up(docs.sparkSession, compute_bitmaps)


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text`` for each row."""
    bitmaps = _expand_bitmaps(bitmaps)
    text, bitmap = text_column(docs), bitmaps["keep"]
    n_dropped = aggregate(bitmap, lit(0), lambda acc, word: acc + 64 - bit_count(word))
    return docs.join(bitmaps, row_key_condition(docs, bitmaps), "left").select(
        doc_id_column(docs).alias("doc_id"),
        size(_split_lines(text)).cast("long").alias("n_lines"),
        coalesce(n_dropped, lit(0)).cast("long").alias("n_dropped"),
        _apply_bitmap(text, bitmap).alias("text"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Drop the duplicate lines found by ``build_keep_bitmaps``, preserving all rows and columns.

    A text becomes empty if all its lines are dropped. A null text stays null.
    """
    bitmaps = _expand_bitmaps(build_keep_bitmaps(docs, min_chars, min_documents))
    keep_column = unique_name("keep")
    joined = docs.join(
        bitmaps.withColumnRenamed("keep", keep_column),
        row_key_condition(docs, bitmaps),
        "left",
    )
    df = joined.drop(*(bitmaps[key] for key in ROW_KEY))
    return df.withColumn(
        "text", _apply_bitmap(col("text").cast("string"), col(keep_column))
    ).drop(keep_column)


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _expand_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Convert sparse bitmaps to arrays for constant-time lookup, and prepare them for joining."""
    dense_sql = "transform(sequence(0, array_max(map_keys(keep))), word -> coalesce(keep[word], -1))"
    return prepare_lookup(bitmaps.withColumn("keep", expr(dense_sql)), 1 + size("keep"))


def _apply_bitmap(text: Column, bitmap: Column) -> Column:
    def should_keep(_line: Column, line_index: Column) -> Column:
        word = coalesce(get(bitmap, shiftright(line_index, 6)), lit(-1))
        return bit_get(word, line_index.bitwiseAND(63)) == 1

    return when(bitmap.isNull(), text).otherwise(
        array_join(F.filter(_split_lines(text), should_keep), "\n")
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = keyed_texts(docs).select(*ROW_KEY, posexplode(_split_lines(col("text"))))
    stripped = btrim("col", lit(string.whitespace))
    normalized = lines.filter(length(stripped) >= min_chars).withColumn(
        "key", ascii_lower(stripped)
    )
    hash_columns = [
        xxhash64(lit(seed), "key").alias(name)
        for seed, name in enumerate(_HASH_COLUMNS)
    ]
    return normalized.select(*hash_columns, *ROW_KEY, col("pos").alias("line"))


def _in_pieces(hashes: DataFrame) -> DataFrame:
    """Add a salt column, ``piece``, which is null unless the line's hash bucket is skewed."""
    hashes, n_rows = materialize_and_count(hashes)
    target_buckets = _CELLS_PER_RANGE * get_shuffle_partitions(hashes.sparkSession)
    bucket_bits = min(target_buckets.bit_length(), _MAX_CELL_BITS)
    capacity = 2 * (n_rows >> bucket_bits) + 1
    hashes = hashes.withColumn("cell", shiftright("hash_high", 64 - bucket_bits))
    buckets = hashes.groupBy("cell").agg(ceil(count("*") / capacity).alias("pieces"))
    # Safe to broadcast: at most 2 ** _MAX_CELL_BITS rows.
    joined = hashes.join(broadcast(buckets.filter("pieces > 1")), "cell", "left")
    return joined.withColumn("piece", pmod(xxhash64("doc_id"), "pieces")).drop(
        "cell", "pieces"
    )


def _find_duplicate_occurrences(hashes: DataFrame, min_documents: int) -> DataFrame:
    """Return the row key and ``line`` of each duplicate outside the line's highest-id document."""
    keys = [*_HASH_COLUMNS, "piece"]
    order = [desc_nulls_last("doc_id"), "line"]
    sorted_hashes = (
        _in_pieces(hashes).repartitionByRange(*keys).sortWithinPartitions(*keys, *order)
    )

    window = Window.partitionBy(*keys).orderBy(*order)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first_row = row_number().over(window) == 1
    is_new_document = is_first_row | ~lag("doc_id").over(window).eqNullSafe(
        col("doc_id")
    )
    annotated = sorted_hashes.withColumns(
        {"leads": is_first_row, "new_document": is_new_document}
    ).withColumns(
        {
            "first_id": first("doc_id").over(unbounded_window),
            "documents": count_if("new_document").over(unbounded_window),
        }
    )
    should_drop = (col("documents") >= min_documents) & ~expr("doc_id <=> first_id")
    candidates = materialize(annotated.filter(should_drop | isnotnull("piece")))

    salted = candidates.filter("piece IS NOT NULL")
    line_stats = aggregate_for_join(
        salted.filter("leads"),
        _HASH_COLUMNS,
        F.max("first_id").alias("first_id"),
        F.sum("documents").alias("documents"),
    )
    salted_duplicates = (
        salted.drop("first_id", "documents")
        .join(line_stats, list(_HASH_COLUMNS))
        .filter(should_drop)
    )
    unsalted_duplicates = candidates.filter("piece IS NULL")
    return unsalted_duplicates.select(*ROW_KEY, "line").union(
        salted_duplicates.select(*ROW_KEY, "line")
    )
