"""Cluster near-duplicate documents using MinHash LSH.

Documents that share a band fall into the same bucket. Only the connected components are needed,
not every edge, so the full set of pairs in a bucket is never materialized:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket member is compared with the bucket's pivot (its most central member), first by
   signature and then by exact Jaccard similarity. This resolves a bucket of near duplicates in
   linear time, regardless of its size.
3. Some buckets still span several components, mostly because of shared boilerplate. Members with
   too many shingles unique to their own component cannot reach the threshold and are pruned.
4. The remaining members are compared exhaustively in tiles of bounded size. Each tile returns only
   the edges that connect two components.

Bucket sizes are not capped, so the components match those from verifying every pair in each bucket.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from gridledger.llm.arrays import (
    sizes_to_offsets,
    rechunk_batches,
    list_array,
    concat_ranges,
    sum_segments,
)
from gridledger.llm.minhash import MinHash
from gridledger.llm.stars import star_components
from gridledger.llm.tables import (
    ROW_KEY,
    broadcast_if_small,
    materialize_and_count,
    keyed_texts,
    prepare_lookup,
    map_batches,
    materialize_and_clean_up,
    row_key_condition,
    aggregate_for_join,
    text_column,
    exclude_by_row_key,
)
from gridledger.scratch import materialize, unique_name

TILE_SHINGLES = 100_000

_SET_KEY = ["set_high", "set_low"]
_SKETCH_SCHEMA = "doc_id long, text_key long, set_high long, set_low long, n_shingles long, signature array<int>"


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_shingles: int = TILE_SHINGLES
) -> DataFrame:
    """Return the row key, ``n_shingles``, ``component_id`` and ``kept`` flag for each row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, and that document
    is marked as ``kept``. A text that is null or has no words matches nothing. Rows with a
    duplicate id are each evaluated on their own text. A row with a null id is marked as ``kept``
    only if its component has no non-null id.

    Args:
        tile_shingles: Approximate number of shingles on each side of a tile. Does not affect the
            result.
    """

    def compute_groups() -> DataFrame:
        raw_sketches = map_batches(
            keyed_texts(docs), partial(_sketch_batches, minhash=minhash), _SKETCH_SCHEMA
        )
        sketches = materialize(
            raw_sketches.withColumn("node", monotonically_increasing_id())
        )
        roots = _find_roots(
            docs, sketches.filter("n_shingles > 0"), minhash, tile_shingles
        )
        nodes = _with_root(sketches.select("node", *ROW_KEY, "n_shingles"), roots)
        component_stats = aggregate_for_join(
            nodes, ["root"], F.min("doc_id").alias("first"), count("*").alias("n")
        )
        component_id = coalesce("first", "doc_id")
        return nodes.join(component_stats.filter("n > 1"), "root", "left").select(
            *ROW_KEY,
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
        )

    return materialize_and_clean_up(docs.sparkSession, compute_groups)


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the row with the smallest id from each of the ``near_duplicate_groups``, unchanged.

    If several rows in a group share that id, only one is kept. Rows with no words are always kept.
    """
    groups = near_duplicate_groups(docs, minhash).filter("n_shingles > 0")
    key_counts = groups.filter("kept").groupBy(*ROW_KEY).count()
    duplicate_keys, num_keys = materialize_and_count(
        key_counts.filter("count > 1").select(*ROW_KEY)
    )
    unique_docs = exclude_by_row_key(
        docs, groups.filter("NOT kept").select(*ROW_KEY).union(duplicate_keys)
    )
    if not num_keys:
        return unique_docs
    duplicates = docs.join(
        broadcast_if_small(duplicate_keys, num_keys),
        row_key_condition(docs, duplicate_keys),
        "left_semi",
    )
    hash_col = unique_name("key")
    deduplicated = duplicates.withColumn(hash_col, xxhash64("text")).dropDuplicates(
        ["doc_id", hash_col]
    )
    return unique_docs.union(deduplicated.drop(hash_col))


def _find_roots(
    docs: DataFrame, sketches: DataFrame, minhash: MinHash, tile_shingles: int
) -> DataFrame:
    """Map each non-root ``node`` to the ``root`` of its connected component."""
    duplicates, num_rows = materialize_and_count(_link_identical_sets(sketches))
    distinct_sketches = sketches.join(
        broadcast_if_small(duplicates, num_rows), "node", "left_anti"
    )
    members = materialize(_assign_lsh_buckets(distinct_sketches, minhash))

    def materialize_shingles(nodes: DataFrame) -> DataFrame:
        node_sketches = sketches.join(nodes.distinct(), "node", "left_semi")
        return materialize(_compute_shingle_sets(docs, node_sketches, minhash))

    pairs = materialize(_filter_by_signature(_pivot_pairs(members), sketches, minhash))
    roots = star_components(
        _filter_by_jaccard(
            pairs, materialize_shingles(_explode_pair_nodes(pairs)), minhash
        )
    )

    # Skip two-member buckets, since their only pair has already been compared.
    members, num_rows = materialize_and_count(
        _filter_multi_group_buckets(_with_root(members.filter("mates > 1"), roots))
    )
    if num_rows:
        shingle_sets = materialize_shingles(members.select("node"))
        members = _filter_multi_group_buckets(
            materialize(_filter_linkable_members(members, shingle_sets, roots, minhash))
        )
        merges = star_components(
            _find_links_by_tile(members, shingle_sets, minhash, tile_shingles)
        )
        roots = _update_roots(roots, merges)
    return materialize(_update_roots(duplicates, roots))


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _update_roots(roots: DataFrame, merges: DataFrame) -> DataFrame:
    """Update the node-to-root mapping with ``merges``, which maps former roots to new ones."""
    remapped = _with_root(roots.toDF("member", "node"), merges)
    return remapped.selectExpr("member AS node", "root").union(merges)


def _link_identical_sets(sketches: DataFrame) -> DataFrame:
    representatives = aggregate_for_join(
        sketches, _SET_KEY, F.min("node").alias("root"), count("*").alias("n")
    )
    duplicates = sketches.join(representatives.filter("n > 1"), _SET_KEY).filter(
        "node <> root"
    )
    return duplicates.select("node", "root")


def _assign_lsh_buckets(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return a row per ``node`` and shared ``bucket``; ``mates`` counts the other members."""
    node_buckets = sketches.select(
        "node", explode(minhash.buckets(col("signature"))).alias("bucket")
    )
    bucket_counts = aggregate_for_join(
        node_buckets, ["bucket"], (count("*") - 1).alias("mates")
    )
    return node_buckets.join(
        prepare_lookup(bucket_counts.filter("mates > 0")), "bucket"
    )


def _pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair members with their bucket's pivot, the member with the most collisions across bands."""
    weighted = members.withColumn(
        "weight", F.sum("mates").over(Window.partitionBy("node"))
    )
    pivots = aggregate_for_join(
        weighted, ["bucket"], expr("max((weight, node)).node AS pivot")
    )
    return (
        members.join(pivots, "bucket")
        .filter("node <> pivot")
        .select("node", "pivot")
        .distinct()
    )


def _explode_pair_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("explode(array(node, pivot)) AS node")


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join each pair to its node's value as ``own`` and its pivot's value as ``other``."""
    node_values = values.toDF("node", "own")
    pivot_values = values.toDF("pivot", "other")
    return pairs.join(node_values, "node").join(pivot_values, "pivot")


def _filter_by_signature(
    pairs: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    pairs, num_pairs = materialize_and_count(pairs)
    pair_nodes = broadcast_if_small(
        _explode_pair_nodes(pairs).distinct(), 2 * num_pairs
    )
    # Materialize so both sides of the pivot join are shuffled and Spark can split skewed partitions.
    signatures = materialize(
        sketches.join(pair_nodes, "node", "left_semi").select("node", "signature")
    )
    is_candidate = minhash.signatures_agree(col("own"), col("other"))
    return (
        _join_pair_values(pairs, signatures)
        .filter(is_candidate)
        .select("node", "pivot")
    )


def _filter_by_jaccard(
    pairs: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    pair_sizes = _join_pair_values(
        pairs, shingle_sets.select("node", "shingles")
    ).selectExpr(
        "node",
        "pivot",
        "bigint(size(array_intersect(own, other))) AS common",
        "bigint(size(own)) + size(other) AS total",
    )
    is_similar = minhash.alike(col("common"), col("total") - col("common"))
    return pair_sizes.filter(is_similar).select("node", "pivot")


def _compute_shingle_sets(
    docs: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Recompute the nodes' ``shingles``, which are not stored as they are larger than the text."""
    node_keys = prepare_lookup(sketches.select("node", *ROW_KEY))
    node_docs = docs.join(node_keys, row_key_condition(docs, node_keys))
    node_docs = node_docs.select(
        node_keys["node"], text_column(docs).alias("text")
    ).dropDuplicates(["node"])
    return map_batches(
        node_docs,
        partial(_shingle_batches, minhash=minhash),
        "node long, shingles array<long>",
    )


def _filter_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that span more than one component."""
    bucket_flags = aggregate_for_join(
        members, ["bucket"], expr("min(root) < max(root) AS mixed")
    )
    return members.join(bucket_flags.filter("mixed"), "bucket", "left_semi")


def _filter_linkable_members(
    members: DataFrame, shingle_sets: DataFrame, roots: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep the members that could still match a member of another component in their bucket.

    ``private`` counts the shingles found in no other component. They add to the union of any such
    pair but never to its intersection, which gives an upper bound on the Jaccard similarity with
    the best-case member of the bucket.
    """
    node_shingles = _with_root(shingle_sets, roots).selectExpr(
        "node", "root", "bigint(size(shingles)) AS size", "shingles"
    )
    node_shingles = node_shingles.select(
        "node", "root", "size", explode("shingles").alias("shingle")
    )
    shingle_flags = aggregate_for_join(
        node_shingles, ["shingle"], expr("min(root) < max(root) AS crosses")
    )
    overlaps = node_shingles.join(
        shingle_flags.filter("crosses"), "shingle", "left_semi"
    ).groupBy("node", "size")
    overlaps = overlaps.agg(
        count("*").alias("common"), expr("size - count(*) AS private")
    )
    max_overlap, size = col("common"), col("size")
    members = members.join(
        prepare_lookup(overlaps.filter(minhash.alike(max_overlap, size))), "node"
    )

    bucket_minima = aggregate_for_join(
        members,
        ["bucket"],
        F.min("size").alias("least"),
        F.min("private").alias("least_private"),
    )
    min_union_size = size + greatest("least_private", col("least") - max_overlap)
    members = members.join(bucket_minima, "bucket").filter(
        minhash.alike(max_overlap, min_union_size)
    )
    return members.select("bucket", "node", "root", "size")


def _find_links_by_tile(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHash, tile_shingles: int
) -> DataFrame:
    """Find edges between roots by comparing each bucket's probe rows with all of its members.

    Probe rows (flagged ``stray``) are the members outside the bucket's largest component. Both
    sides are hash-partitioned into blocks, and a tile pairs one probe block with one member block.
    """
    members = materialize(members)
    row_cost = col("size") + minhash.hashes
    component_stats = members.groupBy("bucket", "root").agg(
        F.sum(row_cost).alias("load"),
        *(
            bit_xor(xxhash64(lit(key_col), "node")).alias(key_col)
            for key_col in _SET_KEY
        ),
    )
    layouts = component_stats.groupBy("bucket").agg(
        expr("max((load, root)).root AS main"),
        ceil((F.sum("load") - F.max("load")) / tile_shingles).alias("stray_blocks"),
        ceil(F.sum("load") / tile_shingles).alias("blocks"),
        *(bit_xor(key_col).alias(key_col) for key_col in _SET_KEY),
    )
    # Deduplicate buckets with identical members, since only one needs to be compared.
    first_layout = expr("min((bucket, main, stray_blocks, blocks)) AS layout")
    layouts = layouts.groupBy(*_SET_KEY).agg(first_layout).select("layout.*")
    members_with_layout = members.join(prepare_lookup(layouts), "bucket")

    def assign_block(count_col: str) -> Column:
        return pmod(xxhash64("node"), count_col)

    def explode_blocks(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    columns = ["bucket", "row", "column", "stray", "node", "root"]
    probes = members_with_layout.filter("root <> main")
    probes = probes.select(
        "bucket",
        assign_block("stray_blocks"),
        explode_blocks("blocks"),
        lit(True),
        *columns[4:],
    )
    candidates = members_with_layout.select(
        "bucket",
        explode_blocks("stray_blocks"),
        assign_block("blocks"),
        lit(False),
        *columns[4:],
    )
    tiles = (
        probes.toDF(*columns)
        .union(candidates)
        .join(shingle_sets, "node")
        .groupBy(*columns[:3])
    )
    return tiles.applyInArrow(lambda tile: _link_tile(tile, minhash), "a long, b long")


def _link_tile(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Compare a tile's probe rows with its members from other components, merging on each match."""
    shingles = tile["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    encoded = shingles.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = sizes_to_offsets(sizes)
    is_probe = tile["stray"].to_numpy()
    roots = tile["root"].to_numpy()

    new_roots = roots.copy()
    probe_by_shingle = np.full(len(encoded.dictionary), -1, np.int32)
    for probe in np.flatnonzero(is_probe):
        is_similar_size = minhash.alike(
            np.minimum(sizes, sizes[probe]), np.maximum(sizes, sizes[probe])
        )
        candidates = np.flatnonzero(
            ~is_probe & (new_roots != new_roots[probe]) & is_similar_size
        )
        probe_by_shingle[codes[offsets[probe] : offsets[probe + 1]]] = probe
        in_probe = (
            probe_by_shingle[
                codes[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            == probe
        )
        overlaps = sum_segments(in_probe, sizes_to_offsets(sizes[candidates]))
        matches = candidates[
            minhash.alike(overlaps, sizes[probe] + sizes[candidates] - overlaps)
        ]
        new_roots[np.isin(new_roots, new_roots[matches])] = new_roots[probe]
    edges = np.unique(np.column_stack([roots, new_roots])[roots != new_roots], axis=0)
    return pa.table({"a": edges[:, 0], "b": edges[:, 1]})


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches):
        shingle_sets = list(minhash.shingle_sets(chunk["text"]))
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.int64
        )
        signatures = minhash.signatures(shingle_sets).ravel()
        yield pa.record_batch(
            {
                **{name: chunk[name] for name in ROW_KEY},
                "set_high": digests[0::2],
                "set_low": digests[1::2],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "signature": list_array(
                    signatures, np.arange(len(shingle_sets) + 1) * minhash.hashes
                ),
            }
        )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches):
        shingle_sets = list(minhash.shingle_sets(chunk["text"]))
        shingle_array = list_array(
            np.concatenate(shingle_sets),
            sizes_to_offsets([len(shingles) for shingles in shingle_sets]),
        )
        yield pa.record_batch({"node": chunk["node"], "shingles": shingle_array})
