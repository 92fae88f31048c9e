"""Connected components by iterative graph contraction.

In each iteration, tasks merge their edges into local components and pick the node with the lowest
random priority as each one's leader. A node with several leaders produces edges between them, and
only those edges are passed to the next iteration. Because a node's outgoing edges are co-located,
the graph is expected to shrink by a constant factor per iteration, regardless of its diameter
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from gridledger.scratch import materialize

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, chunk_links: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by an arbitrary member node.

    ``edges`` must have two non-null string columns, preferably with high-degree nodes in the
    second. Nodes with only self-loops are omitted. Each task holds about ``chunk_links`` edges in
    memory at a time.
    """
    levels = []
    while True:
        edges = edges.toDF("a", "b").where("a <> b").distinct()
        leaders = materialize(_find_leaders(edges, len(levels), chunk_links))
        levels.append(leaders.selectExpr("node", "leaders[0] AS component"))
        multi_leader_nodes = leaders.where("size(leaders) > 1")
        if multi_leader_nodes.isEmpty():
            break
        edges = multi_leader_nodes.selectExpr("explode(leaders)", "leaders[0]")

    labels = levels.pop()
    for level in reversed(levels):
        merged = level.join(labels.toDF("component", "_merged"), "component", "left")
        labels = merged.select(
            "node", coalesce("_merged", "component").alias("component")
        )
    return labels


def _find_leaders(edges: DataFrame, seed: int, chunk_links: int) -> DataFrame:
    """Return each node's ``leaders`` by ascending priority, at most one per chunk containing it."""
    merge = partial(_merge_chunks, seed=seed, chunk_links=chunk_links)
    return (
        edges.hint("rebalance", "a")
        # Sort so that chunk boundaries are deterministic across task retries.
        .sortWithinPartitions("a", "b")
        .mapInArrow(merge, "node string, priority long, leader string")
        .groupBy("node")
        .agg(
            expr("sort_array(collect_set(struct(priority, leader))).leader AS leaders")
        )
    )


def _merge_chunks(
    batches: Iterator[pa.RecordBatch], seed: int, chunk_links: int
) -> Iterator[pa.RecordBatch]:
    chunk: list[pa.RecordBatch] = []
    num_buffered = 0
    for batch in batches:
        for offset in range(0, batch.num_rows, chunk_links):
            chunk.append(batch.slice(offset, chunk_links))
            num_buffered += chunk[-1].num_rows
            if num_buffered >= chunk_links:
                yield _find_local_leaders(chunk, seed)
                chunk, num_buffered = [], 0
    if chunk:
        yield _find_local_leaders(chunk, seed)


def _find_local_leaders(chunk: list[pa.RecordBatch], seed: int) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [batch[column] for column in "ab" for batch in chunk]
    ).dictionary_encode()
    nodes = endpoints.dictionary.to_numpy(zero_copy_only=False)
    priority = pd.util.hash_array(
        nodes, hash_key=f"{seed:016d}", categorize=False
    ).view(np.int64)
    by_priority = np.argsort(priority, kind="stable")
    rank = np.argsort(by_priority)
    src, dst = np.split(rank[endpoints.indices.to_numpy()], 2)
    leader = by_priority[find_component_roots(len(nodes), src, dst)[rank]]
    return pa.record_batch(
        [
            endpoints.dictionary,
            pa.array(priority[leader]),
            endpoints.dictionary.take(leader),
        ],
        names=["node", "priority", "leader"],
    )


def find_component_roots(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run vectorized union-find with path compression, using the lowest index as each root."""
    root = np.arange(count)
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return root
