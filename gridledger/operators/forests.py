"""Maximum spanning forest of a weighted graph with few nodes and arbitrarily many edges."""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

_NUM_TASKS = 16
_EDGE_SCHEMA = pa.schema({"a": pa.int32(), "b": pa.int32(), "weight": pa.float64()})

# Regularization that keeps the system non-singular when its rows sum to zero.
_RIDGE = 1e-14


class Forest(NamedTuple):
    """Each node's parent (itself for a root) and root, plus the non-roots in topological order."""

    parents: np.ndarray
    roots: np.ndarray
    top_down: list[int]

    def solve(
        self, diagonal: np.ndarray, parent_weights: np.ndarray, rhs: np.ndarray
    ) -> np.ndarray:
        """Solve the system with ``diagonal`` and ``-parent_weights`` on edges, in linear time."""
        weighted_degree = parent_weights + np.bincount(
            self.parents, parent_weights, len(diagonal)
        )
        slack = (
            np.maximum(diagonal - weighted_degree, _RIDGE * diagonal)
            + np.finfo(float).tiny
        )
        solution = rhs.copy()
        for node in reversed(self.top_down):
            elimination_factor = parent_weights[node] / (
                parent_weights[node] + slack[node]
            )
            slack[self.parents[node]] += elimination_factor * slack[node]
            solution[self.parents[node]] += elimination_factor * solution[node]
        solution /= parent_weights + slack
        substitution_factors = parent_weights / (parent_weights + slack)
        for node in self.top_down:
            solution[node] += substitution_factors[node] * solution[self.parents[node]]
        return solution


def maximum_spanning_forest(edges: DataFrame, count: int) -> Forest:
    """Build the maximum spanning forest of nodes 0 to ``count - 1`` from (node, node, weight) rows.

    A fixed number of tasks each reduce their partition to a local spanning forest, so the driver
    collects fewer than ``count`` edges per task.
    """
    partitioned_edges = (
        edges.toDF(*_EDGE_SCHEMA.names)
        .coalesce(_NUM_TASKS)
        .sortWithinPartitions(desc("weight"))
    )
    candidate_edges = partitioned_edges.mapInArrow(
        partial(_prune_partition_edges, count=count), "a int, b int, weight double"
    )
    sorted_edges = (
        candidate_edges.toArrow().sort_by([("weight", "descending")]).to_pylist()
    )
    neighbours: list[list[int]] = [[] for _ in range(count)]
    for edge in _select_spanning_edges(sorted_edges, count):
        neighbours[edge["a"]].append(edge["b"])
        neighbours[edge["b"]].append(edge["a"])

    parents = np.arange(count)
    roots = np.arange(count)
    top_down = []
    for root in range(count):
        bfs_order = [root] if parents[root] == root else []
        for node in bfs_order:
            children = [
                neighbour
                for neighbour in neighbours[node]
                if neighbour != parents[node]
            ]
            parents[children], roots[children] = node, root
            bfs_order += children
        top_down += bfs_order[1:]
    return Forest(parents, roots, top_down)


def _prune_partition_edges(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    edges = (edge for batch in batches for edge in batch.to_pylist())
    yield pa.RecordBatch.from_pylist(
        list(_select_spanning_edges(edges, count)), _EDGE_SCHEMA
    )


def _select_spanning_edges(edges: Iterable[dict], count: int) -> Iterator[dict]:
    """Yield edges in input order, skipping any that would form a cycle (Kruskal's algorithm)."""
    parents = list(range(count))

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for edge in edges:
        if (root_a := find_root(edge["a"])) != (root_b := find_root(edge["b"])):
            parents[root_a] = root_b
            yield edge
