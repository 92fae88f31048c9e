"""Connected components by alternating large-star and small-star steps.

Both steps preserve connectivity while attaching more nodes to each component's minimum node, until
every component is a star (Kiveris et al., "Connected components in MapReduce and beyond", 2014).
Each step is an aggregation with a map-side combine, followed by a join whose skewed keys Spark can
split, so no task ever holds all the neighbours of a node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from gridledger.llm.tables import materialize_and_count, aggregate_for_join
from gridledger.scratch import materialize


def star_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Roots are omitted.

    ``input_edges`` has two long columns. Direction, duplicate edges and self-loops are ignored.
    """
    edges = input_edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while True:
        edges = materialize(edges.filter("high <> low").distinct())
        neighbourhoods, n_unconverged = materialize_and_count(
            _aggregate_neighbourhoods(edges), col("degree") > 1
        )
        if not n_unconverged:
            return edges.toDF("node", "root")
        edges = _small_star(_large_star(edges, neighbourhoods))


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the ``smallest`` neighbour and ``degree`` of each node with a smaller neighbour."""
    symmetric_edges = edges.selectExpr(
        "stack(2, high, low, low, high) AS (node, neighbour)"
    )
    neighbourhoods = symmetric_edges.groupBy("node").agg(
        F.min("neighbour").alias("smallest"), count("*").alias("degree")
    )
    return neighbourhoods.filter("smallest < node")


def _large_star(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(neighbourhoods, expr("low = node"), "left")
    return joined.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(
        aggregate_for_join(edges, ["high"], F.min("low").alias("smallest")), "high"
    )
    return joined.selectExpr("if(low = smallest, high, low)", "smallest").toDF(
        "high", "low"
    )
