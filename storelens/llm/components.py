"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from storelens.llm.scratch import Scratch
from storelens.operators.joins import balanced_join


def find_connected_components(scratch: Scratch, input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in the edge list ``(a, b)``.

    A component's root is its smallest node. The edge count never grows, and long chains converge in a logarithmic
    number of steps.
    """
    edges = scratch.store(
        input_edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    steps = cycle([_large_star, _small_star])
    while not _is_star_forest(edges):
        edges = scratch.store(next(steps)(edges).distinct())
    return edges.selectExpr("high AS node", "low AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("smallest")
    )
    joined = balanced_join(
        edges, min_neighbours.withColumnRenamed("node", "low"), ["low"], "left"
    )
    return joined.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = balanced_join(
        edges, edges.groupBy("high").agg(F.min("low").alias("smallest")), ["high"]
    )
    return joined.selectExpr("if(low = smallest, high, low) AS high", "smallest AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("count(*) > 1 AND any(is_high)").alias("open"))
        .filter("open")
        .isEmpty()
    )
