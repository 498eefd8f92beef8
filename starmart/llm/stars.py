"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

An edge points from a ``node`` to a ``smaller`` one. Both steps need only an aggregation for each
node's minimum neighbour and a salted join, so no task holds all neighbours of a high-degree node.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import materialize_to_scratch
from starmart.operators.lookup import lookup


def _min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(key_col)).agg(
        F.min("smaller").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    return lookup(edges, _min_neighbours(edges, "smaller"), "smaller").selectExpr(
        "node", "coalesce(lowest, smaller) AS smaller", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return lookup(edges, _min_neighbours(edges, "node"), "node").selectExpr(
        "if(smaller = lowest, node, smaller) AS node",
        "lowest AS smaller",
        "smaller != lowest AS moved",
    )


def find_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the minimum id of its ``component``.

    The minimum node itself is omitted from the result. Null endpoints and self-loops are ignored.
    """
    edge_list = edge_list.toDF("a", "b").filter("a != b")
    edges = materialize_to_scratch(
        edge_list.selectExpr("greatest(a, b) AS node", "least(a, b) AS smaller")
    )
    steps = cycle([_small_star, _large_star])
    unchanged_steps = 0
    while unchanged_steps < 2:
        new_edges = (
            next(steps)(edges)
            .groupBy("node", "smaller")
            .agg(F.max("moved").alias("moved"))
        )
        new_edges = materialize_to_scratch(new_edges)
        unchanged_steps = (
            unchanged_steps + 1 if new_edges.filter("moved").isEmpty() else 0
        )
        edges = new_edges.drop("moved")
    return edges.withColumnRenamed("smaller", "component")
