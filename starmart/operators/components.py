"""Connected components: group ids that are linked by paths of any length.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020): every node merges into the neighbour with the lowest hash, and the edges are remapped to
those leaders. Each pass shrinks the graph by a constant factor, so even a single long chain takes
only a logarithmic number of passes, each on less data than the previous one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.lookup import lookup, lookup_each
from starmart.sources.scratch import materialize

# The first passes pick leaders by lowest id instead of by hash. This contracts any number of nodes
# sharing a token in one step and resolves most components; only long chains need the hash.
ID_ORDERED_PASSES = 3


def edges_by_shared_token(df: DataFrame, node_col: str, token_col: str) -> DataFrame:
    """Build edges ``(a, b)`` that connect the nodes sharing a non-null token.

    Each node links only to the token's lowest node, so n nodes need n - 1 edges, not all pairs.
    """
    node_tokens = df.select(node_col, token_col).dropna()
    bounds = node_tokens.groupBy(token_col).agg(
        F.min(node_col).alias("a"), F.max(node_col).alias("last")
    )
    shared_tokens = bounds.filter("a < last").drop("last")
    return lookup(node_tokens, shared_tokens, token_col, "inner").selectExpr(
        "a", f"{node_col} AS b"
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical.distinct())


def _select_leaders(edges: DataFrame, pass_number: int) -> DataFrame:
    """Select each node's leader: the lowest by id or hash among itself and its neighbours."""
    neighbours = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    rank_by_id = pass_number < ID_ORDERED_PASSES
    rank = (
        F.col("neighbour")
        if rank_by_id
        else F.xxhash64(F.lit(pass_number), "neighbour")
    )
    return materialize(
        neighbours.groupBy("node").agg(F.min_by("neighbour", rank).alias("leader"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on an edge ``(a, b)`` with a ``leader`` that identifies its component."""
    leaders_by_pass = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        leaders = _select_leaders(edges, len(leaders_by_pass))
        leaders_by_pass.append(leaders)
        labelled_edges = lookup_each(
            edges, {end: leaders.toDF(end, f"leader_{end}") for end in "ab"}
        )
        edges = _deduplicate_edges(
            labelled_edges.selectExpr("leader_a AS a", "leader_b AS b")
        )

    if not leaders_by_pass:
        return edges.toDF("node", "leader")
    components = leaders_by_pass.pop()
    for previous_leaders in reversed(leaders_by_pass):
        resolved = lookup(
            previous_leaders, components.toDF("leader", "final"), "leader"
        )
        components = materialize(
            resolved.selectExpr("node", "coalesce(final, leader) AS leader")
        )
    return components


def with_component_aggregates(
    nodes: DataFrame, node_col: str, edges: DataFrame, **aggregates: Column
) -> DataFrame:
    """Return one row per node, with aggregates over its entire connected component."""
    components = connected_components(edges).toDF(node_col, "_group")
    labelled_nodes = materialize(
        nodes.join(components, node_col, "left").withColumn(
            "_group", F.coalesce("_group", node_col)
        )
    )
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    totals = labelled_nodes.groupBy("_group").agg(*agg_exprs)
    return lookup(labelled_nodes.select(node_col, "_group"), totals, "_group").drop(
        "_group"
    )
