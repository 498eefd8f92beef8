"""Topological depth: the length of a call's longest dependency chain, or null if it hits a cycle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import evaluate_once, materialize_to_scratch
from starmart.operators.lookup import lookup

MAX_EDGES_IN_ROW = 4096

_INFINITE_DEPTH = 2**63 - 1


def compute_dependency_depths(
    edges: DataFrame, max_edges_in_row: int = MAX_EDGES_IN_ROW
) -> DataFrame:
    """Return the ``depth`` of each ``link`` with a ``parent`` in its ``graph``, flagged as ``waits``.

    A graph with up to ``max_edges_in_row`` edges is collected into one row, so long chains need no
    extra Spark passes. Larger graphs stay distributed. The threshold does not affect the result.
    """
    large_graphs = materialize_to_scratch(
        edges.groupBy("graph")
        .count()
        .filter(F.col("count") > max_edges_in_row)
        .drop("count")
    )
    depths = _compute_depths_in_row(lookup(edges, large_graphs, "graph", "anti"))
    if not large_graphs.isEmpty():
        depths = depths.union(
            _compute_depths_distributed(lookup(edges, large_graphs, "graph", "semi"))
        )
    return depths.withColumn("waits", F.lit(True))


def _compute_depths_in_row(edges: DataFrame) -> DataFrame:
    graphs = (
        edges.repartition("graph")
        .groupBy("graph", "link")
        .agg(F.collect_list("parent").alias("parents"))
        .groupBy("graph")
        .agg(F.collect_list(F.struct("link", "parents")).alias("calls"))
    )
    # Calls without dependencies are not in the row, so every computed depth is one too small.
    links = F.col("calls.link")
    parents = find_id_positions(links, F.col("calls.parents"))
    depths = evaluate_once(
        F.transform(parents, lambda positions: F.array_remove(positions, -1)),
        depths_in_row,
    )
    depths_df = graphs.select(
        F.inline(F.arrays_zip(links, depths)).alias("link", "depth")
    )
    return depths_df.withColumn("depth", F.col("depth").cast("long") + 1)


def _compute_depths_distributed(edges: DataFrame) -> DataFrame:
    """Run Kahn's algorithm on all graphs at once.

    Each pass drops the outgoing edges of calls with no remaining dependencies, so the number of
    passes equals the number of edges in the longest chain.
    """
    levels = [edges.select("link", F.lit(1).alias("depth"))]
    edge_count = edges.count()
    while edge_count:
        blocked_calls = edges.select(F.col("link").alias("parent")).distinct()
        edges = materialize_to_scratch(lookup(edges, blocked_calls, "parent", "semi"))
        previous_count = edge_count
        edge_count = edges.count()
        if edge_count == previous_count:
            levels.append(edges.select("link", F.lit(_INFINITE_DEPTH)))
            break
        levels.append(edges.select("link", F.lit(len(levels) + 1)))
    max_depth = F.nullif(F.max("depth").cast("long"), F.lit(_INFINITE_DEPTH)).alias(
        "depth"
    )
    return reduce(DataFrame.union, levels).groupBy("link").agg(max_depth)


def find_id_positions(ids: Column, id_lists: Column) -> Column:
    """Map each id in ``id_lists`` to its zero-based position in ``ids``, or -1 if it is missing."""

    def find_positions(known_ids: Column) -> Column:
        def find_position(target_id: Column) -> Column:
            return F.array_position(known_ids, target_id).cast("int") - 1

        return F.transform(
            id_lists,
            lambda id_list: F.transform(F.coalesce(id_list, F.array()), find_position),
        )

    return evaluate_once(ids, find_positions)


def depths_in_row(parents: Column) -> Column:
    """Compute depths for a graph stored in one row as the positions of each call's ``parents``.

    Each pass resolves the calls whose parents are all resolved, until the depths converge.
    """

    def update_depths(depths: Column) -> Column:
        def merge_parent_depth(acc: Column, parent: Column) -> Column:
            is_resolved = acc.isNotNull() & depths[parent].isNotNull()
            return F.when(is_resolved, F.greatest(acc, depths[parent] + 1))

        return F.transform(
            parents,
            lambda positions: F.aggregate(positions, F.lit(0), merge_parent_depth),
        )

    def make_state(depths: Column, done: Column) -> Column:
        return F.struct(depths.alias("depths"), done.alias("done"))

    def run_pass(state: Column, _: Column) -> Column:
        next_state = evaluate_once(
            update_depths(state["depths"]),
            lambda updated: make_state(updated, updated == state["depths"]),
        )
        return F.when(state["done"], state).otherwise(next_state)

    initial_depths = F.array_repeat(F.lit(None).cast("int"), F.size(parents))
    return F.aggregate(parents, make_state(initial_depths, F.lit(False)), run_pass)[
        "depths"
    ]
