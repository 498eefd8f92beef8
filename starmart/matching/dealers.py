"""Find dealers that are duplicated, re-registered or connected through shared branches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import coalesce_zero
from starmart.functions.sales import money_sum
from starmart.functions.text import normalize_name
from starmart.operators.components import (
    edges_by_shared_token,
    with_component_aggregates,
)
from starmart.operators.lookup import lookup
from starmart.operators.similarity import find_similar_texts
from starmart.operators.stack import union_all
from starmart.schema import DEALER
from starmart.session import shuffle_partitions
from starmart.sources.scratch import materialize


def find_near_duplicates(dealers: DataFrame) -> DataFrame:
    """Return all pairs of dimension rows whose normalized names are within edit distance 2.

    Distinct names are compared first, then joined back to their rows.
    """
    normalized = dealers.select(
        DEALER.key, "dealer_id", normalize_name("dealer_name").alias("name")
    )
    normalized = normalized.filter("name IS NOT NULL")
    duplicate_names = normalized.groupBy("name").count().filter("count > 1")
    name_pairs = materialize(
        find_similar_texts(normalized.select("name")).union(
            duplicate_names.selectExpr("name", "name", "0")
        )
    )
    # Rows with a common name fan out in the join, so repartition them across all tasks first.
    left = normalized.toDF("left_key", "left_id", "text_a")
    left = left.repartition(shuffle_partitions(dealers.sparkSession), "left_key")
    right = normalized.toDF("right_key", "right_id", "text_b")
    return (
        lookup(lookup(left, name_pairs, "text_a", "inner"), right, "text_b", "inner")
        .filter("distance > 0 OR left_key < right_key")
        .selectExpr(
            "least(left_key, right_key) AS key_a",
            "greatest(left_key, right_key) AS key_b",
            "distance",
            "coalesce(left_id = right_id, false) AS same_id",
        )
    )


def identity_groups(names: DataFrame) -> DataFrame:
    """Group dealer ids that ever shared a name; return each with its group's lowest id and size.

    ``names`` has ``dealer_id`` and ``dealer_name`` columns. Grouping is transitive across renames.
    """
    normalized = materialize(
        names.select("dealer_id", "dealer_name")
        .filter("dealer_id IS NOT NULL")
        .distinct()
        .select("dealer_id", normalize_name("dealer_name").alias("name"))
    )
    return with_component_aggregates(
        normalized.select("dealer_id").distinct(),
        "dealer_id",
        edges_by_shared_token(normalized, "dealer_id", "name"),
        master_dealer_id=F.min("dealer_id"),
        group_size=F.count("*"),
    )


def branch_networks(sales: DataFrame) -> DataFrame:
    """Return each dealer with its network's dealer count, branch count and revenue.

    A network is a connected component of dealers linked by shared branches.
    """
    dealer_branches = materialize(
        sales.filter("dealer_id IS NOT NULL")
        .groupBy("dealer_id", "branch_id")
        .agg(money_sum().alias("revenue"))
    )
    # A branch belongs to one network, so assign it to one of its dealers to avoid double counting.
    branches = dealer_branches.groupBy("branch_id").agg(
        F.min("dealer_id").alias("dealer_id")
    )
    dealer_totals = (
        union_all([dealer_branches.drop("branch_id"), branches])
        .groupBy("dealer_id")
        .agg(money_sum().alias("revenue"), F.count("branch_id").alias("branches"))
    )
    return with_component_aggregates(
        dealer_totals,
        "dealer_id",
        edges_by_shared_token(dealer_branches, "dealer_id", "branch_id"),
        network_id=F.min("dealer_id"),
        dealer_count=F.count("*"),
        branch_count=F.sum("branches"),
        network_revenue=coalesce_zero(money_sum()),
    )
