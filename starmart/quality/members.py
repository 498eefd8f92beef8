"""Preview a delivery's impact on the dimensions before loading it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.stack import union_with_label, union_all
from starmart.operators.star import Dimensions
from starmart.schema import Dimension


def _count_members(
    silver: DataFrame, dimensions: Iterable[Dimension], described: bool
) -> DataFrame:
    """Count rows by ``dimension``, ``member_id`` and, if ``described`` is set, ``attribute``.

    Each dimension reads only its own columns, and IDs are cast to string after aggregation.
    """

    def count_rows(dimension: Dimension) -> DataFrame:
        attributes = dimension.attributes if described else []
        return (
            silver.groupBy(dimension.natural_key, *attributes)
            .count()
            .selectExpr(
                f"string({dimension.natural_key}) AS member_id",
                f"string({attributes[0] if attributes else 'NULL'}) AS attribute",
                "count",
            )
        )

    return union_with_label(
        "dimension", {dimension.name: count_rows(dimension) for dimension in dimensions}
    )


def member_candidates(silver: DataFrame, dimensions: Iterable[Dimension]) -> DataFrame:
    """Return every distinct pair of natural key and attribute, including nulls."""
    return _count_members(silver, dimensions, described=True).drop("count")


def load_preview(delivery: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Classify each non-null ID as "known", "new" (delivery only) or "absent" (dimension only)."""
    existing_members = {
        dimension.name: members.selectExpr(
            f"string({dimension.natural_key}) AS member_id",
            f"{dimension.key} AS stored_key",
        )
        for dimension, members in dimensions.items()
    }
    status = """CASE WHEN count(stored_key) = 0 THEN 'new'
                     WHEN count(count) = 0 THEN 'absent'
                     ELSE 'known' END"""
    incoming_counts = _count_members(delivery, dimensions, described=False)
    return (
        union_all([incoming_counts, union_with_label("dimension", existing_members)])
        .filter("member_id IS NOT NULL")
        .groupBy("dimension", "member_id")
        .agg(
            F.expr(f"{status} AS status"),
            F.expr("min(stored_key) AS stored_key"),
            F.expr("coalesce(sum(count), 0) AS incoming_rows"),
        )
    )


def name_conflicts(sales: DataFrame, dimensions: Iterable[Dimension]) -> DataFrame:
    """Return members with multiple names (including null) and their most frequent non-null name.

    ``surplus_fact_rows`` is the join fan-out: the extra fact rows that would result if each name
    had its own dimension row.
    """
    member_names = union_with_label(
        "dimension",
        {
            dimension.name: sales.selectExpr(
                f"{dimension.natural_key} AS member_id",
                f"{dimension.attribute} AS name",
            )
            for dimension in dimensions
        },
    )
    return (
        member_names.filter("member_id IS NOT NULL")
        .groupBy("dimension", "member_id", "name")
        .count()
        .groupBy("dimension", "member_id")
        .agg(
            F.expr("count(*) AS name_count"),
            F.expr("sum(count) AS row_count"),
            F.expr("max(struct(count, name)) FILTER (WHERE name IS NOT NULL) AS usual"),
        )
        .filter("name_count > 1")
        .selectExpr(
            "* EXCEPT (usual)",
            "usual.name AS usual_name",
            "usual.count AS usual_rows",
            "row_count * (name_count - 1) AS surplus_fact_rows",
        )
    )
