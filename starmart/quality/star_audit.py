"""Star schema integrity checks and reconciliation against raw sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import coalesce_zero
from starmart.functions.sales import money_sum
from starmart.operators.stack import create_label_rows, union_with_label, union_all
from starmart.operators.star import Dimensions, with_dimension_attributes
from starmart.schema import DATE, FACT_KEYS


def _key_usage(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Full outer join the dimensions' surrogate keys with fact row counts and units per key."""
    dimension_keys = {
        dimension.name: dim_df.selectExpr(
            f"{dimension.key} AS key",
            f"string({dimension.natural_key}) AS member_id",
            "true AS stored",
        )
        for dimension, dim_df in dimensions.items()
    }
    names_by_key = {dimension.key: dimension.name for dimension in dimensions}
    usage_df = (
        fact.withColumnsRenamed(names_by_key)
        .unpivot("units_sold", list(names_by_key.values()), "dimension", "key")
        .groupBy("dimension", "key")
        .agg(F.count("*").alias("fact_rows"), F.sum("units_sold").alias("units_sold"))
    )
    return union_with_label("dimension", dimension_keys).join(
        usage_df, ["dimension", "key"], "full"
    )


def member_usage(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Count dimension rows, fact rows and units sold per dimension and non-null natural key."""
    return (
        _key_usage(fact, dimensions)
        .filter("member_id IS NOT NULL")
        .groupBy("dimension", "member_id")
        .agg(
            F.expr("count(*) AS dimension_rows"),
            F.expr("coalesce(sum(fact_rows), 0) AS fact_rows"),
            F.expr("sum(units_sold) AS units_sold"),
        )
    )


def integrity(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Count null-ID, duplicate and unused members, and null and orphan fact keys, per dimension."""
    metrics = {
        "dimension_rows": "count(stored)",
        "null_id_rows": "if(member_id IS NULL, count(stored), 0)",
        "repeated_ids": "if(member_id IS NOT NULL AND count(stored) > 1, 1, 0)",
        "unused_keys": "count_if(stored AND fact_rows IS NULL)",
        "null_key_facts": "sum(fact_rows) FILTER (WHERE key IS NULL)",
        "orphan_facts": "sum(fact_rows) FILTER (WHERE key IS NOT NULL AND stored IS NULL)",
        "orphan_keys": "count_if(key IS NOT NULL AND stored IS NULL)",
    }
    dimension_names_df = create_label_rows(
        fact.sparkSession, "dimension", (dim.name for dim in dimensions)
    )
    return (
        union_all([_key_usage(fact, dimensions), dimension_names_df])
        .groupBy("dimension", "member_id")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in metrics.items()))
        .groupBy("dimension")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics))
    )


def grain_duplicates(fact: DataFrame) -> DataFrame:
    """Find duplicate fact key combinations and count the distinct measure values of each."""
    occurrences = F.col("count")
    return (
        fact.groupBy(*FACT_KEYS, "revenue", "units_sold")
        .count()
        .groupBy(*FACT_KEYS)
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.count("*").alias("distinct_measures"),
            money_sum(F.col("revenue") * occurrences).alias("revenue"),
            F.sum(F.col("units_sold") * occurrences).alias("units_sold"),
        )
        .filter("row_count > 1")
    )


def reconcile(bronze: DataFrame, fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Compare daily row counts, units and revenue between bronze and the fact table."""
    columns = ("date_id", "units_sold", "revenue")
    sides = {
        "bronze": bronze,
        "fact": with_dimension_attributes(fact, {DATE: dim_date}),
    }
    agg_exprs = []
    for side in sides:
        is_side = F.col("side") == side
        agg_exprs += [
            F.count_if(is_side).alias(f"{side}_rows"),
            coalesce_zero(F.sum(F.when(is_side, F.col("units_sold")))).alias(
                f"{side}_units"
            ),
            coalesce_zero(money_sum(F.when(is_side, F.col("revenue")))).alias(
                f"{side}_revenue"
            ),
        ]
    status = """CASE WHEN fact_rows = 0 THEN 'bronze_only'
                     WHEN bronze_rows = 0 THEN 'fact_only'
                     WHEN bronze_rows = fact_rows AND bronze_units = fact_units
                          AND bronze_revenue = fact_revenue THEN 'match'
                     ELSE 'differs' END AS status"""
    combined_df = union_with_label(
        "side", {side: df.select(*columns) for side, df in sides.items()}
    )
    return combined_df.groupBy("date_id").agg(*agg_exprs).selectExpr("*", status)
