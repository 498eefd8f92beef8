"""Approximate reports built from sketches: bounded-size summaries that merge across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.sales import has_valid_price, model_category, unit_price

COUNTED_ENTITIES = ("sale", "dealer", "branch")

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def monthly_sketches(sales: DataFrame) -> DataFrame:
    """Build row counts and HLL sketches of sale, dealer and branch IDs per month and category."""
    month = F.trunc("date_id", "month").alias("month")
    sketch_exprs = (
        F.hll_sketch_agg(f"{entity}_id", SKETCH_BITS).alias(f"{entity}_sketch")
        for entity in COUNTED_ENTITIES
    )
    return (
        sales.filter("date_id IS NOT NULL")
        .groupBy(month, model_category().alias("model_category"))
        .agg(F.count("*").alias("row_count"), *sketch_exprs)
    )


def estimate_active_members(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sales, dealers and branches per category and month or year from sketches.

    A month may have multiple sketches, such as one per batch.
    """
    period_expr = "stack(2, 'month', month, 'year', trunc(month, 'year')) AS (period, period_start)"
    estimate_exprs = (
        F.hll_sketch_estimate(F.hll_union_agg(f"{entity}_sketch")).alias(
            f"{entity}_estimate"
        )
        for entity in COUNTED_ENTITIES
    )
    return (
        sketches.selectExpr("*", period_expr)
        .groupBy("period", "period_start", "model_category")
        .agg(F.sum("row_count").alias("row_count"), *estimate_exprs)
    )


def price_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate unit price quantiles per category and ``sale_year``."""
    quantiles_expr = F.percentile_approx(
        unit_price(), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_cols = (F.col("prices")[i].alias(name) for i, name in enumerate(QUANTILES))
    return (
        sales.filter(has_valid_price())
        .groupBy(model_category().alias("model_category"), "sale_year")
        .agg(F.count("*").alias("row_count"), quantiles_expr.alias("prices"))
        .select("model_category", "sale_year", "row_count", *quantile_cols)
    )
