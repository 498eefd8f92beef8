"""Outlier detection and stratified sampling of sales for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.sales import has_valid_price, unit_price
from starmart.operators.latest import get_latest_rows
from starmart.operators.lookup import lookup
from starmart.operators.median import exact_median
from starmart.operators.slices import (
    GroupSum,
    RunningSum,
    partition_into_slices,
    with_sliced_windows,
)
from starmart.sources.scratch import materialize

OUTLIER_FACTOR = 4
SAMPLE_ONE_IN = 50


def price_outliers(sales: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Return rows with a unit price outside their model's ``[median / factor, median * factor]``."""
    prices_df = sales.filter(has_valid_price() & F.isnotnull("model_id")).select(
        "sale_id", "ingested_at", "model_id", unit_price().alias("unit_price")
    )
    medians_df = materialize(exact_median(prices_df, "model_id", "unit_price"))
    return (
        lookup(
            prices_df,
            medians_df.withColumnRenamed("median", "median_price"),
            "model_id",
            "inner",
        )
        .filter(
            f"unit_price > median_price * {factor} OR unit_price < median_price / {factor}"
        )
        .selectExpr("*", "if(unit_price > median_price, 'high', 'low') AS direction")
    )


def sample_per_dealer(
    sales: DataFrame, one_in_n: int = SAMPLE_ONE_IN, seed: int = 0
) -> DataFrame:
    """Sample ``1 / one_in_n`` of each dealer's sales, rounded up, and add sampling weights.

    Sales are selected in order of their hashed ID, so a given seed produces the same sample
    regardless of row order or duplicates.
    """
    latest_df = get_latest_rows(
        sales.select("sale_id", "ingested_at", "dealer_id", "revenue"),
        "sale_id",
        "ingested_at",
    )
    hashed_df = latest_df.drop("ingested_at").withColumn(
        "lot", F.xxhash64(F.lit(seed), "sale_id")
    )
    ranked_df = with_sliced_windows(
        partition_into_slices(hashed_df, ["dealer_id", "lot"]),
        ["dealer_id"],
        ["lot"],
        place=RunningSum(F.lit(1)),
        stratum_size=GroupSum(F.lit(1)),
    )
    sample_size = f"((stratum_size + {one_in_n - 1}) DIV {one_in_n})"
    return ranked_df.filter(f"place <= {sample_size}").selectExpr(
        "sale_id",
        "dealer_id",
        "revenue",
        "stratum_size",
        f"stratum_size / {sample_size} AS weight",
    )
