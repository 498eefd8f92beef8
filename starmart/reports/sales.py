"""Reports on sales rows without deduplication, so duplicates and corrections are counted.

All windows run over daily, quarterly or yearly aggregates, so window partition size is bounded by
the number of calendar periods, even for the largest dealer or branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import coalesce_zero
from starmart.functions.dates import month_number, nullify_placeholder_date
from starmart.functions.sales import (
    MONEY_TOTAL,
    has_valid_price,
    model_category,
    money_sum,
    sales_totals,
)
from starmart.operators.as_of import with_value_as_of
from starmart.operators.baskets import pair_counts

TRAILING_DAYS = 28
MIN_SHARED_BASKETS = 3


def units_per_year_and_branch(sales: DataFrame) -> DataFrame:
    """Sum units and count rows per ``sale_year`` and branch name."""
    return sales.groupBy("sale_year", "branch_name").agg(
        F.sum("units_sold").alias("total_units_sold"), F.count("*").alias("row_count")
    )


def branch_ranking(sales: DataFrame) -> DataFrame:
    """Sum units per ``sale_year`` and branch name, ordered by year and then by units descending."""
    totals_df = units_per_year_and_branch(sales).drop("row_count")
    sort_cols = (F.asc_nulls_first("sale_year"), F.desc_nulls_last("total_units_sold"))
    # Also sort by name to avoid skew: the many branches that sold one unit would go to one task.
    return totals_df.orderBy(*sort_cols, "branch_name")


def year_over_year(sales: DataFrame) -> DataFrame:
    """Compare branch units and revenue per ``sale_year`` with the immediately preceding year."""
    branch_window = Window.partitionBy("branch_id").orderBy("sale_year")
    has_prior_year = F.lag("sale_year").over(branch_window) + 1 == F.col("sale_year")
    prior_year_cols = {
        "prior_units": F.when(has_prior_year, F.lag("units_sold").over(branch_window)),
        "prior_revenue": F.when(has_prior_year, F.lag("revenue").over(branch_window)),
    }
    growth_expr = "double(revenue - prior_revenue) / double(prior_revenue)"
    return (
        sales.filter("branch_id IS NOT NULL AND sale_year IS NOT NULL")
        .groupBy("branch_id", "sale_year")
        .agg(*sales_totals())
        .withColumns(prior_year_cols)
        .selectExpr(
            "*", f"if(prior_revenue > 0, {growth_expr}, NULL) AS revenue_growth"
        )
    )


def running_revenue(sales: DataFrame) -> DataFrame:
    """Compute daily, trailing four-week and year-to-date revenue per dealer."""
    epoch_day = F.unix_date("date_id")
    windows = {
        f"revenue_{TRAILING_DAYS}_days": (
            Window.partitionBy("dealer_id")
            .orderBy(epoch_day)
            .rangeBetween(1 - TRAILING_DAYS, 0)
        ),
        "revenue_year_to_date": Window.partitionBy(
            "dealer_id", F.year("date_id")
        ).orderBy(epoch_day),
    }
    totals = {
        name: F.sum("revenue").over(window).cast(MONEY_TOTAL)
        for name, window in windows.items()
    }
    return (
        sales.filter("dealer_id IS NOT NULL AND date_id IS NOT NULL")
        .groupBy("dealer_id", "date_id")
        .agg(coalesce_zero(money_sum()).alias("revenue"))
        .withColumns(totals)
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute quarterly dealer retention, with cohorts defined by the quarter of first sale."""
    cohort_start = F.min("quarter").over(Window.partitionBy("dealer_id"))
    quarters_since = (
        (month_number("quarter") - month_number("cohort_start")) / 3
    ).cast("int")
    # Every dealer is active in its first quarter, so the maximum active count is the cohort size.
    cohort_size = F.max("active_dealers").over(Window.partitionBy("cohort_start"))
    return (
        sales.filter("units_sold > 0")
        .select(
            "dealer_id",
            F.trunc(nullify_placeholder_date("date_id"), "quarter").alias("quarter"),
        )
        .dropna()
        .distinct()
        .withColumn("cohort_start", cohort_start)
        .groupBy("cohort_start", quarters_since.alias("quarters_since"))
        .agg(F.count("*").alias("active_dealers"))
        .withColumn("cohort_size", cohort_size)
        .selectExpr("*", "active_dealers / cohort_size AS retention")
    )


def price_volume_split(sales: DataFrame, prior_year: int, year: int) -> DataFrame:
    """Attribute each category's revenue change to volume, price, new models and dropped models."""
    model_totals_df = (
        sales.filter(has_valid_price() & F.isnotnull("model_id"))
        .filter(F.col("sale_year").isin(prior_year, year))
        .withColumn("is_prior", F.col("sale_year") == prior_year)
        .groupBy("model_id")
        .agg(
            F.expr("sum(revenue) FILTER (WHERE is_prior) AS revenue_then"),
            F.expr("sum(units_sold) FILTER (WHERE is_prior) AS units_then"),
            F.expr("sum(revenue) FILTER (WHERE NOT is_prior) AS revenue_now"),
            F.expr("sum(units_sold) FILTER (WHERE NOT is_prior) AS units_now"),
        )
        .withColumn("price_then", F.expr("double(revenue_then) / units_then"))
        .withColumn("price_now", F.expr("double(revenue_now) / units_now"))
    )
    metrics = {
        "prior_revenue": money_sum("revenue_then"),
        "revenue": money_sum("revenue_now"),
        "volume_effect": F.expr("sum((units_now - units_then) * price_then)"),
        "price_effect": F.expr("sum((price_now - price_then) * units_now)"),
        "new_revenue": money_sum(F.expr("if(units_then IS NULL, revenue_now, NULL)")),
        "dropped_revenue": money_sum(
            F.expr("if(units_now IS NULL, revenue_then, NULL)")
        ),
    }
    return model_totals_df.groupBy(model_category().alias("model_category")).agg(
        *(coalesce_zero(expr).alias(name) for name, expr in metrics.items())
    )


def sold_together(sales: DataFrame, min_baskets: int = MIN_SHARED_BASKETS) -> DataFrame:
    """Find pairs of models sold by the same branch in the same month and compute their lift."""
    basket_items_df = (
        sales.filter("units_sold > 0")
        .select(
            "branch_id", F.trunc("date_id", "month").alias("sale_month"), "model_id"
        )
        .dropna()
    )
    pairs_df = pair_counts(
        basket_items_df, ["branch_id", "sale_month"], "model_id", min_baskets
    )
    return pairs_df.withColumnsRenamed({"item_a": "model_a", "item_b": "model_b"})


def with_dealer_names(sales: DataFrame) -> DataFrame:
    """Return each row with the dealer's name as of the sale date and its current name."""
    base_df = sales.select("sale_id", "ingested_at", "dealer_id", "date_id", "revenue")
    enriched_df = with_value_as_of(
        base_df, sales, "dealer_id", "date_id", "dealer_name", "ingested_at"
    )
    return enriched_df.withColumnsRenamed(
        {"value_then": "name_at_sale", "value_now": "current_name"}
    )
