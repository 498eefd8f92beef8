"""Reports on the fact table. A dimension member with multiple surrogate keys counts as one.

Each report joins only the dimensions it needs. The dealer and branch dimensions grow with the fact
table, so facts are pre-aggregated by surrogate key before those joins where that reduces row count.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import coalesce_zero
from starmart.functions.sales import money_sum, sales_totals
from starmart.operators.slices import with_running_total
from starmart.operators.stack import union_all
from starmart.operators.star import Dimensions, with_dimension_attributes
from starmart.schema import BRANCH, DATE, DEALER, MODEL, Dimension

TOP_MODELS = 3

# A branch gets the first class whose threshold exceeds the revenue share (%) ranked above it.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}
DEFAULT_ABC_CLASS = "C"


def _join_dimensions(
    fact: DataFrame, dimensions: Dimensions, *selected: Dimension
) -> DataFrame:
    return with_dimension_attributes(
        fact, {dimension: dimensions[dimension] for dimension in selected}
    )


def sales_cube(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Cube sales by year, category and dealer; ``rolled_up`` holds the grouping ID bitmask."""
    agg_exprs = (F.sum("units_sold").alias("units_sold"), money_sum().alias("revenue"))
    cube_cols = ("calendar_year", "model_category", "dealer_id")
    grouping_id = F.grouping_id().cast("int").alias("rolled_up")
    # Pre-aggregate to the cube's finest grain, since it expands each row into eight grouping sets.
    return (
        _join_dimensions(fact, dimensions, MODEL, DATE)
        .groupBy(F.year("date_id").alias("calendar_year"), "model_category", DEALER.key)
        .agg(F.count("*").alias("row_count"), *agg_exprs)
        .join(dimensions[DEALER], DEALER.key, "left")
        .cube(*cube_cols)
        .agg(grouping_id, F.sum("row_count").alias("row_count"), *agg_exprs)
        .select("rolled_up", *cube_cols, "row_count", "units_sold", "revenue")
    )


def top_models(
    fact: DataFrame, dimensions: Dimensions, top_n: int = TOP_MODELS
) -> DataFrame:
    """Return the top models per branch and year, ranked by units, then revenue, then model ID."""
    rank_window = Window.partitionBy("branch_id", "calendar_year").orderBy(
        F.desc("units_sold"), F.desc("revenue"), "model_id"
    )
    return (
        _join_dimensions(fact, dimensions, BRANCH, MODEL, DATE)
        .filter(
            "branch_id IS NOT NULL AND model_id IS NOT NULL AND date_id IS NOT NULL"
        )
        .groupBy("branch_id", F.year("date_id").alias("calendar_year"), "model_id")
        .agg(*sales_totals())
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "branch_id", "calendar_year", "place", "model_id", "units_sold", "revenue"
        )
    )


def market_share(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Compute monthly units sold, market share and rank per category."""
    month_window = Window.partitionBy("sale_month")
    return (
        _join_dimensions(fact, dimensions, MODEL, DATE)
        .filter("date_id IS NOT NULL")
        .groupBy(F.trunc("date_id", "month").alias("sale_month"), "model_category")
        .agg(coalesce_zero(F.sum("units_sold")).alias("units_sold"))
        .withColumn(
            "unit_share",
            F.try_divide("units_sold", F.sum("units_sold").over(month_window)),
        )
        .withColumn("place", F.rank().over(month_window.orderBy(F.desc("units_sold"))))
    )


def quarter_pivot(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Pivot each dealer's annual revenue into one column per quarter."""
    revenue_exprs = {
        f"q{q}_revenue": f"if(quarter(date_id) = {q}, revenue, NULL)"
        for q in range(1, 5)
    }
    revenue_exprs["year_revenue"] = "revenue"
    return (
        _join_dimensions(fact, dimensions, DATE)
        .filter("date_id IS NOT NULL")
        .groupBy(DEALER.key, F.year("date_id").alias("calendar_year"))
        .agg(
            *(
                money_sum(F.expr(expr)).alias(name)
                for name, expr in revenue_exprs.items()
            )
        )
        .join(dimensions[DEALER], DEALER.key, "left")
        .groupBy("dealer_id", "calendar_year")
        .agg(*(money_sum(name).alias(name) for name in revenue_exprs))
    )


def abc_classes(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Rank branches with positive revenue and assign ABC classes by cumulative revenue share."""
    branch_revenue_df = (
        fact.groupBy(BRANCH.key)
        .agg(money_sum().alias("revenue"))
        .join(dimensions[BRANCH].filter("branch_id IS NOT NULL"), BRANCH.key)
        .groupBy("branch_id")
        .agg(money_sum().alias("revenue"))
        .filter("revenue > 0")
        .selectExpr("*", "-revenue AS largest_first")
    )
    when_clauses = " ".join(
        f"WHEN (running - revenue) * 100 < total * {threshold} THEN '{name}'"
        for name, threshold in ABC_CLASS_THRESHOLDS.items()
    )
    return with_running_total(
        branch_revenue_df, ["largest_first", "branch_id"], "revenue"
    ).selectExpr(
        "branch_id",
        "revenue",
        "place",
        "double(running) / double(total) AS cumulative_share",
        f"CASE {when_clauses} ELSE '{DEFAULT_ABC_CLASS}' END AS abc_class",
    )


def sales_calendar(
    fact: DataFrame, dimensions: Dimensions, start_date: date, end_date: date
) -> DataFrame:
    """Return date attributes and sales for every date in the range or in the date dimension."""
    agg_exprs = sales_totals()
    key_totals_df = fact.groupBy(DATE.key).agg(
        F.count("*").alias("fact_rows"), *agg_exprs
    )
    daily_sales_df = (
        dimensions[DATE]
        .filter("date_id IS NOT NULL")
        .join(key_totals_df, DATE.key, "left")
    )
    offsets_df = fact.sparkSession.range(
        (end_date - start_date).days + 1, numPartitions=1
    )
    spine_date = F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("date_id")
    return (
        union_all([daily_sales_df, offsets_df.select(spine_date)])
        .groupBy("date_id")
        .agg(
            F.min(DATE.key).alias(DATE.key),
            coalesce_zero(F.sum("fact_rows")).alias("fact_rows"),
            *agg_exprs,
        )
        .selectExpr(
            "date_id",
            DATE.key,
            "year(date_id) AS calendar_year",
            "quarter(date_id) AS calendar_quarter",
            "month(date_id) AS calendar_month",
            "weekofyear(date_id) AS iso_week",
            "weekday(date_id) + 1 AS iso_weekday",
            "fact_rows",
            "units_sold",
            "revenue",
        )
    )
