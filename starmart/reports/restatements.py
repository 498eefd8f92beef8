"""Revenue restatements caused by corrections and duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import coalesce_zero
from starmart.functions.sales import money_sum
from starmart.operators.stack import union_all

VIEWS = ("first", "current", "delivered")


def restatements(sales: DataFrame) -> DataFrame:
    """Compute monthly revenue from each sale's earliest row, its latest row, and all rows.

    The all-rows total matches a fact table loaded without deduplication, so its difference from
    current revenue is the double-counted amount. A sale is restated if its month or revenue changed.
    """
    with_month_df = sales.withColumn("sale_month", F.trunc("date_id", "month"))
    version = F.struct("ingested_at", "sale_month", "revenue")
    first_and_latest_df = (
        with_month_df.groupBy("sale_id")
        .agg(F.min(version).alias("oldest"), F.max(version).alias("newest"))
        .selectExpr(
            """stack(2, 'first', oldest.sale_month, oldest.revenue,
                        'current', newest.sale_month, newest.revenue)
               AS (view, sale_month, revenue)""",
            """NOT (oldest.sale_month <=> newest.sale_month AND oldest.revenue <=> newest.revenue)
               AS restated""",
        )
    )
    all_versions_df = with_month_df.selectExpr(
        "'delivered' AS view", "sale_month", "revenue"
    )
    revenue_exprs = (
        coalesce_zero(money_sum(F.when(F.col("view") == view, F.col("revenue")))).alias(
            f"{view}_revenue"
        )
        for view in VIEWS
    )
    return (
        union_all([first_and_latest_df, all_versions_df])
        .groupBy("sale_month")
        .agg(
            F.expr("count_if(view = 'current') AS sale_count"),
            F.expr("count_if(view = 'current' AND restated) AS restated_sales"),
            *revenue_exprs,
        )
    )
