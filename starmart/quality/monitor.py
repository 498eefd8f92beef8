"""Monitor delivery volume, gaps and ingestion latency. Days are UTC ingestion dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import nullify_placeholder_date, utc_day
from starmart.functions.sales import is_late
from starmart.operators.stack import union_all
from starmart.sources.scratch import materialize

VOLUME_BASELINE_WEEKS = 4
MIN_GAP_DAYS = 30
DELAY_LIMITS = (1, 7, 30, 90)


def daily_volume(sales: DataFrame) -> DataFrame:
    """Count rows, first-seen sales and dealers, and late rows per day, including empty days.

    ``alert`` is set when a day's row count is under half or over twice the mean for the same
    weekday in the previous four weeks.
    """
    ingested_df = sales.withColumn("load_day", utc_day("ingested_at"))

    def flag_first_seen(column: str, name: str) -> DataFrame:
        first_seen_df = (
            ingested_df.dropna(subset=column)
            .groupBy(column)
            .agg(F.min("load_day").alias("day"))
        )
        return first_seen_df.selectExpr("day AS load_day", f"1 AS {name}")

    agg_exprs = F.count("*").alias("row_count"), F.count_if(is_late()).alias(
        "late_rows"
    )
    daily_counts = materialize(ingested_df.groupBy("load_day").agg(*agg_exprs))
    date_range = daily_counts.agg(
        F.sequence(F.min("load_day"), F.max("load_day")).alias("days")
    )
    dfs = [
        date_range.selectExpr("explode(days) AS load_day"),
        daily_counts,
        flag_first_seen("sale_id", "new_sales"),
        flag_first_seen("dealer_id", "new_dealers"),
    ]
    count_columns = ("row_count", "new_sales", "new_dealers", "late_rows")
    weekday_window = Window.partitionBy(F.weekday("load_day")).orderBy("load_day")
    baseline_window = weekday_window.rowsBetween(-VOLUME_BASELINE_WEEKS, -1)
    has_full_baseline = F.count("*").over(baseline_window) == VOLUME_BASELINE_WEEKS
    baseline = F.when(has_full_baseline, F.avg("row_count").over(baseline_window))
    is_anomalous = "row_count < usual_rows / 2 OR row_count > usual_rows * 2"
    return (
        union_all(dfs)
        .groupBy("load_day")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns))
        .withColumn("usual_rows", baseline)
        .selectExpr("*", f"coalesce({is_anomalous}, false) AS alert")
    )


def delivery_gaps(sales: DataFrame, min_days: int = MIN_GAP_DAYS) -> DataFrame:
    """Find gaps of at least ``min_days`` days with no data from a previously active dealer.

    A gap that extends to the latest ingestion date across all dealers is ``still_open``.
    """
    dealer_days = sales.select("dealer_id", utc_day("ingested_at").alias("day"))
    latest_day = dealer_days.agg(F.max("day")).scalar()
    # Deduplicate before the window, so even the largest dealer has at most one row per day.
    next_day = F.lead("day").over(Window.partitionBy("dealer_id").orderBy("day"))
    return (
        dealer_days.dropna()
        .distinct()
        .withColumn("next_day", next_day)
        .withColumn("gap_end", F.coalesce(F.date_sub("next_day", 1), latest_day))
        .selectExpr(
            "dealer_id",
            "date_add(day, 1) AS gap_start",
            "gap_end",
            "datediff(gap_end, day) AS gap_days",
            "next_day IS NULL AS still_open",
        )
        .filter(F.col("gap_days") >= min_days)
    )


def landing_delays(sales: DataFrame) -> DataFrame:
    """Return the fraction of each month's sales ingested within 1, 7, 30 and 90 days of the sale.

    Use this to decide when a month can be closed and how far back to backfill. Each sale is
    counted once, using its first ingestion date and the sale date from its latest record.
    """
    delay = F.datediff("first_landed", "sold_on")
    share_exprs = (
        (F.count_if(delay <= days) / F.count("*")).alias(f"share_within_{days}_days")
        for days in DELAY_LIMITS
    )
    return (
        sales.groupBy("sale_id")
        .agg(
            nullify_placeholder_date(
                F.max_by("date_id", F.struct("ingested_at", "date_id"))
            ).alias("sold_on"),
            utc_day(F.min("ingested_at")).alias("first_landed"),
        )
        .filter("sold_on IS NOT NULL")
        .groupBy(F.trunc("sold_on", "month").alias("sale_month"))
        .agg(
            F.count("*").alias("sale_count"),
            *share_exprs,
            F.max(delay).alias("longest_delay_days"),
        )
    )
