"""Report tables maintained incrementally from the sales stream.

Each micro-batch is aggregated and added to the stored totals. All state is kept in the table, so
streaming state does not grow with the number of years or periods that accept late-arriving rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.columns import coalesce_zero
from starmart.functions.sales import is_late, model_category, money_sum
from starmart.plans.totals import add_to_totals
from starmart.reports.sales import units_per_year_and_branch
from starmart.schema import PERIOD
from starmart.sources.tables import VersionedTable
from starmart.streaming.batches import Batch, Schedule, for_each_batch

WEEKS_PER_PERIOD = 4


def _start_totals_stream(
    stream_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    group_keys: Sequence[str],
    table: VersionedTable,
    schedule: Schedule,
) -> StreamingQuery:
    def load_batch(batch: Batch) -> None:
        if batch.is_new_to(table):
            add_to_totals(aggregate(batch.rows), table, group_keys, notes=batch.notes)

    return for_each_batch(stream_df, load_batch, schedule)


def keep_branch_units(
    bronze: DataFrame, table: VersionedTable, schedule: Schedule
) -> StreamingQuery:
    """Maintain units sold by reported year and branch name in a table partitioned by ``PERIOD``."""
    # Reported years are not validated; out-of-range values all go to partition 0.
    partition_expr = F.expr("if(sale_year BETWEEN 2000 AND 2098, sale_year, 0)")

    def aggregate_units(sales: DataFrame) -> DataFrame:
        return units_per_year_and_branch(sales).withColumn(PERIOD, partition_expr)

    group_keys = ["sale_year", "branch_name"]
    return _start_totals_stream(
        bronze.select(*group_keys, "units_sold"),
        aggregate_units,
        group_keys,
        table,
        schedule,
    )


def _sliding_totals(sales: DataFrame) -> DataFrame:
    """Compute four-week sliding totals, pre-aggregating by week so fewer rows are exploded."""
    weekly_df = sales.groupBy(
        F.trunc("date_id", "week").alias("monday"), "model_category"
    ).agg(
        F.expr("count_if(NOT late) AS row_count"),
        F.expr("sum(units_sold) FILTER (WHERE NOT late) AS units_sold"),
        F.expr("sum(revenue) FILTER (WHERE NOT late) AS revenue"),
        F.expr("count_if(late) AS late_rows"),
    )
    window_starts = F.array(
        *(
            F.date_sub("monday", 7 * week_offset)
            for week_offset in range(WEEKS_PER_PERIOD)
        )
    )
    return (
        weekly_df.withColumn("period_start", F.explode(window_starts))
        .groupBy("period_start", "model_category")
        .agg(
            F.sum("row_count").alias("row_count"),
            coalesce_zero(F.sum("units_sold")).alias("units_sold"),
            coalesce_zero(money_sum()).alias("revenue"),
            F.sum("late_rows").alias("late_rows"),
        )
        .withColumn(PERIOD, F.year("period_start"))
    )


def keep_sliding_sales(
    bronze: DataFrame, table: VersionedTable, schedule: Schedule
) -> StreamingQuery:
    """Maintain sales per category over four-week sliding windows that start every Monday.

    The table is partitioned by ``PERIOD``. Late-arriving rows contribute only to ``late_rows``.
    Lateness is derived from the row itself, so it does not depend on file order, and a far-future
    date cannot make other rows late.
    """
    sales = bronze.filter("date_id IS NOT NULL").select(
        "date_id",
        model_category().alias("model_category"),
        is_late().alias("late"),
        "units_sold",
        "revenue",
    )
    return _start_totals_stream(
        sales, _sliding_totals, ["period_start", "model_category"], table, schedule
    )
