"""Row numbers, running sums, lag and lead over groups that are too large for one task.

A standard window sends each group (or the whole table, if unpartitioned) to a single task. This
module instead range-partitions the rows into slices of roughly equal size. Slices are processed
independently, and a summary of one or two rows per slice propagates offsets and lag/lead values
across slice boundaries. Only the summary is collected or broadcast, and the number of slices never
exceeds the number of shuffle partitions.

Slices are materialized before use because Spark samples the range boundaries, so they can differ
between executions. Results do not depend on the boundaries. Ordering is always ascending and must
have no ties.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import accumulate
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starmart.functions.columns import number_array, coalesce_zero
from starmart.sources.scratch import materialize

SLICE_COLUMN = "_slice"

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def partition_into_slices(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_cols`` and add the partition id as ``SLICE_COLUMN``."""
    return materialize(
        df.repartitionByRange(*order_cols).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )


def _slice_offset(slice_totals: dict[int, int | Decimal], data_type: str) -> Column:
    ordered_totals = (
        slice_totals.get(slice_id) or 0
        for slice_id in range(max(slice_totals, default=0))
    )
    return F.get(
        number_array(accumulate(ordered_totals, initial=0), data_type), SLICE_COLUMN
    )


def number_rows(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers from 1 in one shuffle. Return the DataFrame and its row count."""
    local_row_number = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) + 1
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    sliced_df = materialize(
        sorted_df.withColumns(
            {SLICE_COLUMN: F.spark_partition_id(), output_col: local_row_number}
        )
    )
    slice_sizes = dict(sliced_df.groupBy(SLICE_COLUMN).count().collect())
    global_row_number = _slice_offset(slice_sizes, "bigint") + F.col(output_col)
    return sliced_df.withColumn(output_col, global_row_number).drop(SLICE_COLUMN), sum(
        slice_sizes.values()
    )


def with_running_total(
    df: DataFrame, order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add a global row number (``place``), running sum (``running``) and grand ``total``."""
    sliced_df = partition_into_slices(df, order_cols)
    summary_df = sliced_df.groupBy(SLICE_COLUMN).agg(
        F.count("*").alias("size"), F.sum(value_col).alias("total")
    )
    sum_type = summary_df.schema["total"].dataType.simpleString()
    summary_rows = summary_df.collect()
    slice_sizes = {row[SLICE_COLUMN]: row["size"] for row in summary_rows}
    slice_totals = {row[SLICE_COLUMN]: row["total"] or 0 for row in summary_rows}
    running_window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    new_columns = {
        "place": _slice_offset(slice_sizes, "bigint")
        + F.row_number().over(running_window),
        "running": _slice_offset(slice_totals, sum_type)
        + coalesce_zero(F.sum(value_col).over(running_window)),
        "total": F.lit(sum(slice_totals.values())).cast(sum_type),
    }
    return sliced_df.withColumns(new_columns).drop(SLICE_COLUMN)


class SlicedWindow(Protocol):
    """A window function evaluated in three phases; only the second reads across slices."""

    def of_slice(self, sort_key: Column) -> Column:
        """Return the partial aggregate of a group's rows within one slice."""

    def carried(self, summary_col: str, slice_window: WindowSpec) -> Column:
        """Return a slice's carry-over value, derived from the group's partial aggregates."""

    def of_row(self, carry_col: str, row_window: WindowSpec) -> Column:
        """Return a row's result by combining its slice-local value with the carry-over value."""


@dataclass(frozen=True)
class RunningSum:
    """The sum of a value over a group's rows up to and including the current one."""

    value: Column | str

    def of_slice(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carried(self, summary_col: str, slice_window: WindowSpec) -> Column:
        return F.sum(summary_col).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def of_row(self, carry_col: str, row_window: WindowSpec) -> Column:
        local_sum = F.sum(self.value).over(
            row_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return coalesce_zero(carry_col) + coalesce_zero(local_sum)


@dataclass(frozen=True)
class GroupSum:
    """The sum of a value over all rows of a group."""

    value: Column | str

    def of_slice(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carried(self, summary_col: str, slice_window: WindowSpec) -> Column:
        return F.sum(summary_col).over(_unbounded_window(slice_window))

    def of_row(self, carry_col: str, row_window: WindowSpec) -> Column:
        return F.coalesce(
            carry_col, F.sum(self.value).over(_unbounded_window(row_window))
        )


@dataclass(frozen=True)
class Neighbour:
    """The lag of a value within a group, or its lead if ``following`` is set."""

    value: Column | str
    following: bool = False

    def of_slice(self, sort_key: Column) -> Column:
        return (F.min_by if self.following else F.max_by)(self.value, sort_key)

    def carried(self, summary_col: str, slice_window: WindowSpec) -> Column:
        return self._shift(summary_col).over(slice_window)

    def of_row(self, carry_col: str, row_window: WindowSpec) -> Column:
        is_boundary = self._shift(SLICE_COLUMN).over(row_window).isNull()
        return F.when(is_boundary, F.col(carry_col)).otherwise(
            self._shift(self.value).over(row_window)
        )

    def _shift(self, value: Column | str) -> Column:
        return F.lead(value) if self.following else F.lag(value)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_sliced_windows(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    **window_funcs: SlicedWindow,
) -> DataFrame:
    """Add per-group window columns to a DataFrame sliced by ``[*group_cols, *order_cols]``.

    ``SLICE_COLUMN`` is retained, so the result can be filtered and passed in again.
    """
    sort_key = F.struct(*order_cols)
    summary_df = sliced_df.groupBy(*group_cols, SLICE_COLUMN).agg(
        *(func.of_slice(sort_key).alias(name) for name, func in window_funcs.items())
    )
    slice_window = Window.partitionBy(*group_cols).orderBy(SLICE_COLUMN)
    carry_cols = {name: f"_carried_{name}" for name in window_funcs}
    join_key = F.struct(*group_cols, SLICE_COLUMN)
    carry_df = summary_df.select(
        join_key.alias("_piece"),
        F.count("*").over(_unbounded_window(slice_window)).alias("_pieces"),
        *(
            func.carried(name, slice_window).alias(carry_cols[name])
            for name, func in window_funcs.items()
        ),
    ).filter("_pieces > 1")
    # Only a slice's first and last groups can span a boundary, so this broadcasts <= 2 rows per slice.
    joined_df = sliced_df.join(
        F.broadcast(carry_df), join_key == F.col("_piece"), "left"
    )
    row_window = Window.partitionBy(*group_cols, SLICE_COLUMN).orderBy(*order_cols)
    return joined_df.select(
        *sliced_df.columns,
        *(
            func.of_row(carry_cols[name], row_window).alias(name)
            for name, func in window_funcs.items()
        ),
    )
