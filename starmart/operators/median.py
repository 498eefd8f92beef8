"""Exact medians for groups of any size, without sorting or shuffling their rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.lookup import lookup
from starmart.sources.scratch import materialize

# Each histogram band is 0.1% wider than the previous, so about 50,000 cover all monetary amounts.
BANDS_PER_LOG_UNIT = 1000


def log_band(value_col: Column | str) -> Column:
    """Return the log-scale histogram band of a positive value."""
    return F.floor(F.log(value_col) * BANDS_PER_LOG_UNIT)


def find_median_bands(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the one or two bands per key that contain the middle values.

    ``histogram`` has a ``count`` per key and ``band``. In the result, ``low`` and ``high`` are the
    ranks of the middle values, and ``below`` is the number of values in earlier bands.
    """
    window = Window.partitionBy(*keys).orderBy("band")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum("count").over(unbounded_window)
    cumulative_count = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        histogram.withColumns({"total": total, "through": cumulative_count})
        .selectExpr(
            *keys,
            "band",
            "through",
            "through - count AS below",
            "(total + 1) DIV 2 AS low",
            "total DIV 2 + 1 AS high",
        )
        .filter("below < high AND through >= low")
        .drop("through")
    )


def exact_median(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` of a column of positive values for each non-null key.

    The first pass builds a histogram of values per band. The second counts rows per distinct value
    only within each key's median bands, which are too narrow to hold many different prices.
    """
    banded = df.select(key, value_col, log_band(value_col).alias("band"))
    median_bands = materialize(
        find_median_bands(banded.groupBy(key, "band").count(), [key])
    )
    value_counts = (
        lookup(banded, median_bands, [key, "band"], "inner")
        .groupBy(*median_bands.columns, value_col)
        .count()
    )
    cumulative_count = F.col("below") + F.sum("count").over(
        Window.partitionBy(key, "band").orderBy(value_col)
    )
    low, high = (
        f"min(if(through >= {rank_col}, {value_col}, NULL))"
        for rank_col in ("low", "high")
    )
    return (
        value_counts.withColumn("through", cumulative_count)
        .groupBy(key)
        .agg(F.expr(f"({low} + {high}) / 2 AS median"))
    )
