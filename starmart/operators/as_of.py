"""As-of joins: look up the value a key had on a given date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import utc_day
from starmart.operators.lookup import Lookup, lookup_all
from starmart.sources.scratch import materialize

# Bin size for the range join. A row is compared only with the intervals that overlap its date
# block, so with at most this many.
BLOCK_DAYS = 64


def _date_block(date_col: Column | str) -> Column:
    return F.floor(F.unix_date(date_col) / BLOCK_DAYS)


def _build_validity_intervals(
    observations: DataFrame, key: str, value_col: str, time_col: str
) -> DataFrame:
    """Return the ``_from`` and ``_to`` dates of each key's values; ``_to`` is null if current."""
    window = Window.partitionBy(key).orderBy("_from")
    return (
        observations.dropna(subset=[key, value_col])
        .groupBy(key, utc_day(time_col).alias("_from"))
        .agg(F.max(F.struct(time_col, value_col))[value_col].alias("_value"))
        .withColumn("_before", F.lag("_value").over(window))
        .filter("NOT _value <=> _before")
        .select(
            key,
            "_value",
            "_from",
            F.date_sub(F.lead("_from").over(window), 1).alias("_to"),
        )
    )


def with_value_as_of(
    df: DataFrame,
    observations: DataFrame,
    key: str,
    date_col: str,
    value_col: str,
    time_col: str,
) -> DataFrame:
    """Add ``value_then``, the key's value at the end of each row's UTC day, and ``value_now``.

    ``observations`` holds each key's timestamped values. Nulls are ignored and ties go to the
    greatest value. Observations are first deduplicated to one per key and day, so the size of a
    window partition is bounded by the date range.
    """
    blocks = F.explode_outer(F.sequence(_date_block("_from"), _date_block("_to")))
    intervals = materialize(
        _build_validity_intervals(observations, key, value_col, time_col).withColumn(
            "_block", blocks
        )
    )
    historical = intervals.filter("_to IS NOT NULL")
    current = intervals.filter("_to IS NULL").selectExpr(
        key, "_value AS value_now", "_from AS _since"
    )

    in_interval = F.col(date_col).between(F.col("_from"), F.col("_to"))
    joined = lookup_all(
        df.withColumn("_block", _date_block(date_col)),
        [
            Lookup(historical, [key, "_block"], where=in_interval),
            Lookup(current, [key]),
        ],
    )
    as_of_value = F.when(
        F.col(date_col) >= F.col("_since"), F.col("value_now")
    ).otherwise(F.col("_value"))
    return joined.select(*df.columns, as_of_value.alias("value_then"), "value_now")
