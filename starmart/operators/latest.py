"""Select the latest row or value per key, with most of the work done before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_rows(
    df: DataFrame, key: str, time_col: str, **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``time_col``, plus any aggregates over all the key's rows.

    Rows with the same key and timestamp are assumed to be duplicates.
    """
    non_key_cols = [column for column in df.columns if column != key]
    grouped = df.groupBy(key).agg(
        F.max_by(F.struct(*non_key_cols), time_col).alias("_latest"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    columns = (
        column if column == key else f"_latest.{column}" for column in df.columns
    )
    return grouped.select(*columns, *aggregates)


def get_latest_value(
    df: DataFrame, keys: Sequence[str], value_col: str, time_col: str
) -> DataFrame:
    """Return the latest non-null value per key, with its timestamp.

    Ties go to the greatest value. A key that only has null values gets null for both.
    """
    # Spark uses a sort aggregate for max over strings. Hash-aggregate first to sort fewer rows.
    last_seen = df.groupBy(*keys, value_col).agg(F.max(time_col).alias(time_col))
    latest = F.max(F.when(F.isnotnull(value_col), F.struct(time_col, value_col))).alias(
        "_latest"
    )
    return (
        last_seen.groupBy(*keys)
        .agg(latest)
        .select(*keys, f"_latest.{value_col}", f"_latest.{time_col}")
    )
