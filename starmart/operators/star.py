"""Lookups between natural and surrogate keys that never drop or duplicate rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.lookup import HotKeys, lookup_each, prefilter_by_keys
from starmart.schema import Dimension

Dimensions = Mapping[Dimension, DataFrame]


def build_key_lookup(members_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each non-null natural key to its surrogate key, taking the lowest for duplicates."""
    return (
        members_df.filter(F.isnotnull(dimension.natural_key))
        .groupBy(dimension.natural_key)
        .agg(F.min(dimension.key).alias(dimension.key))
    )


def prefilter_dimensions(sales_df: DataFrame, dimensions: Dimensions) -> Dimensions:
    """Prefilter dimensions by the keys in a delivery or micro-batch; see ``prefilter_by_keys``."""
    return {
        dimension: prefilter_by_keys(members_df, sales_df, dimension.natural_key)
        for dimension, members_df in dimensions.items()
    }


def with_surrogate_keys(
    sales_df: DataFrame, dimensions: Dimensions, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add each dimension's surrogate key to sales rows; null for a null or unmatched natural key."""
    return lookup_each(
        sales_df,
        {
            dimension.natural_key: build_key_lookup(members_df, dimension)
            for dimension, members_df in dimensions.items()
        },
        hot_keys,
    )


def with_dimension_attributes(fact_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add each dimension's natural key and attribute to facts; null for a null or unmatched key."""
    return lookup_each(
        fact_df,
        {
            dimension.key: members_df.select(*dimension.columns)
            for dimension, members_df in dimensions.items()
        },
    )


def get_max_keys(df: DataFrame, *key_cols: str) -> dict[str, int]:
    """Return the maximum of each key column, floored at 0 so that the next key is positive."""
    max_values = df.agg(*map(F.max, key_cols)).first()
    return {key: max(value or 0, 0) for key, value in zip(key_cols, max_values)}
