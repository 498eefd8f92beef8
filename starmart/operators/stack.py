"""Helpers for unioning DataFrames and labelling rows by source."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(
    label_col: str, dfs_by_label: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column that identifies each row's source."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def create_label_rows(
    spark: SparkSession, label_col: str, labels: Iterable[str]
) -> DataFrame:
    """Create one row per label. Union these in before grouping to preserve empty groups."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias(label_col)
    )
