"""Helpers for text join keys, intermediate tables, and joining results back to input rows."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import as_column
from starmart.operators.lookup import lookup
from starmart.session import settings_unless_set
from starmart.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize_to_scratch(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and clean up its shuffle files immediately."""
    with settings_unless_set(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def temp_column_name() -> str:
    """Return a unique temporary column name to avoid collisions with the caller's columns."""
    return f"_{uuid4().hex}"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def coalesce_empty(text: Column | str) -> Column:
    return F.coalesce(as_column(text), F.lit(""))


def text_key(text: Column | str) -> Column:
    """Return a 16-byte hash key to shuffle in place of the text. Null hashes as an empty string."""
    return F.unhex(F.substring(F.sha2(coalesce_empty(text), 256), 1, 32))


def join_text_results(
    documents: DataFrame,
    text_col: str,
    results: DataFrame,
    output_col: str,
    default: Column,
) -> DataFrame:
    """Left-join ``results(key, finding)`` to documents by text key, falling back to ``default``."""
    key_col = temp_column_name()
    result_col = temp_column_name()
    lookup_df = results.select(
        F.col("key").alias(key_col), F.col("finding").alias(result_col)
    )
    joined_df = lookup(
        documents.withColumn(key_col, text_key(text_col)), lookup_df, key_col
    )
    return joined_df.withColumn(output_col, F.coalesce(result_col, default)).drop(
        key_col, result_col
    )
