"""Readers for raw batches, with schema validation before loading."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.schemas import (
    align_to_schema,
    require_columns,
    normalize_column_names,
)


def _as_list(paths: str | Sequence[str]) -> list[str]:
    if not paths:
        raise ValueError("No delivery to read")
    return [paths] if isinstance(paths, str) else list(paths)


def read_deliveries(
    spark: SparkSession,
    paths: str | Sequence[str],
    required_cols: Sequence[str] = (),
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read raw Parquet directories with schema merging and union them by column name.

    ``column_mapping`` maps source column names to canonical names. After renaming, each directory
    must contain ``required_cols`` (case-insensitive).
    """

    def read_batch(path: str) -> DataFrame:
        df = spark.read.option("mergeSchema", True).parquet(path)
        df = normalize_column_names(df, [*required_cols, "ingested_at"], column_mapping)
        require_columns(df.schema, required_cols, path)
        return df

    first_path, *remaining_paths = _as_list(paths)
    combined_df = read_batch(first_path)
    for path in remaining_paths:
        df = align_to_schema(read_batch(path), combined_df.schema, path)
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    return combined_df


def fingerprint(spark: SparkSession, paths: str | Sequence[str]) -> str:
    """Return a fingerprint that changes when a source file is added, removed or rewritten.

    Uses file paths, sizes and modification times. File contents are not read.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    checksum_expr = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    file_count, checksum = (
        reader.load(_as_list(paths)).agg(F.count("*"), checksum_expr).first()
    )
    return f"{file_count} files, checksum {checksum}"


def query_folder(spark: SparkSession, path: str) -> DataFrame:
    """Query a Parquet directory by path in SQL without registering a table."""
    return spark.sql(f"SELECT * FROM parquet.`{path.replace('`', '``')}`")
