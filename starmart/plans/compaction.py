"""Compact the small files that frequent loads create in silver, by UTC ingestion month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import utc_day
from starmart.functions.sales import money_sum
from starmart.operators.lookup import join_groups, lookup
from starmart.sources.plain_folder import PlainFolder
from starmart.sources.scratch import materialize

TARGET_BYTES = 128 << 20

# File name prefix for compacted files.
_COMPACTION_MONTH = "month"


def load_month() -> Column:
    return F.trunc(utc_day("ingested_at"), "month").alias("load_month")


def files_by_month(silver: PlainFolder) -> DataFrame:
    """Return ``file_name``, ``file_size`` and ``row_count`` per file and ingestion month."""
    files_df = silver.read().select(
        load_month(), "_metadata.file_name", "_metadata.file_size"
    )
    return files_df.groupBy(*files_df.columns).agg(F.count("*").alias("row_count"))


def _files_to_compact(silver: PlainFolder, target_bytes: int) -> DataFrame:
    """Return the small or multi-month files in months that would benefit from compaction."""
    file_window = Window.partitionBy("file_name")
    month_window = Window.partitionBy("load_month")
    row_fraction = F.col("row_count") / F.sum("row_count").over(file_window)
    files_df = files_by_month(silver).withColumns(
        {"mixed": row_fraction < 1, "bytes": F.floor(row_fraction * F.col("file_size"))}
    )
    # Compacted files compress better than their inputs, so they may be below the target size.
    is_compacted = F.col("file_name").startswith(_COMPACTION_MONTH)
    is_large = F.col("file_size") >= F.when(is_compacted, target_bytes // 2).otherwise(
        target_bytes
    )
    has_excess_files = F.count("*").over(month_window) > F.ceil(
        F.sum("bytes").over(month_window) / target_bytes
    )
    needs_compaction = F.max("mixed").over(month_window) | has_excess_files & ~F.min(
        is_compacted
    ).over(month_window)
    return files_df.withColumn("due", needs_compaction).filter(
        F.col("due") & (F.col("mixed") | ~is_large)
    )


def compact_silver(silver: PlainFolder, target_bytes: int = TARGET_BYTES) -> int:
    """Compact small files into single-month files of about ``target_bytes``, preserving all rows.

    Returns the number of files replaced. Already compacted months and large files are skipped, so a
    second run is a no-op. An interrupted run is completed the next time the folder is accessed.
    """
    files_df = materialize(_files_to_compact(silver, target_bytes))
    file_names = [name for (name,) in files_df.select("file_name").distinct().collect()]
    if not file_names:
        return 0
    num_buckets = F.greatest(F.ceil(F.sum("bytes") / target_bytes), F.lit(1)).alias(
        "_pieces"
    )
    bucket_counts_df = files_df.groupBy(F.col("load_month").alias("_month")).agg(
        num_buckets
    )
    # Hashing file name and row index spreads even exact duplicates evenly and is stable on retry.
    row_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index").alias("_place")
    source_df = silver.read(file_names).select(
        "*", row_hash, load_month().alias("_month")
    )
    month = F.substring("_month", 1, 7)
    bucket = F.pmod("_place", "_pieces")
    file_label = F.concat_ws("-", F.lit(_COMPACTION_MONTH), month, bucket).alias(
        "file_label"
    )
    columns = silver.current.schema.names
    labelled_df = lookup(source_df, bucket_counts_df, "_month", null_safe=True).select(
        *columns, file_label
    )
    silver.replace_files(file_names, labelled_df, "file_label")
    return len(file_names)


def compaction_report(silver: PlainFolder, files_before_df: DataFrame) -> DataFrame:
    """Report monthly silver totals and compare file counts with an earlier ``files_by_month``."""
    before_df = files_before_df.groupBy("load_month").agg(
        F.count("*").alias("files_before"), F.sum("file_size").alias("bytes_before")
    )
    after_df = (
        files_by_month(silver)
        .groupBy("load_month")
        .agg(F.count("*").alias("files_after"))
    )
    totals_df = (
        silver.read()
        .groupBy(load_month())
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("sale_id").alias("sale_count"),
            F.sum("units_sold").alias("units_sold"),
            money_sum().alias("revenue"),
        )
    )
    return join_groups(
        join_groups(totals_df, before_df, ["load_month"]), after_df, ["load_month"]
    )
