"""Queries that run the silver loads on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.latest import get_latest_rows
from starmart.operators.stack import union_all
from starmart.plans.current_sales import merge_sales
from starmart.plans.intake import ORIGINAL, ingest_text_delivery, parse_lines
from starmart.plans.silver import (
    REQUIRED_COLUMNS,
    add_delivery,
    add_validated_delivery,
    build_silver,
    cast_column,
    to_silver,
)
from starmart.plans.summary import read_summary, refresh_summary
from starmart.plans.warehouse import Warehouse
from starmart.schema import PERIOD
from starmart.sources.bronze import read_deliveries
from starmart.sources.dataset import INCREMENT, SALES, UNTYPED, Dataset
from starmart.sources.scratch import scratch_path
from starmart.sources.tables import VersionedTable


def _read_delivery(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_deliveries(spark, Dataset(spark, data_dir).path(name), REQUIRED_COLUMNS)


def _move_derived_columns_last(silver: DataFrame, *extra_columns: str) -> DataFrame:
    derived = ("model_category", "unit_price", *extra_columns)
    return silver.select(
        *(column for column in silver.columns if column not in derived), *derived
    )


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table from all raw sales, adding model category and unit price."""
    return build_silver(
        _read_delivery(spark, data_dir, SALES), Warehouse.sandbox(spark).sales
    )


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after loading the raw sales and then the increment, which adds a column."""
    silver = Warehouse.sandbox(spark).sales
    for name in (SALES, INCREMENT):
        add_delivery(to_silver(_read_delivery(spark, data_dir, name)), silver, name)
    return _move_derived_columns_last(silver.read())


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's validation result: accepted or quarantined, with rejection reasons."""
    warehouse = Warehouse.sandbox(spark)
    silver = warehouse.sales
    quarantine = warehouse.silver_table("quarantine")
    add_validated_delivery(
        _read_delivery(spark, data_dir, SALES), silver, quarantine, SALES
    )
    return union_all([silver.read(), quarantine.read()]).selectExpr(
        "sale_id",
        "ingested_at",
        "coalesce(reasons, '') AS reasons",
        "reasons IS NULL AS accepted",
    )


def silver_merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the increment into the current sales table and return each sale with its status."""
    current_sales = Warehouse.sandbox(spark).silver_table("current_sales", PERIOD)
    merge_sales(to_silver(_read_delivery(spark, data_dir, SALES)), current_sales)
    merge_result = merge_sales(
        to_silver(_read_delivery(spark, data_dir, INCREMENT)), current_sales
    )
    return _move_derived_columns_last(merge_result.with_status(), "status")


def sales_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's latest raw row, with its row count and first ingestion time."""
    return get_latest_rows(
        Dataset(spark, data_dir).sales(),
        "sale_id",
        "ingested_at",
        row_count=F.count("*"),
        first_ingested_at=F.min("ingested_at"),
    )


def units_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw sales with ``units_sold`` cast to string."""
    return cast_column(Dataset(spark, data_dir).sales(), "units_sold", "string")


def bronze_typed_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the text delivery and return each row's parsed values and malformed fields."""
    bronze = VersionedTable(spark, scratch_path(spark, "bronze"))
    quarantine = VersionedTable(spark, scratch_path(spark, "quarantine"))
    ingest_text_delivery(
        Dataset(spark, data_dir).as_delivered(UNTYPED), bronze, quarantine, UNTYPED
    )
    accepted = bronze.read().selectExpr("*", "'' AS bad_columns", "true AS accepted")
    rejected = (
        parse_lines(quarantine.read())
        .drop(ORIGINAL)
        .selectExpr("*", "false AS accepted")
    )
    return accepted.unionByName(rejected)


def summary_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly summary per dealer from the raw sales and refresh it with the increment."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.sandbox(spark)
    summary = warehouse.silver_table("dealer_months", PERIOD)
    ledger = warehouse.silver_table("dealer_months_ledger", PERIOD)
    for delivery in (data.sales(), data.increment()):
        refresh_summary(delivery, summary, ledger)
    return read_summary(summary)
