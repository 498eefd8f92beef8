"""Queries that run the fact loads on a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.lookup import lookup
from starmart.operators.stack import union_with_label
from starmart.operators.star import with_dimension_attributes
from starmart.plans.archive import archive_sales
from starmart.plans.export import WIDE_COLUMNS, YEAR, export_wide
from starmart.plans.facts import (
    backfill_fact,
    date_keys_between,
    merge_fact,
    merge_preview,
    refresh_fact,
    with_fact_period,
    with_merge_status,
)
from starmart.plans.held_sales import (
    union_loaded_and_held_sales,
    release_held_sales,
    get_resolved_fact_rows,
    get_unresolved_sales,
    with_missing_dimensions,
)
from starmart.plans.repair import add_inferred_members, repair_duplicates
from starmart.plans.silver import build_silver, to_silver
from starmart.plans.star_job import load_dimensions
from starmart.plans.warehouse import Warehouse
from starmart.quality.star_audit import integrity
from starmart.schema import (
    BRANCH,
    DATE,
    DEALER,
    DIMENSIONS,
    FACT_KEYS,
    FACT_MEASURES,
    PERIOD,
)
from starmart.session import run_concurrently
from starmart.sources.dataset import Dataset
from starmart.sources.scratch import scratch_path
from starmart.sources.tables import VersionedTable

BACKFILL_DAYS = (date(2021, 2, 1), date(2021, 12, 31))
RETAINED_FROM = date(2020, 1, 1)


def _create_warehouse_with_stored_fact(data: Dataset) -> Warehouse:
    warehouse = Warehouse.sandbox(data.spark)
    warehouse.create_schemas()
    warehouse.fact.replace(with_fact_period(data.fact(), data.dimension(DATE)))
    return warehouse


def fact_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from silver, one row per raw row, using existing dimension keys."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.sandbox(spark)
    warehouse.create_schemas()
    silver = build_silver(data.sales(), warehouse.sales)
    refresh_fact(silver, warehouse.fact, data.dimensions())
    return warehouse.fact.read_by_name().select(*FACT_MEASURES, *FACT_KEYS)


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw sales into the existing fact table and return each row with its status."""
    data = Dataset(spark, data_dir)
    fact = VersionedTable.named(
        spark, _create_warehouse_with_stored_fact(data).fact.name
    )
    return with_merge_status(
        fact, merge_fact(to_silver(data.sales()), fact, data.dimensions())
    )


def fact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes from merging the raw sales into the fact table, without writing them."""
    data = Dataset(spark, data_dir)
    return merge_preview(data.sales(), data.fact(), data.dimensions())


def fact_period_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after backfilling February to December 2021 from the raw sales."""
    data = Dataset(spark, data_dir)
    warehouse = _create_warehouse_with_stored_fact(data)
    dimensions = data.dimensions()
    fact = warehouse.fact
    quarantine = warehouse.silver_table("undated_sales")
    backfill_fact(to_silver(data.sales()), fact, dimensions, *BACKFILL_DAYS, quarantine)
    backfill_date_keys = date_keys_between(dimensions[DATE], *BACKFILL_DAYS).withColumn(
        "reloaded", F.lit(True)
    )
    return lookup(fact.read().drop(PERIOD), backfill_date_keys, DATE.key).fillna(
        {"reloaded": False}
    )


def fact_retention_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive sales from before 2020 and return both the live and the archived fact rows."""
    data = Dataset(spark, data_dir)
    live = Warehouse.sandbox(spark)
    archive = Warehouse.sandbox(spark)
    live.copy_in(data.dimensions(), data.fact())
    live.create_schemas()
    archive_sales(live, archive, RETAINED_FROM)
    facts_by_archived_flag = {
        warehouse
        is archive: with_dimension_attributes(
            warehouse.fact.read(), warehouse.read_dimensions()
        )
        for warehouse in (live, archive)
    }
    natural_keys = ("dealer_id", "branch_id", "model_id", "date_id")
    return union_with_label("archived", facts_by_archived_flag).select(
        *FACT_KEYS, *natural_keys, *FACT_MEASURES, "archived"
    )


def dim_duplicate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows after deduplicating the dealer and branch dimensions."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.sandbox(spark)
    warehouse.copy_in(data.dimensions(DEALER, BRANCH, DATE), data.fact())
    warehouse.create_schemas()
    return repair_duplicates(warehouse, [DEALER, BRANCH]).fact.drop(PERIOD)


def dim_orphan_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report referential integrity after adding an inferred member for every orphan fact key."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.sandbox(spark)
    warehouse.copy_in(data.dimensions(), data.fact())
    warehouse.create_schemas()
    add_inferred_members(warehouse, DIMENSIONS)
    return integrity(warehouse.fact.read(), warehouse.read_dimensions())


def held_sales_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the increment's sales, loaded or still held, after loading late-arriving members.

    The increment's keys are first looked up in the existing, stale dimensions. The dimensions are
    then loaded from the raw sales, and held sales that now fully resolve are released.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.sandbox(spark)
    warehouse.copy_in(data.dimensions())
    warehouse.create_schemas()
    fact = warehouse.fact
    held_table = warehouse.held_sales
    keyed_sales = with_missing_dimensions(
        to_silver(data.increment()), warehouse.read_dimensions()
    )
    run_concurrently(
        spark,
        [
            lambda: fact.append(get_resolved_fact_rows(keyed_sales)),
            lambda: held_table.append(get_unresolved_sales(keyed_sales)),
        ],
    )

    load_dimensions(to_silver(data.sales()), warehouse, keys_above={})
    release_held_sales(held_table, fact, warehouse.read_dimensions())
    return union_loaded_and_held_sales(fact, held_table)


def star_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as one denormalized table partitioned by year, and read it back."""
    data = Dataset(spark, data_dir)
    export = export_wide(data.fact(), data.dimensions(), scratch_path(spark, "export"))
    return export.read().select(YEAR, *WIDE_COLUMNS)
