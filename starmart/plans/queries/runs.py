"""Queries that run the full job on a data directory: initial, incremental, rerun and restart."""

from __future__ import annotations

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.stack import union_with_label
from starmart.operators.star import with_dimension_attributes
from starmart.plans.deliveries import load_delivery
from starmart.plans.star_job import (
    INCREMENTAL,
    REBUILD,
    JobStopped,
    run_star_job,
    stop_after,
)
from starmart.plans.warehouse import Warehouse
from starmart.quality.dictionary import data_dictionary
from starmart.quality.star_audit import member_usage
from starmart.schema import BRANCH, FACT_KEYS, FACT_MEASURES, FACT_TABLE
from starmart.session import run_concurrently
from starmart.sources.dataset import INCREMENT, SALES, Dataset
from starmart.sources.scratch import materialize

_MEMBERS = ("dealer_id", "dealer_name", "branch_id", "branch_name", "model_id")


def _fact_with_members(warehouse: Warehouse) -> DataFrame:
    return with_dimension_attributes(
        warehouse.fact.read_by_name(), warehouse.read_dimensions()
    )


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register copies of the existing tables twice and return the catalog inventory per run."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.sandbox(spark)
    dimension_dfs = {dimension.table: df for dimension, df in data.dimensions().items()}
    copy_tasks = (
        partial(df.write.parquet, f"{warehouse.gold}/{table}")
        for table, df in {**dimension_dfs, FACT_TABLE: data.fact()}.items()
    )
    run_concurrently(spark, copy_tasks)
    inventory_by_run = {}
    for run_number in (1, 2):
        existing_tables = [
            table for table, existed in warehouse.set_up().items() if existed
        ]
        existed = F.col("table_name").isin(existing_tables).alias("existed")
        inventory = warehouse.inventory()
        inventory_by_run[run_number] = inventory.select(
            "table_name", existed, "row_count", "max_key"
        )
    return union_with_label("run_number", inventory_by_run)


def warehouse_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables and columns visible to SQL after a run, a delivery load and a rebuild."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.sandbox(spark)
    loads = (
        lambda: run_star_job(data.path(SALES), warehouse),
        lambda: load_delivery(data.as_delivered(INCREMENT), warehouse, INCREMENT),
        lambda: run_star_job([data.path(SALES), data.path(INCREMENT)], warehouse),
    )
    snapshots = {}
    for load_number, load in enumerate(loads, start=1):
        load()
        snapshots[load_number] = materialize(data_dictionary(warehouse))
    return union_with_label("load_number", snapshots)


def star_initial_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denormalized fact rows after the initial run on an empty gold layer."""
    warehouse = Warehouse.sandbox(spark)
    run_star_job(Dataset(spark, data_dir).path(SALES), warehouse, REBUILD)
    columns = (*FACT_KEYS, *_MEMBERS, "model_category", "date_id", *FACT_MEASURES)
    return _fact_with_members(warehouse).select(*columns)


def star_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both deliveries into the existing star schema and return the denormalized fact rows."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.sandbox(spark)
    warehouse.copy_in(data.dimensions(), data.fact())
    run_star_job([data.path(SALES), data.path(INCREMENT)], warehouse, INCREMENTAL)
    return _fact_with_members(warehouse).select(
        *_MEMBERS, "date_id", "revenue", "units_sold"
    )


def star_delivery_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery without rereading the other, and return the denormalized fact rows."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.sandbox(spark)
    for name in (SALES, INCREMENT):
        load_delivery(data.as_delivered(name), warehouse, name)
    return _fact_with_members(warehouse).select(*_MEMBERS, "date_id", *FACT_MEASURES)


def star_scheduled_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run log of three scheduled runs; the increment arrives between the first two."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.sandbox(spark)
    for delivery_names in ([SALES], [SALES, INCREMENT], [SALES, INCREMENT]):
        run_star_job(
            [data.path(name) for name in delivery_names],
            warehouse,
            run_log=warehouse.run_log,
        )
    return warehouse.run_log.read()


def star_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each member's dimension and fact rows after restarting an interrupted run."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.sandbox(spark)
    warehouse.copy_in(data.dimensions())
    bronze_path = data.path(SALES)
    with suppress(JobStopped):
        run_star_job(
            bronze_path,
            warehouse,
            side_by_side=False,
            after_step=stop_after(BRANCH.table),
        )
    run_star_job(bronze_path, warehouse)
    return member_usage(warehouse.fact.read(), warehouse.read_dimensions())
