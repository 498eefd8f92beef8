"""Queries that run the dimension loads on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.stack import union_with_label
from starmart.plans.dimensions import (
    compare_versions,
    load_dimension,
    restore_dimension,
)
from starmart.plans.history import load_history
from starmart.plans.key_table import load_keys
from starmart.plans.silver import to_silver
from starmart.plans.warehouse import Warehouse
from starmart.schema import BRANCH, DATE, DEALER, MODEL, PERIOD, Dimension
from starmart.sources.dataset import Dataset
from starmart.sources.tables import VersionedTable


def _create_empty_warehouse(spark: SparkSession) -> Warehouse:
    warehouse = Warehouse.sandbox(spark)
    warehouse.create_schemas()
    return warehouse


def _copy_stored_dimension(data: Dataset, dimension: Dimension) -> VersionedTable:
    table = _create_empty_warehouse(data.spark).dimension(dimension)
    table.replace(data.dimension(dimension))
    return table


def _run_initial_load(data: Dataset, dimension: Dimension) -> DataFrame:
    table = _create_empty_warehouse(data.spark).dimension(dimension)
    load_dimension(to_silver(data.sales()), table, dimension)
    return table.read_by_name()


def _upsert(data: Dataset, dimension: Dimension) -> DataFrame:
    table = _copy_stored_dimension(data, dimension)
    load_dimension(to_silver(data.sales()), table, dimension)
    return compare_versions(table.read_by_name(), table.read(version=0), dimension)


def dim_model_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial model dimension: each model with its category and surrogate key."""
    return _run_initial_load(Dataset(spark, data_dir), MODEL)


def dim_branch_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial branch dimension: each branch with its latest name and surrogate key."""
    return _run_initial_load(Dataset(spark, data_dir), BRANCH)


def dim_dealer_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial dealer dimension: each dealer with its latest name and surrogate key."""
    return _run_initial_load(Dataset(spark, data_dir), DEALER)


def dim_date_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial date dimension: each distinct sale date with its surrogate key."""
    return _run_initial_load(Dataset(spark, data_dir), DATE)


def dim_model_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the existing model dimension from raw sales and return each row with its status."""
    return _upsert(Dataset(spark, data_dir), MODEL)


def dim_branch_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the existing branch dimension from raw sales and return each row with its status."""
    return _upsert(Dataset(spark, data_dir), BRANCH)


def dim_dealer_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the existing dealer dimension from raw sales and return each row with its status."""
    return _upsert(Dataset(spark, data_dir), DEALER)


def dim_date_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing date dimension after inserting new dates from the raw sales."""
    return _upsert(Dataset(spark, data_dir), DATE)


def dim_version_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of the branch dimension after two loads and a rollback of the second."""
    data = Dataset(spark, data_dir)
    table = _copy_stored_dimension(data, BRANCH)
    for delivery in (data.sales(), data.increment()):
        # Create a version even for a no-op load, so that every load has a restore point.
        if not load_dimension(to_silver(delivery), table, BRANCH):
            table.add_notes({})
    restore_dimension(table, BRANCH, 1)
    version_numbers = range(table.current.number + 1)
    versions = union_with_label(
        "version_number", {number: table.read(number) for number in version_numbers}
    )
    return compare_versions(versions, table.read(version=0), BRANCH).drop("status")


def dim_dealer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 history of dealer names from the raw sales and then the increment."""
    data = Dataset(spark, data_dir)
    warehouse = _create_empty_warehouse(spark)
    history = warehouse.gold_table("dim_dealer_history", PERIOD)
    observations = warehouse.silver_table("dealer_name_sightings", PERIOD)
    for delivery in (data.sales(), data.increment()):
        load_history(delivery, history, observations, DEALER)
    return history.read().drop(PERIOD)


def surrogate_keys_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gap-free surrogate keys to all sale ids in two loads: raw sales, then the increment."""
    data = Dataset(spark, data_dir)
    key_table = Warehouse.sandbox(spark).silver_table("sale_keys")
    for delivery in (data.sales(), data.increment()):
        load_keys(delivery, key_table, "sale_id", "sale_key")
    return key_table.read()
