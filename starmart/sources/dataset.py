"""Readers for bronze and stored gold tables, each located at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.schema import DIMENSIONS, SALES_SCHEMA, Dimension

SALES = "bronze_sales"
INCREMENT = "bronze_increment"
UNTYPED = "bronze_untyped"

STORED_SCHEMAS = {
    "stored_dim_dealer": "dealer_id bigint, dealer_name string, dim_dealer_key bigint",
    "stored_dim_branch": "branch_id bigint, branch_name string, dim_branch_key bigint",
    "stored_dim_model": "model_id string, model_category string, dim_model_key bigint",
    "stored_dim_date": "date_id date, dim_date_key bigint",
    "stored_fact": (
        "dim_dealer_key bigint, dim_branch_key bigint, dim_model_key bigint, "
        "dim_date_key bigint, revenue decimal(14,2), units_sold int, unit_price double"
    ),
}


@dataclass(frozen=True)
class Dataset:
    """Reads tables from a data folder. Explicit schemas avoid one inference job per table."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def as_delivered(self, table: str) -> DataFrame:
        """Read a table using the merged schema of its files."""
        return self.spark.read.option("mergeSchema", True).parquet(self.path(table))

    def sales(self) -> DataFrame:
        """Read the existing bronze sales."""
        return self._read(SALES_SCHEMA, SALES)

    def increment(self) -> DataFrame:
        """Read the incremental batch, with the standard sales columns only."""
        return self._read(SALES_SCHEMA, INCREMENT)

    def all_sales(self) -> DataFrame:
        """Return the union of the bronze sales and the incremental batch."""
        return self.sales().union(self.increment())

    def fact(self) -> DataFrame:
        """Read the stored fact table."""
        return self._read(STORED_SCHEMAS["stored_fact"], "stored_fact")

    def dimension(self, dimension: Dimension) -> DataFrame:
        table = f"stored_{dimension.table}"
        return self._read(STORED_SCHEMAS[table], table)

    def dimensions(self, *requested: Dimension) -> dict[Dimension, DataFrame]:
        """Read the requested dimension tables, or all four by default."""
        return {
            dimension: self.dimension(dimension)
            for dimension in requested or DIMENSIONS
        }

    def _read(self, schema: str, table: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
