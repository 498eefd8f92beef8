"""Data dictionary of the warehouse tables that can be queried with plain SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.stack import union_with_label
from starmart.plans.warehouse import Warehouse
from starmart.sources.bronze import query_folder


def _describe_columns(df: DataFrame) -> DataFrame:
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(df[name]).alias("filled_rows"),
        )
        for name, data_type in df.dtypes
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def data_dictionary(warehouse: Warehouse) -> DataFrame:
    """Describe each column of silver (read by path) and of all gold schema tables (read by name)."""
    spark = warehouse.spark
    schema = warehouse.gold_schema
    tables = {"silver": query_folder(spark, warehouse.sales.root)}
    for row in (
        spark.sql(f"SHOW TABLES IN {schema}").filter("NOT isTemporary").collect()
    ):
        tables[row.tableName] = spark.table(f"{schema}.{row.tableName}")
    return union_with_label(
        "table_name", {name: _describe_columns(df) for name, df in tables.items()}
    )
