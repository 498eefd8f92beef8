"""Catalog registration for published tables, with version switches in a single statement.

The catalog cannot atomically swap multiple partitions or change a Parquet table's columns. Instead,
partitions of all versions belong to an external backing table in a separate schema,
``<schema>_files``, and a view selects the current ones. The view is never dropped, and its ownership
properties prevent repointing a name that belongs to another table.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starmart.functions.columns import sql_text


def _tblproperties_clause(properties: Mapping[str, str]) -> str:
    pairs = ", ".join(
        f"{sql_text(key)} = {sql_text(value)}" for key, value in properties.items()
    )
    return f"TBLPROPERTIES ({pairs})"


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {sql_text(location)}")


def backing_schema_name(schema: str) -> str:
    """Return the name of the schema that holds the backing tables for the views in ``schema``."""
    return f"{schema}_files"


def get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


def _is_registered(
    spark: SparkSession, name: str, owner_properties: Mapping[str, str]
) -> bool:
    if not spark.catalog.tableExists(name):
        return False
    if not owner_properties.items() <= get_table_properties(spark, name).items():
        raise ValueError(f"The name {name} is taken by another table")
    return True


def register_partitions(
    spark: SparkSession,
    name: str,
    owner_properties: Mapping[str, str],
    *,
    root: str,
    schema: StructType,
    shown: Sequence[str],
    levels: Sequence[str],
    partitions: Sequence[Sequence[str]],
) -> None:
    """Create or update the view ``name`` to expose the ``shown`` columns of ``partitions``.

    Each partition has one value per partition column in ``levels``.
    """
    view_exists = _is_registered(spark, name, owner_properties)
    extra_cols_ddl = "".join(
        f", {column} string" for column in levels if column not in schema.names
    )
    table_ddl = (
        f"({schema.toDDL()}{extra_cols_ddl}) USING parquet "
        f"PARTITIONED BY ({', '.join(levels)}) LOCATION {sql_text(root)}"
    )
    # A schema change creates a new backing table, so the view stays valid until it is repointed.
    namespace, _, table = name.rpartition(".")
    backing_table = (
        f"{backing_schema_name(namespace)}.{table}_{zlib.crc32(table_ddl.encode()):08x}"
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {backing_table} {table_ddl}")

    partition_filter = "false"
    if partitions:
        specs = (
            ", ".join(
                f"{column} = {sql_text(value)}" for column, value in zip(levels, values)
            )
            for values in partitions
        )
        partition_clauses = " ".join(f"PARTITION ({spec})" for spec in specs)
        spark.sql(f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {partition_clauses}")
        partition_literals = ", ".join(
            sql_text("/".join(values)) for values in partitions
        )
        partition_filter = (
            f"concat_ws('/', {', '.join(levels)}) IN ({partition_literals})"
        )

    select_list = ", ".join(f"`{column}`" for column in shown)
    query = f"SELECT {select_list} FROM {backing_table} WHERE {partition_filter}"
    if view_exists:
        spark.sql(f"ALTER VIEW {name} AS {query}")
    else:
        spark.sql(
            f"CREATE VIEW {name} {_tblproperties_clause(owner_properties)} AS {query}"
        )
