"""Audit log of the changes made by each job run, computed from the tables it published."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.stack import create_label_rows, union_with_label, union_all
from starmart.plans.warehouse import Warehouse
from starmart.schema import DIMENSIONS, FACT_TABLE, Dimension
from starmart.sources.tables import VersionedTable
from starmart.sources.versions import Notes

RUN_NUMBER = "run_number"


def _to_comparison_schema(
    dimension_df: DataFrame, dimension: Dimension, prefix: str
) -> DataFrame:
    """Project dimension rows to a common schema, so that one plan can compare all dimensions."""
    return dimension_df.selectExpr(
        f"'{dimension.table}' AS table_name",
        f"CAST({dimension.natural_key} AS string) AS member_id",
        f"{dimension.key} AS {prefix}_key",
        f"array(CAST({dimension.attribute or 'NULL'} AS string)) AS {prefix}_value",
    )


def dimension_changes(
    warehouse: Warehouse, base_versions: Mapping[str, int]
) -> DataFrame:
    """Count each dimension's current rows and the ids added, updated and rekeyed since a version.

    ``base_versions`` maps each table name to that version, or to -1 if the table did not exist.
    """
    comparison_dfs = [
        create_label_rows(
            warehouse.spark, "table_name", (dimension.table for dimension in DIMENSIONS)
        )
    ]
    for dimension in DIMENSIONS:
        table = warehouse.dimension(dimension)
        version = base_versions[dimension.table]
        current = table.read()
        previous = table.read(version) if version >= 0 else current.limit(0)
        comparison_dfs += [
            _to_comparison_schema(previous, dimension, "old"),
            _to_comparison_schema(current, dimension, "new"),
        ]

    def build_change_condition(column: str) -> str:
        old, new = (
            f"array(min({prefix}_{column}), max({prefix}_{column}))"
            for prefix in ("old", "new")
        )
        return f"count(old_key) > 0 AND NOT {old} <=> {new}"

    change_conditions = {
        "added": "count(old_key) = 0",
        "updated": build_change_condition("value"),
        "rekeyed": build_change_condition("key"),
    }
    member_changes = (
        union_all(comparison_dfs)
        .groupBy("table_name", "member_id")
        .agg(
            F.count("new_key").alias("row_count"),
            *(
                F.expr(condition).alias(name)
                for name, condition in change_conditions.items()
            ),
        )
    )
    return member_changes.groupBy("table_name").agg(
        F.sum("row_count").alias("row_count"),
        *(
            F.expr(f"count_if({name} AND member_id IS NOT NULL) AS {name}")
            for name in change_conditions
        ),
    )


def log_run(
    warehouse: Warehouse,
    base_versions: Mapping[str, int],
    run_log: VersionedTable,
    notes: Notes,
) -> None:
    """Append one row per star schema table to the log, under the next run number."""
    run_number = run_log.current.notes.get(RUN_NUMBER, 0) + 1
    fact_row_count = warehouse.fact.read().selectExpr("count(*) AS row_count")
    fact_entry = union_with_label("table_name", {FACT_TABLE: fact_row_count})
    entries = union_all([dimension_changes(warehouse, base_versions), fact_entry])
    run_log.append(
        union_with_label(RUN_NUMBER, {run_number: entries}),
        {**notes, RUN_NUMBER: run_number},
    )
