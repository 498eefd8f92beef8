"""Repair duplicate dimension members and orphan fact keys left by earlier loads."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.lookup import lookup, lookup_each
from starmart.operators.stack import union_with_label, union_all
from starmart.operators.star import build_key_lookup
from starmart.plans.warehouse import Warehouse
from starmart.schema import Dimension
from starmart.session import run_concurrently

KEY_MAP_TABLE = "removed_keys"


@dataclass(frozen=True)
class RepairResult:
    """The cumulative removed-to-surviving key map, and the new fact rows with a ``rekeyed`` flag."""

    key_map: DataFrame
    fact: DataFrame


def _get_duplicate_key_map(dimension_df: DataFrame, dimension: Dimension) -> DataFrame:
    surviving_keys = build_key_lookup(dimension_df, dimension).withColumnRenamed(
        dimension.key, "surviving_key"
    )
    return (
        lookup(dimension_df, surviving_keys, dimension.natural_key, "inner")
        .selectExpr(f"{dimension.key} AS removed_key", "surviving_key")
        .filter("removed_key <> surviving_key")
    )


def _get_dimension_key_map(key_map: DataFrame, dimension: Dimension) -> DataFrame:
    return key_map.filter(F.col("dimension") == dimension.name).selectExpr(
        f"removed_key AS {dimension.key}", f"surviving_key AS surviving_{dimension.key}"
    )


def _rekey(
    fact: DataFrame, key_map: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    surviving_key_columns = {
        dimension.key: f"surviving_{dimension.key}" for dimension in dimensions
    }
    remapped_keys = {
        key: F.coalesce(surviving_key, key)
        for key, surviving_key in surviving_key_columns.items()
    }
    return (
        lookup_each(
            fact,
            {
                dimension.key: _get_dimension_key_map(key_map, dimension)
                for dimension in dimensions
            },
        )
        .withColumns(
            {
                **remapped_keys,
                "rekeyed": F.isnotnull(F.coalesce(*surviving_key_columns.values())),
            }
        )
        .drop(*surviving_key_columns.values())
    )


def repair_duplicates(
    warehouse: Warehouse, dimensions: Sequence[Dimension]
) -> RepairResult:
    """Deduplicate dimensions, keeping each id's lowest surrogate key, and remap the fact keys.

    The key map is published first, then the fact table, and only then are duplicates deleted.
    An interrupted job never leaves a fact row referencing a removed key, and a rerun completes it.
    """
    dimension_dfs = {
        dimension: warehouse.dimension(dimension).read() for dimension in dimensions
    }
    duplicate_keys = union_with_label(
        "dimension",
        {
            dimension.name: _get_duplicate_key_map(df, dimension)
            for dimension, df in dimension_dfs.items()
        },
    )
    key_map_table = warehouse.gold_table(KEY_MAP_TABLE)
    key_map_table.replace(
        duplicate_keys.union(key_map_table.read()).distinct()
        if key_map_table.exists()
        else duplicate_keys
    )
    key_map = key_map_table.read()

    fact = warehouse.fact
    rekeyed_load = fact.stage(
        _rekey(fact.read(), key_map, dimensions), audit=["rekeyed"]
    )
    fact.publish(rekeyed_load, replacing=None)

    def deduplicate_dimension(dimension: Dimension) -> None:
        df = dimension_dfs[dimension]
        deduplicated = df.join(
            _get_dimension_key_map(key_map, dimension), dimension.key, "anti"
        )
        warehouse.dimension(dimension).replace(deduplicated.select(*df.columns))

    run_concurrently(
        warehouse.spark,
        (partial(deduplicate_dimension, dimension) for dimension in dimensions),
    )
    return RepairResult(key_map, fact.read_load(rekeyed_load))


def add_inferred_members(warehouse: Warehouse, dimensions: Sequence[Dimension]) -> None:
    """Add an inferred member, with a null natural key and attribute, for every orphan fact key.

    This stops tools that query the star schema with inner joins from dropping those sales. The
    operation is idempotent and does not modify the fact table.
    """
    fact = warehouse.fact.read()

    def insert_orphan_keys(dimension: Dimension) -> None:
        table = warehouse.dimension(dimension)
        referenced_keys = fact.select(dimension.key).dropna().distinct()
        table.replace(
            union_all(
                [
                    table.read(),
                    referenced_keys.join(table.read(), dimension.key, "anti"),
                ]
            )
        )

    run_concurrently(
        warehouse.spark,
        (partial(insert_orphan_keys, dimension) for dimension in dimensions),
    )
