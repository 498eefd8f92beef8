"""Incrementally load one delivery into the star schema without reading earlier deliveries.

A full load reads all raw sales on every run. This load reads the delivery and the dimensions,
writes only new data, and produces the same facts and names as a rebuild from all deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.operators.lookup import lookup
from starmart.operators.stack import union_all
from starmart.operators.star import prefilter_dimensions
from starmart.plans.dimensions import NAME_TIMESTAMPS_VERSION
from starmart.plans.facts import build_fact_rows, merge_fact, align_to_fact_schema
from starmart.plans.silver import (
    DELIVERIES,
    REQUIRED_COLUMNS,
    add_delivery,
    to_silver,
    is_included_in_last_build,
)
from starmart.plans.star_job import (
    MERGED_OVER,
    StepListener,
    get_fact_key_upper_bounds,
    load_dimensions,
    log_step,
)
from starmart.plans.warehouse import INHERITED_KEYS, Warehouse
from starmart.schema import DIMENSIONS, NATURAL_KEYS
from starmart.sources.schemas import require_columns
from starmart.sources.scratch import scratch_scope
from starmart.sources.versions import Notes


def _get_dimension_source_rows(silver: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the new rows, plus all of silver on the first incremental load after a full load.

    A full load does not store name timestamps, which are needed to resolve late-arriving rows.
    """
    tables = (
        warehouse.dimension(dimension)
        for dimension in DIMENSIONS
        if dimension.renameable
    )
    missing_timestamps = any(
        table.exists() and table.current.notes.get(NAME_TIMESTAMPS_VERSION) is None
        for table in tables
    )
    if missing_timestamps and warehouse.sales.exists():
        return union_all([warehouse.sales.read(), silver])
    return silver


def _upsert_members(
    silver: DataFrame, warehouse: Warehouse, after_step: StepListener
) -> Notes:
    """Upsert dimension members and return metadata that lets the next load skip a scan."""
    key_upper_bounds = get_fact_key_upper_bounds(warehouse)
    source_df = _get_dimension_source_rows(silver, warehouse)
    load_dimensions(
        source_df, warehouse, key_upper_bounds, partial=True, after_step=after_step
    )
    return {INHERITED_KEYS: key_upper_bounds}


def append_to_star(
    silver: DataFrame,
    warehouse: Warehouse,
    notes: Notes,
    after_step: StepListener = log_step,
) -> None:
    """Upsert members into all four dimensions, then append the fact rows.

    The upserts are idempotent but the append is not, so callers must check for its ``notes`` first.
    """
    fact_table = warehouse.fact
    notes = {**notes, **_upsert_members(silver, warehouse, after_step)}
    fact_df = build_fact_rows(
        silver, prefilter_dimensions(silver, warehouse.read_dimensions())
    )
    fact_table.append(align_to_fact_schema(fact_table, fact_df), notes)


def _reaggregate_and_merge_fact(
    silver: DataFrame, warehouse: Warehouse, notes: Notes
) -> None:
    """Reaggregate the affected keys from silver, as the fact table may include only some rows."""
    notes = {**notes, **_upsert_members(silver, warehouse, log_step)}
    affected_keys_df = silver.select(*NATURAL_KEYS).distinct()
    sales_df = lookup(
        warehouse.sales.read(), affected_keys_df, NATURAL_KEYS, "semi", null_safe=True
    )
    merge_fact(sales_df, warehouse.fact, warehouse.read_dimensions(), notes)


def load_delivery(
    bronze_df: DataFrame, warehouse: Warehouse, delivery_name: str
) -> bool:
    """Load a delivery's raw rows into silver and gold. Return False if it was already loaded.

    Incremental and full loads may run in any order. A duplicate delivery is detected by name, or by
    content if the last full load included it. Rerun an interrupted load to complete it.
    """
    require_columns(bronze_df.schema, [*REQUIRED_COLUMNS, "ingested_at"], delivery_name)
    warehouse.set_up()
    silver = to_silver(bronze_df)
    sales_table = warehouse.sales
    fact_notes = warehouse.fact.current.notes
    if delivery_name not in sales_table.current.notes.get(
        DELIVERIES, []
    ) and is_included_in_last_build(silver, sales_table):
        return False
    added_to_silver = add_delivery(silver, sales_table, delivery_name)
    loaded_deliveries = fact_notes.get(DELIVERIES, [])
    if delivery_name in loaded_deliveries:
        return added_to_silver
    load_func = (
        _reaggregate_and_merge_fact
        if delivery_name in fact_notes.get(MERGED_OVER, [])
        else append_to_star
    )
    with scratch_scope(warehouse.spark):
        load_func(silver, warehouse, {DELIVERIES: [*loaded_deliveries, delivery_name]})
    return True
