"""Streaming writes to the dimension and fact tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.star import Dimensions, prefilter_dimensions
from starmart.plans.deliveries import append_to_star
from starmart.plans.dimensions import load_dimension
from starmart.plans.facts import align_to_fact_schema
from starmart.plans.held_sales import (
    get_resolved_fact_rows,
    get_unresolved_sales,
    with_missing_dimensions,
)
from starmart.plans.silver import REQUIRED_COLUMNS, append_rows, to_silver
from starmart.plans.star_job import StepListener, log_step
from starmart.plans.warehouse import Warehouse
from starmart.schema import Dimension
from starmart.session import run_concurrently
from starmart.sources.tables import VersionedTable
from starmart.streaming.batches import Batch, Schedule, for_each_batch


def upsert_dimension(
    bronze: DataFrame, table: VersionedTable, dimension: Dimension, schedule: Schedule
) -> StreamingQuery:
    """Upsert each micro-batch into a dimension. Late or replayed files never restore stale names."""
    members_df = to_silver(bronze).select(
        dimension.natural_key, *dimension.attributes, "ingested_at"
    )

    def process_batch(batch: Batch) -> None:
        load_dimension(batch.rows, table, dimension, partial=True)

    return for_each_batch(members_df, process_batch, schedule)


def load_star(
    bronze: DataFrame,
    warehouse: Warehouse,
    schedule: Schedule,
    after_step: StepListener = log_step,
    *,
    with_silver: bool = False,
) -> StreamingQuery:
    """Upsert each micro-batch into the four dimensions before appending its fact rows.

    ``after_step`` is called with each dimension's table name once its upsert completes. Set
    ``with_silver`` to also append the full rows to the silver table, the source for backfills.
    """
    warehouse.set_up()

    def process_batch(batch: Batch) -> None:
        silver_df = to_silver(batch.rows)
        if with_silver and batch.is_new_to(warehouse.sales):
            append_rows(silver_df, warehouse.sales, batch.stream_id, batch.notes)
        if batch.is_new_to(warehouse.fact):
            append_to_star(silver_df, warehouse, batch.notes, after_step)

    source_df = (
        bronze if with_silver else bronze.select(*REQUIRED_COLUMNS, "ingested_at")
    )
    return for_each_batch(source_df, process_batch, schedule)


def resolve_or_hold(
    bronze: DataFrame,
    dimensions: Dimensions,
    fact: VersionedTable,
    held: VersionedTable,
    schedule: Schedule,
) -> StreamingQuery:
    """Append sales whose dimension keys all resolve to ``fact``, and the rest to ``held``.

    Held sales keep all their columns. ``plans.held_sales.release_held_sales`` moves them to the
    fact table once their late-arriving dimension members are loaded.
    """

    def process_batch(batch: Batch) -> None:
        keyed_df = with_missing_dimensions(
            to_silver(batch.rows), prefilter_dimensions(batch.rows, dimensions)
        )
        run_concurrently(
            fact.spark,
            [
                partial(
                    batch.append_once,
                    align_to_fact_schema(fact, get_resolved_fact_rows(keyed_df)),
                    fact,
                ),
                partial(batch.append_once, get_unresolved_sales(keyed_df), held),
            ],
        )

    return for_each_batch(bronze, process_batch, schedule)
