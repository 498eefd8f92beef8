"""Maintain a table of the latest version of each sale by upserting deliveries.

The table is partitioned by ingestion period. Corrections mostly affect recent sales, so a merge
rewrites few partitions and reads only sale ids and timestamps from the others.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import period_of, utc_day
from starmart.operators.latest import get_latest_rows
from starmart.operators.lookup import prefilter_by_keys
from starmart.plans.silver import DELIVERIES
from starmart.schema import PERIOD
from starmart.sources.schemas import align_to_schema
from starmart.sources.tables import StagedLoad, VersionedTable

# The partition that held an upserted sale's previous row; null for a new sale.
PREVIOUS_PERIOD = "displaced_from"

# Maps a date to its partition value, e.g. ``period_of`` for quarters or ``unix_date`` for days.
Grain = Callable[[Column], Column]


@dataclass(frozen=True)
class MergeResult:
    """The result of a merge: the upserted rows and the partitions that were rewritten."""

    table: VersionedTable
    winners: StagedLoad
    rewritten: list[int]

    def added(self) -> DataFrame:
        """Return the rows upserted by the merge."""
        return self.table.read_load(self.winners).drop(PREVIOUS_PERIOD)

    def removed(self) -> DataFrame:
        """Return the rows superseded by the merge."""
        if not self.rewritten:
            return self.added().limit(0)
        before_df = self.table.read(self.winners.base.number, partitions=self.rewritten)
        return before_df.join(
            _get_superseded_sales(self.table, self.winners), "sale_id", "semi"
        )

    def with_status(self) -> DataFrame:
        """Return the full merged table with a ``status`` of "inserted", "replaced" or "kept"."""
        status = F.when(F.isnull(PREVIOUS_PERIOD), "inserted").otherwise("replaced")
        upserted_df = self.table.read_load(self.winners).withColumn("status", status)
        unchanged_df = self.table.read_except(self.winners).withColumn(
            "status", F.lit("kept")
        )
        return unchanged_df.unionByName(upserted_df.drop(PREVIOUS_PERIOD)).drop(PERIOD)


def _get_latest_sales(delivery_df: DataFrame, grain: Grain) -> DataFrame:
    latest_df = get_latest_rows(delivery_df, "sale_id", "ingested_at")
    return latest_df.withColumn(PERIOD, grain(utc_day("ingested_at")))


def _get_rows_to_upsert(
    delivery_df: DataFrame, table: VersionedTable, grain: Grain
) -> DataFrame:
    """Return the latest incoming row for each sale, unless the table has a newer one."""
    if not table.exists():
        return _get_latest_sales(delivery_df, grain).withColumn(
            PREVIOUS_PERIOD, F.lit(None).cast("int")
        )
    existing_df = table.read()
    incoming_df = _get_latest_sales(
        align_to_schema(delivery_df, existing_df.drop(PERIOD).schema, "The delivery"),
        grain,
    )
    existing_keys_df = existing_df.selectExpr(
        "sale_id", "ingested_at AS stored_at", f"{PERIOD} AS {PREVIOUS_PERIOD}"
    )
    return (
        incoming_df.join(
            prefilter_by_keys(existing_keys_df, delivery_df, "sale_id"),
            "sale_id",
            "left",
        )
        .filter("stored_at IS NULL OR ingested_at >= stored_at")
        .select(*incoming_df.columns, PREVIOUS_PERIOD)
    )


def _get_superseded_sales(
    table: VersionedTable, staged_upserts: StagedLoad
) -> DataFrame:
    return table.read_load(staged_upserts).select("sale_id", PREVIOUS_PERIOD).dropna()


def merge_sales(
    delivery_df: DataFrame,
    table: VersionedTable,
    delivery_name: str | None = None,
    grain: Grain = period_of,
) -> MergeResult:
    """Upsert the latest incoming row for each sale into a table partitioned by ``PERIOD``.

    New sales are inserted. Existing rows are replaced in full unless they were ingested later than
    the incoming row. New columns are added to the table schema. Replaying a delivery is idempotent,
    and is a no-op if it has the same ``delivery_name``. A finer ``grain`` rewrites less of a large
    table.
    """
    merged_deliveries = table.current.notes.get(DELIVERIES, [])
    if delivery_name in merged_deliveries:
        delivery_df = delivery_df.limit(0)
    staged_upserts = table.stage(
        _get_rows_to_upsert(delivery_df, table, grain), audit=[PREVIOUS_PERIOD]
    )
    staged_loads = [staged_upserts]
    affected_periods = []
    if table.exists():
        superseded_df = _get_superseded_sales(table, staged_upserts)
        affected_periods = superseded_df.agg(F.collect_set(PREVIOUS_PERIOD)).first()[0]
        if affected_periods:
            retained_df = table.read(partitions=affected_periods).join(
                superseded_df, "sale_id", "anti"
            )
            staged_loads.append(table.stage(retained_df))
    if delivery_name not in merged_deliveries:
        notes = (
            {DELIVERIES: [*merged_deliveries, delivery_name]} if delivery_name else None
        )
        table.publish(*staged_loads, replacing=affected_periods, notes=notes)
    return MergeResult(table, staged_upserts, affected_periods)
