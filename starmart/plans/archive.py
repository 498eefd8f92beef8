"""Archive old sales from the live fact table into a separate star schema."""

from __future__ import annotations

from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import periods_between
from starmart.operators.lookup import lookup
from starmart.plans.warehouse import Warehouse
from starmart.schema import DATE, DIMENSIONS, Dimension
from starmart.session import run_concurrently

# Metadata key under which both fact tables record the id of the last move between them.
MOVE = "archive_move"


def _rollback_incomplete_archive(live: Warehouse, archive: Warehouse) -> None:
    """Roll back the last archive move if its rows were never deleted from the live fact table."""
    archive_fact = archive.fact
    move_id = archive_fact.current.notes.get(MOVE)
    if move_id is None or live.fact.has_notes(
        {f"{MOVE} to {archive_fact.root}": move_id}
    ):
        return
    if archive_fact.current.number > 0:
        archive_fact.restore(archive_fact.current.number - 1, {MOVE: None})
    else:
        archive_fact.replace(archive_fact.read().limit(0), {MOVE: None})


def _copy_dimension_members(
    moved: DataFrame, live: Warehouse, archive: Warehouse, dimension: Dimension
) -> None:
    archive_table = archive.dimension(dimension)
    keys_df = moved.select(dimension.key).distinct()
    if archive_table.exists():
        keys_df = keys_df.join(archive_table.read(), dimension.key, "anti")
    members_df = live.dimension(dimension).read().join(keys_df, dimension.key, "semi")
    archive_table.append(members_df.select(*dimension.columns))


def archive_sales(live: Warehouse, archive: Warehouse, cutoff: date) -> None:
    """Move fact rows dated before ``cutoff`` to the archive and copy their dimension members.

    Rows with an unknown date are not archived, and the live dimensions are unchanged. Only affected
    quarters are rewritten, and only after the archive has committed their rows. A later cutoff
    appends to the archive. The job is idempotent; rerun it to complete an interrupted run.

    Remove archived sales from the raw directories, or the next full load will reingest them.
    """
    archive.set_up()
    _rollback_incomplete_archive(live, archive)
    live_fact, (cutoff_period,) = live.fact, periods_between(cutoff, cutoff)
    expired_dates_df = (
        live.dimension(DATE)
        .read()
        .filter(F.col(DATE.natural_key) < cutoff)
        .select(DATE.key)
    )
    candidates_df = live_fact.read(
        partitions=[
            period for period in live_fact.partitions() if period <= cutoff_period
        ]
    )
    staged_load = archive.fact.stage(
        lookup(candidates_df, expired_dates_df, DATE.key, "semi")
    )
    if archive.fact.exists() and not staged_load.folders:
        return

    copy_members = partial(
        _copy_dimension_members, archive.fact.read_load(staged_load), live, archive
    )
    run_concurrently(
        live.spark, (partial(copy_members, dimension) for dimension in DIMENSIONS)
    )
    move_id = uuid4().hex
    archive.fact.publish(staged_load, replacing=(), notes={MOVE: move_id})
    retained_df = lookup(
        live_fact.read(partitions=staged_load.partitions),
        expired_dates_df,
        DATE.key,
        "anti",
    )
    live_fact.replace_partitions(
        retained_df, staged_load.partitions, {f"{MOVE} to {archive.fact.root}": move_id}
    )
