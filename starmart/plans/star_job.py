"""End-to-end job: load raw folders into silver, then the four dimensions, then the fact table."""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import period_of
from starmart.operators.star import get_max_keys
from starmart.plans.dimensions import LINEAGE, MAX_RETIRED_KEY, load_dimension
from starmart.plans.facts import merge_fact, refresh_fact
from starmart.plans.run_log import log_run
from starmart.plans.silver import (
    BUILD,
    BUILD_ROW_COUNT,
    DELIVERIES,
    REQUIRED_COLUMNS,
    SOURCE,
    build_silver,
)
from starmart.plans.tallies import MemberStats
from starmart.plans.warehouse import INHERITED_KEYS, Warehouse
from starmart.schema import DIMENSIONS, FACT_KEYS, FACT_TABLE, Dimension
from starmart.session import run_concurrently
from starmart.sources.bronze import fingerprint, read_deliveries
from starmart.sources.scratch import scratch_scope
from starmart.sources.tables import VersionedTable
from starmart.sources.versions import Notes

log = logging.getLogger(__name__)

REBUILD, INCREMENTAL = "0", "1"
SILVER_STEP = "silver"

# Metadata key on the gold tables and the run log: the silver build they were last loaded from.
LOADED_FROM = "loaded_from"

# Fact metadata keys: the last merge's input checksums per quarter, and the deliveries loaded
# before a merge, which may have overwritten some of their rows.
LAST_MERGE = "last_merge"
MERGED_OVER = "merged_over"

# Silver metadata key: the dimension versions at the start of a run, saved for the run log.
STARTED_FROM = "started_from"

StepListener = Callable[[str], None]


class JobStopped(Exception):
    """Raised to stop a job intentionally between two steps."""


def log_step(step: str) -> None:
    """Log a completed step. This is the default listener."""
    log.info("Finished %s", step)


def stop_after(last_step: str) -> StepListener:
    """Return a listener that stops the job after a step commits, for inspection or restart tests."""

    def listener(step: str) -> None:
        if step == last_step:
            raise JobStopped(f"Stopped after {step}")

    return listener


def get_fact_key_upper_bounds(warehouse: Warehouse) -> dict[str, int]:
    """Return an upper bound on the fact table's orphaned surrogate keys for each dimension.

    The fact can reference keys that are missing from its dimensions. New keys must exceed those
    too, or a new member would inherit another member's sales. Loads never create orphaned keys,
    so the bounds are computed only once.
    """
    fact = warehouse.fact
    if not fact.exists():
        return dict.fromkeys(FACT_KEYS, 0)
    cached_bounds = fact.current.notes.get(INHERITED_KEYS)
    if cached_bounds and all(
        warehouse.dimension(dimension).exists() for dimension in DIMENSIONS
    ):
        return cached_bounds
    return get_max_keys(fact.read(), *FACT_KEYS)


def load_dimensions(
    silver: DataFrame,
    warehouse: Warehouse,
    keys_above: Mapping[str, int],
    *,
    partial: bool = False,
    notes: Notes | None = None,
    tallies: MemberStats | None = None,
    side_by_side: bool = True,
    after_step: StepListener = log_step,
) -> None:
    """Create or upsert each of the four dimensions; see ``load_dimension``.

    ``notes`` is metadata identifying the input. Dimensions already loaded with it are skipped.
    """

    def load(dimension: Dimension) -> None:
        table = warehouse.dimension(dimension)
        key_floor = keys_above.get(dimension.key, 0)
        if not (notes and table.has_notes(notes)):
            source_df = tallies.members(dimension) if tallies else silver
            changed_count = load_dimension(
                source_df,
                table,
                dimension,
                keys_above=key_floor,
                partial=partial,
                notes=notes,
            )
            log.info(
                "%d members of %s are new or changed", changed_count, dimension.table
            )
        after_step(dimension.table)

    if side_by_side:
        run_concurrently(
            warehouse.spark, (functools.partial(load, dim) for dim in DIMENSIONS)
        )
    else:
        for dimension in DIMENSIONS:
            load(dimension)


def _load_silver(
    raw_df: DataFrame,
    source_fingerprint: str,
    warehouse: Warehouse,
    run_log: VersionedTable | None,
) -> DataFrame:
    """Overwrite silver, or reuse it if an incomplete run already built it from the same source."""
    silver = warehouse.sales
    previous_metadata = silver.current.notes
    completion_marker = {LOADED_FROM: previous_metadata.get(BUILD)}
    log_pending = (
        run_log
        and previous_metadata.get(STARTED_FROM)
        and not run_log.has_notes(completion_marker)
    )
    if previous_metadata.get(SOURCE) == source_fingerprint and (
        log_pending or not warehouse.fact.has_notes(completion_marker)
    ):
        log.info("Resuming the unfinished run from %s", silver.root)
        return silver.read()
    start_versions = None
    if log_pending:
        start_versions = previous_metadata[STARTED_FROM]
    elif run_log:
        start_versions = {
            dim.table: warehouse.dimension(dim).current.number for dim in DIMENSIONS
        }
    return build_silver(
        raw_df, silver, {SOURCE: source_fingerprint, STARTED_FROM: start_versions}
    )


def _rebuild_fact(
    silver: DataFrame, warehouse: Warehouse, tallies: MemberStats, notes: Notes
) -> None:
    notes = {**notes, DELIVERIES: [], MERGED_OVER: []}
    refresh_fact(
        silver,
        warehouse.fact,
        warehouse.read_dimensions(),
        notes,
        tallies.hot_members(),
    )


def _merge_fact(
    silver: DataFrame, warehouse: Warehouse, tallies: MemberStats, notes: Notes
) -> None:
    """Merge sales, skipping quarters unchanged in both source and target since the last merge."""
    fact = warehouse.fact
    checksums = tallies.quarter_checksums()
    previous_metadata = fact.current.notes
    # A rebuilt or restored dimension may assign different surrogate keys to its members.
    dimension_metadata = (
        warehouse.dimension(dimension).current.notes for dimension in DIMENSIONS
    )
    key_lineage = [
        [metadata.get(LINEAGE), metadata.get(MAX_RETIRED_KEY)]
        for metadata in dimension_metadata
    ]
    if (last_merge := previous_metadata.get(LAST_MERGE)) and last_merge[
        "keying"
    ] == key_lineage:
        matching_quarters = {
            int(quarter)
            for quarter, _ in checksums.items() & last_merge["checksums"].items()
        }
        unchanged_quarters = matching_quarters & fact.unchanged_partitions(
            last_merge["version"]
        )
        silver = silver.filter(
            ~period_of(F.col("date_id").try_cast("date")).isin(*unchanged_quarters)
        )
    notes = {
        **notes,
        LAST_MERGE: {
            "version": fact.current.number + 1,
            "checksums": checksums,
            "keying": key_lineage,
        },
        DELIVERIES: [],
        MERGED_OVER: sorted(
            {
                *previous_metadata.get(MERGED_OVER, []),
                *previous_metadata.get(DELIVERIES, []),
            }
        ),
    }
    merge_fact(silver, fact, warehouse.read_dimensions(), notes, tallies.hot_members())


def run_star_job(
    bronze: str | Sequence[str],
    warehouse: Warehouse,
    incremental_flag: str = REBUILD,
    *,
    renames: Mapping[str, str] | None = None,
    run_log: VersionedTable | None = None,
    side_by_side: bool = True,
    after_step: StepListener = log_step,
) -> None:
    """Load the warehouse's silver and gold layers from all raw folders in ``bronze``.

    Silver is overwritten, and gold reads only from silver. Each dimension is created or upserted,
    depending on whether it exists. ``incremental_flag`` sets the fact load mode: "0" rebuilds the
    table with one row per sale, "1" merges the sales into it and keeps its other rows.

    Each table commits atomically, so an interrupted job can be resumed by rerunning it. If the raw
    files are unchanged, steps that already committed are skipped.

    Args:
        renames: The source's column names, where they differ from ``REQUIRED_COLUMNS``.
        run_log: A table to which the run appends a record of its changes.
        side_by_side: Whether to load the dimensions concurrently rather than sequentially.
        after_step: Called with "silver" and each gold table's name once it is committed. It can
            report progress, or raise an error to stop the job at that step.
    """
    if incremental_flag not in (REBUILD, INCREMENTAL):
        raise ValueError(
            f'incremental_flag must be "0" or "1", not {incremental_flag!r}'
        )
    spark = warehouse.spark
    is_incremental = incremental_flag == INCREMENTAL
    # Compute the fingerprint before reading, so it never includes a file that was not read.
    source_fingerprint = (
        f"{fingerprint(spark, bronze)}, renames {sorted((renames or {}).items())}"
    )
    raw_df = read_deliveries(spark, bronze, REQUIRED_COLUMNS, renames)
    warehouse.set_up()

    with scratch_scope(spark):
        silver = _load_silver(raw_df, source_fingerprint, warehouse, run_log)
        after_step(SILVER_STEP)

        build_metadata = warehouse.sales.current.notes
        load_metadata = {LOADED_FROM: build_metadata[BUILD]}
        key_floors = (
            get_fact_key_upper_bounds(warehouse)
            if is_incremental
            else dict.fromkeys(FACT_KEYS, 0)
        )
        member_stats = MemberStats(
            silver, build_metadata[BUILD_ROW_COUNT], checksums=is_incremental
        )
        load_dimensions(
            silver,
            warehouse,
            key_floors,
            notes=load_metadata,
            tallies=member_stats,
            side_by_side=side_by_side,
            after_step=after_step,
        )

        if not warehouse.fact.has_notes(load_metadata):
            load_fact = _merge_fact if is_incremental else _rebuild_fact
            load_fact(
                silver,
                warehouse,
                member_stats,
                {**load_metadata, INHERITED_KEYS: key_floors},
            )
        after_step(FACT_TABLE)
    if run_log and build_metadata.get(STARTED_FROM):
        log_run(warehouse, build_metadata[STARTED_FROM], run_log, load_metadata)
