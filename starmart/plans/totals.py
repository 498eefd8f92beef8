"""Aggregate tables maintained incrementally by applying deltas instead of recomputing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.scratch import materialize
from starmart.sources.tables import VersionedTable
from starmart.sources.versions import Notes


def add_to_totals(
    deltas: DataFrame,
    table: VersionedTable,
    keys: Sequence[str],
    *,
    keep: str = "true",
    notes: Notes | None = None,
) -> None:
    """Add ``deltas``, one row per group, to a partitioned table's totals.

    All columns except the keys and the partition column are summed, ignoring nulls. Only affected
    partitions are read and rewritten, in one shuffle. Groups that no longer satisfy the ``keep``
    predicate are dropped.
    """
    if not table.exists():
        table.replace(deltas.filter(keep), notes)
        return
    deltas = materialize(deltas)
    partitions = deltas.agg(F.collect_set(table.partition_by)).first()[0]
    group_columns = [*keys, table.partition_by]
    sum_exprs = (
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in deltas.schema
        if field.name not in group_columns
    )
    totals = (
        table.read(partitions=partitions)
        .unionByName(deltas)
        .groupBy(*group_columns)
        .agg(*sum_exprs)
    )
    table.publish(
        table.stage(totals.filter(keep), gather=False),
        replacing=partitions,
        notes=notes,
    )
