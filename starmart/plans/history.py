"""SCD Type 2 history: every name a dimension member has had, with its validity interval.

A delivery can contain late-arriving rows that predate existing versions. Such a row splits a
version, and only previously loaded rows show when the old name applied again. Each distinct
observation of a name is therefore stored in a narrow table, and a member's versions are recomputed
from its earliest new observation that could change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import NO_PERIOD, period_of, utc_day
from starmart.operators.lookup import lookup, prefilter_by_keys
from starmart.operators.slices import (
    SLICE_COLUMN,
    Neighbour,
    RunningSum,
    partition_into_slices,
    with_sliced_windows,
)
from starmart.operators.stack import union_with_label, union_all
from starmart.schema import PERIOD, Dimension
from starmart.sources.scratch import materialize
from starmart.sources.tables import VersionedTable


def _build_scd2_versions(
    observations: DataFrame, natural_key: str, attribute: str
) -> DataFrame:
    """Build SCD2 versions, numbered by the running sum of each version's initial ``step``."""
    deduplicated = observations.groupBy(natural_key, "seen_at").agg(
        F.max(attribute).alias(attribute), F.max("step").alias("step")
    )
    sliced = partition_into_slices(deduplicated, [natural_key, "seen_at"])
    version_starts = materialize(
        with_sliced_windows(
            sliced, [natural_key], ["seen_at"], previous=Neighbour(attribute)
        )
        .filter(f"NOT {attribute} <=> previous")
        .select(natural_key, "seen_at", attribute, "step", SLICE_COLUMN)
    )
    numbered = with_sliced_windows(
        version_starts,
        [natural_key],
        ["seen_at"],
        version_number=RunningSum("step"),
        valid_to=Neighbour("seen_at", following=True),
    )
    return numbered.selectExpr(
        natural_key,
        "CAST(version_number AS int) AS version_number",
        attribute,
        "seen_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    ).withColumn(PERIOD, period_of(utc_day("valid_to")))


def _collect_periods(df: DataFrame) -> list[int]:
    return [period for (period,) in df.select(PERIOD).distinct().collect()]


def _get_new_observations(
    delivery: DataFrame, observations: VersionedTable, natural_key: str, attribute: str
) -> DataFrame:
    """Return the delivery's distinct observations that are not stored yet."""
    join_keys = [natural_key, attribute, "seen_at"]
    incoming = (
        delivery.selectExpr(natural_key, attribute, "ingested_at AS seen_at")
        .dropna()
        .distinct()
        .withColumn(PERIOD, period_of(utc_day("seen_at")))
    )
    if not observations.exists():
        return incoming
    incoming = materialize(incoming)
    existing = prefilter_by_keys(
        observations.read(partitions=_collect_periods(incoming)), incoming, "seen_at"
    )
    return incoming.join(existing, join_keys, "anti")


def _apply_observations(
    incoming: DataFrame,
    history: VersionedTable,
    observations: VersionedTable,
    natural_key: str,
    attribute: str,
) -> None:
    """Recompute the versions affected by new observations, and rewrite the changed partitions."""
    current = history.read(partitions=[NO_PERIOD]).select(
        natural_key, attribute, "valid_from"
    )
    candidate_changes = lookup(
        incoming,
        current,
        [natural_key, attribute],
        "anti",
        where=F.expr("seen_at >= valid_from"),
    )
    replay_starts = materialize(
        candidate_changes.groupBy(natural_key).agg(F.min("seen_at").alias("since"))
    )
    first_period = replay_starts.agg(F.min(period_of(utc_day("since")))).first()[0]
    if first_period is None:
        return

    def read_affected_members(
        table: VersionedTable, *extra_dfs: DataFrame
    ) -> DataFrame:
        periods = [p for p in table.partitions() if p == NO_PERIOD or p >= first_period]
        existing = [table.read(partitions=periods)] if table.exists() else []
        return lookup(
            union_all([*existing, *extra_dfs]), replay_starts, natural_key, "inner"
        )

    affected_versions = read_affected_members(history).filter(
        "is_current OR valid_to >= since"
    )
    seed_versions = affected_versions.filter("valid_from < since").selectExpr(
        natural_key, attribute, "valid_from AS seen_at", "version_number AS step"
    )
    replayed = read_affected_members(observations, incoming).filter("seen_at >= since")
    replayed = replayed.selectExpr(natural_key, attribute, "seen_at", "1 AS step")
    before = affected_versions.drop("since")
    after = _build_scd2_versions(seed_versions.union(replayed), natural_key, attribute)
    changes = materialize(
        union_with_label("sign", {-1: before, 1: after})
        .groupBy(*after.columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign <> 0")
    )
    if periods := _collect_periods(changes):
        deletes = changes.filter("sign < 0")
        inserts = changes.filter("sign > 0").drop("sign")
        retained = history.read(partitions=periods).join(
            deletes, [natural_key, "version_number"], "anti"
        )
        history.replace_partitions(retained.unionByName(inserts), periods)


def load_history(
    delivery: DataFrame,
    history: VersionedTable,
    observations: VersionedTable,
    dimension: Dimension,
) -> None:
    """Apply one delivery to the SCD2 history of a dimension whose members can be renamed.

    Both tables are partitioned by ``PERIOD``, derived from ``seen_at`` for observations and from
    ``valid_to`` for versions. Only partitions with changed versions are rewritten. The load is
    idempotent, and the result does not depend on delivery order. Observations are published last,
    so an interrupted load can be completed by rerunning it.
    """
    natural_key = dimension.natural_key
    attribute = dimension.attribute
    staged = observations.stage(
        _get_new_observations(delivery, observations, natural_key, attribute)
    )
    incoming = observations.read_load(staged)
    if not history.exists():
        history.replace(
            _build_scd2_versions(
                incoming.withColumn("step", F.lit(1)), natural_key, attribute
            )
        )
    elif staged.folders:
        _apply_observations(incoming, history, observations, natural_key, attribute)
    if staged.folders:
        observations.publish(staged, replacing=())
