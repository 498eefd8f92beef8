"""SCD Type 1 dimension loads: overwrite attributes while keeping surrogate keys stable.

The same algorithm handles initial and subsequent loads of every dimension. Members are never
deleted, null natural keys are skipped, and new surrogate keys continue consecutively from the
highest one in use.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.latest import get_latest_value
from starmart.operators.lookup import lookup, prefilter_by_keys
from starmart.operators.slices import number_rows
from starmart.operators.star import get_max_keys
from starmart.schema import KEY_RANGE, KEYS_PER_RANGE, Dimension
from starmart.session import run_concurrently
from starmart.sources.schemas import align_to_schema
from starmart.sources.scratch import materialize
from starmart.sources.tables import UNPARTITIONED, VersionedTable
from starmart.sources.versions import Notes

# Ingestion time of the row that supplied a member's name. Incremental loads store it in a side table.
NAME_INGESTED_AT = "named_at"

# Metadata key for the side table version that matches the dimension, if any.
NAME_TIMESTAMPS_VERSION = "name_times_version"

# The side table is compacted to the latest row per member after this many appends.
_MAX_APPENDS = 64

# Metadata key that distinguishes a dimension from an earlier one at the same path with other keys.
LINEAGE = "lineage"

# Metadata key for the highest surrogate key that a restored dimension has ever assigned.
MAX_RETIRED_KEY = "retired_keys_up_to"


def get_latest_members(
    silver: DataFrame, dimension: Dimension, timed: bool = False
) -> DataFrame:
    """Return one row per non-null natural key, with its attribute.

    The most recently ingested non-null name is used. The greatest name is used on a tie, or if the
    source has no ``ingested_at``. If ``timed`` is set, the result includes ``NAME_INGESTED_AT``.
    """
    natural_key = dimension.natural_key
    name_col = dimension.attribute
    valid_df = silver.filter(F.isnotnull(natural_key))
    if not dimension.renameable:
        return valid_df.select(natural_key, *dimension.attributes).distinct()
    if not timed and "ingested_at" not in valid_df.columns:
        return valid_df.groupBy(natural_key).agg(F.max(name_col).alias(name_col))
    latest_df = get_latest_value(valid_df, [natural_key], name_col, "ingested_at").toDF(
        natural_key, name_col, NAME_INGESTED_AT
    )
    return latest_df if timed else latest_df.drop(NAME_INGESTED_AT)


def _record_newer_names(
    members_df: DataFrame, table: VersionedTable, dimension: Dimension
) -> tuple[DataFrame, int]:
    """Record names newer than any seen so far. Return those members and the side table version."""
    timestamps_table = VersionedTable(table.spark, f"{table.root}/_name_times")
    committed_version = table.current.notes.get(NAME_TIMESTAMPS_VERSION)
    if committed_version is None:
        timestamps_table.replace(members_df)
        return (
            timestamps_table.read().drop(NAME_INGESTED_AT),
            timestamps_table.current.number,
        )
    if timestamps_table.current.number != committed_version:
        timestamps_table.restore(committed_version)

    # Structs compare field by field; nulls are equal to each other and sort before any value.
    natural_key = dimension.natural_key
    timestamped_name = F.struct(NAME_INGESTED_AT, dimension.attribute)

    def get_latest_names(df: DataFrame) -> DataFrame:
        return df.groupBy(natural_key).agg(F.max(timestamped_name).alias("latest"))

    members_df = materialize(members_df)
    joined_df = members_df.join(
        get_latest_names(
            prefilter_by_keys(timestamps_table.read(), members_df, natural_key)
        ),
        natural_key,
        "left",
    )
    staged_load = timestamps_table.stage(
        joined_df.filter(F.isnull("latest") | (timestamped_name > F.col("latest"))),
        ["latest"],
    )
    newer_names_df = timestamps_table.read_load(staged_load).select(
        natural_key, dimension.attribute
    )
    if not newer_names_df.isEmpty():
        timestamps_table.publish(staged_load, replacing=())
    if len(timestamps_table.current.folders) > _MAX_APPENDS:
        timestamps_table.replace(
            get_latest_names(timestamps_table.read()).select(natural_key, "latest.*")
        )
    return newer_names_df, timestamps_table.current.number


def _get_changed_members(
    members_df: DataFrame, existing_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return new and changed members, with ``known`` true for updates and false for inserts."""
    natural_key = dimension.natural_key
    if not dimension.attribute:
        inserts_df = members_df.join(
            existing_df.select(natural_key).distinct(), natural_key, "anti"
        )
        return inserts_df.withColumn("known", F.lit(False))
    attribute_struct = F.struct(dimension.attribute)
    bounds_df = existing_df.groupBy(natural_key).agg(
        F.min(attribute_struct).alias("least"),
        F.max(attribute_struct).alias("greatest"),
    )
    return (
        members_df.join(bounds_df, natural_key, "left")
        .filter(
            F.isnull("least")
            | (attribute_struct != F.col("least"))
            | (attribute_struct != F.col("greatest"))
        )
        .select(*members_df.columns, F.isnotnull("least").alias("known"))
    )


def _apply_updates(
    existing_df: DataFrame, changes_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the existing rows, with updates applied to every row whose natural key matches."""
    natural_key, *value_cols, surrogate_key = existing_df.columns
    if not dimension.attribute:
        return existing_df
    updates_df = changes_df.filter("known").select(
        natural_key, F.struct(*value_cols).alias("update")
    )
    return (
        lookup(existing_df, updates_df, natural_key)
        .withColumn("update", F.coalesce("update", F.struct(*value_cols)))
        .select(natural_key, "update.*", surrogate_key)
    )


def _publish_by_key_range(
    table: VersionedTable,
    inserts_df: DataFrame,
    changes_df: DataFrame,
    dimension: Dimension,
    notes: Notes,
) -> None:
    """Append new members and rewrite only the key range partitions that contain updated members.

    A full load writes unpartitioned data, so the first update after it partitions those rows.
    """
    key_range = F.floor(F.abs(dimension.key) / KEYS_PER_RANGE)
    updated_keys_df = changes_df.filter("known").select(dimension.natural_key)
    affected_ranges = []
    output_df = inserts_df
    if not updated_keys_df.isEmpty():
        affected_df = lookup(
            table.read(), updated_keys_df, dimension.natural_key, "semi"
        )
        affected_ranges = [
            UNPARTITIONED,
            *(row[0] for row in affected_df.select(key_range).distinct().collect()),
        ]
        existing_df = table.read(partitions=affected_ranges).select(*dimension.columns)
        output_df = _apply_updates(existing_df, changes_df, dimension).unionByName(
            inserts_df
        )
    output_df = align_to_schema(
        output_df, table.current.schema, "The members"
    ).withColumn(KEY_RANGE, key_range)
    table.publish(
        table.stage(output_df, [KEY_RANGE]), replacing=affected_ranges, notes=notes
    )


def load_dimension(
    silver: DataFrame,
    table: VersionedTable,
    dimension: Dimension,
    *,
    keys_above: int = 0,
    partial: bool = False,
    notes: Notes | None = None,
) -> int:
    """Create or upsert a dimension from silver rows and return the number of changed members.

    New surrogate keys are assigned in natural key order, above both the existing keys and
    ``keys_above``. If nothing changes, no version is published.

    By default, incoming names overwrite existing ones. Set ``partial`` for incremental input that
    may arrive out of order, as in a stream: a name is then only overwritten by a newer one, and
    only changes are written. This requires the table to be partitioned by ``KEY_RANGE``.
    """
    members_df = get_latest_members(silver, dimension, timed=partial)
    timestamps_version = None
    if NAME_INGESTED_AT in members_df.columns:
        members_df, timestamps_version = _record_newer_names(
            members_df, table, dimension
        )
    natural_key = dimension.natural_key
    surrogate_key = dimension.key
    notes = {**(notes or {}), NAME_TIMESTAMPS_VERSION: timestamps_version}

    if not table.exists():
        numbered_df, change_count = number_rows(
            members_df, [natural_key], surrogate_key
        )
        keyed_df = numbered_df.withColumn(
            surrogate_key, F.col(surrogate_key) + keys_above
        )
        table.replace(keyed_df, {**notes, LINEAGE: uuid4().hex})
        return change_count

    existing_df = table.read().select(*dimension.columns)
    candidates_df = (
        prefilter_by_keys(existing_df, members_df, natural_key)
        if partial
        else existing_df
    )
    changed_members_df = _get_changed_members(members_df, candidates_df, dimension)
    # Inserts sort before updates, so their row numbers start at 1.
    (changes_df, change_count), max_keys = run_concurrently(
        table.spark,
        [
            lambda: number_rows(
                changed_members_df, ["known", natural_key], surrogate_key
            ),
            lambda: get_max_keys(existing_df, surrogate_key),
        ],
    )
    if change_count:
        key_offset = max(
            max_keys[surrogate_key],
            keys_above,
            table.current.notes.get(MAX_RETIRED_KEY, 0),
        )
        inserts_df = (
            changes_df.filter("NOT known")
            .drop("known")
            .withColumn(surrogate_key, F.col(surrogate_key) + key_offset)
        )
        if partial:
            _publish_by_key_range(table, inserts_df, changes_df, dimension, notes)
        else:
            table.replace(
                _apply_updates(existing_df, changes_df, dimension).unionByName(
                    inserts_df
                ),
                notes,
            )
    elif timestamps_version != table.current.notes.get(NAME_TIMESTAMPS_VERSION):
        table.add_notes(notes)
    return change_count


def restore_dimension(
    table: VersionedTable, dimension: Dimension, version: int
) -> None:
    """Roll back a dimension to ``version`` without reloading data.

    Surrogate keys assigned since then are never reused, as fact rows may still reference them.
    """
    max_key = get_max_keys(table.read(), dimension.key)[dimension.key]
    table.restore(
        version,
        {MAX_RETIRED_KEY: max(max_key, table.current.notes.get(MAX_RETIRED_KEY, 0))},
    )


def compare_versions(
    after_df: DataFrame, before_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return dimension rows with their ``stored_key`` from an earlier version and a ``status``.

    The status is "inserted" (no stored key), "updated" (attribute changed) or "kept" (unchanged).
    """
    attribute = dimension.attribute or "NULL"
    baseline_df = before_df.selectExpr(
        f"{dimension.key} AS stored_key", f"{attribute} AS stored_value"
    )
    return after_df.join(
        baseline_df, F.col(dimension.key) == F.col("stored_key"), "left"
    ).selectExpr(
        *after_df.columns,
        "stored_key",
        f"""CASE WHEN stored_key IS NULL THEN 'inserted'
                 WHEN {attribute} <=> stored_value THEN 'kept'
                 ELSE 'updated' END AS status""",
    )
