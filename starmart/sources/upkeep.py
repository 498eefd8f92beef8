"""Compaction and retention helpers for versioned tables."""

from __future__ import annotations

from collections import Counter

from starmart.operators.stack import union_with_label
from starmart.sources import files
from starmart.sources.tables import LOAD, VersionedTable, value_of


def compact(table: VersionedTable, max_folders: int = 1) -> None:
    """Compact partitions that appends have fragmented across more than ``max_folders`` folders."""
    folders = table.current.folders
    if not table.partition_by:
        if len(folders) > max_folders:
            table.replace(table.read())
        return
    folder_counts = Counter(map(value_of, folders))
    fragmented = [
        int(partition)
        for partition, count in folder_counts.items()
        if count > max_folders
    ]
    if not fragmented:
        return
    if table.partition_by in table.current.schema.names:
        table.replace_partitions(table.read(partitions=fragmented), fragmented)
    else:
        partition_dfs = {
            partition: table.read(partitions=[partition]) for partition in fragmented
        }
        load = table.stage(
            union_with_label(table.partition_by, partition_dfs),
            audit=[table.partition_by],
        )
        table.publish(load, replacing=fragmented)


def unused_folders(table: VersionedTable, keep_versions: int = 1) -> list[str]:
    """List load folders that no retained version references, for a retention job to delete.

    Loads newer than the current version are excluded, as they may still be in progress.
    """
    latest_version = table.current.number
    oldest_retained = max(latest_version - max(keep_versions, 1) + 1, 0)
    retained_versions = map(table.version, range(oldest_retained, latest_version + 1))
    referenced_folders = {
        folder.partition("/")[0]
        for version in retained_versions
        for folder in version.folders
    }
    names = files.list_names(table.spark, table.root)
    load_folders = (name for name in names if name.startswith(f"{LOAD}="))
    return [
        f"{table.root}/{folder}"
        for folder in load_folders
        if folder not in referenced_folders
        and int(value_of(folder).partition("-")[0]) <= latest_version
    ]
