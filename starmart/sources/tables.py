"""Versioned Parquet tables with atomic commits.

Spark cannot merge into Parquet, and overwriting a folder deletes the old data before the new data
is committed. Each load therefore writes to a new folder and then commits a manifest listing the
folders that make up the table::

    fact_sales/load=0-5f2c9a1e/period=20204/part-*.parquet
    fact_sales/load=0-5f2c9a1e/period=20211/...
    fact_sales/load=1-b07d44c3/period=20211/...     supersedes the folder above
    fact_sales/_versions/0.json, 1.json

No files are overwritten or deleted. A table supports one writer at a time and concurrent readers.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.sources import catalog, files
from starmart.sources.layout import repartition_for_write
from starmart.sources.schemas import (
    SchemaError,
    require_columns,
    require_compatible_types,
)
from starmart.sources.versions import Notes, Version, Versioned

LOAD = "load"
ROOT_PROPERTY = "starmart.root"
PARTITION_PROPERTY = "starmart.partition_by"

VISIBLE_COLUMNS_PROPERTY = "starmart.shown"

# Sentinel partition value for rows written without the partition column.
UNPARTITIONED = -1


@dataclass(frozen=True)
class StagedLoad:
    """Data staged against version ``base``, not visible to readers until it is published.

    The ``audit`` columns record how the load changed each row. They can be read from the load's
    files but are excluded from the table schema.
    """

    base: Version
    schema: StructType
    folders: list[str]
    audit: Sequence[str]

    @property
    def partitions(self) -> list[int]:
        """The partition values written by this load."""
        return _parse_partition_values(self.folders)


def value_of(folder: str) -> str:
    """Return the value of the last ``key=value`` segment in a folder path."""
    return folder.rpartition("=")[2]


def _parse_partition_values(folders: Iterable[str]) -> list[int]:
    return sorted({int(value_of(folder)) for folder in folders})


class VersionedTable(Versioned):
    """A Parquet table at ``root``, with optional partitioning and catalog registration.

    The partition column must be an integer, and may contain nulls only if the table is always fully
    overwritten. The catalog entry exposes the ``shown`` columns, or all columns by default.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        name: str | None = None,
        partition_by: str | None = None,
        shown: Sequence[str] = (),
    ) -> None:
        self.root = files.qualify_path(spark, root)
        self.name = name
        self.partition_by = partition_by
        self.shown = shown
        super().__init__(spark, self.root)

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> VersionedTable:
        """Open a table by its qualified catalog name instead of its path."""
        properties = catalog.get_table_properties(spark, name)
        if ROOT_PROPERTY not in properties:
            raise ValueError(f"{name} is not a versioned table")
        return cls(
            spark,
            properties[ROOT_PROPERTY],
            name=name,
            partition_by=properties[PARTITION_PROPERTY] or None,
            shown=properties[VISIBLE_COLUMNS_PROPERTY].split(),
        )

    def unnamed(self) -> VersionedTable:
        """Return a handle to the same table whose commits do not update the catalog."""
        return VersionedTable(self.spark, self.root, partition_by=self.partition_by)

    def partitions(self) -> list[int]:
        """Return the partition values in the current version."""
        return _parse_partition_values(self.current.folders)

    def unchanged_partitions(self, since: int) -> set[int]:
        """Return the partitions that are unchanged since the given version."""
        current_folders = set(self.current.folders)
        previous_folders = set(self.version(since).folders)
        return set(_parse_partition_values(current_folders)) - set(
            _parse_partition_values(current_folders ^ previous_folders)
        )

    def read_foreign(self) -> DataFrame | None:
        """Read unversioned Parquet that another job wrote to the root, if no version exists yet."""
        if self.exists():
            return None
        names = files.list_data_names(self.spark, self.root)
        paths = [
            f"{self.root}/{name}" for name in names if not name.startswith(f"{LOAD}=")
        ]
        if not paths:
            return None
        if files.exists(self.spark, f"{self.root}/_delta_log"):
            raise SchemaError(
                f"{self.root} is a Delta table; adopt it into another location"
            )
        return self.spark.read.option("basePath", self.root).parquet(*paths)

    def read(
        self, version: int | None = None, *, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a snapshot of a version, the latest by default. Later loads do not affect it."""
        snapshot = self.version(version)
        return self._scan(snapshot.schema, self._within(snapshot.folders, partitions))

    def read_by_name(self) -> DataFrame:
        """Read the table through the catalog, as other users see it."""
        return self.spark.table(self.name)

    def read_load(
        self, load: StagedLoad, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a single load, published or not, including its audit columns."""
        return self._scan(load.schema, self._within(load.folders, partitions))

    def read_except(self, load: StagedLoad) -> DataFrame:
        """Read the current version, excluding rows written by the given load."""
        snapshot = self.current
        return self._scan(
            snapshot.schema, sorted(set(snapshot.folders) - set(load.folders))
        )

    def stage(
        self, df: DataFrame, audit: Sequence[str] = (), *, gather: bool = True
    ) -> StagedLoad:
        """Write ``df`` to a new load folder without publishing it.

        With ``gather=False``, no shuffle is added and each task writes one file per partition.
        """
        base = self.current
        partition_col = self.partition_by
        load_folder = f"{LOAD}={base.number + 1}-{uuid4().hex[:8]}"
        if partition_col in df.columns:
            output_df = repartition_for_write(df, partition_col) if gather else df
            output_df.write.partitionBy(partition_col).parquet(
                f"{self.root}/{load_folder}"
            )
            names = files.list_data_names(self.spark, f"{self.root}/{load_folder}")
            folders = [f"{load_folder}/{name}" for name in names]
        else:
            folders = [
                (
                    f"{load_folder}/{partition_col}={UNPARTITIONED}"
                    if partition_col
                    else load_folder
                )
            ]
            df.write.parquet(f"{self.root}/{folders[0]}")
        return StagedLoad(base, df.schema.toNullable(), folders, audit)

    def publish(
        self,
        *loads: StagedLoad,
        replacing: Collection[int] | None,
        notes: Notes | None = None,
    ) -> None:
        """Commit staged loads, overwriting the ``replacing`` partitions or, if None, all data.

        The table adopts the first load's schema, which must be compatible with any retained data.
        Fails if the table has changed since that load was staged.
        """
        first_load = loads[0]
        base = first_load.base
        schema = StructType(
            [field for field in first_load.schema if field.name not in first_load.audit]
        )
        retained_folders = self._kept(base, replacing, schema)
        folders = retained_folders + [
            folder for load in loads for folder in load.folders
        ]
        self._commit(
            Version(base.number + 1, schema, folders, {**base.notes, **(notes or {})})
        )

    def replace(self, df: DataFrame, notes: Notes | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self.publish(self.stage(df), replacing=None, notes=notes)

    def append(self, df: DataFrame, notes: Notes | None = None) -> None:
        """Append ``df`` without rewriting existing files. It must contain every table column."""
        self.replace_partitions(df, (), notes)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[int], notes: Notes | None = None
    ) -> None:
        """Overwrite the given partitions with ``df`` without rewriting the others."""
        # Validate first to avoid writing data that cannot be published.
        self._kept(self.current, partitions, df.schema)
        self.publish(self.stage(df), replacing=partitions, notes=notes)

    def restore(self, version_number: int, notes: Notes | None = None) -> None:
        """Restore an earlier version as a new version. This is a metadata-only operation."""
        snapshot = self.version(version_number)
        notes = {**snapshot.notes, **(notes or {})}
        self._commit(
            Version(self.current.number + 1, snapshot.schema, snapshot.folders, notes)
        )

    def add_notes(self, notes: Notes) -> None:
        """Publish a version that adds commit metadata without changing the data."""
        self.restore(self.current.number, notes)

    def register(self) -> None:
        """Register the table's current version in the catalog."""
        snapshot = self.current
        properties = {
            ROOT_PROPERTY: self.root,
            PARTITION_PROPERTY: self.partition_by or "",
            VISIBLE_COLUMNS_PROPERTY: " ".join(self.shown),
        }
        catalog.register_partitions(
            self.spark,
            self.name,
            properties,
            root=self.root,
            schema=snapshot.schema,
            shown=self.shown or snapshot.schema.names,
            levels=[LOAD, self.partition_by] if self.partition_by else [LOAD],
            partitions=[
                [*map(value_of, folder.split("/"))] for folder in snapshot.folders
            ],
        )

    def _within(
        self, folders: list[str], partitions: Collection[int] | None
    ) -> list[str]:
        if partitions is None:
            return folders
        if partitions and not self.partition_by:
            raise ValueError(f"{self.root} is not partitioned")
        partition_values = set(map(str, partitions))
        return [folder for folder in folders if value_of(folder) in partition_values]

    def _kept(
        self, base: Version, replacing: Collection[int] | None, schema: StructType
    ) -> list[str]:
        """Return the retained folders, validating that they are readable with the new schema."""
        replaced_folders = set(self._within(base.folders, replacing))
        retained_folders = [
            folder for folder in base.folders if folder not in replaced_folders
        ]
        if retained_folders:
            require_columns(schema, base.schema.names, f"The load into {self.root}")
            require_compatible_types(base.schema, schema, self.root)
        return retained_folders

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        if not folders:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_columns).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.root)
        hidden_partition_columns = {LOAD, self.partition_by} - {None, *schema.names}
        return reader.parquet(*(f"{self.root}/{folder}" for folder in folders)).drop(
            *hidden_partition_columns
        )

    def _commit(self, version: Version) -> None:
        super()._commit(version)
        if self.name:
            self.register()
