"""A Parquet folder at a fixed path, which any tool can read without knowing about versions.

Each load is staged under a sibling folder and then renamed into place::

    sales/part-*.parquet             current data only
    _sales_loads/staged-*/           staged data awaiting commit
    _sales_loads/retired-3/          files replaced by version 3
    _sales_loads/_versions/3.json

Renames are logged before they are applied, so an interrupted sequence is completed the next time
the table is accessed. Readers that use the path directly can miss rows only while the renames are
incomplete. No files are deleted.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.functions.columns import sql_text
from starmart.session import shuffle_partitions
from starmart.sources import files
from starmart.sources.layout import repartition_for_write
from starmart.sources.schemas import require_columns, require_compatible_types
from starmart.sources.versions import Notes, Version, Versioned

RETIRED_PREFIX = "retired-"

# Parquet summary file with no rows, from which readers infer the schema of the whole folder.
_SCHEMA_FILE = "_common_metadata"

Move = tuple[str, str]


class PlainFolder(Versioned):
    """A plain Parquet table at ``root``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = files.qualify_path(spark, root)
        self._parent, _, self._name = self.root.rpartition("/")
        self._side = f"_{self._name}_loads"
        self._arranged = -1
        super().__init__(spark, f"{self._parent}/{self._side}")

    @property
    def current(self) -> Version:
        """The latest version, after applying any pending renames."""
        version = super().current
        if version.number > self._arranged:
            self._arrange(version)
        return version

    def read(self, file_names: Collection[str] | None = None) -> DataFrame:
        """Read the current data, optionally restricted to the given files."""
        df = self.spark.read.schema(self.version().schema).parquet(self.root)
        if file_names is None:
            return df
        # Spark prunes the other files without opening them, and lists once instead of per file.
        return df.filter(
            f"_metadata.file_name IN ({', '.join(map(sql_text, file_names)) or 'NULL'})"
        )

    def stage(self, df: DataFrame, partition_by: str | None = None) -> str:
        """Write ``df`` to a staging folder, partitioned by ``partition_by`` if given."""
        staging_folder = self._unused_folder()
        output_df = repartition_for_write(df, partition_by) if partition_by else df
        output_df.write.parquet(
            f"{self._parent}/{staging_folder}", partitionBy=partition_by
        )
        # An empty partitioned write produces no file from which readers could infer the schema.
        return (
            self.stage(df.limit(0))
            if partition_by and not self._names(staging_folder)
            else staging_folder
        )

    def swap_in(
        self, staging_folder: str, schema: StructType, notes: Notes | None = None
    ) -> None:
        """Replace the folder's entire contents with the staged data.

        A folder containing non-Parquet data is rejected, since that indicates an incorrect path.
        """
        retired_folder = f"{self._side}/{RETIRED_PREFIX}{self.current.number + 1}"
        for name in () if self.exists() else self._names(self._name):
            if not name.startswith("part-") and "=" not in name:
                raise FileExistsError(
                    f"{self.root} holds {name}, so it is not a table's folder"
                )
        moves = (
            [(self._name, retired_folder)]
            if files.exists(self.spark, self.root)
            else []
        )
        self._publish(schema, [*moves, (staging_folder, self._name)], notes)

    def replace(self, df: DataFrame, partition_by: str | None = None) -> None:
        """Overwrite the table by staging ``df`` and swapping it in."""
        self.swap_in(self.stage(df, partition_by), df.schema)

    def append(self, df: DataFrame, notes: Notes | None = None) -> None:
        """Append ``df`` without rewriting existing files. It must contain every table column."""
        self._require_fit(df)
        staging_folder = self.stage(df)
        self._exchange(
            df,
            (),
            {name: f"{staging_folder}/{name}" for name in self._names(staging_folder)},
            notes,
        )

    def replace_files(
        self, file_names: Collection[str], df: DataFrame, prefix_col: str
    ) -> None:
        """Replace the given files with ``df``, writing one file per value of ``prefix_col``.

        The value is used as the file name prefix, and the column itself is not stored.
        """
        self._require_fit(df.drop(prefix_col))
        staging_folder = self._unused_folder()
        repartitioned_df = df.repartition(shuffle_partitions(self.spark), prefix_col)
        repartitioned_df.write.partitionBy(prefix_col).parquet(
            f"{self._parent}/{staging_folder}"
        )
        added_files = {
            f"{folder.partition('=')[2]}-{name}": f"{staging_folder}/{folder}/{name}"
            for folder in self._names(staging_folder)
            for name in self._names(f"{staging_folder}/{folder}")
        }
        self._exchange(df.drop(prefix_col), file_names, added_files, None)

    def retired_folders(self, keep_versions: int = 1) -> list[str]:
        """List retired folders that no retained version needs, for a retention job to delete."""
        oldest_retained = self.current.number - max(keep_versions, 1) + 1
        names = (
            name for name in self._names(self._side) if name.startswith(RETIRED_PREFIX)
        )
        return [
            f"{self._home}/{name}"
            for name in names
            if int(name[len(RETIRED_PREFIX) :]) <= oldest_retained
        ]

    def _names(self, folder: str) -> list[str]:
        return files.list_data_names(self.spark, f"{self._parent}/{folder}")

    def _unused_folder(self) -> str:
        return f"{self._side}/staged-{uuid4().hex[:12]}"

    def _require_fit(self, df: DataFrame) -> None:
        if not self.exists() and self._names(self._name):
            raise FileExistsError(
                f"{self.root} holds files of another job; replace it first"
            )
        require_columns(
            df.schema, self.current.schema.names, f"The load into {self.root}"
        )
        require_compatible_types(self.current.schema, df.schema, self.root)

    def _exchange(
        self,
        df: DataFrame,
        removed_files: Collection[str],
        added_files: dict[str, str],
        notes: Notes | None,
    ) -> None:
        """Commit a file-level change. ``added_files`` maps final file names to staged paths."""
        base, removed_files = self.current, list(removed_files)
        if df.schema.simpleString() != base.schema.simpleString():
            schema_folder = self.stage(df.limit(0))
            added_files[_SCHEMA_FILE] = (
                f"{schema_folder}/{self._names(schema_folder)[0]}"
            )
            if files.exists(self.spark, f"{self.root}/{_SCHEMA_FILE}"):
                removed_files.append(_SCHEMA_FILE)
        retired_folder = f"{self._side}/{RETIRED_PREFIX}{base.number + 1}"
        moves = [
            (f"{self._name}/{name}", f"{retired_folder}/{name}")
            for name in removed_files
        ]
        moves += [
            (source, f"{self._name}/{name}") for name, source in added_files.items()
        ]
        self._publish(df.schema, moves, notes)

    def _publish(
        self, schema: StructType, moves: Sequence[Move], notes: Notes | None
    ) -> None:
        base = self.current
        notes = {**base.notes, **(notes or {})}
        version = Version(base.number + 1, schema.toNullable(), [], notes, moves)
        self._commit(version)
        self._arrange(version)

    def _arrange(self, version: Version) -> None:
        files.move_in_order(self.spark, self._parent, version.moves)
        self._arranged = version.number
