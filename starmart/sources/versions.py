"""A table's commit log, stored as one numbered JSON manifest per version."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starmart.sources import files

log = logging.getLogger(__name__)

Notes = Mapping[str, Any]


@dataclass(frozen=True)
class Version:
    """A table snapshot, described by its data ``folders`` or the file ``moves`` that produced it.

    ``notes`` holds metadata that is committed with the data and carried forward to later versions.
    Loads use it to record what they have applied and detect replayed deliveries or micro-batches.
    """

    number: int
    schema: StructType
    folders: list[str]
    notes: Notes
    moves: Sequence[Sequence[str]] = ()


_NO_VERSION = Version(-1, StructType(), [], {})


class Versioned:
    """Base class for tables with a commit log in ``<base_path>/_versions``."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.spark = spark
        self._home = base_path
        self._seen = _NO_VERSION

    @property
    def current(self) -> Version:
        """The latest version; its number is -1 before the first load."""
        if files.exists(self.spark, self._version_path(self._seen.number + 1)):
            names = files.list_names(self.spark, f"{self._home}/_versions")
            numbers = (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            )
            self._seen = self.version(max(numbers))
        return self._seen

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.current is not _NO_VERSION

    def has_notes(self, notes: Notes) -> bool:
        """Return whether the current commit metadata contains every key-value pair in ``notes``."""
        return notes.items() <= self.current.notes.items()

    def version(self, number: int | None = None) -> Version:
        """Return a published version, the latest by default."""
        if number is None:
            if not self.exists():
                raise FileNotFoundError(f"Nothing has been published in {self._home}")
            return self.current
        path = self._version_path(number)
        if not files.exists(self.spark, path):
            raise FileNotFoundError(f"{self._home} has no version {number}")
        manifest = json.loads(files.read_text(self.spark, path))
        return Version(number, StructType.fromJson(manifest.pop("schema")), **manifest)

    def _version_path(self, number: int) -> str:
        return f"{self._home}/_versions/{number}.json"

    def _commit(self, version: Version) -> None:
        manifest = {
            "schema": version.schema.jsonValue(),
            "folders": version.folders,
            "notes": version.notes,
            "moves": version.moves,
        }
        files.create_text(
            self.spark, self._version_path(version.number), json.dumps(manifest)
        )
        self._seen = version
        log.info("Published version %d in %s", version.number, self._home)
