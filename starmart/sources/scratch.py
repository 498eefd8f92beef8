"""Scratch storage for intermediate results, under the shared ``spark.checkpoint.dir`` folder."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmart.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Maps each shared folder used so far to this application's subfolder in it.
_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
    )


def _application_folder(spark: SparkSession) -> str:
    shared_folder = _shared_folder(spark)
    if shared_folder not in _application_folders:
        _application_folders[shared_folder] = files.make_temp_folder(
            spark, shared_folder
        )
    return _application_folders[shared_folder]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch data on exit, so that streaming jobs do not fill up storage.

    DataFrames materialized inside the context cannot be read after it exits.
    """
    with files.temporary_folder(spark, _application_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, valid until its scope or the application exits."""
    return f"{_scope_folder.get() or _application_folder(spark)}/{prefix}-{uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to shared storage and reading it back.

    This truncates the lineage and tolerates executor loss. Unlike a checkpoint, the Parquet
    copy gives Spark accurate size statistics and allows column pruning downstream.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
