"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def _path_class(spark: SparkSession) -> JavaClass:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _path_class(spark)(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_data_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding hidden entries that Spark's readers skip."""
    return [
        name for name in list_names(spark, folder) if not name.startswith(("_", "."))
    ]


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def commit_path(spark: SparkSession, temp_path: str, path: str) -> None:
    """Rename a fully written file or folder to its final path, which must not already exist."""
    fs, target = _get_filesystem_and_path(spark, path)
    if fs.exists(target) or not fs.rename(
        _get_filesystem_and_path(spark, temp_path)[1], target
    ):
        raise FileExistsError(f"{path} was written by someone else")


def move_in_order(
    spark: SparkSession, folder: str, moves: Sequence[Sequence[str]]
) -> None:
    """Apply (source, target) renames relative to ``folder`` in order, skipping completed ones."""
    fs, parent = _get_filesystem_and_path(spark, folder)
    path_cls = _path_class(spark)
    if not moves or not fs.exists(path_cls(parent, moves[-1][0])):
        return
    for subfolder in {dst.rpartition("/")[0] for _, dst in moves} - {""}:
        fs.mkdirs(path_cls(parent, subfolder))
    for src, dst in moves:
        target = path_cls(parent, dst)
        if not fs.exists(target) and not fs.rename(path_cls(parent, src), target):
            raise OSError(f"Could not move {src} to {dst} in {folder}")


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file, failing if it already exists."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    commit_path(spark, temp_path, path)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    create_file(spark, path, text.encode())


def _make_unique_folder(
    spark: SparkSession, parent: str
) -> tuple[JavaObject, JavaObject]:
    fs, folder = _get_filesystem_and_path(spark, f"{parent}/starmart-{uuid4().hex}")
    fs.mkdirs(folder)
    return fs, folder


def make_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted on application exit."""
    fs, temp_folder = _make_unique_folder(spark, parent)
    fs.deleteOnExit(temp_folder)
    return temp_folder.toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` that is deleted when the context exits."""
    fs, temp_folder = _make_unique_folder(spark, parent)
    try:
        yield temp_folder.toString()
    finally:
        fs.delete(temp_folder, True)
