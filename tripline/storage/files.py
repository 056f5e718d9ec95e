"""File utilities built on the Hadoop FileSystem API, supporting any URI that Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

# Spark readers skip files and directories with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")
# Directories created by this process. Only these may be deleted.
_own_folders: set[str] = set()


class DataFile(NamedTuple):
    """A file's full path, its size, and its modification time in milliseconds."""

    path: str
    bytes: int
    modified_at: int


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a path or URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI, since the catalog and readers resolve relative paths differently."""
    uri = resolve_path(spark, path)[1].toUri()
    authority = uri.getAuthority()
    return f"{uri.getScheme()}:{f'//{authority}' if authority else ''}{uri.getPath().rstrip('/')}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, target = resolve_path(spark, path)
    return file_system.exists(target)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and register it as owned by this process. Raise if it already exists."""
    file_system, target = resolve_path(spark, path)
    if file_system.exists(target) or not file_system.mkdirs(target):
        raise OSError(f"could not make the new folder {path}")
    _own_folders.add(path)


def is_owned_dir(path: str) -> bool:
    """Return whether this process created the directory and has not yet deleted it."""
    return path in _own_folders


def remove_owned_dir(spark: SparkSession, path: str) -> None:
    """Delete a directory created by this process. Reject any other path to prevent accidental data loss."""
    if not is_owned_dir(path):
        raise ValueError(f"{path} was not made by this process and will not be removed")
    file_system, target = resolve_path(spark, path)
    if not file_system.delete(target, True) and file_system.exists(target):
        raise OSError(f"could not remove {path}")
    _own_folders.discard(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    file_system, target = resolve_path(spark, temp_path)
    stream = file_system.create(target, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, atomically if the file system supports it. The target must not exist."""
    file_system, source_path = resolve_path(spark, source)
    target_path = resolve_path(spark, target)[1]
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"could not rename {source} to {target}")


def uri_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded path component of a location, as it appears in ``_metadata``."""
    return resolve_path(spark, path)[1].toUri().getRawPath()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden direct children, or an empty list if it is missing."""
    file_system, target = resolve_path(spark, folder)
    if not file_system.exists(target):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(target))
    return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))


def iter_data_files(spark: SparkSession, path: str) -> Iterator[DataFile]:
    """Yield the non-hidden, non-empty files at or under a path, listing each directory lazily."""
    file_system, target = resolve_path(spark, path)
    if not file_system.exists(target):
        return
    for status in file_system.listStatus(target):
        child = status.getPath().toString()
        if child.rpartition("/")[2].startswith(_HIDDEN_PREFIXES):
            continue
        if status.isDirectory():
            yield from iter_data_files(spark, child)
        elif size := status.getLen():
            yield DataFile(child, size, status.getModificationTime())


def mean_file_bytes(spark: SparkSession, folder: str) -> float:
    """Return the mean file size from a directory's content summary, or 0 if it has no files."""
    file_system, path = resolve_path(spark, folder)
    summary = file_system.getContentSummary(path)
    return summary.getLength() / max(summary.getFileCount(), 1)


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Return whether any non-hidden, non-empty file exists at or under a path."""
    return any(iter_data_files(spark, path))


def validate_output_dir(spark: SparkSession, path: str, suffix: str) -> None:
    """Raise unless ``path`` is empty or appears to contain Spark part files ending in ``suffix``.

    Overwriting an output clears its directory, so this guards against data loss from a mistyped path.
    """
    file = next(iter_data_files(spark, path), None)
    if file and not (
        file.path.rpartition("/")[2].startswith("part-") and file.path.endswith(suffix)
    ):
        raise FileExistsError(
            f"{path} holds {file.path}, which is no earlier output and will not be replaced"
        )


def first_line(spark: SparkSession, file: str) -> str:
    """Return the first line of a UTF-8 file, without the line terminator."""
    file_system, target = resolve_path(spark, file)
    java_io = spark._jvm.java.io
    reader = java_io.BufferedReader(
        java_io.InputStreamReader(file_system.open(target), "UTF-8")
    )
    try:
        return reader.readLine() or ""
    finally:
        reader.close()
