"""File operations that the DataFrame API lacks, for any file system Spark can access.

This module only deletes new folders whose names it generated itself.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.isFile(hadoop_path)


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, so that it can be stored."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute, percent-encoded URI, matching Spark's file metadata."""
    return _hadoop_path(spark, to_absolute_path(spark, path)).toUri().toString()


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subfolders of ``folder``."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    entries = fs.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def iter_files(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Yield the URI and size of every file at or below ``path``, including those Spark skips."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    for entry in fs.listStatus(hadoop_path):
        entry_path = entry.getPath().toString()
        if entry.isDirectory():
            yield from iter_files(spark, entry_path)
        else:
            yield _hadoop_path(spark, entry_path).toUri().toString(), entry.getLen()


def get_disk_usage(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the count and total size in bytes of the files at or below ``path``."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def find_last_matching_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the last name that matches a glob pattern, or ``None`` if nothing matches."""
    fs, hadoop_path = _resolve_filesystem(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().getName() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"there is no file {path}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small file and its parent folder.

    Raises ``FileExistsError`` if the folder already exists.

    The file is written to a staging folder, which is then renamed. Only one concurrent writer can
    succeed: a file rename may overwrite its destination, but a folder rename at worst nests the
    source inside the destination.
    """
    folder, _, file_name = path.rpartition("/")
    staging_name = f"_draft-{uuid.uuid4().hex}"
    staging_folder = f"{folder.rpartition('/')[0]}/{staging_name}"
    fs, target_path = _resolve_filesystem(spark, folder)
    write_bytes(spark, f"{staging_folder}/{file_name}", text.encode())
    renamed = not fs.exists(target_path) and fs.rename(
        _hadoop_path(spark, staging_folder), target_path
    )
    if not renamed or exists(spark, f"{folder}/{staging_name}"):
        raise FileExistsError(path)


def unhide_folder(spark: SparkSession, hidden_folder: str) -> None:
    """Remove a folder's leading underscore, making all its files visible to Spark at once."""
    fs, hidden_path = _resolve_filesystem(spark, hidden_folder)
    parent, _, name = hidden_folder.rpartition("/")
    if not fs.rename(
        hidden_path, _hadoop_path(spark, f"{parent}/{name.removeprefix('_')}")
    ):
        raise OSError(f"can't rename {hidden_folder}")


def create_application_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique folder under ``parent`` that is deleted when the application exits."""
    fs, folder_path = _make_unique_folder(spark, parent)
    fs.deleteOnExit(folder_path)
    return folder_path.toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique folder under ``parent`` and delete it when the context exits."""
    fs, folder_path = _make_unique_folder(spark, parent)
    try:
        yield folder_path.toString()
    finally:
        fs.delete(folder_path, True)


@contextmanager
def folder_unless_empty(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique name for a new folder under ``parent``, then delete the folder if empty."""
    name = uuid.uuid4().hex
    yield name
    fs, folder_path = _resolve_filesystem(spark, f"{parent}/{name}")
    if not len(fs.listStatus(folder_path)):
        fs.delete(folder_path, False)


def _make_unique_folder(
    spark: SparkSession, parent: str
) -> tuple[JavaObject, JavaObject]:
    fs, folder_path = _resolve_filesystem(
        spark, f"{parent.rstrip('/')}/orderloom-{uuid.uuid4().hex}"
    )
    if not fs.mkdirs(folder_path):
        raise OSError(f"can't make a folder in {parent}")
    return fs, folder_path


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _resolve_filesystem(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
