"""File system helpers for any storage Spark is configured to use (HDFS, S3 or local disk)."""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return True for a single file, and False for a directory, glob pattern or missing path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Hash the names, sizes and modification times of the data files at or under `paths`."""

    def iter_file_metadata(fs, status, prefix: str) -> Iterator[str]:
        name = status.getPath().getName()
        if prefix and name.startswith(("_", ".")):
            return
        if status.isDirectory():
            for child in fs.listStatus(status.getPath()):
                yield from iter_file_metadata(fs, child, f"{prefix}{name}/")
        else:
            yield f"{prefix}{name} {status.getLen()} {status.getModificationTime()}"

    entries = [
        entry
        for fs, hadoop_path in (_resolve(spark, path) for path in paths)
        for status in fs.globStatus(hadoop_path) or ()
        for entry in iter_file_metadata(fs, status, "")
    ]
    return hashlib.sha256("\n".join(sorted(entries)).encode()).hexdigest()[:32]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small metadata file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file, creating its parent directory if needed."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def create_unique_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under `parent`."""
    dir_path = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, dir_path)
    fs.mkdirs(hadoop_path)
    return dir_path


def create_session_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a unique directory that is deleted when the application exits."""
    temp_dir = create_unique_dir(spark, parent)
    fs, hadoop_path = _resolve(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique directory and delete it if the `with` block succeeds.

    The directory is kept on failure, since the next run may need it for recovery.
    """
    temp_dir = create_unique_dir(spark, parent)
    yield temp_dir
    fs, hadoop_path = _resolve(spark, temp_dir)
    fs.delete(hadoop_path, True)
