"""File utilities for any Hadoop-compatible file system (HDFS, S3, local, ...)."""

from __future__ import annotations

import re
import uuid
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """Metadata for a file or directory."""

    name: str
    is_file: bool
    size: int

    @property
    def is_hidden_data(self) -> bool:
        """Whether this is a non-empty file that Spark's readers skip, other than a checksum or commit marker."""
        is_hidden = self.name.startswith(("_", ".")) or self.name.endswith("._COPYING_")
        return (
            self.is_file
            and is_hidden
            and self.size > 0
            and not self.name.endswith((".crc", "_SUCCESS"))
        )


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def generate_unique_name(prefix: str) -> str:
    """Return a file name that is unique across runs and attempts."""
    return f"{prefix}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def glob(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """Return the files and directories that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or ()
    return [
        FileEntry(status.getPath().getName(), status.isFile(), status.getLen())
        for status in statuses
    ]


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches anything, without fetching the matches from the JVM."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, excluding those that Spark treats as hidden."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, directory: str, name: str, text: str
) -> None:
    """Create a new file by writing a temporary file and renaming it, so readers never see a partial write."""
    temp_path = f"{directory}/{generate_unique_name('_draft')}"
    write_text(spark, temp_path, text)
    rename(spark, temp_path, f"{directory}/{name}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to a target path that must not already exist."""
    fs, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}")
