"""Helpers for marker files and other small files on any Hadoop-compatible file system."""

import re
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its file system scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def modified_at(spark: SparkSession, path: str) -> datetime:
    file_system, hadoop_path = _resolve(spark, path)
    return datetime.fromtimestamp(
        file_system.getFileStatus(hadoop_path).getModificationTime() / 1000,
        timezone.utc,
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of all files under a folder."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match `pattern`, fetched from the JVM in a single call."""
    file_system, hadoop_path = _resolve(spark, pattern)
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.globStatus(hadoop_path)
    )
    return (
        sorted(
            spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
        )
        if paths
        else []
    )


def literal(path: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches only `path`."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def write_bytes(
    spark: SparkSession, path: str, content: bytes, overwrite: bool = False
) -> None:
    """Write a small file. Fails if it already exists, unless `overwrite` is set."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path, overwrite)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small file that only this library writes."""
    write_bytes(spark, path, text.encode(), overwrite=True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file created by this run to its final path."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.rename(hadoop_path, _resolve(spark, target)[1]):
        raise OSError(f"could not rename {path} to {target}")


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder created by this run."""
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.delete(hadoop_path, True)
