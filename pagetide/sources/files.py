"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so that it resolves the same way in any process."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it doesn't already exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Write a single line of text to a new file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(f"{line}\n".encode())


def read_line(spark: SparkSession, path: str) -> str | None:
    """Return the line written by `write_line`, or None if the write was incomplete."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        line, newline, _ = bytes(stream.readAllBytes()).rpartition(b"\n")
    return line.decode() if newline else None


def publish(spark: SparkSession, written: str, target: str, modified: int) -> None:
    """Set a completed file's modification time to `modified` (epoch seconds) and move it to `target`."""
    fs, hadoop_path = resolve_hadoop_path(spark, written)
    fs.setTimes(hadoop_path, modified * 1000, -1)
    if not fs.rename(hadoop_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {written} to {target}.")
