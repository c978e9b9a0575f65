"""File system helpers built on the session's Hadoop FileSystem API, so that any configured store works."""

from __future__ import annotations

import re
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"


class Entry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    path: str
    is_folder: bool


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal(path: str) -> str:
    """Escape glob characters in a path so that Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    filesystem, hadoop_path = resolve_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    filesystem, hadoop_source = resolve_path(spark, source)
    if not filesystem.rename(hadoop_source, resolve_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the paths under a directory that match a glob such as ``*/_SUCCESS``, including hidden ones."""
    filesystem, hadoop_pattern = resolve_path(spark, f"{literal(directory)}/{pattern}")
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_pattern) or []
    ]


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has the success marker of a completed Spark write."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that does a static overwrite and adds a success marker, regardless of session defaults.

    The lake retains every snapshot, so files use Zstandard and Parquet's delta encodings to save storage.
    """
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .option("compression", "zstd")
        .option("parquet.writer.version", "v2")
    )


def list_entries(spark: SparkSession, path: str) -> list[Entry]:
    """List the entries visible to Spark, sorted by name. A file returns itself; a missing path, an empty list."""
    filesystem, hadoop_path = resolve_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    entries = []
    for status in filesystem.listStatus(hadoop_path):
        entry_path = status.getPath().toString()
        name = entry_path.rpartition("/")[2]
        if not name.startswith(("_", ".")):
            entries.append(Entry(name, entry_path, status.isDirectory()))
    return sorted(entries)


def list_partition_values(
    spark: SparkSession, directory: str, column: str
) -> list[str]:
    """Return the values of the ``column=value`` partition directories, sorted lexicographically."""
    prefix = f"{column}="
    return [
        entry.name.removeprefix(prefix)
        for entry in list_entries(spark, directory)
        if entry.name.startswith(prefix)
    ]
