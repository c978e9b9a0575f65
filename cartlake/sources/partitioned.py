"""Full and dynamic partition overwrites for Parquet tables partitioned by one column."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from cartlake.sources import files

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def partition_path(path: str, column: str, value: object) -> str:
    return f"{path}/{column}={_NULL_PARTITION_VALUE if value is None else value}"


def write_partitioned(rows: DataFrame, path: str, column: str) -> None:
    """Overwrite the whole table. If there are no rows, write an empty file to preserve the schema."""
    files.overwrite_writer(rows.hint("rebalance", column)).partitionBy(column).parquet(
        path
    )
    if not files.list_partition_values(rows.sparkSession, path, column):
        _write_empty(rows, path, column, None)


def replace_partitions(
    rows: DataFrame, path: str, column: str, emptied: Iterable[object] = ()
) -> None:
    """Overwrite the partitions present in ``rows``, and leave the others untouched.

    Dynamic overwrite can't infer that a partition should become empty, so list those in ``emptied``.
    The rebalance hint coalesces a small partition into one file and splits a large one across tasks.
    """
    writer = files.overwrite_writer(rows.hint("rebalance", column)).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(column).parquet(path)
    for value in emptied:
        _write_empty(rows, path, column, value)


def _write_empty(rows: DataFrame, path: str, column: str, value: object) -> None:
    files.overwrite_writer(rows.drop(column).limit(0)).parquet(
        partition_path(path, column, value)
    )
