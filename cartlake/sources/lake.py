"""Storage layout of the lake's layers, with helpers to read and overwrite their tables.

::

    bronze/tables/<table>/snapshot=<run_ts>/       one full snapshot per run, all retained
    bronze/feeds/<feed>/feed_year=<year>/          one overwritable partition per year
    quarantine/tables/<table>/snapshot=<run_ts>/   the records that a run could not ingest
    silver/<table>/   gold/<table>/   quarantine/<table>/   catalog/views/
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from cartlake import scratch
from cartlake.operators.frames import literal_rows, union_all
from cartlake.session import map_concurrently
from cartlake.sources import files

log = logging.getLogger(__name__)

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
QUARANTINE = "quarantine"

_STREAM_METADATA_DIR = "_spark_metadata"


class MissingTableError(FileNotFoundError):
    """Raised when a required table is not in the lake."""


class IncompleteTableError(RuntimeError):
    """Raised when the last write to a table did not complete."""


class WriteResult(NamedTuple):
    """The destination and row count of one write."""

    layer: str
    table_name: str
    path: str
    row_count: int


WRITE_RESULT_COLUMNS = {
    "layer": "string",
    "table_name": "string",
    "path": "string",
    "row_count": "bigint",
}


def build_write_audit(
    spark: SparkSession, write_results: Iterable[WriteResult]
) -> DataFrame:
    """Return a run's write results as a DataFrame."""
    return literal_rows(spark, write_results, WRITE_RESULT_COLUMNS)


def write_table(df: DataFrame, layer: str, table: str, path: str) -> WriteResult:
    """Overwrite the Parquet table at ``path``, counting rows during the write to avoid a second pass."""
    observation = Observation()
    files.overwrite_writer(df.observe(observation, count("*").alias("rows"))).parquet(
        path
    )
    result = WriteResult(layer, table, path, observation.get["rows"])
    log.info("%s.%s -> %s (%d rows)", *result)
    return result


class Lake:
    """The tables under one root directory. The root defaults to a new path in the shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else scratch.new_path(spark)

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def feed_path(self, feed: str) -> str:
        return self.path(BRONZE, f"feeds/{feed}")

    def feed_years(self, feed: str) -> dict[int, str]:
        """Map each stored year of a feed to its partition path."""
        path = self.feed_path(feed)
        return {
            int(year): f"{path}/feed_year={year}"
            for year in files.list_partition_values(self.spark, path, "feed_year")
        }

    def snapshot_path(self, table: str, run_ts: str, layer: str = BRONZE) -> str:
        return self.path(layer, f"tables/{table}/snapshot={run_ts}")

    def has(self, layer: str, table: str) -> bool:
        """Return whether a table exists. Raise ``IncompleteTableError`` if it was only partially written."""
        path = self.path(layer, table)
        if files.is_complete(self.spark, path) or files.exists(
            self.spark, f"{path}/{_STREAM_METADATA_DIR}"
        ):
            return True
        if files.exists(self.spark, path):
            raise IncompleteTableError(
                f"The last write to {path} did not finish; run its stage again"
            )
        return False

    def require(self, layer: str, table: str) -> None:
        if not self.has(layer, table):
            raise MissingTableError(
                f"No {layer} table {table} at {self.path(layer, table)}"
            )

    def read_optional(self, layer: str, table: str) -> DataFrame | None:
        """Read a table, or return ``None`` if it does not exist."""
        return (
            self.spark.read.parquet(files.literal(self.path(layer, table)))
            if self.has(layer, table)
            else None
        )

    def read(self, layer: str, table: str) -> DataFrame:
        self.require(layer, table)
        return self.spark.read.parquet(files.literal(self.path(layer, table)))

    def read_feed(self, feed: str) -> DataFrame:
        """Read and union all stored years of a feed."""
        paths_by_year = self.feed_years(feed)
        if not paths_by_year:
            raise MissingTableError(
                f"No year of the feed {feed} is stored in {self.root}"
            )

        def read_year(year: int) -> DataFrame:
            return self.spark.read.parquet(
                files.literal(paths_by_year[year])
            ).selectExpr(f"{year} AS feed_year", "*")

        return union_all(
            map_concurrently(self.spark, read_year, paths_by_year), fill_columns=True
        )

    def read_all(self, layer: str, tables: Collection[str]) -> dict[str, DataFrame]:
        return dict(
            zip(
                tables,
                map_concurrently(
                    self.spark, lambda table: self.read(layer, table), tables
                ),
            )
        )

    def replace(self, layer: str, table: str, df: DataFrame) -> WriteResult:
        return write_table(df, layer, table, self.path(layer, table))

    def replace_all(
        self, layer: str, tables: Mapping[str, DataFrame]
    ) -> list[WriteResult]:
        return map_concurrently(
            self.spark, lambda table: self.replace(layer, table, tables[table]), tables
        )

    def store(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads it back from storage."""
        result = self.replace(layer, table, df)
        return self.spark.read.schema(df.schema).parquet(files.literal(result.path))

    def add_snapshot(
        self, table: str, run_ts: str, df: DataFrame, layer: str = BRONZE
    ) -> WriteResult:
        """Write a run's snapshot of a table. Only an existing snapshot with the same timestamp is overwritten.

        The partition directory is written directly because ``partitionBy`` would not create one for an empty snapshot.
        """
        return write_table(df, layer, table, self.snapshot_path(table, run_ts, layer))

    def bronze_tables(self) -> list[str]:
        return [
            entry.name
            for entry in files.list_entries(self.spark, self.path(BRONZE, "tables"))
            if entry.is_folder
        ]

    def snapshots(self, table: str) -> list[str]:
        """Return the run timestamps of a table's complete snapshots, oldest first."""
        timestamps = files.list_partition_values(
            self.spark, self.path(BRONZE, f"tables/{table}"), "snapshot"
        )
        return [
            run_ts
            for run_ts in timestamps
            if files.is_complete(self.spark, self.snapshot_path(table, run_ts))
        ]

    def latest_snapshot(self, table: str) -> DataFrame:
        """Read the latest complete snapshot, even if it is empty."""
        return self.spark.read.parquet(self._snapshot_paths(table)[-1])

    def all_snapshots(self, table: str) -> DataFrame:
        """Read all complete snapshots with their schemas merged; ``_ingestion_ts`` identifies each snapshot."""
        return self.spark.read.parquet(*self._snapshot_paths(table), mergeSchema=True)

    def _snapshot_paths(self, table: str) -> list[str]:
        timestamps = self.snapshots(table)
        if not timestamps:
            raise MissingTableError(
                f"Bronze table {table} has no complete snapshot in {self.root}"
            )
        return [
            files.literal(self.snapshot_path(table, run_ts)) for run_ts in timestamps
        ]
