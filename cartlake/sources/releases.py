"""Publish the lake's three layers atomically as numbered releases, with time travel and rollback.

::

    data/<id>/             the immutable output of one draft, in the standard lake layout
    releases/release=<n>/  the manifest, a small Parquet table with the path of each table in the release

The manifest is written last, so readers see all of a release or none of it. Unchanged tables
and rollbacks copy no data.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cartlake.operators.frames import literal_rows
from cartlake.sources import files
from cartlake.sources.lake import (
    BRONZE,
    WRITE_RESULT_COLUMNS,
    Lake,
    MissingTableError,
    WriteResult,
)

_MANIFEST_COLUMNS = {**WRITE_RESULT_COLUMNS, "columns": "array<string>"}


class TableVersion(NamedTuple):
    """One row of a manifest."""

    layer: str
    table_name: str
    path: str
    row_count: int
    columns: list[str]


class Release(Lake):
    """A view of the lake as of one release. Writes go to a new directory, hidden from other readers until published."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        number: int,
        tables: Iterable[TableVersion],
    ):
        super().__init__(spark, f"{root}/data/{uuid.uuid4().hex}")
        self.number = number
        self.tables = {(table.layer, table.table_name): table for table in tables}

    def path(self, layer: str, table: str) -> str:
        version = self.tables.get((layer, table))
        return version.path if version else super().path(layer, table)

    def replace(self, layer: str, table: str, df: DataFrame) -> WriteResult:
        return self._enlist(Lake(self.spark, self.root).replace(layer, table, df), df)

    def add_snapshot(
        self, table: str, run_ts: str, df: DataFrame, layer: str = BRONZE
    ) -> WriteResult:
        return self._enlist(super().add_snapshot(table, run_ts, df, layer), df)

    def feed_years(self, feed: str) -> dict[int, str]:
        """Map each feed year to its path. Years ingested in this draft override those from earlier releases."""
        bronze_paths = {
            name: version.path
            for (layer, name), version in list(self.tables.items())
            if layer == BRONZE
        }
        inherited_years = {
            int(name.rpartition("/")[2]): path
            for name, path in bronze_paths.items()
            if name.startswith(f"{feed}/")
        }
        return inherited_years | super().feed_years(feed)

    def enlist_feed(self, feed: str) -> None:
        """Register each feed year ingested in this draft as table ``<feed>/<year>`` of the release."""
        for year, path in super().feed_years(feed).items():
            records = self.spark.read.parquet(files.literal(path))
            self._enlist(
                WriteResult(BRONZE, f"{feed}/{year}", path, records.count()), records
            )

    def _enlist(self, result: WriteResult, df: DataFrame) -> WriteResult:
        self.tables[result.layer, result.table_name] = TableVersion(*result, df.columns)
        return result


class Releases:
    """The numbered releases under one root directory. Assumes a single publisher at a time."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Lake(spark, root).root
        self._manifest_folder = f"{self.root}/releases"

    def numbers(self) -> list[int]:
        """Return the published release numbers, oldest first."""
        return [
            number
            for number in self._attempts()
            if files.is_complete(self.spark, self._path(number))
        ]

    def open(self, number: int | None = None) -> Release:
        """Open a release. Defaults to the latest, or to an empty release 0 if none has been published."""
        published = self.numbers()
        if number is None and not published:
            return Release(self.spark, self.root, 0, [])
        number = published[-1] if number is None else number
        if number not in published:
            raise MissingTableError(f"No release {number} in {self.root}")
        manifest_rows = self._manifests([number]).select(*_MANIFEST_COLUMNS).collect()
        return Release(
            self.spark, self.root, number, [TableVersion(*row) for row in manifest_rows]
        )

    def publish(self, release: Release) -> int:
        """Publish an opened release and its writes as the latest. Fails if another was published since it was opened."""
        latest_number = max(self.numbers(), default=0)
        if release.number != latest_number:
            raise RuntimeError(
                f"Release {latest_number} was published after release {release.number} was opened"
            )
        return self._record(release)

    def roll_back(self, number: int) -> int:
        """Republish an earlier release under a new number, preserving the history."""
        return self._record(self.open(number))

    def read_as_current(self, layer: str, table: str, number: int) -> DataFrame:
        """Read a table from an older release, filling newer columns with null and widening types to the current schema."""
        current = self.open().read(layer, table)
        return current.limit(0).unionByName(
            self.open(number).read(layer, table), allowMissingColumns=True
        )

    def history(self) -> DataFrame:
        """Return, per release and table, the row count, the release that wrote the data, and the column changes."""
        previous_columns_sql = "lag(columns, 1, columns) OVER (PARTITION BY layer, table_name ORDER BY release)"
        return self._manifests(self.numbers()).selectExpr(
            "release AS release_no",
            "layer",
            "table_name",
            "min(release) OVER (PARTITION BY layer, table_name, path) AS written_in",
            "row_count",
            "size(columns) AS column_count",
            f"array_join(array_except(columns, {previous_columns_sql}), ', ') AS columns_added",
            f"array_join(array_except({previous_columns_sql}, columns), ', ') AS columns_removed",
        )

    def _manifests(self, numbers: Iterable[int]) -> DataFrame:
        schema = ", ".join(
            f"{name} {data_type}"
            for name, data_type in {**_MANIFEST_COLUMNS, "release": "int"}.items()
        )
        paths = [files.literal(self._path(number)) for number in numbers]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self._manifest_folder)
            .parquet(*paths)
        )

    def _record(self, release: Release) -> int:
        number = max(self._attempts(), default=0) + 1
        manifest = literal_rows(self.spark, release.tables.values(), _MANIFEST_COLUMNS)
        files.overwrite_writer(manifest).mode("error").parquet(self._path(number))
        return number

    def _attempts(self) -> list[int]:
        return sorted(
            map(
                int,
                files.list_partition_values(
                    self.spark, self._manifest_folder, "release"
                ),
            )
        )

    def _path(self, number: int) -> str:
        return f"{self._manifest_folder}/release={number}"


def open_lake(
    spark: SparkSession, root: str, release_number: int | None = None
) -> Lake:
    """Open the given or latest release under ``root``, or the unversioned lake if it has no releases."""
    release = Releases(spark, root).open(release_number)
    return release if release.number else Lake(spark, root)
