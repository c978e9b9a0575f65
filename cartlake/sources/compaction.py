"""Compact the small files that batch loads leave in a partitioned table."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, concat, expr, lit, pmod

from cartlake.operators.sizing import null_safe_isin
from cartlake.scratch import new_path
from cartlake.sources import files

log = logging.getLogger(__name__)

DATA_FILE = "data_file"
TARGET_BYTES = 128 * 2**20

_PUBLISHED = "_PUBLISHED"


class CompactionResult(NamedTuple):
    """The rewritten partitions and the table's file count before and after compaction."""

    partitions: list[str | None]
    files_before: int
    files_after: int


@dataclass(frozen=True)
class CompactableTable:
    """A Parquet table partitioned by the ``partition`` column. Assumes a single writer at a time.

    Compaction copies fragmented partitions to a hidden staging folder, then overwrites the originals from that copy.
    Until the overwrite completes, ``read`` uses the staged partitions, so an interruption never loses or duplicates
    rows. The next compaction finishes any interrupted work.
    """

    spark: SparkSession
    path: str
    partition: str

    def read(self) -> DataFrame:
        """Read all rows, adding each row's source file path as ``data_file``."""
        if not (staging_path := self._unpublished_copy()):
            return self._rows(self.path)
        staged_entries = {
            entry.name: entry.path
            for entry in files.list_entries(self.spark, staging_path)
        }
        unstaged_paths = [
            entry.path
            for entry in files.list_entries(self.spark, self.path)
            if entry.name not in staged_entries
        ]
        return (
            self._rows(staging_path).unionByName(self._rows(self.path, unstaged_paths))
            if unstaged_paths
            else self._rows(staging_path)
        )

    def compact(self, target_bytes: int = TARGET_BYTES) -> CompactionResult:
        """Rewrite each partition that has multiple files averaging less than half the target size."""
        if staging_path := self._unpublished_copy():
            self._publish(staging_path, self._layout(staging_path), target_bytes)
        layout_before = self._layout(self.path)
        fragmented = {
            name: stats
            for name, stats in layout_before.items()
            if stats.files > max(1, 2 * stats.bytes / target_bytes)
        }
        if fragmented:
            staging_path = new_path(self.spark, self._copies)
            fragmented_df = (
                self._rows(self.path)
                .where(null_safe_isin(self.partition, list(fragmented)))
                .drop(DATA_FILE)
            )
            files.overwrite_writer(fragmented_df).partitionBy(self.partition).parquet(
                staging_path
            )
            self._publish(staging_path, fragmented, target_bytes)
            filesystem, hadoop_path = files.resolve_path(self.spark, staging_path)
            filesystem.delete(hadoop_path, True)
        file_counts = [
            sum(stats.files for stats in layout.values())
            for layout in (layout_before, self._layout(self.path))
        ]
        log.info(
            "%s: rewrote %d partitions; %d files before, %d after",
            self.path,
            len(fragmented),
            *file_counts,
        )
        return CompactionResult(list(fragmented), *file_counts)

    @property
    def _copies(self) -> str:
        return f"{self.path}/_compaction"

    def _unpublished_copy(self) -> str | None:
        staging_paths = [
            entry.path for entry in files.list_entries(self.spark, self._copies)
        ]
        complete_paths = [
            path for path in staging_paths if files.is_complete(self.spark, path)
        ]
        return next(
            (
                path
                for path in complete_paths
                if not files.exists(self.spark, f"{path}/{_PUBLISHED}")
            ),
            None,
        )

    def _rows(
        self, base_path: str, partition_paths: list[str] | None = None
    ) -> DataFrame:
        reader = self.spark.read.options(basePath=base_path, mergeSchema=True)
        df = reader.parquet(*map(files.literal, partition_paths or [base_path]))
        partition_value = col(self.partition).cast("string")
        return df.withColumns(
            {self.partition: partition_value, DATA_FILE: col("_metadata.file_path")}
        )

    def _layout(self, base_path: str) -> dict[str | None, Row]:
        """Return each partition's file count (``files``) and total size (``bytes``)."""
        files_df = self.spark.read.load(files.literal(base_path), "binaryFile")
        stats_expr = expr("struct(count(*) AS files, sum(length) AS bytes)")
        return dict(
            files_df.groupBy(col(self.partition).cast("string"))
            .agg(stats_expr)
            .collect()
        )

    def _publish(
        self, staging_path: str, layout: dict[str | None, Row], target_bytes: int
    ) -> None:
        """Overwrite partitions from their staged copy, using one task per output file regardless of partition skew."""
        file_counts = [stats.bytes // target_bytes + 1 for stats in layout.values()]
        null_safe_key = coalesce(concat(lit("="), self.partition), lit(""))
        partition_index = (
            array_position(
                lit(["" if name is None else f"={name}" for name in layout]),
                null_safe_key,
            )
            - 1
        )
        file_index = pmod(
            F.hash(DATA_FILE, "_metadata.row_index"), lit(file_counts)[partition_index]
        )
        task_id = (
            lit(list(accumulate(file_counts, initial=0)))[partition_index] + file_index
        )
        repartitioned_df = (
            self._rows(staging_path)
            .withColumn(DATA_FILE, task_id)
            .repartitionById(sum(file_counts), DATA_FILE)
        )
        writer = files.overwrite_writer(repartitioned_df.drop(DATA_FILE)).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(self.partition).parquet(self.path)
        files.touch(self.spark, f"{staging_path}/{_PUBLISHED}")
