"""Upserts into a partitioned Parquet table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, isnull, lit, struct, when
from pyspark.sql.types import StructField

from cartlake.functions.text import quoted
from cartlake.operators.frames import literal_rows, align_to_schema
from cartlake.operators.sizing import null_safe_isin
from cartlake.scratch import materialize, materialize_with_metrics, temporary_folder
from cartlake.sources import files
from cartlake.sources.partitioned import replace_partitions, write_partitioned

Partitions = list[str | None]


@dataclass(frozen=True)
class MergeTable:
    """A table with one row per ``key``, partitioned by the string column ``partition``.

    A change replaces the existing row only if its ``version`` is higher, so merges are idempotent and
    batches may arrive out of order. A merge rewrites only the old and new partitions of changed rows.
    Their new contents are fully staged first, and an interrupted merge is completed by the next one.
    ``after_rewrite`` is called with those partitions as part of the merge. Assumes a single writer.
    """

    spark: SparkSession
    path: str
    key: str
    partition: str
    version: Column
    after_rewrite: Callable[[Partitions], None] = lambda partitions: None

    def exists(self) -> bool:
        """Return whether a fully written table exists with this partition layout."""
        partitions = files.list_partition_values(self.spark, self.path, self.partition)
        return bool(partitions) and files.is_complete(self.spark, self.path)

    def create(self, rows: DataFrame) -> None:
        """Create or overwrite the whole table."""
        write_partitioned(rows, self.path, self.partition)

    def read(self) -> DataFrame:
        df = self.spark.read.parquet(files.literal(self.path))
        return df.withColumn(self.partition, col(self.partition).cast("string"))

    def merge(
        self,
        changes: DataFrame,
        enrich_inserts: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> Partitions:
        """Upsert ``changes``, which must have one row per non-null key, and return the rewritten partitions.

        Updated rows keep the columns missing from ``changes``. ``enrich_inserts`` can add them to new rows, if any.
        """
        self._finish_last_merge()
        target = self.read()
        with temporary_folder(self.spark) as folder:
            joined, new_key_count = self._paired(changes, target, folder)
            upserts = self._updated(
                joined.where(self.version > col("_old_version")), target
            )
            if new_key_count:
                inserts = align_to_schema(
                    target, enrich_inserts(joined.where("_old IS NULL"))
                )
                upserts = upserts.unionByName(
                    inserts.withColumn("_partitions", array(self.partition))
                )
            return self._rewrite(target, upserts, folder)

    def amend(self, updates: DataFrame) -> Partitions:
        """Update the given columns of rows with matching keys, regardless of version. Unmatched keys are ignored."""
        self._finish_last_merge()
        target = self.read()
        with temporary_folder(self.spark) as folder:
            updates = materialize(updates, folder)
            affected_partitions = (
                target.join(updates, self.key, "left_semi")
                .select(self.partition)
                .distinct()
                .collect()
            )
            if not affected_partitions:
                return []
            existing = target.where(
                null_safe_isin(
                    self.partition, [partition for (partition,) in affected_partitions]
                )
            )
            partition_markers = literal_rows(
                self.spark, affected_partitions, {"home": "string"}
            ).toDF(self.partition)
            return self._stage_and_publish(
                self._amended(existing, updates),
                partition_markers.withColumn("_replaced", lit(True)),
            )

    @property
    def _stage(self) -> str:
        return f"{self.path}/_merge/staged"

    @property
    def _published(self) -> str:
        return f"{self._stage}/_PUBLISHED"

    def _finish_last_merge(self) -> None:
        if files.is_complete(self.spark, self._stage) and not files.exists(
            self.spark, self._published
        ):
            self._publish(self.spark.read.parquet(files.literal(self._stage)))

    def _with_old(self, changes: DataFrame, target: DataFrame) -> DataFrame:
        """Left join each change to its existing row, adding ``_old`` and ``_old_version``."""
        existing = target.join(changes, self.key, "left_semi")
        old_versions = existing.select(
            self.key, struct("*").alias("_old"), self.version.alias("_old_version")
        )
        return changes.join(old_versions, self.key, "left")

    def _paired(
        self, changes: DataFrame, target: DataFrame, folder: str
    ) -> tuple[DataFrame, int]:
        """Return the result of ``_with_old`` and the number of new keys.

        Rows rarely change partition, so the partitions in ``changes`` are scanned first and the rest only for unmatched keys.
        """
        unmatched_count_sql = "count_if(_old IS NULL)"
        changes, change_metrics = materialize_with_metrics(
            changes, folder, partitions=f"collect_set(array({self.partition}))"
        )
        in_change_partitions = null_safe_isin(
            self.partition, [partition for (partition,) in change_metrics.partitions]
        )
        first_pass, join_metrics = materialize_with_metrics(
            self._with_old(changes, target.where(in_change_partitions)),
            folder,
            missed=unmatched_count_sql,
        )
        if not join_metrics.missed:
            return first_pass, 0
        unmatched = first_pass.where("_old IS NULL").drop("_old", "_old_version")
        fallback_partitions = (
            target.where(~in_change_partitions)
            .join(unmatched, self.key, "left_semi")
            .select(self.partition)
            .distinct()
        )
        fallback_rows = target.where(
            null_safe_isin(
                self.partition,
                [partition for (partition,) in fallback_partitions.collect()],
            )
        )
        second_pass, join_metrics = materialize_with_metrics(
            self._with_old(unmatched, fallback_rows), folder, missed=unmatched_count_sql
        )
        return (
            first_pass.where("_old IS NOT NULL").unionByName(second_pass),
            join_metrics.missed,
        )

    def _updated(self, matched: DataFrame, target: DataFrame) -> DataFrame:
        """Apply changes to matched rows, recording each row's new and old partition in ``_partitions``."""
        column_exprs = {
            name: quoted(name) if name in matched.columns else f"_old.{quoted(name)}"
            for name in target.columns
        }
        columns = [
            expr(column_exprs[field.name]).cast(field.dataType).alias(field.name)
            for field in target.schema
        ]
        return matched.select(
            *columns,
            array(column_exprs[self.partition], f"_old.{self.partition}").alias(
                "_partitions"
            ),
        )

    def _amended(self, target: DataFrame, updates: DataFrame) -> DataFrame:
        """Return all target rows, taking column values from ``updates`` where the key matches."""

        def resolve_column(field: StructField) -> Column:
            old_value = col(quoted(field.name))
            if field.name == self.key or field.name not in updates.columns:
                return old_value
            new_value = col("_new")[field.name].cast(field.dataType)
            return (
                when(isnull("_new"), old_value).otherwise(new_value).alias(field.name)
            )

        changes = updates.select(
            self.key, struct(*map(quoted, updates.drop(self.key).columns)).alias("_new")
        )
        return target.join(changes, self.key, "left").select(
            *map(resolve_column, target.schema)
        )

    def _rewrite(
        self, target: DataFrame, upserts: DataFrame, folder: str
    ) -> Partitions:
        """Stage and publish the affected partitions. Replaced rows are staged too, to detect emptied partitions."""
        upserts, metrics = materialize_with_metrics(
            upserts, folder, moves="collect_set(_partitions)"
        )
        affected_partitions = list(
            {
                partition
                for row_partitions in metrics.moves
                for partition in row_partitions
            }
        )
        if affected_partitions:
            existing = target.where(null_safe_isin(self.partition, affected_partitions))
            flagged = existing.join(
                upserts.select(self.key, lit(True).alias("_replaced")), self.key, "left"
            )
            self._stage_and_publish(upserts.drop("_partitions"), flagged)
        return affected_partitions

    def _stage_and_publish(self, rows: DataFrame, flagged: DataFrame) -> Partitions:
        staged = rows.unionByName(flagged, allowMissingColumns=True)
        files.overwrite_writer(staged).parquet(self._stage)
        return self._publish(
            self.spark.read.schema(staged.schema).parquet(files.literal(self._stage))
        )

    def _publish(self, staged: DataFrame) -> Partitions:
        is_current = col("_replaced").isNull()
        partition_has_rows = dict(
            staged.groupBy(self.partition).agg(F.max(is_current)).collect()
        )
        empty_partitions = [
            partition
            for partition in partition_has_rows
            if not partition_has_rows[partition]
        ]
        replace_partitions(
            staged.where(is_current).drop("_replaced"),
            self.path,
            self.partition,
            empty_partitions,
        )
        self.after_rewrite(list(partition_has_rows))
        files.touch(self.spark, self._published)
        return list(partition_has_rows)
