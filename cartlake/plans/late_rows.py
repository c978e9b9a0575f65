"""Load batches of late-arriving items, payments and reviews into Silver and Gold.

A batch that passes the quality gate is deduplicated against the lake's existing raw rows and staged in Bronze::

    bronze/batches/load=<timestamp>/batch=<n>/raw/<table>/       retained to deduplicate later batches by raw value
                                              cleaned/<table>/   staged files to be moved into the Silver table

Every step after staging is idempotent, so an interrupted batch is completed by the next one. A full load
overwrites Silver and supersedes the batches of the previous load.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from cartlake.functions.text import quoted
from cartlake.operators.cleaning import nan_as_null, standardize
from cartlake.operators.dedup import drop_repeats, split_for_dedup
from cartlake.operators.frames import (
    normalize_names,
    align_to_schema,
    union_all,
    drop_null_keys,
)
from cartlake.operators.sifting import KeyBloomFilter, row_hash
from cartlake.operators.sizing import is_broadcastable
from cartlake.plans import gold
from cartlake.plans.incremental import CurrentFact, prepare_for_batches
from cartlake.plans.settings import LoadSettings
from cartlake.quality import gate
from cartlake.schemas import INGESTION_TS, LINE_NO, SOURCE_FILE
from cartlake.scratch import temporary_folder
from cartlake.session import map_concurrently
from cartlake.sources import files
from cartlake.sources.lake import BRONZE, SILVER, Lake, WriteResult, write_table
from cartlake.sources.tables import SilverTables

_ACCEPTED, _APPLIED = "_ACCEPTED", "_APPLIED"


class LateRowLoader:
    """Loads late-arriving rows. Requires all three child tables in Silver and a fact table partitioned by month."""

    def __init__(self, lake: Lake, settings: LoadSettings = LoadSettings()):
        self.lake = lake
        self.spark = lake.spark
        self.settings = settings
        self.folder = lake.path(
            BRONZE, f"batches/load={max(lake.snapshots('orders'), default='none')}"
        )

    def add(self, batch: Mapping[str, DataFrame]) -> list[WriteResult]:
        """Append raw rows by table and report the new row counts. A quality gate failure raises before any write."""
        if not batch or not set(batch) <= set(gold.ROLLUPS):
            raise ValueError(
                f"A batch holds one or more of {', '.join(gold.ROLLUPS)}, not {list(batch)}"
            )
        raw_dfs = {
            table: nan_as_null(normalize_names(df)) for table, df in batch.items()
        }
        cleaned_dfs = {
            table: standardize(df, self.settings.times_of(table))
            for table, df in raw_dfs.items()
        }
        gate.enforce_on_batch(self.spark, cleaned_dfs, self.settings.rules)

        existing_paths = [
            entry.path for entry in files.list_entries(self.spark, self.folder)
        ]
        accepted_paths = [
            path
            for path in existing_paths
            if files.exists(self.spark, f"{path}/{_ACCEPTED}")
        ]
        batch_path = f"{self.folder}/batch={len(existing_paths) + 1}"
        writes = map_concurrently(
            self.spark,
            lambda table: self._record(
                table, raw_dfs[table], batch_path, accepted_paths
            ),
            raw_dfs,
        )
        if any(write.row_count for write in writes):
            files.touch(self.spark, f"{batch_path}/{_ACCEPTED}")
            accepted_paths.append(batch_path)
        for path in accepted_paths:
            if not files.exists(self.spark, f"{path}/{_APPLIED}"):
                self._apply(path)
        return writes

    def _read(self, *paths: str) -> DataFrame:
        return self.spark.read.parquet(*map(files.literal, paths))

    def _record(
        self,
        table: str,
        batch_df: DataFrame,
        batch_path: str,
        accepted_paths: list[str],
    ) -> WriteResult:
        """Stage a table's new raw rows, along with a cleaned copy aligned to the Silver table's schema."""
        snapshot_dfs = (
            [self.lake.latest_snapshot(table)] if self.lake.snapshots(table) else []
        )
        raw_paths = [
            f"{path}/raw/{table}"
            for path in accepted_paths
            if files.exists(self.spark, f"{path}/raw/{table}")
        ]
        with temporary_folder(self.spark) as scratch_folder:
            new_df = _deduplicate(batch_df, scratch_folder)
            for stored_df in snapshot_dfs + (
                [self._read(*raw_paths)] if raw_paths else []
            ):
                new_df = _exclude_stored_rows(
                    new_df,
                    nan_as_null(normalize_names(stored_df)),
                    batch_df,
                    scratch_folder,
                )
            raw_write = write_table(new_df, BRONZE, table, f"{batch_path}/raw/{table}")
        cleaned_df = standardize(
            self._read(raw_write.path), self.settings.times_of(table)
        )
        files.overwrite_writer(
            align_to_schema(self.lake.read(SILVER, table), cleaned_df)
        ).parquet(f"{batch_path}/cleaned/{table}")
        return raw_write

    def _apply(self, batch_path: str) -> None:
        tables = [
            entry.name for entry in files.list_entries(self.spark, f"{batch_path}/raw")
        ]
        for table in tables:
            for entry in files.list_entries(
                self.spark, f"{batch_path}/cleaned/{table}"
            ):
                files.move(
                    self.spark,
                    entry.path,
                    f"{self.lake.path(SILVER, table)}/{entry.name}",
                )
        affected_df = union_all(
            self._read(f"{batch_path}/raw/{table}").select("order_id")
            for table in tables
        )
        order_ids = drop_null_keys(standardize(affected_df), "order_id").distinct()
        CurrentFact(self.lake, SilverTables(self.lake)).recount(tables, order_ids)
        files.touch(self.spark, f"{batch_path}/{_APPLIED}")


def add_late_rows(
    lake: Lake, batch: Mapping[str, DataFrame], settings: LoadSettings = LoadSettings()
) -> list[WriteResult]:
    """Run ``LateRowLoader.add`` on a refreshed lake. If Silver fails the quality gate, nothing is changed."""
    prepare_for_batches(lake, settings.rules)
    return LateRowLoader(lake, settings).add(batch)


def _deduplicate(df: DataFrame, scratch_folder: str) -> DataFrame:
    """Remove duplicate rows. For a large batch, only the duplicate candidates go through ``drop_repeats``."""
    if is_broadcastable(df):
        return drop_repeats(df)
    unique_df, candidate_dfs = split_for_dedup(df, scratch_folder)
    return union_all([unique_df, *map(drop_repeats, candidate_dfs)])


def _exclude_stored_rows(
    new_df: DataFrame, stored_df: DataFrame, batch_df: DataFrame, scratch_folder: str
) -> DataFrame:
    """Anti-join ``new_df`` to ``stored_df`` on raw values, shuffling only stored rows that may match the batch's hashes."""
    compare_columns = sorted(
        set(new_df.columns)
        & set(stored_df.columns) - {LINE_NO, SOURCE_FILE, INGESTION_TS}
    )
    join_key = struct(*map(quoted, compare_columns)).alias("_values")
    if not is_broadcastable(stored_df):
        # Equal values are only guaranteed equal hashes when their data types match.
        hash_columns = [
            name
            for name, dtype in batch_df.dtypes
            if name in compare_columns and (name, dtype) in stored_df.dtypes
        ]
        hash_key = row_hash(batch_df, hash_columns)
        _, stored_df = KeyBloomFilter(batch_df, hash_key, scratch_folder).split(
            stored_df, hash_key
        )
    return (
        new_df.select("*", join_key)
        .join(stored_df.select(join_key).distinct(), "_values", "left_anti")
        .drop("_values")
    )
