"""Ingest inputs as Parquet with lineage columns. Bronze applies no business rules, so any run can be replayed."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from cartlake.functions.times import format_run_timestamp
from cartlake.plans.settings import LoadSettings
from cartlake.schemas import EXPORT_SCHEMAS, INGESTION_TS, SOURCE_FILE
from cartlake.scratch import temporary_folder
from cartlake.session import map_concurrently, run_concurrently
from cartlake.sources import csv_files, files, holiday_feed
from cartlake.sources.lake import (
    BRONZE,
    QUARANTINE,
    Lake,
    MissingTableError,
    WriteResult,
)
from cartlake.sources.partitioned import partition_path, replace_partitions
from cartlake.sources.tables import HOLIDAYS, Export

log = logging.getLogger(__name__)


class UnusableFeedError(ValueError):
    """Raised when the holiday feed returns no usable response."""


def with_lineage(df: DataFrame, source_file: str, run_time: datetime) -> DataFrame:
    """Add the source file and ingestion timestamp columns."""
    return df.withColumns(
        {
            SOURCE_FILE: lit(source_file),
            INGESTION_TS: lit(format_run_timestamp(run_time)),
        }
    )


def ingest_table(
    lake: Lake, table: str, df: DataFrame, source_file: str, run_time: datetime
) -> WriteResult:
    """Write a timestamped snapshot of a table, with lineage columns."""
    return lake.add_snapshot(
        table, format_run_timestamp(run_time), with_lineage(df, source_file, run_time)
    )


def ingest_csv_folder(
    lake: Lake, folder: str, run_time: datetime, settings: LoadSettings = LoadSettings()
) -> list[WriteResult]:
    """Write a snapshot of every CSV table in a folder, all with the same run timestamp."""

    def ingest_entry(entry: files.Entry) -> list[WriteResult]:
        stem = entry.name.removesuffix(csv_files.SUFFIX)
        table = settings.table_names.get(stem, stem)
        with temporary_folder(lake.spark) as scratch_folder:
            records = csv_files.read_csv_records(
                lake.spark, entry.path, settings.schemas.get(table), scratch_folder
            )
            if settings.quarantine_misfits:
                return _ingest_with_quarantine(
                    lake, table, records, entry.name, run_time
                )
            return [ingest_table(lake, table, records.typed(), entry.name, run_time)]

    return list(
        chain(
            *map_concurrently(
                lake.spark, ingest_entry, csv_files.find_csv_tables(lake.spark, folder)
            )
        )
    )


def _ingest_with_quarantine(
    lake: Lake,
    table: str,
    records: csv_files.CsvRecords,
    source_file: str,
    run_time: datetime,
) -> list[WriteResult]:
    """Snapshot valid records to Bronze and malformed records to quarantine. Fully valid files are read only once."""
    observation = Observation()
    valid_df = records.text.observe(
        observation, count_if(records.is_misfit()).alias("misfits")
    ).where(~records.is_misfit())
    bronze_write = ingest_table(
        lake, table, replace(records, text=valid_df).typed(), source_file, run_time
    )
    malformed_df = with_lineage(
        records.misfits().where(lit(observation.get["misfits"] > 0)),
        source_file,
        run_time,
    )
    quarantine_write = lake.add_snapshot(
        table, format_run_timestamp(run_time), malformed_df, QUARANTINE
    )
    if quarantine_write.row_count:
        log.warning(
            "%d records of %s don't fit their types; see %s",
            quarantine_write.row_count,
            source_file,
            quarantine_write.path,
        )
    return [bronze_write, quarantine_write]


def ingest_export(lake: Lake, export: Export, run_time: datetime) -> list[WriteResult]:
    """Write a snapshot of every table in a Parquet export."""
    return map_concurrently(
        lake.spark,
        lambda table: ingest_table(
            lake, table, export.stored(table), export.file_name(table), run_time
        ),
        EXPORT_SCHEMAS,
    )


def ingest_holidays(lake: Lake, responses_df: DataFrame) -> list[WriteResult]:
    """Overwrite each year partition that has a usable response, even an empty one, and return one result per year.

    Failed responses leave stored years unchanged and go to the quarantine table ``holiday_responses`` with a reason.
    """
    path = lake.feed_path(HOLIDAYS)

    def quarantine_failures() -> None:
        quarantine_write = lake.replace(
            QUARANTINE,
            "holiday_responses",
            holiday_feed.get_failed_responses(responses_df),
        )
        if quarantine_write.row_count:
            log.warning(
                "%d holiday responses are unusable; see %s",
                quarantine_write.row_count,
                quarantine_write.path,
            )

    def replace_year_partitions() -> list[WriteResult]:
        latest_df = holiday_feed.get_latest_response_per_year(responses_df)
        year_counts = sorted(
            latest_df.selectExpr("feed_year", "size(records)").collect()
        )
        empty_years = [year for year, count in year_counts if count == 0]
        replace_partitions(
            holiday_feed.explode_feed_records(latest_df), path, "feed_year", empty_years
        )
        return [
            WriteResult(
                BRONZE, HOLIDAYS, partition_path(path, "feed_year", year), count
            )
            for year, count in year_counts
        ]

    return run_concurrently(lake.spark, replace_year_partitions, quarantine_failures)[0]


def ingest_inputs(
    lake: Lake,
    folder: str,
    responses_df: DataFrame | None,
    run_time: datetime,
    settings: LoadSettings = LoadSettings(),
) -> list[WriteResult]:
    """Run the Bronze stage: ingest a folder's CSV tables and, if provided, the holiday feed responses."""
    csv_writes, holiday_writes = run_concurrently(
        lake.spark,
        lambda: ingest_csv_folder(lake, folder, run_time, settings),
        lambda: [] if responses_df is None else ingest_holidays(lake, responses_df),
    )
    return csv_writes + holiday_writes


def require_feed(writes: Iterable[WriteResult]) -> None:
    """Raise ``UnusableFeedError`` if the Bronze stage ingested no fresh holiday feed response."""
    if not any(write.table_name == HOLIDAYS for write in writes):
        raise UnusableFeedError("The holiday feed gave no usable response")


def read_latest_holidays(lake: Lake) -> DataFrame:
    """Read the holiday records for the latest stored year."""
    year_paths = lake.feed_years(HOLIDAYS)
    if not year_paths:
        raise MissingTableError(f"No year of the holiday feed is stored in {lake.root}")
    return lake.spark.read.parquet(files.literal(year_paths[max(year_paths)]))


def read_all_holidays(lake: Lake) -> DataFrame:
    """Read the holiday records for all stored years, or return an empty DataFrame if there are none."""
    return (
        lake.read_feed(HOLIDAYS)
        if lake.feed_years(HOLIDAYS)
        else holiday_feed.empty_feed_records(lake.spark)
    )


def bronze_holiday_ingest(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest an export's saved holiday responses and return the feed's standard fields for all stored years."""
    lake = Lake(spark, lake_root)
    ingest_holidays(lake, Export(spark, data_dir).holiday_responses())
    return read_all_holidays(lake).drop(holiday_feed.OTHER_FIELDS)
