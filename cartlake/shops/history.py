"""Snapshot selection and schema drift detection, treating each shop file as a full snapshot of its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cartlake.functions.times import format_run_timestamp_column
from cartlake.operators.running import Slicing, running_totals
from cartlake.operators.sizing import hot_keys
from cartlake.shops.archive import RECORD_COUNT, parse_table_files
from cartlake.sources.tables import Export

SNAPSHOT_PARTITION_KEYS = ("folder", "table_name")
SNAPSHOT_SORT_KEYS = ("landed_at", "file_id")


def get_latest_snapshots(archive_df: DataFrame) -> DataFrame:
    """Return the latest snapshot per shop and table. Header-only files count as snapshots too."""
    snapshot_expr = f"struct({', '.join(SNAPSHOT_SORT_KEYS)}, size(header) AS column_count, {RECORD_COUNT} AS record_count)"
    snapshots_df = parse_table_files(archive_df).selectExpr(
        *SNAPSHOT_PARTITION_KEYS, f"{snapshot_expr} AS snapshot"
    )
    latest_df = snapshots_df.groupBy(*SNAPSHOT_PARTITION_KEYS).agg(
        count("*").alias("snapshot_count"), F.max("snapshot").alias("newest")
    )
    return latest_df.select(
        *SNAPSHOT_PARTITION_KEYS,
        "snapshot_count",
        "newest.file_id",
        format_run_timestamp_column("newest.landed_at").alias("ingestion_ts"),
        "newest.column_count",
        "newest.record_count",
    )


def detect_schema_changes(archive_df: DataFrame) -> DataFrame:
    """Return the normalized column names added or removed between consecutive snapshots.

    Uses a self-join on the snapshot number, because ``lag`` would send a high-volume shop to a single task.
    """
    schemas_df = parse_table_files(archive_df).select(
        *SNAPSHOT_PARTITION_KEYS, *SNAPSHOT_SORT_KEYS, "names"
    )
    slicing = Slicing.RANGES if hot_keys(archive_df, "folder") else Slicing.NONE
    numbered_df = running_totals(
        schemas_df,
        SNAPSHOT_SORT_KEYS,
        {"number": "1"},
        SNAPSHOT_PARTITION_KEYS,
        slicing,
    )
    previous_df = numbered_df.selectExpr(
        *SNAPSHOT_PARTITION_KEYS,
        "number + 1 AS number",
        "file_id AS previous_file_id",
        "names AS previous_names",
    )

    def diff_sql(left: str, right: str, change_type: str) -> str:
        return f"transform(array_except({left}, {right}), name -> (name AS column_name, '{change_type}' AS change_type))"

    changes_expr = f"{diff_sql('names', 'previous_names', 'added')} || {diff_sql('previous_names', 'names', 'removed')}"
    pairs_df = numbered_df.join(previous_df, [*SNAPSHOT_PARTITION_KEYS, "number"])
    return pairs_df.selectExpr(
        *SNAPSHOT_PARTITION_KEYS,
        "file_id",
        "previous_file_id",
        f"inline({changes_expr})",
    )


def latest_snapshot_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the archived file that holds each table's current state. Older snapshots are never merged in."""
    return get_latest_snapshots(Export(spark, data_dir).shop_files())


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns added or removed between consecutive snapshots of a shop's table."""
    return detect_schema_changes(Export(spark, data_dir).shop_files())
