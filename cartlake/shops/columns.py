"""Column name normalization and type inference for files without a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cartlake.functions import csv_sql
from cartlake.operators.sizing import repartition_if_small
from cartlake.shops.archive import (
    RECORD_COUNT,
    explode_records,
    parse_table_files,
    field_value_sql,
)
from cartlake.sources.tables import Export


def normalize_headers(archive_df: DataFrame) -> DataFrame:
    """Return each header field with its normalized name, flagging name collisions within a file."""
    headers_df = parse_table_files(archive_df).select("file_id", "header", "names")
    return headers_df.selectExpr(
        "*", "posexplode_outer(names) AS (position, normalized_name)"
    ).selectExpr(
        "file_id",
        "position + 1 AS column_no",
        "header[position] AS original_name",
        "normalized_name",
        "size(names) - size(array_remove(names, normalized_name)) > 1 AS collides",
    )


def infer_column_types(archive_df: DataFrame) -> DataFrame:
    """Infer each column's type from all of its values and count its missing values.

    A file's cells are partially aggregated in the task that parses it, so only one row per column is shuffled.
    """
    files_df = parse_table_files(repartition_if_small(archive_df, "file_id"))
    records_df = explode_records(
        files_df, "file_id", "header", f"{RECORD_COUNT} AS record_count"
    )
    cells_df = records_df.selectExpr(
        "*", "posexplode_outer(fields) AS (position, field)"
    ).selectExpr(
        "file_id",
        "position + 1 AS column_no",
        "header[position] AS column_name",
        "record_count",
        f"IF(record_no > 0, {field_value_sql('field')}, NULL) AS value",
    )
    column_stats_df = cells_df.groupBy(
        "file_id", "column_no", "column_name", "record_count"
    ).agg(
        expr(
            f"IF(record_count = 0, 'string', {csv_sql.inferred_type('value')}) AS inferred_type"
        ),
        expr("record_count - count(value) AS missing_count"),
    )
    return column_stats_df.drop("record_count")


def column_name_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver column name of every archived header field, with collisions flagged."""
    return normalize_headers(Export(spark, data_dir).shop_files())


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each archived column is ``bigint``, ``double``, ``boolean`` or ``string``."""
    return infer_column_types(Export(spark, data_dir).shop_files())
