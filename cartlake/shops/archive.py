"""Parse archived files into headers and records.

The archive has one row per file: ``file_id``, ``folder``, ``landed_at``, ``file_name`` and the full
``content``. Parsing requires no shuffle. The ``*_sql`` helpers return Spark SQL expressions over
the output columns of ``parse_table_files`` and ``explode_records``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartlake.functions import csv_sql
from cartlake.functions.text import normalize_name_sql

RECORD_COUNT = "bigint(size(records) - 1)"


def parse_table_files(archive_df: DataFrame) -> DataFrame:
    """Parse the well-formed CSV files, ignoring those in subfolders.

    Adds ``table_name``, ``header``, the normalized column ``names`` and the raw text of the
    ``records``, header first. Columns that a job doesn't select are pruned and never computed.
    """
    header_line = csv_sql.first_record_sql("content")
    is_well_formed = csv_sql.is_well_formed_sql(
        "content", csv_sql.field_count_sql(header_line)
    )
    valid_df = archive_df.where(
        f"endswith(file_name, '.csv') AND NOT contains(file_name, '/') AND {is_well_formed}"
    )
    parsed_df = valid_df.selectExpr(
        "*",
        "left(file_name, length(file_name) - 4) AS table_name",
        f"{header_line} AS header_line",
        f"{csv_sql.records('content')} AS records",
    )
    with_header_df = parsed_df.selectExpr(
        "*", f"{csv_sql.fields('header_line')} AS header"
    )
    return with_header_df.selectExpr(
        "*", f"transform(header, field -> {normalize_name_sql('field')}) AS names"
    )


def column_index_sql(name_expr: str) -> str:
    """Return SQL for the zero-based index of a file's first column with the given normalized name, or -1 if absent."""
    return f"int(array_position(names, {name_expr}) - 1)"


def explode_records(files_df: DataFrame, *file_exprs: str) -> DataFrame:
    """Explode files into one row per record, with the ``file_exprs`` columns, ``record_no`` and raw ``fields``.

    The header is record 0.
    """
    projected_df = files_df.selectExpr(*file_exprs, "records")
    file_columns = projected_df.columns[:-1]
    exploded_df = projected_df.selectExpr(
        *file_columns, "posexplode_outer(records) AS (record_no, record)"
    )
    return exploded_df.selectExpr(
        *file_columns,
        "bigint(record_no)",
        f"{csv_sql.raw_fields_sql('record')} AS fields",
    )


def field_value_sql(field: str) -> str:
    """Return SQL that unquotes a field, yielding null if it is absent or a missing-value marker."""
    return csv_sql.null_if_missing_sql(csv_sql.unquote_sql(field))


def padded_values_sql(width: str) -> str:
    """Return SQL for a record's values, null-padded to the header's ``width``. Used as the deduplication key."""
    return f"transform(fields, field -> {field_value_sql('field')}) || array_repeat(string(NULL), {width} - size(fields))"
