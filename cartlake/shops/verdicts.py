"""Apply the quality gate to all archived exports in one pass instead of one job per export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from cartlake.functions import csv_sql
from cartlake.functions.text import text_sql, trim_whitespace_sql
from cartlake.quality import gate
from cartlake.quality.gate import MARKETPLACE_RULES, Check
from cartlake.shops.archive import (
    explode_records,
    padded_values_sql,
    column_index_sql,
    parse_table_files,
)
from cartlake.sources.tables import Export

EXPORT_KEYS = ("folder", "landed_at")

# Check type -> (verdict, failure condition on the table's metrics, observed value).
_VERDICTS = {
    gate.TABLE_EXISTS: ("missing_table", "{table} IS NULL", "NULL"),
    gate.MIN_ROWS: ("empty_table", "{table}.records = 0", "NULL"),
    gate.COLUMN_EXISTS: ("missing_column", "{table}.position < 0", "NULL"),
    gate.UNIQUE_KEY: ("repeated_key", "{table}.surplus > 0", "{table}.surplus"),
    gate.NON_NEGATIVE: ("negative_value", "{table}.negatives > 0", "{table}.negatives"),
}


def _compute_file_metrics(archive_df: DataFrame) -> DataFrame:
    """For each file of a required table, count the distinct records and the violations in its one checked column.

    Each file is a single row and fits in one task, so one repartition by ``file_id`` serves all three aggregations.
    """
    checked_columns = [*MARKETPLACE_RULES.unique_keys, *MARKETPLACE_RULES.non_negative]
    column_name_expr = (
        "CASE table_name "
        + " ".join(f"WHEN '{table}' THEN '{name}'" for table, name in checked_columns)
        + " END"
    )
    required_df = archive_df.where(
        col("file_name").isin(
            [f"{table}.csv" for table in MARKETPLACE_RULES.required_tables]
        )
    )
    files_df = parse_table_files(required_df.repartition("file_id"))

    file_columns = (*EXPORT_KEYS, "table_name", "file_id")
    records_df = explode_records(
        files_df,
        *file_columns,
        f"{column_index_sql(column_name_expr)} AS position",
        "size(header) AS width",
    )
    padded_expr = padded_values_sql("width")
    deduplicated_df = records_df.selectExpr(
        *file_columns, "position", f"IF(record_no > 0, {padded_expr}, NULL) AS record"
    ).distinct()
    value_expr = expr(f"{trim_whitespace_sql('get(record, position)')} AS value")
    value_counts_df = deduplicated_df.groupBy(
        *file_columns, "position", value_expr
    ).agg(count("record").alias("records"))
    return value_counts_df.groupBy(*file_columns, "position").agg(
        F.sum("records").alias("records"),
        expr("sum(greatest(records - 1, 0)) AS surplus"),
        expr(
            f"sum(records) FILTER (WHERE {csv_sql.parse_number_sql('value')} < 0) AS negatives"
        ),
    )


def _verdict_struct_sql(
    verdict: str, table: str | None = None, observed: str = "NULL"
) -> str:
    return f"struct('{verdict}' AS verdict, {text_sql(table)} AS table_name, bigint({observed}) AS observed)"


def _failure_case_sql(check: Check) -> str:
    verdict, condition, observed = (
        template.format(table=check.table_name)
        for template in _VERDICTS[check.check_name]
    )
    return f"WHEN {condition} THEN {_verdict_struct_sql(verdict, check.table_name, observed)}"


def validate_exports(archive_df: DataFrame) -> DataFrame:
    """Return each export's first failed check in gate order, or ``passed``. For duplicate file names, use the latest file."""
    metrics_expr = "struct(file_id, position, records, surplus, negatives)"
    table_metrics = [
        expr(f"max({metrics_expr}) FILTER (WHERE table_name = '{table}') AS {table}")
        for table in MARKETPLACE_RULES.required_tables
    ]
    all_exports_df = _compute_file_metrics(archive_df).unionByName(
        archive_df.select(*EXPORT_KEYS), allowMissingColumns=True
    )
    verdict_expr = f"CASE {' '.join(map(_failure_case_sql, MARKETPLACE_RULES.checks()))} ELSE {_verdict_struct_sql('passed')} END"
    return (
        all_exports_df.groupBy(*EXPORT_KEYS)
        .agg(*table_metrics)
        .selectExpr(*EXPORT_KEYS, f"inline(array({verdict_expr}))")
    )


def export_gate_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archived export would pass the quality gate, with the reason for any failure."""
    return validate_exports(Export(spark, data_dir).shop_files())
