"""Run one type of data quality check at a time on the Silver tables derived from an export. Nothing is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake.quality import gate
from cartlake.sources.tables import open_tables


def _run_gate_check(spark: SparkSession, data_dir: str, check_name: str) -> DataFrame:
    checks = [
        check
        for check in gate.MARKETPLACE_RULES.checks()
        if check.check_name == check_name
    ]
    tables = open_tables(spark, data_dir)
    cleaned_tables = {
        name: tables.cleaned(name)
        for name in {check.table_name for check in checks}
        if tables.has(name)
    }
    return gate.run_checks(spark, cleaned_tables, checks).drop("check_no")


def table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each required table exists."""
    return _run_gate_check(spark, data_dir, gate.TABLE_EXISTS)


def row_count_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each required table is non-empty."""
    return _run_gate_check(spark, data_dir, gate.MIN_ROWS)


def column_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each column referenced by the quality rules exists."""
    return _run_gate_check(spark, data_dir, gate.COLUMN_EXISTS)


def unique_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates (rows beyond the first per key) in orders, customers and products."""
    return _run_gate_check(spark, data_dir, gate.UNIQUE_KEY)


def payment_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments with a negative amount."""
    return _run_gate_check(spark, data_dir, gate.NON_NEGATIVE)
