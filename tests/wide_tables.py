"""Synthetic export tables with wide rows, used to distinguish full-row shuffles from hash-only shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake.schemas import EXPORT_SCHEMAS, LINE_NO

ROWS, WIDTH = 10_000, 1000
WIDE_BYTES = ROWS * WIDTH


def make_wide_table(
    spark: SparkSession, table: str, wide_column: str | None = None, rows: int = ROWS
) -> DataFrame:
    """Build rows filled with their index, plus a duplicate of the first. Pad ``wide_column`` to ``WIDTH`` bytes."""
    index_expr = f"id % {rows}"
    column_exprs = [
        (
            f"lpad(string({index_expr}), {WIDTH}, '0') AS {name}"
            if name == wide_column
            else f"cast({index_expr} AS {data_type}) AS {name}"
        )
        for name, data_type in EXPORT_SCHEMAS[table].items()
    ]
    return spark.range(rows + 1, numPartitions=2).selectExpr(
        f"id AS {LINE_NO}", *column_exprs
    )
