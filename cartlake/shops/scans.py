"""Read one table across all shops, resolving columns by name in each file."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartlake.functions.csv_sql import parse_integer_sql
from cartlake.functions.text import text_sql
from cartlake.operators.cleaning import trim_text
from cartlake.operators.frames import replace_columns
from cartlake.operators.sizing import repartition_if_small
from cartlake.schemas import EXPORT_SCHEMAS
from cartlake.shops.archive import (
    explode_records,
    column_index_sql,
    parse_table_files,
    field_value_sql,
)
from cartlake.sources.lake import QUARANTINE, Lake
from cartlake.sources.tables import Export

log = logging.getLogger(__name__)

REVIEW_COLUMNS = (
    "review_id",
    "order_id",
    "review_score",
    "review_comment_message",
    "review_creation_date",
)

_HAS_PRODUCT_ID = "array_contains(names, 'product_id')"


def get_table_files(archive_df: DataFrame, table: str) -> DataFrame:
    """Return the parsed, well-formed files of one table."""
    return parse_table_files(
        repartition_if_small(
            archive_df.where(col("file_name") == f"{table}.csv"), "file_id"
        )
    )


def read_columns(
    files_df: DataFrame, columns: Sequence[str], **file_exprs: str
) -> DataFrame:
    """Read ``columns`` from every record as untrimmed strings (null if missing), followed by the ``file_exprs`` columns."""
    position_exprs = [
        f"{column_index_sql(text_sql(name))} AS {name}" for name in columns
    ]
    extra_exprs = [f"{expr} AS {name}" for name, expr in file_exprs.items()]
    records_df = explode_records(
        files_df, "file_id", *position_exprs, *extra_exprs
    ).where("record_no > 0")
    fields_df = replace_columns(
        records_df, {name: f"get(fields, {name})" for name in columns}
    )
    return fields_df.selectExpr(
        "file_id",
        "record_no",
        *[f"{field_value_sql(name)} AS {name}" for name in columns],
        *file_exprs,
    )


def read_reviews(archive_df: DataFrame) -> DataFrame:
    """Read all review records, preserving whitespace and line breaks. Non-integer scores become null."""
    reviews_df = read_columns(get_table_files(archive_df, "reviews"), REVIEW_COLUMNS)
    return replace_columns(
        reviews_df, {"review_score": parse_integer_sql("review_score")}
    )


def read_products(archive_df: DataFrame) -> DataFrame:
    """Read trimmed product records from files with ``product_id``, adding the count of expected columns found per file."""
    column_types = EXPORT_SCHEMAS["products"]
    found_count_expr = (
        f"size(array_intersect(names, array({', '.join(map(text_sql, column_types))})))"
    )
    products_df = trim_text(
        read_columns(
            get_table_files(archive_df, "products").where(_HAS_PRODUCT_ID),
            list(column_types),
            columns_found=found_count_expr,
        )
    )
    return replace_columns(
        products_df,
        {
            name: parse_integer_sql(name)
            for name, dtype in column_types.items()
            if dtype == "bigint"
        },
    )


def find_product_files_without_id(archive_df: DataFrame) -> DataFrame:
    """Return the product files that ``read_products`` skips because they have no ``product_id`` column."""
    return (
        get_table_files(archive_df, "products")
        .where(f"NOT {_HAS_PRODUCT_ID}")
        .select("file_id", "folder", "landed_at", "header")
    )


def csv_review_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every shop's ``reviews.csv``, regardless of column order or header formatting."""
    return read_reviews(Export(spark, data_dir).shop_files())


def product_schema_union(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Union every shop's ``products.csv``. Files without IDs are listed in the ``product_files`` quarantine table."""
    archive_df = Export(spark, data_dir).shop_files()
    quarantine_result = Lake(spark, lake_root).replace(
        QUARANTINE, "product_files", find_product_files_without_id(archive_df)
    )
    if quarantine_result.row_count:
        log.warning(
            "%d product files have no product_id column; see %s",
            quarantine_result.row_count,
            quarantine_result.path,
        )
    return read_products(archive_df)
