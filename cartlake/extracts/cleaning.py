"""Extracts that apply each cleaning step to an export in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.times import format_run_timestamp_column
from cartlake.operators.cleaning import parse_timestamps, trim_text
from cartlake.operators.dedup import drop_repeats, first_per_key
from cartlake.operators.frames import select_existing, select_required, drop_null_keys
from cartlake.plans import star
from cartlake.schemas import DELIVERED_AT, LINE_NO, ORDER_TIMES
from cartlake.sources.tables import Export


def orders_with_times_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the five timestamp columns of the raw orders; invalid values become null."""
    return parse_timestamps(Export(spark, data_dir).stored("orders"), ORDER_TIMES)


def trimmed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from the string columns of the raw reviews."""
    return trim_text(Export(spark, data_dir).stored("reviews"))


def distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the raw order items, keeping the first occurrence."""
    return drop_repeats(Export(spark, data_dir).stored("order_items"))


def cleaned_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order items after all cleaning steps."""
    return Export(spark, data_dir).cleaned("order_items")


def first_item_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entire first item row per order ID, treating null as its own key."""
    return first_per_key(
        Export(spark, data_dir).standardized("order_items"), "order_id"
    )


def required_customer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw customer columns that Gold requires, failing if any is missing from the export."""
    return select_required(
        Export(spark, data_dir).stored("customers"), star.CUSTOMER_COLUMNS
    )


def optional_product_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw product columns that Gold uses, skipping any missing from the export."""
    return select_existing(
        Export(spark, data_dir).stored("products"), star.PRODUCT_COLUMNS
    )


def delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned order rows with a non-null delivery timestamp."""
    return drop_null_keys(Export(spark, data_dir).cleaned("orders"), DELIVERED_AT)


def update_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each order update's export time as the timestamp that would identify its batch in the lake."""
    return (
        Export(spark, data_dir)
        .stored("order_updates")
        .select(
            LINE_NO, format_run_timestamp_column("exported_at").alias("batch_stamp")
        )
    )
