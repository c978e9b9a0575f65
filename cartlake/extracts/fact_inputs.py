"""Intermediate inputs to the order fact table and the date dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from cartlake.functions.times import weekday_name, year_month
from cartlake.plans import gold, star
from cartlake.schemas import DELIVERED_AT, ESTIMATED_AT, LINE_NO, PURCHASED_AT
from cartlake.sources.tables import open_tables


def _load_cleaned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir).cleaned("orders")


def item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate items by order ID, including IDs with no matching order."""
    return gold.build_order_rollup(open_tables(spark, data_dir), "order_items")


def payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by order ID, including IDs with no matching order."""
    return gold.build_order_rollup(open_tables(spark, data_dir), "payments")


def review_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average review scores by order ID, including IDs with no matching order."""
    return gold.build_order_rollup(open_tables(spark, data_dir), "reviews")


def orders_with_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to their item, payment and review rollups; nulls indicate missing child rows."""
    tables = open_tables(spark, data_dir, *gold.FACT_INPUTS)
    return star.join_rollups(
        tables.entities("orders").select("order_id", LINE_NO),
        *gold.build_order_rollups(tables),
    )


def order_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row's late flag with its actual and estimated delivery timestamps."""
    is_late = star.is_late().alias("is_late")
    return _load_cleaned_orders(spark, data_dir).select(
        LINE_NO, "order_id", DELIVERED_AT, ESTIMATED_AT, is_late
    )


def late_order_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's contribution to the late order count: 1 if late, otherwise 0."""
    fact_df = star.build_fact(open_tables(spark, data_dir).standardized("orders"))
    return fact_df.select(
        "order_id", col("entregue_com_atraso").cast("int").alias("late_orders")
    )


def order_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row's delivery time in days with its purchase and delivery timestamps."""
    delivery_days = star.delivery_days().alias("delivery_days")
    return _load_cleaned_orders(spark, data_dir).select(
        LINE_NO, "order_id", PURCHASED_AT, DELIVERED_AT, delivery_days
    )


def order_purchase_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row's purchase date, which is its reporting date."""
    return _load_cleaned_orders(spark, data_dir).select(
        LINE_NO, "order_id", to_date(PURCHASED_AT).alias("purchase_date")
    )


def order_purchase_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row's purchase month, which is its reporting month."""
    return _load_cleaned_orders(spark, data_dir).select(
        LINE_NO, "order_id", year_month(PURCHASED_AT).alias("purchase_month")
    )


def order_purchase_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row's purchase date and its weekday name."""
    return order_purchase_dates(spark, data_dir).withColumn(
        "weekday", weekday_name("purchase_date")
    )


def order_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, month, day and quarter from each order row's purchase date."""
    date_parts_df = order_purchase_dates(spark, data_dir).withColumns(
        star.date_attributes("purchase_date")
    )
    return date_parts_df.select(LINE_NO, "order_id", "ano", "mes", "dia", "trimestre")


def trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct purchase dates."""
    return star.purchase_dates(open_tables(spark, data_dir).standardized("orders"))
