"""Row-level star schema joins that feed the dashboard metrics, before aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake.operators.joins import lookup
from cartlake.plans import gold, star
from cartlake.plans.indicators import (
    CATEGORY_INPUTS,
    ENGLISH_CATEGORY,
    category_fact,
    category_label_sql,
)
from cartlake.reports.orders import with_customer
from cartlake.scratch import materialize
from cartlake.sources.tables import open_tables

_LABEL_COLUMNS = ("product_id", star.CATEGORY, ENGLISH_CATEGORY)


def translated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's category with all matching translations."""
    return gold.build_translated_products(open_tables(spark, data_dir)).select(
        *_LABEL_COLUMNS
    )


def product_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard category label for each product."""
    products_df = gold.build_translated_products(open_tables(spark, data_dir))
    return products_df.selectExpr(
        "product_id", f"{category_label_sql(products_df.columns)} AS categoria"
    )


def orders_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's payment amount and first product's category, keeping orders with no matching product."""
    tables = open_tables(spark, data_dir, *CATEGORY_INPUTS)
    fact_df = materialize(
        category_fact(tables).select("product_id", "order_id", "payment_value")
    )
    return lookup(
        fact_df,
        gold.build_translated_products(tables).select(*_LABEL_COLUMNS),
        "product_id",
        spread_by="order_id",
    )


def orders_with_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's delivery days and customer state, keeping orders with no matching customer."""
    tables = open_tables(spark, data_dir, "orders", "customers")
    fact_df = star.build_fact(tables.standardized("orders")).select(
        "customer_id", "order_id", "tempo_entrega_dias"
    )
    return with_customer(fact_df, tables, "customer_state")
