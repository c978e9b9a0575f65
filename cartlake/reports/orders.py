"""Order and item enrichment helpers shared across reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, to_date

from cartlake.functions.money import sum_money
from cartlake.operators.frames import drop_null_keys
from cartlake.operators.joins import lookup
from cartlake.plans import gold, star
from cartlake.schemas import LINE_NO, PURCHASED_AT
from cartlake.sources.tables import Tables

BUYER = "customer_unique_id"

# Reviews at or below this score count as negative.
LOW_SCORE = 2


def paid_orders(tables: Tables) -> DataFrame:
    """Return one row per order with its ``payment_value``, which is null if it has no payments."""
    payment_totals = gold.build_order_rollup(tables, "payments").select(
        "order_id", "payment_value"
    )
    return star.join_rollups(tables.entities("orders"), payment_totals)


def scored_orders(tables: Tables) -> DataFrame:
    """Return one row per order with its mean ``review_score``, which is null if it has no scores."""
    return star.join_rollups(
        tables.entities("orders"), gold.build_order_rollup(tables, "reviews")
    )


def with_customer(orders: DataFrame, tables: Tables, *columns: str) -> DataFrame:
    """Add the given customer columns to each order, with nulls if no customer matches."""
    customers = tables.entities("customers").select("customer_id", *columns)
    return lookup(
        orders,
        customers,
        "customer_id",
        spread_by="order_id",
        origin=tables.standardized("orders"),
    )


def with_buyer(orders: DataFrame, tables: Tables, *columns: str) -> DataFrame:
    """Add the buyer ID, dropping orders with no buyer or purchase time. A buyer may have many customer accounts."""
    return drop_null_keys(
        with_customer(orders, tables, BUYER, *columns), BUYER, PURCHASED_AT
    )


def with_product(items: DataFrame, tables: Tables, *columns: str) -> DataFrame:
    """Add the given product columns to each item, with nulls if no product matches."""
    products = tables.entities("products").select("product_id", *columns)
    return lookup(
        items,
        products,
        "product_id",
        spread_by=LINE_NO,
        origin=tables.standardized("order_items"),
    )


def daily_totals(orders: DataFrame) -> DataFrame:
    """Aggregate ``order_count`` and ``revenue`` by ``purchase_date``. Dates without orders are omitted."""
    by_date = drop_null_keys(orders, PURCHASED_AT).groupBy(
        to_date(PURCHASED_AT).alias("purchase_date")
    )
    return by_date.agg(
        count("*").alias("order_count"), sum_money("payment_value").alias("revenue")
    )
