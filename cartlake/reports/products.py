"""Sales by product, category and seller, computed from all items in an order rather than only the first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, expr

from cartlake.functions.money import (
    to_cents_sql,
    to_money,
    sum_rounded_amounts,
    sum_cents_as_money_sql,
)
from cartlake.operators.dedup import top_per_key
from cartlake.operators.frames import drop_null_keys
from cartlake.operators.joins import lookup
from cartlake.operators.running import running_totals
from cartlake.plans import star
from cartlake.reports.orders import paid_orders, scored_orders, with_product
from cartlake.schemas import DELIVERED_AT
from cartlake.sources.tables import Tables, open_tables


def aggregate_product_sales(items: DataFrame) -> DataFrame:
    """Aggregate ``units`` and item ``revenue`` for each product sold."""
    by_product = drop_null_keys(items, "product_id").groupBy("product_id")
    return by_product.agg(
        count("*").alias("units"), sum_rounded_amounts("price").alias("revenue")
    )


def top_k_per_category(items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by revenue in each category. Unknown products go in the null category."""
    categories = products.selectExpr("product_id", f"{star.CATEGORY} AS category")
    sales = aggregate_product_sales(items).join(
        categories.hint("merge"), "product_id", "left"
    )
    top_products = top_per_key(sales, "category", "revenue DESC, product_id", k)
    return top_products.select("category", "rank_no", "product_id", "units", "revenue")


def compute_revenue_concentration(items: DataFrame) -> DataFrame:
    """Rank products by revenue, adding cumulative revenue and its share of the total."""
    measures = {"rank_no": "1", "so_far": "revenue"}
    ranked = running_totals(
        aggregate_product_sales(items).drop("units"),
        [desc("revenue"), "product_id"],
        measures,
    )
    return ranked.select(
        "product_id",
        "revenue",
        "rank_no",
        to_money("so_far").alias("cumulative_revenue"),
        expr("try_divide(double(so_far), so_far_total) AS cumulative_share"),
    )


def allocate_to_categories(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Allocate each order's payments to categories pro rata by item price, or by units if no price is positive.

    Items are pre-aggregated to one row per order and category, which bounds the rows per order.
    Orders without items go in the null category, so total revenue is preserved.
    """
    subtotals = (
        drop_null_keys(items, "order_id")
        .groupBy("order_id", col(star.CATEGORY).alias("category"))
        .agg(
            expr(f"sum(IF(price > 0, {to_cents_sql('price')}, 0)) AS price"),
            count("*").alias("units"),
        )
    )
    price_share, unit_share = (
        f"try_divide({weight}, sum({weight}) OVER (PARTITION BY order_id))"
        for weight in ("price", "units")
    )
    shares = subtotals.selectExpr(
        "order_id", "category", f"coalesce({price_share}, {unit_share}) AS share"
    )
    return (
        orders.join(shares.hint("merge"), "order_id", "left")
        .groupBy("category")
        .agg(
            expr("sum(zeroifnull(payment_value) * coalesce(share, 1D)) AS revenue"),
            count("*").alias("order_count"),
        )
    )


def seller_orders(tables: Tables, orders: DataFrame, *agg_exprs: str) -> DataFrame:
    """Aggregate items by seller and order using the given Spark SQL expressions, then inner join to ``orders``."""
    items = drop_null_keys(
        tables.cleaned_by("order_items", "order_id"), "order_id", "seller_id"
    )
    aggregated = items.groupBy("seller_id", "order_id").agg(*map(expr, agg_exprs))
    return lookup(
        aggregated,
        orders,
        "order_id",
        "seller_id",
        "inner",
        origin=tables.standardized("order_items"),
    )


def with_seller_state(seller_metrics: DataFrame, tables: Tables) -> DataFrame:
    """Add ``seller_state`` (null for unknown sellers) after ``seller_id`` in a DataFrame with one row per seller."""
    states = tables.entities("sellers").select("seller_id", "seller_state")
    joined = seller_metrics.join(states.hint("merge"), "seller_id", "left")
    return joined.select("seller_id", "seller_state", *seller_metrics.columns[1:])


def build_seller_scorecard(tables: Tables) -> DataFrame:
    """Aggregate sales, delivery and review metrics per seller. An order counts once for each of its sellers."""
    outcomes = scored_orders(tables).select(
        "order_id", DELIVERED_AT, star.is_late().alias("is_late"), "review_score"
    )
    order_sales = seller_orders(
        tables,
        outcomes,
        "count(*) AS units",
        f"{sum_cents_as_money_sql(to_cents_sql('price'))} AS sold",
    )
    scorecards = order_sales.groupBy("seller_id").agg(
        F.sum("units").alias("units"),
        to_money("zeroifnull(sum(sold))").alias("revenue"),
        count("*").alias("order_count"),
        count(DELIVERED_AT).alias("delivered_orders"),
        count_if("is_late").alias("late_orders"),
        avg("review_score").alias("mean_review"),
    )
    return with_seller_state(scorecards, tables)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten products in each category by item revenue."""
    tables = open_tables(spark, data_dir, "order_items", "products")
    return top_k_per_category(
        tables.cleaned("order_items"), tables.entities("products")
    )


def product_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cumulative revenue share by product rank, for Pareto analysis."""
    return compute_revenue_concentration(
        open_tables(spark, data_dir).cleaned("order_items")
    )


def allocated_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per category, with each order's payments allocated across all its items."""
    tables = open_tables(
        spark, data_dir, "orders", "order_items", "payments", "products"
    )
    items = with_product(
        tables.cleaned_by("order_items", "order_id"), tables, star.CATEGORY
    )
    return allocate_to_categories(paid_orders(tables), items)


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seller's sales, late deliveries and review score."""
    return build_seller_scorecard(
        open_tables(spark, data_dir, "orders", "order_items", "reviews", "sellers")
    )
