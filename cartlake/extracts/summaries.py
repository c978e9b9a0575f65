"""Single-table aggregations for profiling an export before it is modelled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    to_date,
    try_divide,
)

from cartlake.functions.money import (
    to_cents_sql,
    to_money,
    rounded_ratio_sql,
    sum_rounded_amounts,
    sum_cents_as_money_sql,
)
from cartlake.functions.text import concat_distinct_labels
from cartlake.operators.dedup import first_non_null
from cartlake.plans import star
from cartlake.reports.orders import BUYER, LOW_SCORE
from cartlake.reports.products import aggregate_product_sales
from cartlake.schemas import PURCHASED_AT
from cartlake.sources.tables import open_tables


def freight_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum freight charges by seller, returning 0 if all values are null."""
    items_df = open_tables(spark, data_dir).cleaned("order_items")
    return items_df.groupBy("seller_id").agg(
        sum_rounded_amounts("freight_value").alias("freight")
    )


def freight_share_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's freight as a percentage of total item price, or null if that total is 0."""
    items_df = open_tables(spark, data_dir).cleaned("order_items")
    freight_percent = try_divide(
        (100 * sum_rounded_amounts("freight_value")).cast("double"),
        sum_rounded_amounts("price"),
    )
    return items_df.groupBy("seller_id").agg(freight_percent.alias("freight_percent"))


def first_seller_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first non-null seller ID for each product."""
    items_df = open_tables(spark, data_dir).standardized("order_items")
    return items_df.groupBy("product_id").agg(first_non_null("seller_id"))


def orders_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct order count for each product."""
    items_df = open_tables(spark, data_dir).standardized("order_items")
    return items_df.groupBy("product_id").agg(
        count_distinct("order_id").alias("order_count")
    )


def unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's revenue per unit sold, rounded to cents."""
    sales_df = aggregate_product_sales(
        open_tables(spark, data_dir).cleaned("order_items")
    )
    return sales_df.selectExpr(
        "product_id", f"{rounded_ratio_sql('revenue', 'units')} AS unit_price"
    )


def products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sold products by descending revenue, breaking ties by product ID."""
    return aggregate_product_sales(
        open_tables(spark, data_dir).cleaned("order_items")
    ).orderBy(desc("revenue"), "product_id")


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return products_by_revenue(spark, data_dir).limit(10)


def orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by purchase date, in ascending date order with nulls last."""
    orders_by_date = (
        open_tables(spark, data_dir)
        .entities("orders")
        .groupBy(to_date(PURCHASED_AT).alias("purchase_date"))
    )
    return orders_by_date.agg(count("*").alias("order_count")).orderBy(
        asc_nulls_last("purchase_date")
    )


def longest_plan_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum installment count for each payment method."""
    payments_df = open_tables(spark, data_dir).standardized("payments")
    return payments_df.groupBy("payment_type").agg(
        F.max("payment_installments").alias("payment_installments")
    )


def amount_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payment amounts by installment count, returning null if all amounts are null."""
    payments_df = open_tables(spark, data_dir).cleaned("payments")
    amount = to_money(sum_cents_as_money_sql(to_cents_sql("payment_value"))).alias(
        "amount"
    )
    return payments_df.groupBy("payment_installments").agg(amount)


def states_by_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct states in which each buyer has an account."""
    customers_df = open_tables(spark, data_dir).standardized("customers")
    return customers_df.groupBy(BUYER).agg(
        concat_distinct_labels("customer_state").alias("customer_states")
    )


def weight_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean product weight by category, ignoring null weights."""
    products_df = open_tables(spark, data_dir).entities("products")
    return products_df.groupBy(star.CATEGORY).agg(
        avg("product_weight_g").alias("mean_weight_g")
    )


def messages_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews with a non-null message by review score."""
    reviews_df = open_tables(spark, data_dir).cleaned("reviews")
    return reviews_df.groupBy("review_score").agg(
        count("review_comment_message").alias("message_count")
    )


def low_score_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the total and low-score review counts."""
    reviews_df = open_tables(spark, data_dir).cleaned("reviews")
    num_low_scores = count_if(col("review_score") <= LOW_SCORE)
    return reviews_df.agg(
        count("*").alias("review_count"), num_low_scores.alias("low_scores")
    )
