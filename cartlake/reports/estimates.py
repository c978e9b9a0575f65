"""Approximate aggregations that use mergeable sketches to avoid shuffling every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from cartlake.functions.times import year_month
from cartlake.operators.frames import drop_null_keys
from cartlake.reports.orders import BUYER, paid_orders, with_buyer
from cartlake.schemas import PURCHASED_AT
from cartlake.sources.lake import GOLD, Lake
from cartlake.sources.tables import open_tables

# 2^14 registers give distinct counts a standard error of 0.8%.
BUYER_SKETCH_BITS = 14

TICKET_PERCENTILES = [50, 90, 99]
# The relative rank error of a percentile is at most 1 / TICKET_ACCURACY.
TICKET_ACCURACY = 10_000

# Tracking this many values bounds the count error at 0.03% of the total. A threshold of 0.15% on the
# estimated share therefore includes every value with a true share of at least 0.2%, and none below 0.1%.
TRACKED_VALUES = 10_000
BEST_SELLER_SHARE = 0.0015
SUMMARIES_PER_MERGE = 256


def buyer_sketches(orders: DataFrame) -> DataFrame:
    """Build a HyperLogLog buyer sketch per month and state. IDs are hashed because HLL skips empty strings."""
    return orders.groupBy(
        year_month(PURCHASED_AT).alias("purchase_month"), "customer_state"
    ).agg(
        count("*").alias("orders"),
        hll_sketch_agg(xxhash64(BUYER), BUYER_SKETCH_BITS).alias("buyers"),
    )


def merge_buyer_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers by month and state, by month, by state and overall, without rescanning orders."""
    grain = get(
        lit(["month_state", "month", "state", "all"]), grouping_id().cast("int")
    )
    merged = sketches.cube("purchase_month", "customer_state").agg(
        grain.alias("grain"),
        F.sum("orders").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers_estimate"),
    )
    return merged.select(
        "grain", "purchase_month", "customer_state", "order_count", "buyers_estimate"
    )


def ticket_percentiles(orders: DataFrame) -> DataFrame:
    """Estimate order value percentiles per month. Each estimate is an observed value, not an interpolation."""
    quantiles = [percentile / 100 for percentile in TICKET_PERCENTILES]
    monthly = (
        drop_null_keys(orders, "payment_value")
        .groupBy(year_month(PURCHASED_AT).alias("purchase_month"))
        .agg(
            lit(TICKET_PERCENTILES).alias("percentile"),
            count("*").alias("order_count"),
            percentile_approx("payment_value", quantiles, TICKET_ACCURACY).alias(
                "ticket_estimate"
            ),
        )
    )
    exploded = monthly.select(
        "purchase_month",
        "order_count",
        inline(arrays_zip("percentile", "ticket_estimate")),
    )
    return exploded.select(*monthly.columns)


def heavy_hitters(df: DataFrame, keys: list[str]) -> DataFrame:
    """Find the values that account for a large share of each key column's non-null rows, in a single pass.

    Per-task frequent-items sketches are merged in two stages, so no single task receives them all.
    """
    unpivoted = drop_null_keys(
        df.unpivot([], keys, "key_name", "key_value"), "key_value"
    )
    with_merge_group = unpivoted.withColumn(
        "merge_group", expr(f"spark_partition_id() DIV {SUMMARIES_PER_MERGE}")
    )
    partial_sketches = with_merge_group.groupBy("key_name", "merge_group").agg(
        count("*").alias("units"),
        expr(f"approx_top_k_accumulate(key_value, {TRACKED_VALUES}) AS summary"),
    )
    merged_sketches = partial_sketches.groupBy("key_name").agg(
        F.sum("units").alias("total_units"),
        expr(f"approx_top_k_combine(summary, {TRACKED_VALUES}) AS summary"),
    )
    top_k_sql = f"inline(approx_top_k_estimate(summary, {TRACKED_VALUES})) AS (key_value, units_estimate)"
    estimates = merged_sketches.selectExpr("key_name", top_k_sql, "total_units")
    return estimates.where(
        col("units_estimate") >= BEST_SELLER_SHARE * col("total_units")
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write sketches per month and state to Gold ``buyer_sketches``, and estimate distinct buyers from them."""
    tables = open_tables(spark, data_dir, "orders", "customers")
    sketches = buyer_sketches(
        with_buyer(tables.entities("orders"), tables, "customer_state")
    )
    return merge_buyer_sketches(
        Lake(spark, lake_root).store(GOLD, "buyer_sketches", sketches)
    )


def approx_ticket_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly p50, p90 and p99 order values, since the mean alone hides large orders."""
    return ticket_percentiles(
        paid_orders(open_tables(spark, data_dir, "orders", "payments"))
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the products and sellers that account for about 0.2% or more of all units sold."""
    return heavy_hitters(
        open_tables(spark, data_dir).cleaned("order_items"), ["product_id", "seller_id"]
    )
