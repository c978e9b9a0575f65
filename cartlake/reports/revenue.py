"""Revenue over time, by filter combination and by payment method."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from cartlake.functions.money import to_money, sum_money, sum_rounded_amounts
from cartlake.functions.times import year_month
from cartlake.operators.calendar import fill_missing_dates
from cartlake.plans import star
from cartlake.reports.orders import daily_totals, paid_orders, with_customer
from cartlake.schemas import PURCHASED_AT
from cartlake.sources.tables import open_tables

CUBE_ATTRIBUTES = ("purchase_month", "customer_state", "order_status")


def build_revenue_cube(orders: DataFrame) -> DataFrame:
    """Compute totals for all eight grouping sets of month, state and status.

    ``rolled_up`` is a bitmask (month = 4, state = 2, status = 1) that distinguishes rolled-up dimensions from nulls.
    Orders are pre-aggregated at the finest grain, so the cube's eightfold expansion applies only to aggregated rows.
    """
    base_totals = (
        orders.withColumn("purchase_month", year_month(PURCHASED_AT))
        .groupBy(*CUBE_ATTRIBUTES)
        .agg(
            count("*").alias("orders"),
            sum_money("payment_value").alias("amount"),
            count_if(star.is_late()).alias("late"),
        )
    )
    cube = base_totals.cube(*CUBE_ATTRIBUTES).agg(
        expr("int(grouping_id()) AS rolled_up"),
        F.sum("orders").alias("order_count"),
        sum_money("amount").alias("revenue"),
        F.sum("late").alias("late_orders"),
    )
    return cube.select(
        "rolled_up", *CUBE_ATTRIBUTES, "order_count", "revenue", "late_orders"
    )


def build_revenue_trend(orders: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue with rolling seven-day and month-to-date totals.

    Windows are partitioned by month, so each month's last six days are copied into the next for its rolling total.
    """
    daily = fill_missing_dates(daily_totals(orders), "purchase_date")
    months_sql = "array_distinct(array(trunc(purchase_date, 'month'), trunc(purchase_date + 6, 'month')))"
    month_window = "PARTITION BY month ORDER BY purchase_date"
    with_totals = daily.selectExpr("*", f"explode({months_sql}) AS month").select(
        "*",
        to_money(f"sum(revenue) OVER ({month_window} ROWS 6 PRECEDING)").alias(
            "revenue_7d"
        ),
        to_money(
            f"sum(IF(purchase_date >= month, revenue, 0)) OVER ({month_window})"
        ).alias("revenue_month_to_date"),
    )
    return with_totals.where("purchase_date >= month").drop("month")


def build_payment_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute payment and order counts, amount, monthly share and mean instalments per month and payment method.

    Payments are pre-aggregated to one row per order and method before the join.
    """
    order_payments = payments.groupBy("order_id", "payment_type").agg(
        count("*").alias("payments"),
        sum_rounded_amounts("payment_value").alias("amount"),
        F.sum(col("payment_installments").cast("double")).alias("installments"),
        count("payment_installments").alias("plans"),
    )
    order_months = orders.select(
        "order_id", year_month(PURCHASED_AT).alias("purchase_month")
    )
    mix = (
        order_payments.join(order_months.hint("merge"), "order_id")
        .groupBy("purchase_month", "payment_type")
        .agg(
            F.sum("payments").alias("payment_count"),
            count("*").alias("order_count"),
            sum_money("amount").alias("amount"),
            expr("try_divide(sum(installments), sum(plans)) AS mean_installments"),
        )
    )
    share_sql = "try_divide(double(amount), sum(amount) OVER (PARTITION BY purchase_month)) AS amount_share"
    return mix.selectExpr(*mix.columns[:-1], share_sql, "mean_installments")


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order count, revenue and late orders for every filter combination of month, state and status."""
    tables = open_tables(spark, data_dir, "orders", "payments", "customers")
    return build_revenue_cube(
        with_customer(paid_orders(tables), tables, "customer_state")
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue from the first purchase to the last, with rolling seven-day and month-to-date totals."""
    return build_revenue_trend(
        paid_orders(open_tables(spark, data_dir, "orders", "payments"))
    )


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly breakdown of payments by method."""
    tables = open_tables(spark, data_dir, "orders", "payments")
    return build_payment_mix(
        tables.cleaned_by("payments", "order_id"), tables.entities("orders")
    )
