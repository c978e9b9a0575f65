"""Fulfilment times, order backlog and the effect of late deliveries on review scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    product,
    to_date,
    unix_date,
    when,
)

from cartlake.functions.times import SECONDS_PER_DAY, elapsed_seconds_sql
from cartlake.operators.calendar import fill_missing_dates
from cartlake.operators.frames import drop_null_keys
from cartlake.operators.running import (
    quantile_position,
    order_statistics,
    running_totals,
    integer_slice_sql,
)
from cartlake.reports.orders import LOW_SCORE, scored_orders, with_customer
from cartlake.schemas import (
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_AT,
    HANDED_OVER_AT,
    PURCHASED_AT,
)
from cartlake.scratch import materialize_with_metrics
from cartlake.sources.tables import open_tables

STAGES = {
    "approval": (PURCHASED_AT, APPROVED_AT),
    "handling": (APPROVED_AT, HANDED_OVER_AT),
    "transit": (HANDED_OVER_AT, DELIVERED_AT),
}
NEVER_DELIVERED = ("canceled", "unavailable")


def stage_times(orders: DataFrame) -> DataFrame:
    """Compute the exact median and p90 duration per stage and state. Negative durations are counted but excluded."""
    stack_args = ", ".join(
        f"'{stage}', {elapsed_seconds_sql(*bounds)}" for stage, bounds in STAGES.items()
    )
    durations = orders.selectExpr(
        "customer_state", f"stack({len(STAGES)}, {stack_args}) AS (stage, seconds)"
    )
    statistics = order_statistics(
        drop_null_keys(durations, "seconds").withColumn(
            "seconds", expr("IF(seconds >= 0, seconds, NULL)")
        ),
        ["customer_state", "stage"],
        "seconds",
        {
            "median_seconds": quantile_position(1, 2),
            "p90_seconds": quantile_position(9, 10),
        },
        integer_slice_sql("seconds"),
    )
    return statistics.withColumnsRenamed(
        {"value_count": "order_count", "null_count": "negative_count"}
    )


def _filter_deliverable_orders(orders: DataFrame) -> DataFrame:
    """Keep orders that have a purchase timestamp and are neither canceled nor unavailable."""
    is_undeliverable = coalesce(col("order_status").isin(*NEVER_DELIVERED), lit(False))
    return drop_null_keys(orders, PURCHASED_AT).where(~is_undeliverable)


def backlog(orders: DataFrame) -> DataFrame:
    """Count open and overdue orders at the end of each day from the first purchase to the last.

    To avoid exploding orders into one row per open day, each order emits +1 when it opens or becomes
    overdue and -1 when it is delivered. The daily counts are running totals of these deltas.
    """
    order_dates = _filter_deliverable_orders(orders).selectExpr(
        f"date({PURCHASED_AT}) AS purchased",
        f"IF({ESTIMATED_AT} IS NULL, NULL, date(greatest({PURCHASED_AT}, {ESTIMATED_AT}))) AS due",
        f"date({DELIVERED_AT}) AS delivered",
    )
    open_delta, overdue_delta = (
        f"int(coalesce(delivered > {day}, {day} IS NOT NULL))"
        for day in ("purchased", "due")
    )
    events = order_dates.selectExpr(f"""stack(3,
            purchased, 1, {open_delta}, 0,
            due, 0, 0, {overdue_delta},
            delivered, 0, -{open_delta}, -{overdue_delta}
        ) AS (report_date, purchases, opened, overdue)""")
    deltas = events.groupBy("report_date").agg(
        *[F.sum(name).alias(name) for name in events.columns[1:]]
    )
    daily = fill_missing_dates(deltas, "report_date", spanning="purchases > 0")
    counts = {"open_orders": "opened", "overdue_orders": "overdue"}
    return running_totals(
        daily, ["report_date"], counts, slice_by="year(report_date)"
    ).select("report_date", *counts)


def estimate_delivery_curve(orders: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier delivered share per state, at each elapsed calendar day that has a delivery.

    Undelivered orders are right-censored at the latest purchase date. Orders are pre-aggregated by day,
    so the size of each state's window partition is bounded by the date range.
    """
    purchase_day = unix_date(to_date(PURCHASED_AT))
    delivery_day = unix_date(to_date(DELIVERED_AT))
    duration = (delivery_day - purchase_day).alias("took")
    open_since = when(delivery_day.isNull(), purchase_day).alias("open_since")
    outcomes = (
        _filter_deliverable_orders(orders)
        .groupBy("customer_state", duration, open_since)
        .agg(count("*").alias("orders"), F.max(purchase_day).alias("latest"))
    )
    valid_outcomes, metrics = materialize_with_metrics(
        outcomes.where("coalesce(took, 0) >= 0"), day="zeroifnull(max(latest))"
    )

    days_waited = coalesce("took", metrics.day - col("open_since")).alias("days_waited")
    daily_counts = valid_outcomes.groupBy("customer_state", days_waited).agg(
        F.sum("orders").alias("orders"),
        expr("sum(IF(took IS NULL, 0, orders)) AS delivered_orders"),
    )
    state_window = Window.partitionBy("customer_state")
    at_risk_count = (
        F.sum("orders")
        .over(state_window.orderBy(desc("days_waited")))
        .alias("waiting_orders")
    )
    risk_table = daily_counts.select(
        "customer_state", "days_waited", at_risk_count, "delivered_orders"
    )
    survival = product(1 - col("delivered_orders") / col("waiting_orders")).over(
        state_window.orderBy("days_waited")
    )
    return risk_table.where("delivered_orders > 0").withColumn(
        "delivered_share", 1 - survival
    )


def scores_by_lateness(orders: DataFrame) -> DataFrame:
    """Aggregate orders and review scores by days late, rounded up so that any delay counts as at least one day."""
    days_late = expr(
        f"ceil({elapsed_seconds_sql(ESTIMATED_AT, DELIVERED_AT)} / {SECONDS_PER_DAY}) AS days_late"
    )
    return (
        drop_null_keys(orders, DELIVERED_AT, ESTIMATED_AT)
        .groupBy(days_late)
        .agg(
            count("*").alias("order_count"),
            count("review_score").alias("scored_orders"),
            expr(f"count_if(review_score <= {LOW_SCORE}) AS low_score_orders"),
            avg("review_score").alias("mean_score"),
        )
    )


def fulfilment_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report median and p90 approval, handling and transit times in seconds per customer state."""
    tables = open_tables(spark, data_dir, "orders", "customers")
    return stage_times(
        with_customer(tables.entities("orders"), tables, "customer_state")
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report end-of-day counts of undelivered orders and of those past their estimated delivery date."""
    return backlog(open_tables(spark, data_dir).entities("orders"))


def delivery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative share of each state's orders delivered, by days since purchase.

    The dashboard's mean covers only completed deliveries, so it is biased low for states with slow orders still open.
    """
    tables = open_tables(spark, data_dir, "orders", "customers")
    return estimate_delivery_curve(
        with_customer(tables.entities("orders"), tables, "customer_state")
    )


def review_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review scores by delivery delay in days."""
    return scores_by_lateness(
        scored_orders(open_tables(spark, data_dir, "orders", "reviews"))
    )
