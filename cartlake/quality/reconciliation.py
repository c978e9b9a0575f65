"""Reconcile payments against order totals and dashboard revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from cartlake.functions.money import (
    to_cents_sql,
    to_money,
    to_money_or_zero,
    sum_cents_as_money_sql,
)
from cartlake.operators.cleaning import nan_as_null, trim_text
from cartlake.operators.frames import drop_null_keys
from cartlake.plans import gold, star
from cartlake.sources.tables import Export, open_tables

_DISCREPANCY_SQL = """
    CASE WHEN amount_due IS NULL THEN 'no_items'
         WHEN amount_paid IS NULL THEN 'no_payments'
         WHEN difference > 0 THEN 'overpaid'
         WHEN difference < 0 THEN 'underpaid' END
"""

_OUTCOME_SQL = "CASE WHEN order_id IS NULL THEN 'missing_order_id' WHEN is_known THEN 'in_revenue' ELSE 'unknown_order' END"


def _order_ids(orders: DataFrame) -> DataFrame:
    return drop_null_keys(orders, "order_id").select("order_id").distinct()


def reconcile(
    orders: DataFrame, items_per_order: DataFrame, payments_per_order: DataFrame
) -> DataFrame:
    """Return orders that lack items or payments, or whose amounts due and paid differ by at least one cent."""
    totals = star.join_rollups(
        _order_ids(orders), items_per_order, payments_per_order
    ).select(
        "order_id",
        to_money("valor_produtos + valor_frete").alias("amount_due"),
        to_money("payment_value").alias("amount_paid"),
    )
    differences = totals.withColumn(
        "difference", to_money("zeroifnull(amount_paid) - zeroifnull(amount_due)")
    )
    return drop_null_keys(
        differences.selectExpr("*", f"{_DISCREPANCY_SQL} AS finding"), "finding"
    )


def summarize_payment_outcomes(raw_payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the row count and total amount of exported payments per ``outcome``.

    Each row has exactly one outcome: ``repeated_row``, ``missing_order_id``, ``unknown_order`` or ``in_revenue``.
    """
    deduped_df = (
        nan_as_null(raw_payments)
        .groupBy(*raw_payments.columns)
        .agg((count("*") - 1).alias("repeats"))
    )
    amounts = trim_text(deduped_df).withColumn(
        "cents", expr(to_cents_sql("payment_value"))
    )
    order_totals = amounts.groupBy("order_id").agg(
        count("*").alias("kept"),
        F.sum("cents").alias("kept_cents"),
        F.sum("repeats").alias("repeats"),
        F.sum(col("repeats") * col("cents")).alias("repeated_cents"),
    )
    outcomes = star.join_rollups(
        order_totals, _order_ids(orders).withColumn("is_known", lit(True))
    ).selectExpr(
        f"stack(2, {_OUTCOME_SQL}, kept, kept_cents, 'repeated_row', repeats, repeated_cents) AS (outcome, rows, cents)"
    )
    return (
        outcomes.where("rows > 0")
        .groupBy("outcome")
        .agg(
            F.sum("rows").alias("payment_count"),
            to_money_or_zero(sum_cents_as_money_sql("cents")).alias("amount"),
        )
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between dashboard revenue and total exported payments, to the cent."""
    export = Export(spark, data_dir, ["payments", "orders"])
    return summarize_payment_outcomes(
        export.stored("payments"), export.standardized("orders")
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders whose payments differ from their item prices plus freight."""
    tables = open_tables(spark, data_dir, "orders", "order_items", "payments")
    rollups = [
        gold.build_order_rollup(tables, child_table)
        for child_table in ("order_items", "payments")
    ]
    return reconcile(tables.standardized("orders"), *rollups)
