"""Quarantine invalid orders so that a few bad rows do not fail a large load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cartlake.functions.text import (
    concat_matching_labels,
    trim_whitespace,
    trim_whitespace_sql,
)
from cartlake.functions.times import parse_timestamp_sql
from cartlake.operators.cleaning import standardize
from cartlake.operators.dedup import drop_repeats
from cartlake.operators.joins import lookup
from cartlake.schemas import DELIVERED_AT, LINE_NO, ORDER_TIMES, PURCHASED_AT
from cartlake.scratch import materialize, temporary_folder
from cartlake.session import run_concurrently
from cartlake.sources.lake import QUARANTINE, SILVER, Lake, WriteResult
from cartlake.sources.tables import Export

REJECTION_RULES = {
    "missing_key": "coalesce(_order, '') = ''",
    "repeated_key": f"_order != '' AND {LINE_NO} > first_line",
    "bad_time": " OR ".join(
        f"(_{col} IS NULL AND {trim_whitespace_sql(col)} != '')" for col in ORDER_TIMES
    ),
    "delivered_before_purchase": f"_{DELIVERED_AT} < _{PURCHASED_AT}",
    "unknown_customer": "is_known IS NULL",
}


def _with_trimmed_ids(raw_orders: DataFrame) -> DataFrame:
    return raw_orders.withColumns(
        {
            "_order": trim_whitespace("order_id"),
            "_customer": trim_whitespace("customer_id"),
        }
    )


def validate_orders(
    raw_orders: DataFrame, customers: DataFrame, folder: str | None = None
) -> DataFrame:
    """Return each distinct raw order row with its rejection ``reasons``, which are empty for valid rows.

    The order lookup holds only duplicate IDs. They are materialized in ``folder`` first because they are
    usually small enough to broadcast, which can only be determined from their size on disk.
    """
    orders = _with_trimmed_ids(raw_orders)
    id_counts = orders.groupBy("_order").agg(
        F.min(LINE_NO).alias("first_line"), count("*").alias("copies")
    )
    duplicates = materialize(id_counts.where("copies > 1").drop("copies"), folder)
    customer_ids = customers.selectExpr(
        "customer_id AS _customer", "true AS is_known"
    ).distinct()

    joined_df = lookup(
        _with_trimmed_ids(drop_repeats(raw_orders)),
        duplicates,
        "_order",
        spread_by=LINE_NO,
        origin=orders,
    )
    joined_df = lookup(
        joined_df, customer_ids, "_customer", spread_by=LINE_NO, origin=orders
    )
    parsed_df = joined_df.selectExpr(
        "*", *[f"{parse_timestamp_sql(col)} AS _{col}" for col in ORDER_TIMES]
    )
    return parsed_df.select(
        *raw_orders.columns, concat_matching_labels(REJECTION_RULES).alias("reasons")
    )


def split_orders(
    lake: Lake, raw_orders: DataFrame, customers: DataFrame
) -> list[WriteResult]:
    """Write standardized valid rows to Silver ``orders`` and raw invalid rows to quarantine ``orders``."""
    with temporary_folder(lake.spark) as folder:
        checked_df = materialize(validate_orders(raw_orders, customers, folder), folder)
        valid_df = standardize(
            checked_df.where("reasons = ''").drop("reasons"), ORDER_TIMES
        )
        return run_concurrently(
            lake.spark,
            lambda: lake.replace(SILVER, "orders", valid_df),
            lambda: lake.replace(
                QUARANTINE, "orders", checked_df.where("reasons != ''")
            ),
        )


def order_quarantine(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Split an export's orders into valid and quarantined rows, and return the latter with rejection reasons."""
    lake = Lake(spark, lake_root)
    export = Export(spark, data_dir, ["orders", "customers"])
    split_orders(lake, export.stored("orders"), export.standardized("customers"))
    return lake.read(QUARANTINE, "orders").select(
        LINE_NO, trim_whitespace("order_id").alias("order_id"), "reasons"
    )
