"""Change detection and status history for order update batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    isnotnull,
    isnull,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from cartlake.functions.text import concat_matching_labels
from cartlake.operators.dedup import first_per_key
from cartlake.operators.frames import drop_null_keys
from cartlake.operators.running import running_totals
from cartlake.operators.sizing import hot_keys, null_safe_isin
from cartlake.plans.incremental import get_latest_updates
from cartlake.schemas import LINE_NO, ORDER_COLUMNS
from cartlake.scratch import materialize
from cartlake.sources.tables import open_tables

_OBSERVATION_COLUMNS = ("order_id", "order_status", "exported_at")


def compare_versions(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Classify each updated order as ``added``, ``changed`` or ``unchanged``, and list the changed columns."""
    value_columns = [name for name in ORDER_COLUMNS if name != "order_id"]
    new = get_latest_updates(updates).select(
        "order_id", struct(*value_columns).alias("new")
    )
    old = orders.select("order_id", struct(*value_columns).alias("old"))
    diff = concat_matching_labels(
        {name: f"old.{name} IS DISTINCT FROM new.{name}" for name in value_columns}
    )
    changed_columns = when(isnotnull("old"), diff)
    change_type = (
        when(isnull("old"), "added")
        .when(changed_columns == "", "unchanged")
        .otherwise("changed")
    )
    return new.join(old.hint("merge"), "order_id", "left").select(
        "order_id",
        change_type.alias("change_type"),
        changed_columns.alias("changed_columns"),
        col("old.order_status").alias("old_status"),
        col("new.order_status").alias("new_status"),
    )


def status_periods(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, collapsing an order's consecutive observations with the same status.

    The full export is treated as the earliest batch, with a null timestamp. Orders are first deduplicated
    within each batch. Hot keys may still have many rows, so they are numbered in slices instead of in one window.
    """
    columns = ("order_id", "order_status", LINE_NO)
    combined = orders.select(*columns).unionByName(
        updates.select(*columns, "exported_at"), allowMissingColumns=True
    )
    observations = first_per_key(
        drop_null_keys(combined, "order_id"), "order_id, exported_at"
    )
    hot_ids = hot_keys(drop_null_keys(updates, "order_id"), "order_id")
    versions = _build_status_versions(
        observations.where(~null_safe_isin("order_id", hot_ids))
    )
    if hot_ids:
        versions = versions.unionByName(
            _build_hot_key_versions(
                observations.where(null_safe_isin("order_id", hot_ids))
            )
        )
    return versions.selectExpr(
        "order_id",
        "int(version_no)",
        "order_status",
        "exported_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def _build_status_versions(observations: DataFrame) -> DataFrame:
    """Keep each order's initial status and later status changes, adding ``version_no`` and ``valid_to``."""
    order_window = Window.partitionBy("order_id").orderBy(
        asc_nulls_first("exported_at")
    )
    status = struct("order_status")
    is_unchanged = status.eqNullSafe(lag(status).over(order_window))
    status_changes = observations.withColumn("continues", is_unchanged).where(
        "NOT continues"
    )
    version_columns = {
        "version_no": row_number().over(order_window),
        "valid_to": lead("exported_at").over(order_window),
    }
    return status_changes.select(*_OBSERVATION_COLUMNS).withColumns(version_columns)


def _build_hot_key_versions(observations: DataFrame) -> DataFrame:
    """Build the same result as ``_build_status_versions``, using self-joins on row number instead of lag/lead."""

    def add_version_numbers(df: DataFrame) -> DataFrame:
        ranked = running_totals(
            df, [asc_nulls_first("exported_at")], {"version_no": "1"}, ["order_id"]
        )
        return materialize(ranked.select(*_OBSERVATION_COLUMNS, "version_no"))

    numbered = add_version_numbers(observations)
    join_keys = ["order_id", "version_no"]
    previous_rows = numbered.selectExpr(
        "order_id", "version_no + 1 AS version_no", "struct(order_status) AS before"
    )
    status_changes = numbered.join(previous_rows, join_keys, "left").where(
        "before IS DISTINCT FROM struct(order_status)"
    )
    versions = add_version_numbers(status_changes.select(*_OBSERVATION_COLUMNS))
    next_versions = versions.selectExpr(
        "order_id", "version_no - 1 AS version_no", "exported_at AS valid_to"
    )
    return versions.join(next_versions, join_keys, "left")


def order_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest version of each updated order with the full export."""
    tables = open_tables(spark, data_dir, "orders", "order_updates")
    return compare_versions(
        tables.entities("orders"), tables.standardized("order_updates")
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each order's statuses and their validity periods from the full export and later update batches."""
    tables = open_tables(spark, data_dir, "orders", "order_updates")
    return status_periods(
        tables.standardized("orders"), tables.standardized("order_updates")
    )
