"""Track each order's current status and lateness from out-of-order updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct
from pyspark.sql.streaming import StreamingQuery

from cartlake.operators.cleaning import standardize
from cartlake.operators.dedup import first_per_key
from cartlake.operators.frames import drop_null_keys
from cartlake.plans import star
from cartlake.plans.incremental import update_version
from cartlake.schemas import ORDER_TIMES
from cartlake.sources.lake import SILVER, Lake
from cartlake.streaming.plumbing import (
    BATCH_ID_COLUMN,
    AVAILABLE_NOW_TRIGGER,
    MergeOnReadTable,
    Trigger,
)


def get_order_state_table(lake: Lake) -> MergeOnReadTable:
    """Return the Silver table ``order_state``. Each batch holds the new state of the orders that it updated."""
    return MergeOnReadTable(
        lake,
        SILVER,
        "order_state",
        lambda states: first_per_key(states, "order_id", f"{BATCH_ID_COLUMN} DESC"),
    )


def track_order_states(
    lake: Lake, updates: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain the latest version of each order. State is one small row per order, regardless of how many updates arrive."""
    state = struct(
        "order_status",
        "exported_at",
        star.is_late().alias("is_late"),
        star.delivery_days().alias("days"),
    )
    latest_orders = (
        drop_null_keys(standardize(updates, ORDER_TIMES), "order_id")
        .groupBy("order_id")
        .agg(
            max_by(state, update_version()).alias("newest"),
            F.min("exported_at").alias("first_exported_at"),
        )
    )
    states = latest_orders.selectExpr(
        "order_id",
        "newest.order_status",
        "newest.exported_at",
        "first_exported_at",
        "newest.is_late",
        "newest.days AS delivery_days",
    )
    return get_order_state_table(lake).maintain(states, trigger)
