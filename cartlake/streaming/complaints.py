"""Join low review scores to the late deliveries that probably caused them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    to_date,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from cartlake.operators.cleaning import standardize
from cartlake.operators.frames import drop_null_keys
from cartlake.plans import star
from cartlake.reports.orders import LOW_SCORE
from cartlake.schemas import DELIVERED_AT, ESTIMATED_AT, ORDER_TIMES, REVIEW_TIMES
from cartlake.sources.lake import GOLD, Lake
from cartlake.streaming.plumbing import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_append_stream,
)

COMPLAINTS_TABLE = "late_delivery_complaints"
COMPLAINT_WINDOW_DAYS = 30

# Smaller time buckets and more salts reduce skew on a hot order, but replicate each delivery more times. The
# checkpointed stream state depends on both values.
_TIME_BUCKET_DAYS = 16
_NUM_SALTS = 8


def _time_bucket(timestamp: Column) -> Column:
    return floor(unix_date(to_date(timestamp)) / _TIME_BUCKET_DAYS)


def find_late_delivery_complaints(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join raw orders and reviews to find low scores given between a missed delivery estimate and 30 days after delivery.

    Each delivery is exploded into every time bucket that this window overlaps, and each review gets one bucket.
    The bucket is part of the join key, so rows of a hot order are compared only with those close in time. Within
    a bucket, complaints are salted across several tasks, and deliveries are replicated for every salt value.
    """
    late_orders = drop_null_keys(standardize(orders, ORDER_TIMES), "order_id").where(
        star.is_late()
    )
    deliveries = late_orders.selectExpr(
        "order_id", f"{DELIVERED_AT} AS delivered_at", f"{ESTIMATED_AT} AS estimated_at"
    )
    low_score_reviews = standardize(reviews, REVIEW_TIMES).where(
        col("review_score") <= LOW_SCORE
    )
    complaints = drop_null_keys(
        low_score_reviews, "order_id", "review_creation_date"
    ).selectExpr(
        "order_id", "review_id", "review_score", "review_creation_date AS reviewed_at"
    )

    window_start = col("estimated_at")
    window_end = expr(f"delivered_at + INTERVAL {COMPLAINT_WINDOW_DAYS} DAYS")
    reviewed_at = col("reviewed_at")
    bucketed_deliveries = deliveries.distinct().withColumn(
        "period",
        explode(sequence(_time_bucket(window_start), _time_bucket(window_end))),
    )
    replicated_deliveries = bucketed_deliveries.withColumn(
        "salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1)))
    )
    salt = pmod(F.hash("review_id", "review_score", reviewed_at), lit(_NUM_SALTS))
    salted_complaints = complaints.distinct().withColumns(
        {"period": _time_bucket(reviewed_at), "salt": salt}
    )
    joined = replicated_deliveries.join(
        salted_complaints, ["order_id", "period", "salt"]
    )
    return joined.where(reviewed_at.between(window_start, window_end)).drop(
        "period", "salt"
    )


def start_complaints_stream(
    lake: Lake,
    orders: DataFrame,
    reviews: DataFrame,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append each match once to Gold ``late_delivery_complaints``, whichever side arrives first."""
    return start_append_stream(
        find_late_delivery_complaints(orders, reviews),
        lake,
        GOLD,
        COMPLAINTS_TABLE,
        trigger,
    )
