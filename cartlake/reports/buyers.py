"""Cohort retention and RFM scores for buyers, aggregated across their customer accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, expr

from cartlake.functions.money import sum_money
from cartlake.functions.times import year_month
from cartlake.operators.running import (
    quantile_position,
    order_statistics,
    integer_slice_sql,
)
from cartlake.reports.orders import BUYER, paid_orders, with_buyer
from cartlake.schemas import PURCHASED_AT
from cartlake.scratch import materialize_with_metrics
from cartlake.sources.tables import Tables, open_tables

PROFILE_INPUTS = ("orders", "payments", "customers")
SCORE_LEVELS = 5

# Integer SQL expression that each score is based on. Higher values are better.
SCORED_MEASURES = {
    "recency_score": "bigint(-recency_days)",
    "frequency_score": "order_count",
    "spend_score": "bigint(spend * 100)",
}


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active buyers and retention for each first-purchase-month cohort.

    Partial aggregation reduces each buyer to a set of months before the shuffle, so hot keys stay small.
    """
    buyer_months = orders.groupBy(BUYER).agg(
        expr(f"collect_set(trunc(date({PURCHASED_AT}), 'month')) AS months")
    )
    activity = buyer_months.selectExpr(
        "array_min(months) AS cohort", "explode(months) AS month"
    )
    active_counts = activity.groupBy("cohort", "month").agg(
        count("*").alias("active_buyers")
    )
    cohorts = active_counts.select(
        year_month("cohort").alias("cohort_month"),
        expr(
            "12 * (year(month) - year(cohort)) + month(month) - month(cohort) AS months_since"
        ),
        "active_buyers",
        expr("max(active_buyers) OVER (PARTITION BY cohort) AS cohort_size"),
    )
    return cohorts.selectExpr("*", "active_buyers / cohort_size AS retention")


def buyer_profiles(tables: Tables) -> DataFrame:
    """Compute each buyer's order count, spend and recency in days as of the dataset's latest purchase date."""
    totals = (
        with_buyer(paid_orders(tables), tables)
        .groupBy(BUYER)
        .agg(
            expr(f"unix_date(date(max({PURCHASED_AT}))) AS last_day"),
            count("*").alias("order_count"),
            sum_money("payment_value").alias("spend"),
        )
    )
    buyers, metrics = materialize_with_metrics(totals, day="zeroifnull(max(last_day))")
    return buyers.selectExpr(
        BUYER, f"{metrics.day} - last_day AS recency_days", "order_count", "spend"
    )


def value_scores(profiles: DataFrame) -> DataFrame:
    """Add RFM scores from 1 to 5: one plus the number of full quintiles of buyers that rank strictly lower.

    A buyer is above k quintiles if and only if their value exceeds the k-th cut point. Four exact cut
    points per measure therefore avoid a global ranking, and tied values get the same score.
    """
    stack_args = ", ".join(
        f"'{score_name}', {measure}" for score_name, measure in SCORED_MEASURES.items()
    )
    unpivoted = profiles.selectExpr(
        f"stack({len(SCORED_MEASURES)}, {stack_args}) AS (score, value)"
    )
    positions = {
        f"cut_{level}": quantile_position(level, SCORE_LEVELS)
        for level in range(1, SCORE_LEVELS)
    }
    statistics = order_statistics(
        unpivoted, ["score"], "value", positions, integer_slice_sql("value")
    )
    cut_points = dict(statistics.select("score", array(*positions)).collect())

    def build_score_sql(name: str) -> str:
        return " + ".join(
            [
                "1",
                *[
                    f"int({SCORED_MEASURES[name]} > {cut})"
                    for cut in cut_points.get(name, ())
                ],
            ]
        )

    return profiles.selectExpr(
        "*", *[f"{build_score_sql(name)} AS {name}" for name in SCORED_MEASURES]
    )


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly buyer retention by first-purchase-month cohort."""
    tables = open_tables(spark, data_dir, "orders", "customers")
    return cohort_retention(with_buyer(tables.entities("orders"), tables))


def buyer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend."""
    return value_scores(buyer_profiles(open_tables(spark, data_dir, *PROFILE_INPUTS)))
