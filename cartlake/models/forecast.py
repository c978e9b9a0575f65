"""Forecast daily orders per customer state.

Most states have too few orders to model individually, so the forecast is top-down. The marketplace total is modeled
as a linear trend times weekday seasonality, then allocated by each state's share. All three components use the full
history, weighted by exponential decay with a half-life of one quarter.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr

from cartlake.operators.frames import drop_null_keys
from cartlake.reports.orders import with_customer
from cartlake.schemas import PURCHASED_AT
from cartlake.scratch import materialize_with_metrics
from cartlake.sources.tables import open_tables

FORECAST_START = date(2018, 12, 4)
HORIZON_DAYS = 28
HALF_LIFE_DAYS = 91

# Weight of a historical day. The floor prevents underflow to zero for the oldest days.
_DECAY_WEIGHT = f"greatest(power(2, day / {HALF_LIFE_DAYS}), 1e-100)"
_NEARBY_WEEKS_FRAME = "ROWS BETWEEN 8 PRECEDING AND 8 FOLLOWING"


def forecast_orders(
    orders: DataFrame, start: date = FORECAST_START, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return daily ``forecast_orders`` and ``actual_orders`` for each state with an order before ``start``.

    The forecast uses only orders before ``start``. Days are offsets from that date, so historical days are negative.
    """
    start_sql = f"DATE '{start.isoformat()}'"
    day = expr(f"datediff(date({PURCHASED_AT}), {start_sql}) AS day")
    daily = (
        drop_null_keys(orders, PURCHASED_AT)
        .groupBy("customer_state", day)
        .agg(count("*").alias("orders"))
    )
    weighted_sum_sql = f"sum(IF(day < 0, orders * {_DECAY_WEIGHT}, 0))"
    counts, metrics = materialize_with_metrics(
        daily, recent=f"zeroifnull({weighted_sum_sql})", first="zeroifnull(min(day))"
    )

    actuals_sql = ", ".join(
        f"sum(IF(day = {offset}, orders, 0))" for offset in range(horizon)
    )
    states = counts.groupBy("customer_state").agg(
        expr("min(day) < 0 AS is_known"),
        expr(f"try_divide({weighted_sum_sql}, {metrics.recent}) AS share"),
        expr(f"array({actuals_sql}) AS actuals"),
    )
    state_days = states.where("is_known").selectExpr(
        "*", "posexplode(actuals) AS (day, actual_orders)"
    )
    return state_days.join(
        _forecast_total_orders(counts, metrics.first, horizon), "day", "left"
    ).selectExpr(
        "customer_state",
        f"{start_sql} + day AS forecast_date",
        "actual_orders",
        "greatest(share * expected, 0D) AS forecast_orders",
    )


def _forecast_total_orders(
    counts: DataFrame, first_order_day: int, horizon: int
) -> DataFrame:
    """Forecast the ``expected`` orders across all states for each ``day`` in the horizon by weighted least squares.

    Sale days are not representative of normal demand, so each day's count is capped at a level well above the rolling
    median for the same weekday.
    """
    all_days = counts.sparkSession.range(min(first_order_day, -7), 0, numPartitions=1)
    history = (
        counts.where("day < 0")
        .select("day", "orders")
        .union(all_days.selectExpr("int(id)", "0L"))
    )
    totals = history.groupBy(expr("pmod(day, 7) AS weekday"), "day").agg(
        F.sum("orders").alias("orders")
    )
    rolling_window = f"OVER (PARTITION BY weekday ORDER BY day {_NEARBY_WEEKS_FRAME})"
    capped = totals.selectExpr(
        "*", f"percentile(orders, 0.5) {rolling_window} AS typical"
    ).selectExpr(
        "weekday",
        "day",
        f"{_DECAY_WEIGHT} AS weight",
        "least(orders, 1.25 * typical + 3 * sqrt(typical + 1)) AS orders",
    )
    weekday_window = "OVER (PARTITION BY weekday)"
    with_seasonality = capped.selectExpr(
        "*",
        f"sum(weight * orders) {weekday_window} / sum(weight) {weekday_window} AS usual",
    )

    terms = {
        "day": "day",
        "level": "level",
        "square": "double(day) * day",
        "product": "day * level",
    }
    means = with_seasonality.withColumn(
        "level", expr("coalesce(try_divide(orders, usual), 1)")
    ).agg(
        *[
            expr(f"sum(weight * {term}) / sum(weight) AS mean_{name}")
            for name, term in terms.items()
        ],
        array(
            *[expr(f"max(IF(weekday = {weekday}, usual, 0))") for weekday in range(7)]
        ).alias("profile"),
    )
    slope_sql = (
        "(mean_product - mean_day * mean_level) / (mean_square - mean_day * mean_day)"
    )
    forecast_days = means.selectExpr("*", f"explode(sequence(0, {horizon - 1})) AS day")
    return forecast_days.selectExpr(
        "day",
        f"profile[day % 7] * (mean_level + {slope_sql} * (day - mean_day)) AS expected",
    )


def daily_order_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a four-week forecast of daily orders per customer state, alongside the actuals."""
    tables = open_tables(spark, data_dir, "orders", "customers")
    return forecast_orders(
        with_customer(tables.entities("orders"), tables, "customer_state")
    )
